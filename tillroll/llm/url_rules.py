"""Allow and block verdicts for web addresses, by pattern rules found through their rarest word.

A rule is written like an address: ``example.com/en/`` fits that host and its subdomains where the
path starts with ``/en/``; without a slash it fits every path.  ``*`` stands for any characters.  A
rule that starts with ``^`` or ``*`` is looked for anywhere in host and path; ``^`` stands for one
character that is no letter or digit, or for either end.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[0-9A-Za-z]+"
_ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
_VERDICT = "rule string, pattern string, verdict string"


class UrlRule(NamedTuple):
    action: str
    text: str

    @property
    def floating(self) -> bool:
        return self.text[:1] in ("*", "^")


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def rule_regex(rule: UrlRule) -> str:
    """The regular expression that searches host and path, joined, for a rule."""
    signs = {"*": ".*", "^": r"(?:\A|\Z|[^0-9A-Za-z])"}
    body = "".join(signs.get(c) or re.escape(c) for c in rule.text)
    if rule.floating:
        return f"(?s){body}"
    return rf"(?s)\A(?:[^/]*\.)?{body}" + ("" if "/" in rule.text else r"(?=/|\Z)")


def rule_words(rule: UrlRule) -> set[str]:
    """Words that every address fitting the rule holds whole."""
    words = set()
    for found in re.finditer(WORD, rule.text):
        before, after = rule.text[: found.start()][-1:], rule.text[found.end() :][:1]
        ends_whole = after != "*" if after else not rule.floating and "/" not in rule.text
        if before != "*" and ends_whole:
            words.add(found.group())
    return words


def _word_counts(address: DataFrame, words: set[str]) -> dict[str, int]:
    """How many addresses hold each word of the rules; as small as the rules."""
    if not words:
        return {}
    wanted = address.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    held = address.select(F.explode(F.array_distinct(F.regexp_extract_all("address", F.lit(f"({WORD})")))).alias("word"))
    counted = held.join(F.broadcast(wanted), "word").groupBy("word").count()
    return {r["word"]: r["count"] for r in counted.collect()}


def index_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by the word that the fewest addresses hold; those without a whole word under ``""``."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule_words(rule), key=lambda w: (counts.get(w, 0), w), default="")].append(rule)
    return dict(index)


def _order(rule: UrlRule) -> tuple:
    """Host rules before floating ones, long before short; then block before allow, then by text."""
    return rule.floating, -len(rule.text), rule.action != "block", rule.text


def judge(address: str, index: dict[str, list[UrlRule]], search=cache(lambda rule: re.compile(rule_regex(rule)).search)) -> UrlRule | None:
    """The deciding rule of an address; only rules that its words fetch are tried."""
    fetched = [rule for word in {"", *re.findall(WORD, address)} for rule in index.get(word, ())]
    return next((rule for rule in sorted(fetched, key=_order) if search(rule)(address)), None)


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """The verdict on every row's address: ``allow`` or ``block``.

    Returns the columns of ``pages`` and ``host, path, rule, pattern, verdict``, which replace columns of
    those names.  ``rule`` is the longest host rule that fits.  Where none fits, the longest floating rule
    decides, given as ``pattern``; else both are null and the verdict is ``default``.  The same rule given
    with both actions blocks.  Null addresses and those without ``://`` have an empty host and path, which
    floating rules of signs alone may fit.  Rows are judged where they are, without moving any.
    """
    located = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    address = F.concat("host", "path")
    words = set().union(*map(rule_words, rules))
    index = index_rules(rules, _word_counts(located.select(address.alias("address")), words))

    @F.pandas_udf(_VERDICT)
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [judge(a, index) for a in batch]
            rows = [(None, None, default) if r is None else (None, r.text, r.action) if r.floating else (r.text, None, r.action) for r in found]
            yield pd.DataFrame(rows, columns=["rule", "pattern", "verdict"], dtype=object)

    judged = located.withColumn("__verdict", verdicts(address))
    return judged.withColumns({c: F.col(f"__verdict.{c}") for c in ("rule", "pattern", "verdict")}).drop("__verdict")
