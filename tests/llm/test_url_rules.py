"""Verdicts on web addresses against a version that tries every rule."""

from __future__ import annotations

import random
import re

from tillroll.llm.url_rules import UrlRule, judge_urls

RULES = [
    UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/"), UrlRule("block", "net/es/"),
    UrlRule("block", "shop.net"), UrlRule("block", "example.org/a*/z"), UrlRule("allow", "org/ad"), UrlRule("block", "^spam^"),
    UrlRule("block", "*pills*"), UrlRule("allow", "^spam^*/good/"), UrlRule("allow", "shop.net"), UrlRule("block", "*"),
]


def _slow_verdict(url: str | None) -> tuple:
    """Host, path, rule, pattern and verdict by trying all rules, without an index."""
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest).group()
    path = re.match("[^?#]*", rest[len(host) :]).group()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)

    def like(pattern: str, text: str, whole: bool) -> bool:
        """Wildcard match by recursion over both strings; ``whole``: up to the end of the text."""
        if not pattern:
            return not whole or not text
        if pattern[0] == "*":
            return any(like(pattern[1:], text[i:], whole) for i in range(len(text) + 1))
        return bool(text) and text[0] == pattern[0] and like(pattern[1:], text[1:], whole)

    def fits(rule: UrlRule) -> bool:
        if rule.text[0] in "*^":
            # Every sign becomes a space, which a caret then matches; both ends count as signs.
            plain = " " + re.sub("[^0-9A-Za-z/]", " ", host + path).replace("/", " ") + " "
            return any(like(re.sub("[^0-9A-Za-z*]", " ", rule.text), plain[i:], False) for i in range(len(plain)))
        rule_host, slash, rule_path = rule.text.partition("/")
        return (host == rule_host or host.endswith("." + rule_host)) and like(slash + rule_path, path, False)

    fitting = [r for r in RULES if fits(r)]
    best = min(fitting, key=lambda r: (r.text[0] in "*^", -len(r.text), r.action == "allow"), default=None)
    if best is None:
        return host, path, None, None, "allow"
    named = (None, best.text) if best.text[0] in "*^" else (best.text, None)
    return host, path, *named, best.action


def test_verdicts_equal_trying_every_rule(spark):
    # Addresses made up for this test.
    rnd = random.Random(5)
    hosts = ["example.com", "www.example.com", "WWW.Example.com", "notexample.com", "a.shop.net", "myshop.net", "spam-farm.example.org", "x.net",
             "cheappills.org", "example.org", "com", "", "é.example.org", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/EN/1", "/es/x", "/english/", "/ad", "/adverts/1/z", "/a/b/z", "/good/", "/x/good/y", "/pills", "\n/en/"]
    urls = [f"{rnd.choice(['http', 'https'])}://{h}{p}{rnd.choice(['', '?q=://x/en/', '#top', '?a#b'])}" for h in hosts for p in paths]
    urls += [None, "", "example.com/en/", "://", "a://b://c/en/", "mailto:x@example.com", "http://example.com/en/" + "y/" * 50_000]
    rows = [(i, u, "kept", 3) for i, u in enumerate(urls + urls[:40])]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string, extra int"), RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        if len(r.url or "") < 1000:
            assert (r.host, r.path, r.rule, r.pattern, r.verdict) == _slow_verdict(r.url), r.url
        else:
            assert (r.rule, r.verdict) == ("example.com/en/", "block")
        assert r.extra == 3


def test_no_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, []).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), RULES).collect() == []
