"""Main text of web pages by wrapper induction: pages of one host are aligned, what stays the same is template."""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from functools import lru_cache
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import store

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WHITE = re.compile(r"[\x20\x09-\x0D]+")
_RAW = frozenset("script style textarea title noscript template iframe svg select".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_REGION = frozenset("html body div section article main nav header footer aside form table figure dialog menu".split())
# Regions that are page furniture by their element, and words of class, id or role that say so.
_FURNITURE = frozenset("nav footer aside dialog menu head button".split())
_SAYS_SO = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor "
    "sponsored subscribe teaser toolbar widget".split()
)

# Words that also name content: in an article they count only for lists of links.
_DOUBTFUL = frozenset("alert banner discussion footer menu modal notice related replies teaser widget".split())
# Words that say nothing about what a region holds.
_NEUTRAL = frozenset(
    "area bar block body bottom box button buttons container content form group inner item items left links list main outer post posts "
    "primary right secondary section signup the top wrap wrapper".split()
)
# Share of a place's pages that say the same there when it is template.
_NEARLY_ALL = 0.9
_DEEPEST = 200


class Region:
    """A part of a page with its text; ``parts`` holds texts and smaller regions in page order."""

    __slots__ = ("tag", "names", "parts", "regions", "linked", "_own", "_shape")

    def __init__(self, tag: str, names: str = "") -> None:
        self.tag, self.names = tag, names
        self.parts: list[str | Region] = []
        self.regions: list[Region] = []
        self.linked = 0
        self._own: str | None = None
        self._shape: int | None = None

    def own_text(self) -> str:
        if self._own is None:
            self._own = _tidy([p for p in self.parts if isinstance(p, str)])
        return self._own

    def shape(self) -> int:
        """A hash of the elements and names of the region and all inside it."""
        if self._shape is None:
            self._shape = hash((self.tag, self.names, *(r.shape() for r in self.regions)))
        return self._shape


@lru_cache(maxsize=10_000)
def _says(names: str, inside: bool) -> int:
    """Whether names mark page furniture: 2 if one of them says nothing else, 1 if a word does, else 0."""
    sure = _SAYS_SO - _DOUBTFUL if inside else _SAYS_SO
    words = [{w for w in re.split("[^a-z]+", name) if w} for name in names.split()]
    if any(w & sure and w <= sure | _NEUTRAL for w in words):
        return 2
    return int(any(w & _SAYS_SO for w in words))


def _tidy(parts: list[str]) -> str:
    return _WHITE.sub(" ", "".join(parts)).strip(" ")


def parse(html: str) -> Region:
    """Regions of a page.  Broken markup never fails: stray end tags count for nothing, open
    elements end with the page or the region around them.  The tags of html and body may be
    missing, so they make no region; elements nested very deeply count to the one around them, or are
    dropped if they are page furniture."""
    root = Region("")
    open_tags: list[tuple[str, Region]] = [("", root)]
    at, end, link = 0, len(html), False
    while at < end:
        mark = html.find("<", at)
        found = _MARKUP.match(html, mark) if mark >= 0 else None
        stop = mark if found else end if mark < 0 else mark + 1
        region = open_tags[-1][1]
        if stop > at:
            region.parts.append(unescape(html[at:stop]))
            region.linked += link * (stop - at)
        if not found:
            at = stop
            continue
        at = found.end()
        if found[2] is None:
            continue
        closing, tag = found[1], found[2].lower()
        if tag == "a":
            link = not closing
        elif tag not in _INLINE:
            region.parts.append(" ")
        if closing:
            if tag in _REGION or tag == "head":
                depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
                del open_tags[depth or len(open_tags):]
        elif tag in _RAW:
            close = re.compile(f"</{re.escape(tag)}", re.I).search(html, at)
            at = html.find(">", close.end()) + 1 or end if close else end
        elif tag in _REGION or tag == "head":
            inner = region
            if tag not in ("html", "body"):
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[3])).lower() if found[3] else ""
                if len(open_tags) < _DEEPEST:
                    inner = Region(tag, names)
                    region.parts.append(inner)
                    region.regions.append(inner)
                elif tag in _FURNITURE or _says(names, True) == 2:
                    inner = Region(tag, names)  # belongs to no page, so its text is dropped
            open_tags.append((tag, inner))
    return root


# Alignments are compared by matched regions, then by those of the same names, then by how alike they look.
_REGIONS, _SAME_NAMES = 1 << 40, 1 << 20


def _alike(a: Region, b: Region) -> int:
    """What matching two regions of one element is worth, without those inside them."""
    text, other = a.own_text(), b.own_text()
    sizes = len(text), len(other)
    return _REGIONS + _SAME_NAMES * (a.names == b.names) + 2 * (text == other) + (2 * min(sizes) >= max(sizes))


class TreeMatching:
    """Simple tree matching: the best order-preserving alignment of two trees of regions, in which regions
    match only if they are of one element and those around them match too."""

    def __init__(self) -> None:
        self._worth: dict[tuple[int, int], int] = {}

    def worth(self, a: Region, b: Region) -> int:
        """What the best matching of two regions and all inside them is worth; 0 for different elements."""
        if a.tag != b.tag:
            return 0
        key = id(a), id(b)
        if key not in self._worth:
            inner = self._table(a.regions, b.regions)[-1][-1] if a.shape() != b.shape() else sum(map(self.worth, a.regions, b.regions))
            self._worth[key] = _alike(a, b) + inner
        return self._worth[key]

    def _table(self, a: list[Region], b: list[Region]) -> list[list[int]]:
        """The worth of matching the first ``i`` with the first ``j`` regions."""
        best = [[0] * (len(b) + 1)]
        for x in a:
            above, row = best[-1], [0]
            for j, y in enumerate(b):
                row.append(max(above[j + 1], row[j], above[j] + self.worth(x, y)))
            best.append(row)
        return best

    def pairs(self, a: list[Region], b: list[Region]) -> list[tuple[Region, Region]]:
        """The best matching of two rows of regions."""
        # Only one matching leaves out no region of rows alike throughout.
        if [r.shape() for r in a] == [r.shape() for r in b]:
            return list(zip(a, b))
        best, found, i, j = self._table(a, b), [], len(a), len(b)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.append((a[i], b[j]))
        return found


def align(a: Region, b: Region) -> list[tuple[Region, Region]]:
    """Pairs of regions in the same place of two pages, from the outermost inwards."""
    matching, pairs = TreeMatching(), [(a, b)]
    for x, y in pairs:
        pairs += matching.pairs(x.regions, y.regions)
    return pairs


def layout(html: str) -> int | None:
    """Hash of the elements in the page's body and in those, however many and in whichever order."""
    if not html:
        return None
    found, stack = set(), [(parse(html), "")]
    while stack:
        region, path = stack.pop()
        if region.tag:
            path = f"{path}/{region.tag}"
            found.add(path)
        if region.tag not in ("head", "article") and path.count("/") < 2:
            stack += [(r, path) for r in region.regions if r.tag != "head"]
    return crc32(" ".join(sorted(found)).encode("utf-8", "replace"))


@lru_cache(maxsize=256)
def _model(html: str) -> tuple[Region, dict[int, int]]:
    """The page others of its host are aligned with, and its regions by number."""
    root, numbers = parse(html), {}
    stack = [root]
    while stack:
        node = stack.pop()
        numbers[id(node)] = len(numbers)
        stack += node.regions
    return root, numbers


def content(root: Region, template: Set[int] = frozenset()) -> dict[int, bool]:
    """Regions that are not page furniture, by identity: whether an article holds them.

    Names, and the elements form and header, never rule out a region that holds the page's longest
    article or, on a page without one, most of its text.  Names that say something else besides
    rule out only what is mostly links.
    """
    order, around = [root], {}
    for region in order:
        inner = [r for r in region.regions if r.tag not in _FURNITURE]
        around.update((id(r), region) for r in inner)
        order += inner
    size = {id(r): 0 if id(r) in template else len(r.own_text()) for r in order}
    linked = {id(r): 0 if id(r) in template else r.linked for r in order}
    for region in reversed(order[1:]):
        size[id(around[id(region)])] += size[id(region)]
        linked[id(around[id(region)])] += linked[id(region)]
    articles = [r for r in order if r.tag in ("article", "main") and size[id(r)] and _says(r.names, False) < 2]
    needed, region = {id(root)}, max(articles, key=lambda r: size[id(r)], default=None)
    while region:
        needed.add(id(region))
        region = around.get(id(region))
    if not articles:
        needed |= {i for i, n in size.items() if 2 * n > size[id(root)]}

    found = {}
    for region in order:
        i, outer = id(region), around.get(id(region))
        if outer and id(outer) not in found:
            continue
        inside = bool(outer) and found[id(outer)]
        says = _says(region.names, inside) if region.names else 0
        furniture = says == 2 or says and 2 * linked[i] > size[i] or region.tag == "form" or region.tag == "header" and not inside
        if i in needed or not furniture:
            found[i] = inside or region.tag in ("article", "main")
    return found


def _aligned(root: Region, model: str) -> Iterator[tuple[Region, int]]:
    """Regions with text of their own, and a number for what they say in their place in the model."""
    like, numbers = _model(model)
    for own, its in align(root, like):
        if text := own.own_text():
            yield own, numbers[id(its)] << 32 | crc32(text.encode("utf-8", "replace"))


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per model, region of it and text there: pages, and least and greatest hash of the
    longest text beside it.  In an article, a text that is the longest itself counts as that."""
    for batch in batches:
        found: dict[tuple[str, int, int], list[int]] = {}
        for host, like, html, model in zip(*(batch.column(n).to_pylist() for n in ("host", "like", "html", "model"))):
            if model is None:
                continue
            root = parse(html)
            kept = content(root)
            said = [(own, text) for own, text in _aligned(root, model) if id(own) in kept]
            longest = sorted(((len(own.own_text()), text & 0xFFFFFFFF, id(own)) for own, text in said), reverse=True)[:2]
            for own, text in said:
                beside = next((t for _, t, i in longest if i != id(own) or kept[i]), -1)
                seen = found.setdefault((host, like, text), [0, beside, beside])
                seen[:] = seen[0] + 1, min(seen[1], beside), max(seen[2], beside)
        rows = [(*k, *v) for k, v in found.items()]
        kinds = (pa.string(), *[pa.int64()] * 5)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["host", "like", "text", "pages", "least", "most"])


def main_text(html: str, model: str, constant: frozenset[int]) -> str:
    """Text of all regions of the page, in order, without furniture and template."""
    root = parse(html)
    template = {id(own) for own, text in _aligned(root, model) if text in constant} if constant else set()
    kept = content(root, template)

    def text(region: Region) -> list[str]:
        out = []
        for part in region.parts:
            if isinstance(part, str):
                out.append(" " if id(region) in template else part)
            elif id(part) in kept:
                out += [" ", *text(part), " "]
        return out

    return _tidy(text(root))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``, replacing a column so named; it is empty for null or empty pages.

    Pages of one host and layout are aligned with the first of them by identifier; those of a layout
    with fewer than three pages, with the model of the host's commonest layout.
    A text that nearly all pages have in the same place, beside differing texts, is template.  All
    else is content, in page order, unless its element, class, id or role marks it as page
    furniture and it does not hold the page's main part.  Articles only help to tell a page's own text from template where pages are copies
    of one another.  Pages without a host are aligned with one another.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    html = F.coalesce(html_col, F.lit(""))
    found = F.pandas_udf(lambda pages: pages.map(layout).astype("Int64"), "long")
    rows = pages.withColumn("__host", host).withColumn("__layout", found(html))
    layouts = rows.where("__layout is not null").groupBy(F.col("__host").alias("host"), F.col("__layout").alias("layout")).agg(
        F.count("*").alias("pages"), F.coalesce(F.min_by(html, id_col), F.min(html)).alias("model")
    )
    layouts = store(layouts, "page-layouts")
    common = layouts.groupBy("host").agg(F.max(F.struct("pages", F.col("layout").alias("like"), "model")).alias("common"))
    own = F.struct("pages", F.col("layout").alias("like"), "model")
    models = layouts.join(common, "host").withColumn("of", F.when(F.col("pages") > 2, own).otherwise(F.col("common")))
    models = store(models.select("host", "layout", "of.like", "of.model"), "page-models")
    same = (F.col("__host") == F.col("host")) & (F.col("__layout") == F.col("layout"))
    seen = rows.select("__host", "__layout", html.alias("html")).join(models, same, "left")
    texts = seen.select("host", "like", "html", "model").mapInArrow(_slots, "host string, like long, text long, pages long, least long, most long")
    texts = texts.groupBy("host", "like", "text").agg(F.sum("pages").alias("pages"), F.min("least").alias("least"), F.max("most").alias("most"))
    slots = texts.groupBy("host", "like", F.shiftright("text", 32).alias("slot")).agg(
        F.sum("pages").alias("pages"), F.max(F.struct("pages", "text", "least", "most")).alias("top")
    )
    template = slots.where((F.col("top.pages") >= _NEARLY_ALL * F.col("pages")) & (F.col("top.least") != F.col("top.most")))
    constant = template.groupBy("host", "like").agg(F.collect_list("top.text").alias("constant"))
    wrappers = store(models.join(constant, ["host", "like"], "left"), "page-wrappers")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for html, model, constant in batches:
            yield pd.Series([main_text(h, m or "", frozenset(() if c is None else c)) for h, m, c in zip(html, model, constant)], dtype=object)

    kept = [c for c in pages.columns if c != "main_text"]
    wrappers = wrappers.select(F.col("host").alias("__of"), F.col("layout").alias("__like"), F.col("model").alias("__model"), F.col("constant").alias("__constant"))
    joined = rows.join(wrappers, (F.col("__host") == F.col("__of")) & (F.col("__layout") == F.col("__like")), "left")
    return joined.withColumn("__text", extract(html, "__model", "__constant")).select(*kept, F.col("__text").alias("main_text"))
