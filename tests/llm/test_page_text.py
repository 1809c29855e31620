"""Main text of made-up pages, written with their furniture and read back."""

from __future__ import annotations

import random
from itertools import combinations

from tillroll.llm import page_text
from tillroll.llm.page_text import Region, TreeMatching, extract_main_text, main_text


def test_main_text(spark):
    rows = []
    for i in range(12):
        news = (f'<!DOCTYPE html><html><head><title>T{i}</title><script>var t="</p>";</script></head><body><header>Site</header>'
                f"<nav><ul><li>Menu {i}</ul></nav><div class='ad x'>Buy {i}</div><article><header><h1>Head {i}</h1></header><p><b>Bo</b>ld &amp;\n {i}<br>x"
                f"<p>Two &lt;{i}&gt;</p><div class=comments>No {i}</div></article><aside>Side</aside><footer>&copy; {i}</footer></body></html>")
        rows.append((i, "https://news.example.org/a", news, "x", f"Head {i} Bold & {i} x Two <{i}>"))
        plain = f"<body><div>Always here</div><div>Story {i} <i>goes</i> on</div><div id=cookie-notice>Yes {i}</div></body>"
        rows.append((100 + i, "http://plain.example.org", plain, "x", f"Story {i} goes on"))
    rows += [(200, None, None, "x", ""), (201, "odd", "", "x", ""), (202, "https://cut.example.org/", "<article><p>Cut &am<fo", "x", "Cut &am")]
    rows.append(rows[0])
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main_text string, want string")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.main_text == r.want
    assert extract_main_text(pages.limit(0)).collect() == []


def texts(spark, pages):
    """Main texts of ``(id, html)`` pages of one host, by id."""
    rows = [(i, "https://one.example.org/", html) for i, html in pages]
    return {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_all_content_beside_and_in_articles_stays(spark):
    page = ("<body><div>Lead {0}</div><article>Short {0}<div>Read this first</div></article><article>Second {0}</article>"
            "<article></article><div>A much longer text than any article has {0}</div></body>")
    want = "Lead {0} Short {0} Second {0} A much longer text than any article has {0}"
    assert texts(spark, [(i, page.format(i)) for i in range(6)]) == {i: want.format(i) for i in range(6)}


def test_copies_of_one_article_keep_it(spark):
    page = "<body><article>The same story twice</article><div>Offer {}</div></body>"
    assert texts(spark, [(i, page.format(i)) for i in range(2)]) == {i: f"The same story twice Offer {i}" for i in range(2)}


def test_template_of_every_layout_is_found(spark):
    pages, want = [(0, None), (1, "")], {0: "", 1: ""}
    for i in range(2, 14):
        story = f"<div>Story {i} goes on</div>"
        inner = f"<div>Our menu</div>{story}" if i % 2 else f"<section>Shop notice</section><table><tr><td>Item {i} is sold</table>"
        pages.append((i, f"<html><body id=page-{i} class='postid-{i}'>{inner}</body></html>"))
        want[i] = f"Story {i} goes on" if i % 2 else f"Item {i} is sold"
    pages.append((14, "<body><div>Our menu</div><div>Story 14 goes on</div><figure>Seen once</figure></body>"))
    pages.append((15, "<body><div>Story 15 has no menu</div></body>"))
    assert texts(spark, pages) == want | {14: "Story 14 goes on Seen once", 15: "Story 15 has no menu"}


def test_names_alone_never_empty_a_page():
    for page in (
        "<body class='single right-sidebar'><article>Kept text</article></body>",
        "<body class='cookie-consent'><div class='page no-sidebar'><div>Kept text</div></div></body>",
        "<div class='page sidebar'><form id=f><header><main>Kept text</main></header></form></div><div class=ad>An ad that is longer</div>",
        "<article>Kept<section id='related-work'> text</section><div class=comments>No</div></article>",
        "<article>Kept<div class='notice'>text</div><div class='related'><a href=x>Next story</a></div></article>",
        "<div class='sidebar'>Kept text</div><div class='share-this'><a href=x>Share</a></div>",
    ):
        assert main_text(page, "", frozenset()) == "Kept text"


def test_broken_markup_never_fails():
    for html in ("<", "a < b", "</div></div>x", "<div class='x", "<script>", "<!-- x", "<a href=\"x>y", "<div>" * 5000 + "x"):
        main_text(html, html, frozenset([0]))


def test_a_menu_nested_very_deeply_is_dropped():
    inner = "Kept <nav>Menu</nav><div class=cookie-bar><div>Yes</div></div><div>text</div>"
    assert main_text("<div>" * 300 + inner + "</div>" * 300, "", frozenset()) == "Kept text"


def _random_tree(rnd: random.Random, depth: int) -> Region:
    node = Region(rnd.choice(["div", "section"]), rnd.choice(["", "x"]))
    node.parts.append(rnd.choice(["", "a", "longer text"]))
    node.regions = [_random_tree(rnd, depth - 1) for _ in range(rnd.randrange(4) if depth else 0)]
    return node


def _best_worth(a: Region, b: Region) -> int:
    """The best matching by trying every choice of inner regions."""
    if a.tag != b.tag:
        return 0
    rows = [(x, y) for n in range(1, 1 + min(len(a.regions), len(b.regions))) for x in combinations(a.regions, n) for y in combinations(b.regions, n)]
    return page_text._alike(a, b) + max((sum(map(_best_worth, x, y)) for x, y in rows), default=0)


def test_alignment_is_the_best_of_all():
    rnd = random.Random(7)
    for _ in range(400):
        a, b = (_random_tree(rnd, 3) for _ in "ab")
        b.tag = a.tag
        b.regions = rnd.choice([b.regions, a.regions, a.regions[1:]])
        assert TreeMatching().worth(a, b) == _best_worth(a, b) == sum(page_text._alike(x, y) for x, y in page_text.align(a, b))
