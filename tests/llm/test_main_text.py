"""Main text of small pages, and the minimum cut against all labellings."""

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from fillflow.llm.main_text import extract, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="post"><header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div id="cookie-notice"><p>We use cookies.</p></div>
<div class="content"><h1>Title &amp; more</h1><p>First  <b>bo</b>ld
line.<br>Next<p>Short.<ul><li>One<li>Two</ul><div class="ad">Buy</div><form><input><button>Go</button>Mail</form>
<p title="a > b">Last &#233;.</p><section class="comments"><p>Nice article, thank you for this long text!</p></section></div>
<aside><p>Other stories to read on this site today.</p></aside><footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Title & more First bold line. Next Short. One Two Last é."


@pytest.mark.parametrize(
    "page",
    [
        '<article class="post has-header-image">{}</article>',
        '<article class="post tag-advertising">{}</article>',
        '<article style="overflow: hidden">{}</article>',
        '<div id="content" class="no-sidebar">{}</div>',
        '<div class="content-sidebar-wrap"><main>{}</main><aside>More of this site</aside></div>',
        '<form id="page"><header>Site</header><div class="sidebar">Links</div><article>{}</article></form>',
        '<input list="x"><datalist id="x"><option value="a"><option>b</datalist><article>{}</article>',
        '<div class="sidebar"><article><a href="/b">Teaser</a></article></div><article>{}</article>',
        '<svg class="logo"/><article>{}</article><div hidden>Unseen</div><div style="display:none">Unseen</div>',
    ],
)
def test_names_and_wrappers_around_an_article(page):
    assert main_text("<body>" + page.format("<h1>Title</h1><p>The text of the article.</p>") + "</body>") == (
        "Title The text of the article."
    )


def test_huge_pages_take_seconds():
    r = random.Random(1)
    parts = (f"<p>{'word ' * r.randrange(1, 60)}</p>" if r.random() < 0.5 else "<p><a>link to a page</a></p>" for _ in range(100_000))
    page = "".join(parts)
    start = time.monotonic()
    assert main_text(page)
    assert time.monotonic() - start < 60


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "plain text of a page without any markup", "<script>var x", "<nav>menu</nav>", "</p></div>"]
    rows = spark.createDataFrame([(i, p, "clash") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract(rows, {"page_id": F.col("page_id")}).collect()}
    assert len(got) == len(pages) and got[4] == (pages[4], len(pages[4]))
    assert all(got[i] == ("", 0) for i in (0, 1, 5, 6, 7))
    assert main_text("<article>" + "<p>word</p>" * 20_000 + "</article>").count("word") == 20_000


def test_minimum_cut_has_the_least_cost_of_all_labellings():
    r = random.Random(3)
    for _ in range(100):
        n = 7
        source, sink = ([r.randrange(20) for _ in range(n)] for _ in range(2))
        ties = {(a, b): r.randrange(9) for a, b in itertools.combinations(range(n), 2) if r.random() < 0.5}

        def cost(kept):
            ends = sum(sink[k] if kept[k] else source[k] for k in range(n))
            return ends + sum(c for (a, b), c in ties.items() if kept[a] != kept[b])

        assert cost(minimum_cut(source, sink, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))
