"""Article extraction: blocks of odd markup, held-out accuracy, and pages written by hand."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from ledgerlens.llm import page_text
from ledgerlens.llm.block_chain import BlockLabels, learn_labels
from ledgerlens.llm.page_blocks import Block, leaf_blocks
from ledgerlens.llm.page_layouts import labelled_pages

# Pages made up for the test, each with its article.
PAGES = [
    (
        """<!doctype html><body class="single has-sidebar"><header class="site-header"><h1>The Daily Site</h1><p>News you can trust.</p></header>
        <nav class="main-nav"><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>
        <div id="cookie-banner"><p>We use cookies to improve your experience. By continuing you accept our policy.</p><button>OK</button></div>
        <main><article><h1>Bridge opens</h1><p>The bridge opened on Monday after years of work.</p><div class="ad-slot">Buy shoes now</div>
        <p>Short.</p><blockquote>It is great.</blockquote><ul><li>One lane</li><li>Two lanes</li></ul></article>
        <section class="comments"><h2>2 comments</h2><article class="comment"><p>I really love this new bridge and cross it every day.</p></article></section></main>
        <aside class="sidebar"><h3>Related</h3><ul><li><a href=1>Old bridge</a></li></ul></aside>
        <form><label>Email</label><input><p>Subscribe to our newsletter for weekly updates on everything.</p></form>
        <footer><p>Copyright 2024 The Daily Site. All rights reserved.</p></footer></body>""",
        "Bridge opens The bridge opened on Monday after years of work. Short. It is great. One lane Two lanes",
    ),
    (
        """<div id="header"><a href=/>Logo</a></div><div id="content"><h1>Soup</h1><p>Cut the onions &amp; fry them in butter until they are soft.
        <p>Add&nbsp; water.</div><div id="comments"><p>Tasty soup, thanks for the recipe, my family loved it!</p></div><div id="footer">&copy; Cook</div>""",
        "Soup Cut the onions & fry them in butter until they are soft. Add water.",
    ),
    ("<p>A paragraph of text without anything around it, as in old pages.</p><p>And one more.</p>", "A paragraph of text without anything around it, as in old pages. And one more."),
    ("", ""),
    (None, ""),
]


def texts(page: str) -> list[str]:
    return [b.text for b in leaf_blocks(page)]


def test_blocks_of_odd_markup():
    assert texts('<p>a<b>b</b> c<br>d<p title="x > y">e<!-- <p>no --> f</p>') == ["ab c d", "e f"]
    assert texts("<script>if (a < b) '</p>'</script><style>p{}</style>x &lt;b&gt; &#233;") == ["x <b> é"]
    assert texts("1 < 2 <3 and <p>then <script>no end") == ["1 < 2 <3 and", "then no end"]
    assert texts('<p>a <a href="no end>b</a><p>c') == ["a b", "c"]
    assert texts("<ul><li>a<li>b<ul><li>c</ul>d</ul>") == ["a", "b", "c", "d"]
    marks = [b.marks for b in leaf_blocks('<nav class="mainMenu"><p>a<div>b</nav>c')]
    assert marks == [{"nav", ".main", ".menu", "p"}, {"nav", ".main", ".menu", "div"}, set()]
    assert [b.linked for b in leaf_blocks('<p>ab <a href="">cde</a></p>')] == [3]


@pytest.mark.parametrize("page", ['<a "', "<!--", "<div>", "</p>", "<script>", "<", "<div><p>", "<ul><li>x", "<p><table><td><x>", "&"])
def test_long_odd_pages_end(page):
    assert len(leaf_blocks(page * 20_000)) <= 20_000


def test_labels_are_the_likeliest():
    rng = np.random.default_rng(0)
    labels = BlockLabels({"a": 1.1, "b": -0.7, "c": 0.2}, ((0.5, -0.4), (-0.9, 0.3)))
    for n in range(1, 8):
        blocks = [Block("x x", frozenset(rng.choice(list("abc"), rng.integers(0, 3))), 0) for _ in range(n)]

        def score(path, blocks=blocks):
            own = sum(y * sum(labels.weights[m] for m in b.marks) for y, b in zip(path, blocks, strict=True))
            return own + sum(labels.after[x][y] for x, y in itertools.pairwise(path))

        assert score(labels.article(blocks)) == pytest.approx(max(map(score, itertools.product((0, 1), repeat=n))))
    assert labels.article([]) == []


def test_held_out_blocks():
    labels = page_text.built_in_labels()
    right = [a == b for page, truth in labelled_pages(200, seed=9) for a, b in zip(labels.article(leaf_blocks(page)), truth, strict=True)]
    assert np.mean(right) > 0.96


def test_articles_of_pages(spark):
    rows = [(i, f"http://{i}", page, "t") for i, (page, _) in enumerate(PAGES)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    got = page_text.extract_articles(pages).collect()
    assert sorted((r["page_id"], r["url"], r["text"], r["n_chars"]) for r in got) == sorted([(i, f"http://{i}", t, len(t)) for i, (_, t) in enumerate([*PAGES])] + [(0, "http://0", PAGES[0][1], len(PAGES[0][1]))])
    assert page_text.extract_articles(pages.where("false")).count() == 0


def test_own_pages_can_be_learned():
    """A site whose articles stand in a footer."""
    labels = learn_labels([("<div>no</div><footer>yes</footer>", [False, True])] * 20)
    assert page_text.article_text("<div>no</div><footer>yes</footer><div>no</div>", labels) == "yes"
    with pytest.raises(ValueError, match="label"):
        learn_labels([("<p>a<p>b", [True])])
