import itertools

import numpy as np
import pytest

from vitalake.llm import extraction

#: Pages made up for the test, with what a reader would call their text.
PAGES = [
    ("""<!DOCTYPE html><html><head><title>Bread</title><style>p{color:red}</style></head><body><header class="site-header"><a href="/">Home</a> <a href="/shop">Shop</a></header>
     <div class="wrapper"><main id="content"><h1>Rye&nbsp;bread</h1><p>Mix <b>fl</b>our &amp; water.<p>Wait.<br>Bake it for an <a href="/h">hour</a>.
     <div class="ad"><p>Buy our ovens now, they are the best.</p></div><ul><li>salt<li>seeds</ul></main>
     <aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten cakes</a></li></ul></aside></div><footer><p>Copyright 2020</p></footer></body></html>""",
     "Rye bread Mix flour & water. Wait. Bake it for an hour. salt seeds"),
    ("""<body><div class="cookie-banner">We use cookies to make this site better for you. <button>Accept</button></div><div class="article-body"><h2>Rain</h2><p>It rained.</p>
     <blockquote>"No end in sight", they said.</blockquote></div><section id="comments"><div class="comment"><p>I disagree with all of this, it was sunny where I live.</p></div></section>
     <form class="newsletter"><label>Your mail</label><input></form></body>""", 'Rain It rained. "No end in sight", they said.'),
    ("""<nav><a href=a>One</a><a href=b>Two</a></nav><script>if (a < b) document.write("<p>no</p>")</script><ARTICLE><P title='a > b'>x &lt; y</P><!-- <p>not this</p> --><p>unclosed""", "x < y unclosed"),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, html, "old", "x") for i, (html, _) in enumerate(PAGES)] + [(3, None, "old", "x"), (4, "", None, None), (5, "<nav><a>Menu</a></nav>", "old", "x"), (None, PAGES[0][0], "old", "x"), (0, PAGES[0][0], "old", "x")]
    return spark.createDataFrame(rows, "page_id long, html string, text string, url string")


def test_text_of_known_pages(pages):
    found = extraction.extract_text(pages, extraction.fit_pages(pages))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    said = [(r["page_id"], r["text"]) for r in found.collect()]
    first = PAGES[0][1]
    assert said == [*((i, text) for i, (_, text) in enumerate(PAGES)), (3, ""), (4, ""), (5, ""), (None, first), (0, first)]
    assert extraction.extract_text(pages.limit(0), extraction.fit_pages(pages.limit(0))).count() == 0


def test_layouts_not_learned_from():
    words = [f"word{i}" for i in range(500)]
    model = extraction.fit_content(extraction.training_pages(words))
    forest = extraction.Forest()
    for page in extraction.training_pages(words[::-1], pages=200, seed=99):
        forest.read(page)
    pages = {root: [] for root in forest.roots}
    for node, text in forest.texts:
        if forest.marks[node]:
            pages[max(r for r in forest.roots if r <= node)].append(text)
    assert np.mean([found == want for found, want in zip(model.content(forest), pages.values(), strict=True)]) > 0.85


def test_messages_give_exact_probabilities():
    rng = np.random.default_rng(1)
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    kinds, own, pairs = rng.integers(0, 2, 8), rng.normal(size=8), rng.normal(size=(2, 2, 2))
    total, states, together = 0.0, np.zeros(8), np.zeros((8, 2, 2))
    for way in itertools.product((0, 1), repeat=8):
        weight = np.exp(sum(own[i] * way[i] for i in range(8)) + sum(pairs[kinds[i], way[parents[i]], way[i]] for i in range(8) if parents[i] >= 0))
        total += weight
        states += weight * np.array(way)
        for i in range(8):
            together[i, way[parents[i]], way[i]] += weight
    found, both = extraction.pass_messages(parents, depths, own, pairs, kinds)
    assert np.allclose(found[:, 1], states / total)
    assert np.allclose(both[parents >= 0], together[parents >= 0] / total)
