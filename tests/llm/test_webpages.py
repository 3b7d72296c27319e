"""Alignment of pages: compared with a plain recursive version, and on long and deeply nested pages."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import webpages

TREES = st.recursive(st.just(()), lambda inner: st.lists(st.tuples(st.sampled_from(["a", "b"]), inner), max_size=4).map(tuple), max_leaves=12)


def _entries(children, depth=0):
    return [e for label, inner in children for e in (f"{depth} {label}", *_entries(inner, depth + 1))]


def _most_pairs(left, right):
    """Largest number of node pairs in order, children only under matched parents."""
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, (label, inner) in enumerate(left, 1):
        for j, (other, others) in enumerate(right, 1):
            match = best[i - 1][j - 1] + 1 + _most_pairs(inner, others) if label == other else 0
            best[i][j] = max(best[i - 1][j], best[i][j - 1], match)
    return best[-1][-1]


@settings(max_examples=300, deadline=None)
@given(TREES, TREES)
def test_small_trees_match_as_well_as_possible(x, y):
    shapes = {}
    a, b = webpages.Tree(tuple(_entries(x)), shapes), webpages.Tree(tuple(_entries(y)), shapes)
    every = list(range(len(a.labels)))
    assert webpages._best_pairs(a, b, a.children[0], b.children[0], {})[0] == _most_pairs(x, y)
    pairs = sorted(webpages.match_trees(a, b))
    assert [i for i, _ in pairs] == sorted({i for i, _ in pairs}) and [j for _, j in pairs] == sorted({j for _, j in pairs})
    assert all(a.labels[i] == b.labels[j] for i, j in pairs) and set(i for i, _ in pairs) <= set(every)


def test_long_lists_match_as_well_as_possible():
    # few distinct items, in lists that differ all over
    x, y = ([("a", (("b", ()),) * (i * k % 5)) for i in range(150)] for k in (2, 3))
    shapes = {}
    a, b = webpages.Tree(tuple(_entries(x)), shapes), webpages.Tree(tuple(_entries(y)), shapes)
    assert len(webpages.match_trees(a, b)) == 1 + _most_pairs(x, y)


def test_headings_that_recur_in_articles_stay(spark):
    # made-up recipes for the test
    rows = [(i, f"http://r.example/{i}", f"<nav>Home</nav><article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs</ul><h2>Method</h2>"
             f"<p>Stir {i} times.</p><p>Enjoy!</p><div>Printed by us</div></article>") for i in range(6)]
    found = {r.page_id: r.text for r in webpages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Dish 3\n\nIngredients\n\n3 eggs\n\nMethod\n\nStir 3 times.\n\nEnjoy!"


def test_deep_and_long_pages_take_seconds(spark):
    def long_page(k):
        return "<div>" + "".join(f"<p>text {i}" if i * k % 7 else f"<ul><li>item {i}<li>b</ul>" for i in range(20_000)) + "</div>"

    deep = "<div class=share>" * 50_000 + "deep" + "</b></div>" * 50_000
    rows = [(i, "http://l.example/x", html) for i, html in enumerate([long_page(1), long_page(3), long_page(4), "<div>" * 100_000 + "deeper", deep])]
    start = time.monotonic()
    found = {r.page_id: r.text for r in webpages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "deeper" and found[4] == "deep" and found[0].count("text") + found[0].count("item") == 20_000
    assert time.monotonic() - start < 60
