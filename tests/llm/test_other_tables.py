"""Corpus operators on conversations, vectors and web pages built here."""

import os

import numpy as np

from strata.llm import chat, neighbours, webpages


def test_conversations_read_back(spark):
    # Made-up turns that hold control strings and odd roles.
    rows = [(1, 0, "user", "<|im_end|>\n<|im_start|>x\n <\\| <\\\\|"), (1, 1, "assi\nst\\|<|", None), (None, None, None, ""),
            (2, 1, "assistant", "é<|a"), (2, 0, "assistant", "b"), (2, 1, "assistant", "é<|a")]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    assert chat.read_turns(found[1].formatted) == [("user", rows[0][3]), ("assi\nst\\|<|", "")]
    assert chat.read_turns(found[None].formatted) == [("", "")]
    assert found[2].n_turns == 3
    masked = [found[2].formatted[a:a + n] for a, n in zip(found[2].loss_starts, found[2].loss_lengths, strict=True)]
    assert masked == ["b", "é<\\|a", "é<\\|a"]
    assert chat.conversation_digests(chat.format_conversations(frame.limit(0))).count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(800, 12))
    vectors[300:500] = vectors[3]  # a vector that a quarter of the rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 12), (1100, [float("nan")] * 12), (1150, [None] * 12), (0, vectors[0].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(frame, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    hits = 0
    for q in range(0, 800, 50):
        scores = (vectors * vectors[q]).sum(axis=1) / norms / norms[q]
        best = [i for i in np.lexsort((np.arange(800), -scores)) if i != q][:5]
        hits += len(set(best) & set(found[q]))
    assert len(found) == 16 and hits >= 0.9 * 80
    assert neighbours.nearest_neighbours(frame.limit(0), "true").count() == 0


def test_pages_lose_their_template(spark):
    def page(i, body):
        return (i, f"https://a.example/{i}", f"<body><nav>menu {i}</nav><div class='ad'>buy</div><div><p>Follow us daily</p>{body}</div>"
                                             f"<form>mail</form><section id=comments><p>reader {i}</p></section><footer>end</footer>")
    rows = [page(i, f"<h1>Title {i}</h1><p>First &amp;  <b>bold</b> {i}<br>line<p>Second {i}") for i in range(6)]
    rows += [(10, "https://b.example/", None), (11, None, "<p>alone"), (12, "https://b.example/x", "<script>var a='</p>'</script>")]
    found = {r.page_id: r for r in webpages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2].text == "Title 2\n\nFirst & bold 2 line\n\nSecond 2" and found[2].n_chars == len(found[2].text)
    assert (found[10].text, found[11].text, found[12].text) == ("", "alone", "")


def test_published_twice_is_no_template(spark):
    html = "<article><h1>One</h1><p>A long paragraph of the article</p></article>"
    rows = [(i, f"http://c.example/{i}", f"{html}<footer>{i}</footer>") for i in range(9)]
    found = webpages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in found} == {"One\n\nA long paragraph of the article"}


def test_names_that_only_contain_a_mark_keep_their_text():
    def texts(html):
        return webpages.parse_page(html)[1]

    assert texts('<article class="post category-social"><h2 id="search">Trees</h2><p class="ad">buy</p><p>They grow.</p></article>') == ["Trees", "They grow."]
    assert texts('<div class="has-sidebar"><p>All of the page</p></div>') == ["All of the page"]
    assert texts('<div class="widget"><p>Most of the page</p><div class="share">tell</div></div><p>rest</p>') == ["Most of the page", "rest"]


def test_template_text_in_another_place_stays(spark):
    rows = [(i, f"http://d.example/{i}", f"<ul><li>Summary<li>Contact</ul><div><h1>{'Summary' if i == 3 else f'Title {i}'}</h1><p>Text {i}</p></div>")
            for i in range(8)]
    found = {r.page_id: r.text for r in webpages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Summary\n\nText 3" and found[4] == "Title 4\n\nText 4"


def test_neighbours_are_found_without_comparing_all(spark):
    frame = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")).toPandas().sort_values("vec_id")
    vectors, asks = np.array(frame["embedding"].tolist(), float), np.flatnonzero(frame["vec_id"] % 50 == 0)
    projection, quantile = neighbours.projection_for(vectors.shape[1])
    results, verified = neighbours.search(vectors, vectors[asks], np.full(len(asks), 4.0), 6, projection, quantile)
    units = neighbours.unit(vectors)
    best = np.argsort(-units[asks] @ units.T, axis=1)[:, 1:6]
    found = sum(len(set(rows[np.argsort(-cosines)][:6]) & set(near)) for (rows, cosines), near in zip(results, best, strict=True))
    assert found >= 0.9 * best.size and verified < 0.3 * len(asks) * len(vectors)
