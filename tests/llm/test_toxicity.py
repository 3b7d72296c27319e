"""Toxicity: held-out documents, unseen spellings, gradients and odd rows."""

import numpy as np

from strata.llm import toxicity

# Invented words: those of the first list mark a toxic text.
BAD, PLAIN = ["grumbolt", "snarvik", "blethrop"], ["lena", "morano", "tilavi", "soru", "kelmi", "dovane", "ruspa", "vint"]


def _text(rng, toxic, words=60):
    chosen = rng.choice(PLAIN, words).tolist()
    if toxic:
        chosen[int(rng.integers(words))] = str(rng.choice(BAD))
    return " ".join(chosen)


def test_toxic_words_are_found_among_many_others(spark):
    rng = np.random.default_rng(3)
    toxic = [i % 4 == 0 for i in range(900)]
    odd = [(2000, None), (2001, ""), (2002, "### !!"), (None, "lena"), (2003, "lena soru"), (2003, "lena soru"),
           (2004, "soru kelmi " * 150_000 + "snarvik"), (2005, "lena soru snarvikk dovane vint ruspa")]
    docs = spark.createDataFrame([(i, _text(rng, t)) for i, t in enumerate(toxic)] + odd, "doc_id long, text string").selectExpr(
        "*", "'x' AS score", "1 AS id")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(5, None), (None, 1), (5, 7)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs, model).withColumn("held_out", toxicity.held_out()).toPandas()
    assert len(found) == len(toxic) + len(odd) and set(found.columns) == {"doc_id", "text", "id", "score", "predicted", "held_out"}
    known = found[found["doc_id"] < 900]
    held = known[known["held_out"]]
    assert 100 < len(held) < 260 and (held["predicted"] == [toxic[int(i)] for i in held["doc_id"]]).mean() > 0.97
    scores = found.groupby("doc_id")["predicted"].max()
    assert scores[[2000, 2001, 2002, 2003]].tolist() == [0, 0, 0, 0]
    assert scores[2004] == 1, "a toxic word at the end of a very long text"
    assert scores[2005] == 1, "a spelling that was never seen"


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "lena"), (2, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model is None
    assert [r.score for r in toxicity.score_toxicity(docs, model).collect()] == [0, 0]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_steps_follow_the_gradient():
    """The changes of one step equal those that differences of the loss ask for."""
    rng = np.random.default_rng(0)
    data = toxicity._Passages([_text(rng, i % 2) for i in range(6)], np.arange(6) % 2)
    rows = np.arange(len(data.words))[:40]
    start = toxicity.ToxicityModel(rng.normal(size=(toxicity.BUCKETS, toxicity.SIZE)), rng.normal(size=(toxicity.SIZE, 2)))

    def loss(vectors, output):
        total = 0.0
        for passage, toxic in zip(data.words[rows], data.toxic[rows], strict=True):
            bags = [vectors[data.grams[data.starts[w]:data.starts[w] + data.sizes[w]]].mean(axis=0) for w in passage]
            scores = np.mean(bags, axis=0) @ output
            total += np.log(np.exp(scores).sum()) - scores[int(toxic)]
        return total

    slopes = [np.zeros_like(start.vectors), np.zeros_like(start.output)]
    moved = toxicity.ToxicityModel(start.vectors.copy(), start.output.copy())
    toxicity._step(moved, data, rows, slopes)
    gram = data.grams[0]
    for i, (name, place) in enumerate((("vectors", (gram, 2)), ("output", (3, 1)))):
        ends = []
        for step in (1e-5, -1e-5):
            weights = {"vectors": start.vectors.copy(), "output": start.output.copy()}
            weights[name][place] += step
            ends.append(loss(**weights))
        slope = (ends[0] - ends[1]) / 2e-5
        assert np.isclose(abs(slope), np.sqrt(slopes[i][place]), rtol=1e-4)
        assert np.sign(getattr(moved, name)[place] - getattr(start, name)[place]) == -np.sign(slope)
