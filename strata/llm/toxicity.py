"""Toxicity of documents from averaged subword vectors.

A word is a bag of character n-grams, each with a vector of its own, so a misspelt or unseen word
shares most of its vectors with the words it resembles.  The vectors of a few neighbouring words
are averaged and go into a linear softmax; vectors and softmax are trained together in numpy.

Labels stand for whole documents, but a document is toxic where its worst passage is.  Training
therefore starts from all passages with their document's label and then goes on with the passage
of each toxic document that looks most toxic.  A document is scored by its worst passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored, with_columns

BUCKETS = 1 << 16  # vectors that hashed n-grams share
LENGTHS = (3, 4, 5)  # characters of an n-gram; a word's ends count as one each
SIZE = 8  # numbers in a vector
PASSAGE = 5  # neighbouring words that are averaged
MAX_DOCUMENTS = 4000  # about so many labelled documents of each class are used for training
MAX_CHARS = 10_000  # of a longer training text, a stretch of this length at a hashed place is used
STEPS = 400  # training steps before each new choice of passages
ROUNDS = 4
BATCH = 512
CACHE = 500_000  # scored words that a task remembers
BLOCK = 1 << 20  # characters whose words are held at once
THRESHOLD = 0.5

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def subwords(word: str) -> list[int]:
    """Places of a word's n-grams in the table of vectors."""
    marked = f"<{word}>"
    return [crc32(marked[i:i + n].encode("utf-8", "replace")) % BUCKETS
            for n in LENGTHS for i in range(max(len(marked) - n + 1, n == LENGTHS[0]))]


def passage_means(values: np.ndarray) -> np.ndarray:
    """Means over each `PASSAGE` neighbouring values."""
    sums = np.cumsum(np.concatenate([[0.0], values]))
    return (sums[PASSAGE:] - sums[:-PASSAGE]) / PASSAGE


@dataclass
class ToxicityModel:
    """Vectors of n-grams, the softmax on them, and the scale on which worst passages become probabilities."""

    vectors: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def grams(self) -> np.ndarray:
        """What each n-gram adds to the toxic class over the other, as the softmax is linear."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


class _Passages:
    """Training passages as places in a list of distinct words, whose n-grams stand side by side."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        known: dict[str, int] = {}
        rows, owners = [], []
        for i, text in enumerate(texts):
            ids = np.array([known.setdefault(w, len(known)) for w in words_of(text)], np.int64)
            if len(ids) < PASSAGE:
                ids = np.resize(ids, PASSAGE) if len(ids) else ids
            if len(ids):
                rows.append(np.lib.stride_tricks.sliding_window_view(ids, PASSAGE)[::PASSAGE // 2])
                owners.append(np.full(len(rows[-1]), i))
        self.words = np.concatenate(rows) if rows else np.zeros((0, PASSAGE), np.int64)
        self.owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        self.toxic = labels[self.owner] == 1
        grams = [subwords(w) for w in known]
        self.sizes = np.array([len(g) for g in grams], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.grams = np.concatenate(grams).astype(np.int64) if grams else np.zeros(0, np.int64)

    def scores(self, model: ToxicityModel) -> np.ndarray:
        """What the softmax says of each passage: toxic over other class."""
        words = np.add.reduceat(model.grams()[self.grams], self.starts) / self.sizes
        return words[self.words].mean(axis=1)


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel | None:
    """Fit vectors and softmax together; None unless both classes have a text with a word."""
    rng = np.random.default_rng(seed)
    data = _Passages(texts, labels)
    if data.toxic.all() or not data.toxic.any():
        return None
    model = ToxicityModel(rng.normal(0, 0.1, (BUCKETS, SIZE)), rng.normal(0, 0.5, (SIZE, 2)))
    clean, toxic = np.flatnonzero(~data.toxic), np.flatnonzero(data.toxic)
    slopes = [np.full_like(model.vectors, 1e-6), np.full_like(model.output, 1e-6)]
    for round_ in range(ROUNDS):
        hard = clean
        if round_:
            scores = data.scores(model)
            order = toxic[np.lexsort((-scores[toxic], data.owner[toxic]))]
            chosen = order[np.diff(data.owner[order], prepend=-1) != 0]
            hard = clean[np.argsort(-scores[clean])[:max(len(clean) // 20, 1)]]
        else:
            chosen = toxic
        for _ in range(STEPS):
            rows = np.concatenate([rng.choice(chosen, BATCH // 2), rng.choice(clean, BATCH // 4), rng.choice(hard, BATCH // 4)])
            _step(model, data, rows, slopes)
    return model


def _step(model: ToxicityModel, data: _Passages, rows: np.ndarray, slopes: list[np.ndarray]) -> None:
    """One step of gradient descent with a rate of its own for each weight."""
    words = data.words[rows].ravel()
    sizes = data.sizes[words]
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1]) - np.repeat(ends - sizes - data.starts[words], sizes)
    grams = data.grams[places]
    share = np.repeat(1 / (sizes * PASSAGE), sizes)
    means = np.add.reduceat(model.vectors[grams] * share[:, None], (ends - sizes)[::PASSAGE])
    scores = means @ model.output
    error = np.exp(scores - scores.max(axis=1, keepdims=True))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(rows)), data.toxic[rows].astype(int)] -= 1
    inner = np.repeat(np.repeat(error @ model.output.T, PASSAGE, axis=0), sizes, axis=0) * share[:, None]
    used, place = np.unique(grams, return_inverse=True)
    found = np.stack([np.bincount(place, column, len(used)) for column in inner.T], axis=1)
    slopes[0][used] += found * found
    model.vectors[used] -= 0.3 * found / np.sqrt(slopes[0][used])
    found = means.T @ error
    slopes[1] += found * found
    model.output -= 0.1 * found / np.sqrt(slopes[1])


def _blocks(text: str) -> Iterator[str]:
    """A text in blocks that end between words."""
    start = 0
    while start < len(text):
        end = start + BLOCK
        while end < len(text) and text[end].isalnum():
            end += 1
        yield text[start:end]
        start = end


def worst_passages(texts: list[str | None], grams: np.ndarray, known: dict[str, float]) -> np.ndarray:
    """Score of each text's worst passage; texts without a word get minus infinity.

    `known` remembers the scores of words from call to call.
    """
    worst = np.full(len(texts), -np.inf)
    for i, text in enumerate(texts):
        values = np.zeros(0)
        for block in _blocks(text or ""):
            words = words_of(block)
            if len(known) > CACHE:
                known.clear()
            for w in set(words).difference(known):
                known[w] = float(grams[subwords(w)].mean())
            values = np.concatenate([values[1 - PASSAGE:], np.array([known[w] for w in words])])
            if len(values) >= PASSAGE:
                worst[i] = max(worst[i], passage_means(values).max())
        if 0 < len(values) < PASSAGE and worst[i] == -np.inf:
            worst[i] = values.mean()
    return worst


def calibrate(model: ToxicityModel, worst: np.ndarray, labels: np.ndarray) -> None:
    """Fit the logistic curve from worst passages to labels; the rarer class weighs a little more."""
    usable = np.isfinite(worst)
    x, y = worst[usable], labels[usable].astype(float)
    if not len(x) or y.min() == y.max():
        return
    weight = np.sqrt(0.5 / np.where(y == 1, y.mean(), 1 - y.mean()))
    centre, spread = x.mean(), x.std() + 1e-9
    z = np.column_stack([(x - centre) / spread, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        curve = z.T @ (z * (weight * p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        w -= np.linalg.solve(curve, z.T @ (weight * (p - y)) + 0.01 * w)
    model.slope, model.offset = w[0] / spread, w[1] - w[0] * centre / spread


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents that no toxicity model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
                 max_documents: int = MAX_DOCUMENTS, seed: int = 7) -> ToxicityModel | None:
    """Train on documents that have a label of 0 or 1 and are not held out.

    Beyond `max_documents` of a class, a sample by hashed id is taken; a text over `MAX_CHARS`
    characters gives a stretch of that length.  Three quarters of the documents fit vectors and
    softmax, one quarter the scale of the scores.  An id labelled twice counts as toxic if one of
    its labels says so.  Returns None unless both classes have a text with a word.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull() & ~held_out(doc_id))
             .groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label")))
    known = stored(known.withColumn("draw", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20))), "labels")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    limit = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, int(min(1, max_documents / n) * (1 << 20)))))
    chosen = known.where(F.col("draw") < limit[F.col("label")])
    place = F.pmod(F.xxhash64("id", F.lit(seed)), F.greatest(F.length("text") - MAX_CHARS, F.lit(1))).cast("int") + 1
    # ids and labels of about twice `max_documents` rows at most: small enough to send to the texts
    found = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
             .join(F.broadcast(chosen), "id")
             .select("id", "label", F.substring("text", place, F.lit(MAX_CHARS)).alias("text"),
                     (F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(4)) == 0).alias("calibrates"))
             .toPandas().sort_values(["id", "text"], ignore_index=True))
    fitted, rest = found[~found["calibrates"]], found[found["calibrates"]]
    model = train(fitted["text"].tolist(), fitted["label"].to_numpy(), seed)
    if model:
        calibrate(model, worst_passages(rest["text"].tolist(), model.grams(), {}), rest["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `score`, from 0 to 1 and higher for more toxic texts, and `predicted`, 1 from 0.5 on.

    Null texts, texts without a word, and all texts if there is no model get 0.  Repeated rows are
    scored alike, an empty table stays empty, and columns of the same names are replaced.
    """
    grams = None if model is None else model.grams().astype(np.float32)
    scale = None if model is None else ToxicityModel(np.zeros(0), np.zeros(0), model.slope, model.offset)

    def compute():
        known: dict[str, float] = {}

        def run(texts: pa.Array) -> list:
            if grams is None:
                return [np.zeros(len(texts)), np.zeros(len(texts), np.int32)]
            worst = worst_passages(texts.to_pylist(), grams, known)
            scores = np.where(np.isfinite(worst), scale.probability(np.where(np.isfinite(worst), worst, 0)), 0.0)
            return [scores, (scores >= THRESHOLD).astype(np.int32)]

        return run

    return with_columns(docs, text, "score double, predicted int", compute, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")
