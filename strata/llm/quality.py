"""A quality classifier for documents.

Statistics of a text go through random Fourier features, which approximate a Gaussian kernel.
Ridge regression on them is fitted from normal equations that each partition sums up, and
isotonic regression turns its scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import byte_values, free_name, held_out, read_table, stored, with_columns

FEATURES = 256
RIDGE = 1e-3
BINS = 2000  # steps of the raw score between which calibration does not tell apart
MAX_LABELLED = 500_000  # about so many labelled documents are used for fitting
FIT_PARTITIONS = 8  # sums of normal equations that reach the driver
THRESHOLD = 0.7

# Groups of bytes whose shares in a text are statistics of it.
_GROUPS = [range(97, 123), range(65, 91), range(48, 58), range(128, 256), b" ", b"\n", b".", b",", b"!", b"?",
           b"#", b"*", b"$%&", b"|", b"<>{}[]=/\\", b"-_+~^@", b"\"'`;:()"]


def _group_matrix() -> np.ndarray:
    matrix = np.zeros((256, len(_GROUPS)))
    for i, group in enumerate(_GROUPS):
        matrix[list(group), i] = 1
    return matrix


def text_statistics(text: bytes, groups: np.ndarray) -> np.ndarray:
    """Shares of kinds of characters, and lengths and repetition of words."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n = len(words)
    ends = text.count(b". ") + text.count(b".\n")
    return np.concatenate([np.sqrt(counts @ groups / max(len(text), 1)), [
        np.log1p(n) / 4, len(text) / max(n, 1) / 10, np.log1p(len(set(words))) / np.log1p(max(n, 1)),
        sum(map(eq, words, words[1:])) / max(n, 1), np.sqrt(ends / max(n, 1))]])


def _statistics(texts) -> list:
    groups = _group_matrix()
    return [[text_statistics(t, groups) for t in byte_values(texts)]]


@dataclass
class QualityModel:
    """Weights of a fitted classifier; without labelled documents every score is one half."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(scaled))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(statistics), 0.5)
        return np.interp(self.raw_scores(statistics), self.raw, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence with the least weighted squared distance from `values`."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            b, a = blocks.pop(), blocks.pop()
            total = a[1] + b[1]
            blocks.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
                max_labelled: int = MAX_LABELLED, seed: int = 7) -> QualityModel:
    """Fit on the documents that have a label of 0 or 1 and are not held out.

    Three quarters of them fit the weights, one quarter the calibration.  Beyond `max_labelled`
    documents a sample by hashed id is taken.  Only sums over partitions reach the driver.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(doc_id)).groupBy(doc_id).agg(F.max(label).alias("label"))
    known = known.select(F.col(doc_id).alias("id"), F.col("label").cast("double"))
    known = stored(known, "labels")
    share = min(1.0, max_labelled / max(known.count(), 1))
    part = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20))
    chosen = known.where(part < int(share * (1 << 20)))
    # an id and a label for each of at most about `max_labelled` documents: small enough to send to the texts
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    measured = with_columns(labelled, "text", "statistics array<double>", lambda: _statistics, ["id", "label"])
    table = stored(measured.withColumn("calibrates", F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(4)) == 0), "statistics")

    size = len(_GROUPS) + 5
    parts = table.select("statistics", "label", "calibrates").repartition(FIT_PARTITIONS)

    def moments(frames):
        for f in frames:
            x = np.array(f["statistics"].tolist()).reshape(-1, size)
            yield pd.DataFrame({"n": [len(x)], "s": [x.sum(0)], "q": [(x * x).sum(0)]})

    rng = np.random.default_rng(seed)
    model = QualityModel(np.zeros(size), np.ones(size), rng.normal(size=(size, FEATURES)) / np.sqrt(size),
                         rng.uniform(0, 2 * np.pi, FEATURES))
    sums = parts.mapInPandas(moments, "n long, s array<double>, q array<double>").toPandas()
    n = sums["n"].sum()
    if not n:
        return model
    model.centre = np.sum(sums["s"].tolist(), axis=0) / n
    model.spread = np.sqrt(np.maximum(np.sum(sums["q"].tolist(), axis=0) / n - model.centre ** 2, 1e-6))

    def equations(frames):
        left, right = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for f in frames:
            x = model.features(np.array(f["statistics"].tolist()).reshape(-1, size))
            left += x.T @ x
            right += x.T @ f["label"].to_numpy()
        yield pd.DataFrame({"a": [left.ravel()], "b": [right]})

    sums = parts.where("NOT calibrates").mapInPandas(equations, "a array<double>, b array<double>").toPandas()
    left = np.sum(sums["a"].tolist(), axis=0).reshape(FEATURES + 1, -1)
    model.weights = np.linalg.solve(left + RIDGE * np.eye(FEATURES + 1) * max(n / 1000, 1), np.sum(sums["b"].tolist(), axis=0))

    def binned(frames):
        for f in frames:
            raw = model.raw_scores(np.array(f["statistics"].tolist()).reshape(-1, size))
            bins = np.clip(np.round(raw * BINS / 4), -BINS, BINS).astype(int)
            yield pd.DataFrame({"bin": bins, "label": f["label"]})

    seen = (parts.where("calibrates").mapInPandas(binned, "bin long, label double").groupBy("bin")
            .agg(F.avg("label").alias("mean"), F.count("*").alias("n")).orderBy("bin").toPandas())
    if len(seen):
        model.raw = seen["bin"].to_numpy() * 4 / BINS
        model.calibrated = isotonic(seen["mean"].to_numpy(), seen["n"].to_numpy())
    else:
        model.raw, model.calibrated = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add `score`, from 0 to 1 and higher for better texts, and `predicted`, 1 from 0.7 on.

    Null texts are scored as empty ones.  Columns of the same names are replaced.
    """
    def compute():
        groups = _group_matrix()

        def run(texts):
            values = [text_statistics(t, groups) for t in byte_values(texts)]
            scores = model.scores(np.array(values).reshape(-1, len(_GROUPS) + 5))
            return [scores, (scores >= THRESHOLD).astype(np.int32)]

        return run

    return with_columns(docs, text, "score double, predicted int", compute, keep)


def drop_low_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Keep the documents that the classifier accepts, with their columns; all of them if it had no labels to learn from."""
    if model.weights is None:
        return docs
    accepted = free_name(docs.columns, "accepted")

    def compute():
        groups = _group_matrix()
        return lambda texts: [model.scores(np.array([text_statistics(t, groups) for t in byte_values(texts)])
                                           .reshape(-1, len(_GROUPS) + 5)) >= THRESHOLD]

    return with_columns(docs, text, f"`{accepted}` boolean", compute).where(F.col(accepted)).drop(accepted)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")
