"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are turned into whole numbers first, so distances, sums and codes are exact and don't
depend on how the table is split into tasks.

The nearest entry is found by slicing and intersecting.  For each dimension the entries'
coordinates are sorted, and every prefix of this order has a bit mask of its entries.  The distance
to one entry gives a first radius.  In each dimension only a range of the sorted coordinates lies
within that radius, and the masks at its two ends give the entries in it.  The entries in the ranges
of all dimensions are the candidates, whose distances are then compared exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # steps per unit of a component
LARGEST = 1 << 27  # greater steps are set to this, so that squared distances fit in 64 bits


class Codebook:
    """The entries of one part, prepared for exact search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.zeros((count, -(-count // 64)), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self.masks = np.zeros((width, count + 1, bits.shape[1]), np.uint64)
        for d in range(width):
            self.masks[d, 1:] = np.bitwise_or.accumulate(bits[order[:, d]], axis=0)
        self.widest = int(np.ptp(entries, axis=0).argmax())
        self.along = order[:, self.widest]

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ by at most `radius` from each point in every dimension."""
        found = np.full((len(points), self.masks.shape[2]), ~np.uint64(0))
        for d, (coordinates, masks) in enumerate(zip(self.sorted.T, self.masks, strict=True)):
            low = np.searchsorted(coordinates, points[:, d] - radius, "left")
            high = np.searchsorted(coordinates, points[:, d] + radius, "right")
            found &= masks[high] & ~masks[low]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first one of equals, and its squared distance."""
        coordinates = self.sorted[:, self.widest]
        place = np.minimum(np.searchsorted(coordinates, points[:, self.widest]), len(coordinates) - 1)
        distance = _squared(points, self.entries[self.along[place]])
        radius = np.sqrt(distance.astype(np.float64)).astype(np.int64) + 1  # one more covers rounding
        masks = self.candidates(points, radius)
        best = np.full(len(points), len(self.entries), np.int64)
        distance += 1  # so that the first candidate at the initial distance wins
        for entry, values in enumerate(self.entries):
            rows = np.flatnonzero(masks[:, entry // 64] >> np.uint64(entry % 64) & np.uint64(1))
            found = _squared(points[rows], values)
            closer = found < distance[rows]
            best[rows[closer]], distance[rows[closer]] = entry, found[closer]
        return best, distance


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


def whole_numbers(vectors: np.ndarray, parts: int = PARTS) -> np.ndarray:
    """Steps of each component, rounded down, cut into `parts` of one width; zeros fill up the last."""
    steps = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(steps, ((0, 0), (0, -steps.shape[1] % parts))).reshape(len(steps), parts, -1)


def _points(column: pa.Array, parts: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return whole_numbers(flat.reshape(len(column), -1), parts) if len(column) else np.zeros((0, parts, 1), np.int64)


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray | None:
    """Entries of each part after `rounds` of assigning all vectors and averaging; None without vectors.

    `vectors` holds `id` and `v`, all of one length.  They start as the vectors of the smallest ids.
    Only sums per entry reach the driver.
    """
    first = vectors.orderBy("id", "v").limit(entries).select("v").collect()
    if not first:
        return None
    books = whole_numbers(np.array([r.v for r in first], np.float64), parts).transpose(1, 0, 2)
    width = books.shape[2]

    def sums(batches):
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        searched = [Codebook(b) for b in books]
        for batch in batches:
            points = _points(batch.column(0), parts)
            for p, book in enumerate(searched):
                chosen, _ = book.nearest(points[:, p])
                np.add.at(total[p], chosen, points[:, p])
                count[p] += np.bincount(chosen, minlength=len(count[p]))
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                                          pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
                                         ["part", "entry", "n", "total"])

    for _ in range(rounds):
        partial = vectors.select("v").mapInArrow(sums, "part long, entry long, n long, total array<long>")
        found = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"),
                                                     F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"))
        books = books.copy()
        for r in found.collect():
            books[r.part, r.entry] = np.array(r.total) // r.n
    return books


def compress(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per vector: its id, `code` (two hex digits or more per part), `error`, `label_error` and `codebooks_sha256`.

    `error` is the squared distance between the vector and what its code stands for, in steps, and
    `label_error` its sum over all vectors of the same label, null labels together (null if it
    doesn't fit in 64 bits).  The digest covers all entries' numbers, joined by commas.

    Vectors that are null, empty or hold null or non-finite values are left out, and so are those
    whose length isn't that of the smallest id's vector.  Repeated rows are vectors of their own; with fewer
    vectors than entries there are as many entries as vectors.  An empty table gives an empty result.
    """
    usable = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("v")).where(
        "size(v) > 0 AND forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    length = usable.agg(F.min_by(F.size("v"), F.struct("id", "v")).alias("n")).first().n
    rows = usable.where(F.size("v") == F.lit(length))
    books = fit_codebooks(rows, parts, entries, rounds)
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    result = f"id {kinds['id']}, label {kinds['label']}, code string, error long"
    digits = max(2, len(f"{entries - 1:x}"))

    def coded(batches):
        searched = [Codebook(b) for b in books]
        names = np.array([f"{i:0{digits}x}" for i in range(entries)])
        for batch in batches:
            points = _points(batch.column(2), parts)
            found = [book.nearest(points[:, p]) for p, book in enumerate(searched)]
            codes = ["".join(row) for row in names[np.stack([f[0] for f in found], axis=1)]]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes, pa.string()),
                                              pa.array(sum(f[1] for f in found))], ["id", "label", "code", "error"])

    digest = "" if books is None else hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0)
    if books is not None:
        codes = stored(rows.mapInArrow(coded, result), "codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(vec_id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding."""
    return compress(read_table(spark, folder, "embeddings"))
