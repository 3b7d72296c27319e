"""Approximate nearest neighbours by cosine, with a stopping rule of known error.

Unit vectors are projected to fewer dimensions with normal random weights, made orthogonal.  A projected
squared distance, divided by the true one, then exceeds a border at most as often as a chi-square variable.  A kd-tree over the
projections hands out candidates, nearer leaves first; those whose own projected distance is small
enough are verified on the original vectors.  A candidate is passed over, and the search stops, when a
neighbour closer than those found would show so large a projected distance with at most the accepted
probability.

The top of the tree cuts the table into cells, one task each.  A query first searches its own
cell and then only the cells that its stopping rule doesn't exclude.
"""

from __future__ import annotations

from math import ceil, exp, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

DIMENSIONS = 32  # of the projection, if vectors have more
MISS = 0.2  # accepted probability of passing over a true neighbour
CELL_ROWS = 8192
LEAF_ROWS = 64
SAMPLE_ROWS = 20_000  # vectors from which the cells' borders are fitted,
SAMPLE_SHARE = 8  # or so many for each cell, if that is more
QUERY_BLOCK = 50_000  # queries that search one cell together
SEED = 5


def projection_for(width: int) -> tuple[np.ndarray, float]:
    """The projection of vectors of this length, and the chi-square border for projected distances."""
    kept = min(DIMENSIONS, width)
    directions = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, kept)))[0]
    return directions * np.sqrt(width), chi_square_quantile(1 - MISS, kept + kept % 2)


def chi_square_quantile(share: float, dimensions: int) -> float:
    """Value that a chi-square variable of an even number of dimensions stays below with this probability."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        term, tail = 1.0, 0.0
        for i in range(dimensions // 2):
            tail += term
            term *= middle / 2 / (i + 1)
        low, high = (middle, high) if 1 - exp(-middle / 2) * tail < share else (low, middle)
    return high


def split_cells(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Median splits of a complete kd-tree: dimension and border of each inner node, the root first."""
    dims, borders = np.zeros((1 << depth) - 1, np.int64), np.zeros((1 << depth) - 1)
    groups = [np.arange(len(points))]
    for node in range(len(dims)):
        rows = groups[node]
        part = points[rows] if len(rows) else np.zeros((1, points.shape[1]))
        dims[node] = np.ptp(part, axis=0).argmax()
        borders[node] = np.median(part[:, dims[node]])
        left = points[rows, dims[node]] <= borders[node]
        groups += [rows[left], rows[~left]]
    return dims, borders


def cell_of(points: np.ndarray, dims: np.ndarray, borders: np.ndarray) -> np.ndarray:
    node = np.zeros(len(points), np.int64)
    for _ in range(int(log2(len(dims) + 1))):
        node = 2 * node + 1 + (points[np.arange(len(points)), dims[node]] > borders[node])
    return node - len(dims)


def cell_boxes(dims: np.ndarray, borders: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest coordinates of each cell."""
    boxes = [(np.full(dimensions, -np.inf), np.full(dimensions, np.inf))]
    for node, (dim, border) in enumerate(zip(dims, borders, strict=True)):
        low, high = boxes[node]
        cut_high, cut_low = high.copy(), low.copy()
        cut_high[dim] = cut_low[dim] = border
        boxes += [(low, cut_high), (cut_low, high)]
    cells = boxes[len(dims):]
    return np.array([b[0] for b in cells]), np.array([b[1] for b in cells])


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    total = np.zeros((len(points), len(low)))
    for p, a, b in zip(points.T, low.T, high.T, strict=True):  # a dimension at a time, for less memory
        gap = np.maximum(np.maximum(a - p[:, None], p[:, None] - b), 0)
        total += gap * gap
    return total


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def search(data: np.ndarray, queries: np.ndarray, radius: np.ndarray, wanted: int, projection: np.ndarray,
           quantile: float) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """Rows of `data` nearest to each query and their cosines, the best `wanted` at least as far as
    they lie within the query's squared `radius`; and how many vectors were verified in all."""
    norms, lengths = np.sqrt((data * data).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
    points, targets = unit(data) @ projection, unit(queries) @ projection
    depth = max(0, ceil(log2(max(len(data), 1) / LEAF_ROWS)))
    leaf = cell_of(points, *split_cells(points, depth)) if depth else np.zeros(len(points), np.int64)
    order = np.argsort(leaf, kind="stable")
    edges = np.flatnonzero(np.diff(leaf[order], prepend=-1))
    low, high = np.minimum.reduceat(points[order], edges), np.maximum.reduceat(points[order], edges)
    edges = np.append(edges, len(order))
    results, verified = [], 0
    for query, target, length, bound in zip(queries, targets, lengths, radius, strict=True):
        distance = box_distance(target[None], low, high)[0]
        rows, cosines = np.zeros(0, np.int64), np.zeros(0)
        for box in np.argsort(distance):
            if distance[box] > quantile * bound:
                break
            new = order[edges[box]:edges[box + 1]]
            gap = points[new] - target
            new = new[np.einsum("ij,ij->i", gap, gap) <= quantile * bound]
            verified += len(new)
            rows = np.append(rows, new)
            cosines = np.append(cosines, (data[new] * query).sum(axis=1) / (norms[new] * length))
            if len(rows) > wanted:
                best = cosines >= np.partition(cosines, -wanted)[-wanted]
                rows, cosines = rows[best], cosines[best]
            if len(rows) >= wanted:
                bound = min(bound, max(2 - 2 * cosines.min(), 1e-12))
        results.append((rows, cosines))
    return results, verified


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 5, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The `k` nearest other rows of each row that meets the SQL condition `queries`.

    Returns `query_id`, `rank` from 1, the id of the neighbour and `score`, the cosine in double
    precision; ties go to the smaller id.  Vectors that are null, zero or hold null or non-finite
    values take no part.  Equal vectors are searched once, so a vector that fills a large part
    of the table costs no more than others.  Repeated rows with one id count as one.
    All vectors have to be of one length.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("v"), F.expr(queries).alias("asks")).where(
        "id IS NOT NULL AND forall(v, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(v, x -> x != 0)")
    by_vector = Window.partitionBy("v").orderBy("id")
    few = rows.select("id", "v").withColumn("n", F.dense_rank().over(by_vector)).where(F.col("n") <= k + 1)
    distinct = stored(few.groupBy("v").agg(F.array_sort(F.collect_set("id")).alias("ids")), "vectors")
    asking = stored(rows.where("asks").select("id", "v").distinct().join(distinct.select("v", F.col("ids")[0].alias("group")), "v")
                    .select("id", "group"), "queries")
    count = distinct.count()
    empty = f"query_id long, rank int, `{vec_id}` long, score double"
    if not count:
        return spark.createDataFrame([], empty)

    depth = max(0, ceil(log2(count / CELL_ROWS)))
    width = len(distinct.first()["v"])
    projection, quantile = projection_for(width)

    def projected(frames):
        for f in frames:
            yield pd.DataFrame({"p": list((unit(np.array(f["v"].tolist()).reshape(-1, width)) @ projection).astype(np.float32))})

    share = min(1.0, max(SAMPLE_ROWS, SAMPLE_SHARE << depth) / count)
    sample = distinct.where(F.pmod(F.xxhash64("v"), F.lit(1 << 20)) < max(int(share * (1 << 20)), 1)).select("v")
    known = sample.mapInPandas(projected, "p array<float>").toPandas()["p"] if depth else []
    dims, borders = split_cells(np.array(list(known), np.float64).reshape(-1, projection.shape[1]), depth)
    low, high = cell_boxes(dims, borders, projection.shape[1])

    def placed(frames):
        for f in frames:
            points = unit(np.array(f["v"].tolist()).reshape(-1, width)) @ projection
            yield f.assign(cell=cell_of(points, dims, borders) if len(dims) else 0)

    cells = stored(distinct.select("v", "ids").mapInPandas(placed, "v array<double>, ids array<long>, cell long"), "cells")
    targets = cells.join(asking.select("group").distinct(), F.col("ids")[0] == F.col("group"), "left_semi")
    targets = stored(targets.select(F.col("ids")[0].alias("group"), "v", "cell", F.lit(4.0).alias("radius")), "targets")

    def in_cell(data, asked):
        found = []
        if len(data) and len(asked):
            results, _ = search(np.array(data["v"].tolist()), np.array(asked["v"].tolist()), asked["radius"].to_numpy(), k + 1,
                             projection, quantile)
            ids = data["ids"].tolist()
            for group, (near, cosines) in zip(asked["group"], results, strict=True):
                every = sorted((-c, i) for r, c in zip(near, cosines, strict=True) for i in ids[r])[:k + 1]
                found += [(group, i, -c) for c, i in every]
        return pd.DataFrame(found, columns=["group", "near", "score"]).astype({"group": "int64", "near": "int64", "score": "float64"})

    def searched(asked):
        # only a cell that very many queries search is copied, so that several tasks share them
        blocks = asked.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks"))
        spread = cells.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
        asked = asked.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("group"), "blocks").cast("int")).drop("blocks")
        return spread.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInPandas(
            in_cell, "group long, near long, score double")

    def onward(frames):
        """The other cells that the stopping rule leaves to a query."""
        for f in frames:
            points = unit(np.array(f["v"].tolist()).reshape(-1, width)) @ projection
            for start in range(0, len(f), 32):
                part = f.iloc[start:start + 32]
                reach = box_distance(points[start:start + 32], low, high) <= quantile * part["radius"].to_numpy()[:, None]
                reach[np.arange(len(part)), part["cell"]] = False
                row, cell = np.nonzero(reach)
                yield part.iloc[row].assign(cell=cell)

    home = stored(searched(targets), "near")
    reached = home.groupBy("group").agg(F.count("*").alias("n"), F.min("score").alias("worst"))
    bound = F.when(F.col("n") > k, F.greatest(2 - 2 * F.col("worst"), F.lit(1e-12))).otherwise(4.0)
    further = targets.drop("radius").join(reached, "group", "left").select("group", "v", "cell", F.coalesce(bound, F.lit(4.0)).alias("radius"))
    away = searched(stored(further.mapInPandas(onward, "group long, v array<double>, cell long, radius double"), "further"))
    best = Window.partitionBy("group").orderBy(F.desc("score"), "near")
    top = home.unionByName(away).withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    own = Window.partitionBy("id").orderBy(F.desc("score"), "near")
    return (asking.join(top, "group").where("id != near").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select(F.col("id").cast("long").alias("query_id"), "rank", F.col("near").alias(vec_id), "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")
