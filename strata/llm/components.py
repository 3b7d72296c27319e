"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Give every linked node the smallest node it can reach: columns `node` and `root`.

    Each round lets every node follow its smallest smaller neighbour, shortens these chains by
    doubling, and rewrites the links between the roots that remain.  Rounds end when no link
    joins two roots; a graph of n nodes needs about log n of them.  All steps are joins and
    grouped minima, so a node with very many links needs no task of its own.  The joins are never
    broadcast, so Spark's driver needs no memory for the graph.
    Null ends are ignored; an empty table gives an empty result.
    """
    rest = stored(_ordered(links.select(F.col(a).alias("high"), F.col(b).alias("low"))), "links")
    labels = None
    while not rest.isEmpty():
        step = _shortened(stored(rest.groupBy("high").agg(F.min("low").alias("low")), "parents"))
        labels = step if labels is None else stored(_followed(labels, step).unionByName(step), "labels")
        renamed = _followed(rest.select(F.col("low").alias("high"), F.col("high").alias("low")), step)
        renamed = _followed(renamed.select(F.col("low").alias("high"), F.col("high").alias("low")), step)
        rest = stored(_ordered(renamed), "links")
    labels = rest if labels is None else labels
    roots = labels.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return labels.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    return (links.where("high != low")
            .select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct())


def _followed(links: DataFrame, step: DataFrame) -> DataFrame:
    """Replace each `low` by the node that `step` leads to."""
    onward = step.select(F.col("high").alias("at"), F.col("low").alias("next"))
    return links.join(onward.hint("merge"), F.col("low") == F.col("at"), "left").select(
        "high", F.coalesce("next", "low").alias("low"))


def _shortened(step: DataFrame) -> DataFrame:
    """Let every node point at the end of its chain."""
    while True:
        ends = step.select(F.col("high").alias("low"))
        if step.join(ends.hint("merge"), "low", "left_semi").isEmpty():
            return step
        step = stored(_followed(step, step), "parents")
