"""Mixing sources to target weights by Poisson replication.

Every document of a source is repeated a random number of times whose mean is the source's
repetition rate.  The number comes from inverting the Poisson distribution at a value hashed
from the document, so it depends neither on partitions nor on retried tasks.  All copies are
then shuffled together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import free_name, read_table, stored

SEED = 42
FLATTENING = 0.7  # default weights: each source's characters to this power
LARGEST_MEAN = 16.0  # larger means are sums of several independent numbers
TERMS = 80  # at this mean, more than 80 repetitions are less likely than rounding errors


def source_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, source: str = "source",
                 text: str = "text", flattening: float = FLATTENING) -> DataFrame:
    """Mean repetitions of each source: columns `source`, `characters`, `share` and `rate`.

    `weights` has columns `source` and `weight`; a source that it lacks gets weight 0.  By
    default the weight is the source's number of characters to the power `flattening`, which
    raises small sources.  The mix has `epochs` times the characters of all documents.  Null is
    a source of its own.  A source without any characters is left at rate 1.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("characters"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("characters", F.lit(flattening)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "characters", F.when(F.col("characters") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0).alias("weight"))
    weighed = stored(weighed, "sizes")
    total = weighed.agg(F.sum("weight").alias("weight"), F.sum("characters").alias("characters")).first()
    share = F.col("weight") / F.lit(float(total.weight or 1))
    rate = F.when(F.col("characters") > 0, share * float(epochs * (total.characters or 0)) / F.col("characters")).otherwise(1.0)
    return weighed.select("source", "characters", share.alias("share"), rate.alias("rate"))


def _distribution(mean):
    """Probabilities of at most 0, 1, 2, ... repetitions."""
    first = F.exp(-mean)
    start = F.struct(first.alias("term"), F.array(first).alias("sums"))

    def following(state, i):
        term = state["term"] * mean / i
        return F.struct(term.alias("term"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.lit(TERMS)), lambda i: i.cast("double")), start, following, lambda s: s["sums"])


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = SEED, source: str = "source", doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Repeat documents by the rates of `source_rates` and put all copies in random order.

    The result has the columns of `docs`.  A document is left out if its number is 0, which is
    how a source with a rate below 1 shrinks.  Repeated rows get equal numbers.
    """
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    table = stored(rates.select(F.col("source").alias("rated"), parts.alias("parts"), (F.col("rate") / parts).alias("mean"))
                   .select("rated", F.struct("parts", _distribution(F.col("mean")).alias("sums")).alias("poisson")), "rates")
    rated, poisson, copy, order = (free_name(docs.columns, n) for n in ("rated", "poisson", "copy", "order"))
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))

    def number(part):
        value = F.pmod(F.xxhash64(key, part), F.lit(1 << 53)) / F.lit(float(1 << 53))
        return F.transform(F.array(value), lambda v: F.size(F.filter(F.col(poisson)["sums"], lambda s: s <= v)))[0]

    count = F.aggregate(F.sequence(F.lit(1), F.col(poisson)["parts"]), F.lit(0), lambda n, part: n + number(part))
    counted = (docs.join(table.toDF(rated, poisson), F.col(source).eqNullSafe(F.col(rated)))
               .withColumn(copy, count).where(F.col(copy) > 0)
               .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy)))))
    shuffled = counted.withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(doc_id), F.xxhash64(F.col(text)), F.col(copy)))
    return (shuffled.select(*docs.columns, order).repartition(F.col(order)).sortWithinPartitions(order).select(*docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, mixed so that small sources weigh more than their size."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, source_rates(docs))
