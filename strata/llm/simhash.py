"""Near-duplicate groups of documents by SimHash fingerprints.

Fingerprints of 64 bits link when at most four bits differ.  Links are found by fuzzy hashing
with the binary Golay code.  A fingerprint is cut into three segments; four errors leave
either one segment untouched or two segments with exactly one error each.

* Untouched segments give one plain key each.
* A segment of 23 bits lies within three errors of exactly one codeword of the Golay code.
  Decoding a segment and all its one-bit neighbours gives the few codewords that any word
  one error away can decode to.  One error changes the parity, so only segments of even
  weight need these extra keys; odd ones use their own codeword.  Pairs of segments give keys
  of 24 bits.

So every link shares a key, and a join on the keys followed by counting the differing bits
finds exactly the links.

A fingerprint has dozens of keys, far more than Spark's estimate of the table's size shows.  Joins of
fingerprints are therefore merge joins, whatever the estimate; a broadcast could fill the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import byte_values, free_name, read_table, stored, with_columns
from strata.llm.components import connected_components

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
MAX_BITS = 4  # what the three segments and their keys are made for
HASH_SEED = 42
BLOCK = 1 << 18  # shingles whose bits are counted at once

# Generator polynomial of the binary Golay code of length 23: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY_POLYNOMIAL = 0b110001110101


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of the lower-cased word shingles; 0 for a text without words."""
    words = text.lower().split()
    digest, joined = xxhash.xxh64_intdigest, b" ".join
    grams = map(joined, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [joined(words)]
    hashes = np.fromiter((digest(g, HASH_SEED) for g in grams), np.uint64) if words else np.zeros(0, np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str, name: str, keep: list[str], shingle: int = 4) -> DataFrame:
    """Add the fingerprint of each text as a signed long; null texts have fingerprint 0."""
    def compute():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in byte_values(texts)], np.uint64).view(np.int64)]

    return with_columns(docs, text, f"`{name}` long", compute, keep)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_POLYNOMIAL << bit - 11, 0)
    return rest


def _error_of_syndrome() -> np.ndarray:
    """The error of at most three bits that belongs to each of the 2,048 syndromes."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndromes(errors)] = errors
    return table


def _codewords(segment: np.ndarray, width: int, errors: np.ndarray) -> np.ndarray:
    """Codeword numbers to which each segment is hashed: one row per segment, -1 where unused."""
    def decode(x):
        return (x ^ errors[_syndromes(x)]) >> 11

    near = decode(segment[:, None] ^ np.concatenate([[0], 1 << np.arange(width)]))
    odd = np.bitwise_count(segment) % 2 == 1
    near[odd] = near[odd, :1]
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near.sort(axis=1)
    return near[:, -max(1, int((near >= 0).sum(axis=1).max(initial=1))):]


def link_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `prints` and their keys.  Two prints that differ in up to four bits share a key."""
    unsigned = prints.view(np.uint64)
    parts = [(unsigned >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    every = np.arange(len(prints))
    rows, keys = [every] * 3, [part | table << 32 for table, part in enumerate(parts)]
    words = [_codewords(part, width, errors) for part, (_, width) in zip(parts, SEGMENTS, strict=True)]
    for table, (i, j) in enumerate(combinations(range(3), 2), 3):
        pair = words[i][:, :, None] << 12 | words[j][:, None, :]
        used = (words[i] >= 0)[:, :, None] & (words[j] >= 0)[:, None, :]
        # one error in each segment changes both parities, so their sum stays
        parity = (np.bitwise_count(parts[i]) + np.bitwise_count(parts[j])).astype(np.int64) % 2
        keyed = pair | parity[:, None, None] << 24 | table << 32
        rows.append(np.nonzero(used)[0])
        keys.append(keyed[used])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and key: `key`, `print` and `root`."""
    def run(frames):
        errors = _error_of_syndrome()
        for frame in frames:
            for start in range(0, len(frame), 4096):
                part = frame.iloc[start:start + 4096]
                rows, keys = link_keys(part["print"].to_numpy(np.int64), errors)
                yield pd.DataFrame({"key": keys, "print": part["print"].to_numpy()[rows], "root": part["root"].to_numpy()[rows]})

    return prints.select("print", "root").mapInPandas(run, "key long, print long, root long")


def _neighbour_links(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that are neighbours in order within an equal segment.

    A large group of near copies shares its segments.  Joining it up by neighbours first leaves
    the full join with links between different groups only.
    """
    def segment(first, width):
        return F.shiftrightunsigned("print", first).bitwiseAND(F.lit((1 << width) - 1))

    keyed = prints.select("print", F.explode(F.array(*(
        F.struct(F.lit(i).alias("table"), segment(*s).alias("part")) for i, s in enumerate(SEGMENTS)))).alias("s"))
    before = F.lag("print").over(_by("s.table", "s.part"))
    return (keyed.withColumn("other", before)
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_BITS).select("print", "other"))


def _by(*keys):
    from pyspark.sql import Window

    return Window.partitionBy(*keys).orderBy("print")


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """The smallest fingerprint reachable from each one: columns `print` and `root`.

    `prints` has one column `print` of distinct signed longs.
    """
    first = stored(connected_components(_neighbour_links(prints), "print", "other"), "roots")
    placed = stored(prints.join(first.withColumnRenamed("node", "print").hint("merge"), "print", "left")
                    .select("print", F.coalesce("root", "print").alias("root")), "placed")
    left, right = (_keyed(placed).toDF("key", f"print_{s}", f"root_{s}") for s in "ab")
    links = left.join(right.hint("merge"), "key").where("root_a < root_b AND bit_count(print_a ^ print_b) <= " + str(MAX_BITS))
    second = connected_components(links.select("root_a", "root_b").distinct(), "root_a", "root_b")
    return placed.join(second.toDF("root", "last").hint("merge"), "root", "left").select(
        "print", F.coalesce("last", "root").alias("root"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    Returns the id column, `fingerprint` (16 hexadecimal digits), `component_id` (smallest id
    in the group, null if all its ids are null) and `component_print` (the smallest
    fingerprint of the group as a long, which names the group).  Repeated rows give
    repeated results; null and empty texts have fingerprint zero and form one group with
    whatever lies within four bits of zero.  Other columns of `docs` are ignored.
    """
    printed = stored(fingerprints(docs.select(doc_id, text), text, "__print", [doc_id], shingle).toDF("id", "print"), "fingerprints")
    distinct = stored(printed.groupBy("print").agg(F.min("id").alias("first")), "distinct")
    roots = stored(link_fingerprints(distinct.select("print")), "groups")
    firsts = roots.join(distinct.hint("merge"), "print")
    named = stored(firsts.join(firsts.groupBy("root").agg(F.min("first").alias("smallest")).hint("merge"), "root"), "named")
    return printed.join(named.select("print", "root", "smallest").hint("merge"), "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("smallest").alias("component_id"), F.col("root").alias("component_print"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Where rows repeat that id, one of them stays.  Of documents without an id one stays if
    its whole group has none.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle)
    first = stored(groups.where(F.col(doc_id).eqNullSafe(F.col("component_id"))), "firsts")
    # Only ids that several rows share, or several rows without one, need the texts to be compared again.
    row_id, hashed = free_name(docs.columns, "kept_id"), free_name(docs.columns, "print")
    repeated = not docs.groupBy(doc_id).count().where("count > 1").isEmpty()
    if not repeated:
        keep = first.select(F.col(doc_id).alias(row_id))
        return docs.join(keep.hint("merge"), F.col(doc_id).eqNullSafe(F.col(row_id)), "left_semi")
    printed = fingerprints(docs, text, hashed, docs.columns, shingle)
    keep = first.select(F.col(doc_id).alias(row_id), F.conv("fingerprint", 16, -10).cast("long").alias("kept_print"),
                        "component_print").distinct()
    matched = printed.join(keep.hint("merge"), F.col(doc_id).eqNullSafe(F.col(row_id)) & (F.col(hashed) == F.col("kept_print")))
    return matched.dropDuplicates(["component_print"]).select(*docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
