"""Tables whose merges rewrite only what they change.

The rows of a merge table lie in buckets by a hash of their keys.  A merge looks for source rows that
differ from the table, rewrites the buckets that they fall in, and leaves the files of all others as
they are.  Merging the same rows again writes nothing.

Every write adds a batch of files under the table's folder and a catalog table ``<name>__v<n>`` that
lists the buckets of all batches which make up version n.  The table's own name is a view of one
version.  Readers see the old version until the view moves on, in one catalog call.  A job over several
tables can therefore prepare all its writes first and publish them at the end, or discard them.  One
writer at a time may change a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import latest_by_key
from strata.operators.merge import align_to, assert_unique_keys, conform, merge_upsert, report_unshared
from strata.operators.placement import BUCKET, TASK, Placement, bucket_of, placed

BATCH = "strata_batch"
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 8192


class MergeTable:
    """A merge table of a warehouse; in a new one, the merge keys ``bucket_by`` decide a row's bucket (default: all)."""

    def __init__(self, warehouse, name: str, keys: Sequence[str], bucket_by: Sequence[str] | None = None,
                 null_safe: bool | Sequence[str] = False):
        self.wh, self.spark, self.name = warehouse, warehouse.spark, name
        self.keys, self.bucket_by = list(keys), list(bucket_by or keys)
        self.null_safe = self.keys if null_safe is True else list(null_safe or ())
        self.folder = f"{warehouse.root}/merge/{name}"
        self.written: set[str] = set()  # batches of files that this object made

    def exists(self) -> bool:
        return self.wh.exists(self.name)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as readers see it, or one of its versions."""
        return self.wh.read(self.name) if version is None else self._stored(version).drop(BATCH, BUCKET)

    def versions(self) -> list[int]:
        """Numbers of the versions that can be read, oldest first."""
        database, table = self.name.split(".")
        found = self.spark.sql(f"SHOW TABLES IN {database} LIKE '{table}__v*'").collect()
        return sorted(int(r.tableName.rpartition("__v")[2]) for r in found)

    def version(self) -> int | None:
        """The version that readers see; None before the first."""
        if not self.exists():
            return None
        return int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('strata.version')").first().value)

    def publish(self, version: int | None) -> None:
        """Let readers see a version, be it a prepared or an earlier one."""
        if version is not None:
            columns = ", ".join(f"`{c}`" for c in self.read(version).columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('strata.version' = '{version}') "
                           f"AS SELECT {columns} FROM {self.name}__v{version}")

    def write(self, df: DataFrame, placement: Placement | None = None) -> None:
        """Make ``df``, which has each key once, the contents of the table."""
        self.publish(self.prepare_write(df, placement))

    def merge(self, source: DataFrame, update_cols: Sequence[str] | None = None) -> None:
        """Update the rows whose keys ``source`` has and insert its others."""
        self.publish(self.prepare_merge(source, update_cols))

    def placement(self, rows: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> Placement:
        """Tasks for ``rows`` that suit this table: what they hold in the end is written without another shuffle.

        A bucket has several tasks if it has twice the usual rows.
        """
        version = self.version()
        buckets = self._buckets(version) if version else self._count_buckets(rows.count(), rows_per_bucket)
        sizes = dict(map(tuple, rows.groupBy(self._bucket(buckets)).count().collect()))
        return Placement(self.bucket_by, self.keys, sizes, buckets, 2 * rows_per_bucket)

    def prepare_write(self, df: DataFrame, placement: Placement | None = None) -> int:
        """Write ``df`` as a new version that readers don't see yet; ``placement`` is what dealt its rows."""
        cached = df.is_cached
        df.persist(StorageLevel.MEMORY_AND_DISK)  # for the key check, the count and the write
        try:
            assert_unique_keys(df, placed(df) + self.keys, placed(df) + self.null_safe)
            buckets = placement.buckets if placement else self._count_buckets(df.count())
            rows = df.drop(TASK).withColumn(BUCKET, self._bucket(buckets))
            found = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            return self._commit(df.drop(TASK), rows if placement else self._spread(rows), found, [], buckets)
        finally:
            if not cached:
                df.unpersist()

    def prepare_merge(self, source: DataFrame, update_cols: Sequence[str] | None = None) -> int:
        """Merge into a new version that readers don't see yet; the present one if nothing changes."""
        report_unshared(self.wh, self.name, source.drop(TASK))
        version = self.version()
        stored, buckets = self._stored(version), self._buckets(version)
        target = stored.drop(BATCH, BUCKET)
        aligned = align_to(target.withColumns({c: F.lit(0) for c in placed(source)}), source).withColumn(BUCKET, self._bucket(buckets))
        if not source.is_cached:  # else this takes a projection of what is kept already
            aligned.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            assert_unique_keys(aligned, placed(source) + self.keys, placed(source) + self.null_safe)
            changed = self._changed(aligned, self._in_buckets(stored, aligned), update_cols)
            rewritten = [r[0] for r in changed.distinct().collect()]
            if not rewritten:
                return version
            old, new = (df.filter(F.col(BUCKET).isin(rewritten)).select(*target.columns) for df in (stored, aligned))
            merged = merge_upsert(old, new, self.keys, update_cols, self.null_safe, check_unique=False)
            kept = [p for p in self._partitions(version) if p[1] not in rewritten]
            return self._commit(target, self._spread(merged.withColumn(BUCKET, self._bucket(buckets))), rewritten, kept, buckets)
        finally:
            if aligned.is_cached:
                aligned.unpersist()

    def prepare_latest(self, source: DataFrame, order: Sequence[str] = ()) -> int:
        """Add rows to a new version that readers don't see yet and keep one row of each key there.

        That is the greatest by ``order``, NULL last, or without an order the one of ``source``.  NULL keys match
        NULL.  ``source`` may hold a key more than once if there is an order.  Other than :meth:`prepare_merge`,
        this doesn't look for rows that stay the same: the buckets of all source rows are rewritten, and their
        rows are shuffled and sorted once for the choice and the write.
        """
        version = self.version()
        buckets = self._buckets(version) if version else self._count_buckets(source.count())
        if version:
            source = align_to(self.read(version), source)
        rows = source.withColumn(BUCKET, self._bucket(buckets))
        sizes = dict(map(tuple, rows.groupBy(BUCKET).count().collect()))
        if version and not sizes:
            return version
        touched, added = list(sizes), "strata_added"
        rows = rows.withColumn(added, F.lit(True))
        if version:
            old = self._stored(version).filter(F.col(BUCKET).isin(touched)).drop(BATCH).withColumn(added, F.lit(False))
            rows = old.unionByName(rows)
            for bucket, n in old.groupBy(BUCKET).count().collect():
                sizes[bucket] += n
        rows = Placement(self.bucket_by, self.keys, sizes, buckets, ROWS_PER_BUCKET).deal(rows.drop(added) if order else rows)
        by = list(order) or [added]
        latest = latest_by_key(rows, [BUCKET, TASK, *self.keys], [F.col(c).desc_nulls_last() for c in by], by)
        kept = [p for p in self._partitions(version) if p[1] not in touched] if version else []
        return self._commit(source, latest.drop(TASK, added), touched, kept, buckets)

    def matching(self, rows: DataFrame, keys: Sequence[str], version: int | None = None) -> DataFrame:
        """The table's rows whose ``keys``, which include those that decide the bucket, are in ``rows``; NULL matches NULL."""
        version = version or self.version()
        wanted = rows.select(*(F.col(k).alias(f"_key_{k}") for k in keys)).distinct()
        own = rows.select(*keys).withColumn(BUCKET, self._bucket(self._buckets(version)))
        same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
        # a table of the wanted keys in memory spares sorting the rows
        return self._in_buckets(self._stored(version), own).join(wanted.hint("shuffle_hash"), same, "left_semi").drop(BATCH, BUCKET)

    def clean(self, keep: int = 2) -> None:
        """Forget all but the newest ``keep`` versions and the one that readers see.

        Files that no other version has are deleted if this object wrote them.
        """
        versions = self.versions()
        for version in versions[:max(len(versions) - keep, 0)]:
            if version != self.version():
                self.discard(version)

    def discard(self, version: int) -> None:
        """Forget a version that readers don't see, and delete its files as :meth:`clean` does."""
        others = {batch for v in self.versions() if v != version for batch, _ in self._partitions(v)}
        unused = {batch for batch, _ in self._partitions(version)} - others
        self.spark.sql(f"DROP TABLE {self.name}__v{version}")
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        for batch in unused & self.written:
            path = hadoop.Path(f"{self.folder}/{BATCH}={batch}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    @staticmethod
    def _in_buckets(stored: DataFrame, rows: DataFrame) -> DataFrame:
        """The part of a version that lies in the buckets of ``rows``."""
        return stored.filter(F.col(BUCKET).isin([r[0] for r in rows.select(BUCKET).distinct().collect()]))

    def _changed(self, source: DataFrame, target: DataFrame, update_cols: Sequence[str] | None) -> DataFrame:
        """Buckets of source rows that the table doesn't hold as they are.  A key that matches nothing always counts.

        Rows are compared by two hashes of 64 bits, so that their columns needn't be shuffled.  Buckets whose sums of
        hashes are equal hold the same rows, and aren't looked at any closer.
        """
        compared = [c for c in source.columns if c not in (BUCKET, TASK) and (update_cols is None or c in self.keys or c in update_cols)]
        values = [v for c in compared for v in (F.col(c), F.col(c).isNull())]  # a hash alone passes over NULL
        matches = F.lit(True)
        for k in self.keys:
            if k not in self.null_safe:
                matches &= F.col(k).isNotNull()
        marks = [F.when(matches, F.xxhash64(*values)).alias("_mark"), F.xxhash64(F.lit(1), *reversed(values)).alias("_mark2")]
        source, target = source.select(BUCKET, *marks), target.select(BUCKET, *marks)
        sums = [F.count("_mark"), F.count(F.lit(1)), *(F.sum(F.col(m).cast("decimal(20,0)")) for m in ("_mark", "_mark2"))]
        stored = {r[0]: r[1:] for r in target.groupBy(BUCKET).agg(*sums).collect()}
        other = [r[0] for r in source.groupBy(BUCKET).agg(*sums).collect() if r[1] < r[2] or r[1:] != stored.get(r[0])]
        source, target = (df.filter(F.col(BUCKET).isin(other)) for df in (source, target))
        return source.join(target.drop(BUCKET), ["_mark", "_mark2"], "left_anti").select(BUCKET)

    @staticmethod
    def _count_buckets(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
        return min(max(rows // rows_per_bucket, MIN_BUCKETS), MAX_BUCKETS)

    @staticmethod
    def _spread(rows: DataFrame) -> DataFrame:
        """Rows for a write in which several tasks share an uneven bucket and small ones have one."""
        return rows.hint("rebalance", F.col(BUCKET))

    def _bucket(self, buckets: int) -> Column:
        return bucket_of(self.bucket_by, buckets)

    def _stored(self, version: int) -> DataFrame:
        return self.spark.table(f"{self.name}__v{version}")

    def _buckets(self, version: int) -> int:
        """The number of a version's buckets; from now on, its own columns decide a row's bucket."""
        found = dict(map(tuple, self.spark.sql(f"SHOW TBLPROPERTIES {self.name}__v{version}").collect()))
        buckets = int(found["strata.buckets"])
        if "strata.bucket_by" in found:
            self.bucket_by = json.loads(found["strata.bucket_by"])
        elif not self._stored(version).filter(F.col(BUCKET) != self._bucket(buckets)).isEmpty():  # an older table, which doesn't say
            self.bucket_by = self.keys
        return buckets

    def _partitions(self, version: int) -> list[tuple[str, int]]:
        """Batch and number of each bucket of a version."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}__v{version}").collect()
        parts = [dict(p.split("=") for p in r.partition.split("/")) for r in rows]
        return [(p[BATCH], int(p[BUCKET])) for p in parts]

    def _commit(self, like: DataFrame, rows: DataFrame, new: list[int], kept: list[tuple[str, int]], buckets: int) -> int:
        """Write the rows of the ``new`` buckets as a batch, and a version of it and the kept buckets."""
        batch = uuid.uuid4().hex[:12]
        self.written.add(batch)
        rows.write.partitionBy(BUCKET).parquet(f"{self.folder}/{BATCH}={batch}")
        parts = kept + [(batch, b) for b in new]
        version = max(self.versions(), default=0) + 1
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
        self.spark.sql(f"CREATE TABLE {self.name}__v{version} ({columns}, {BATCH} string, {BUCKET} int) USING parquet "
                       f"PARTITIONED BY ({BATCH}, {BUCKET}) LOCATION '{self.folder}' "
                       f"TBLPROPERTIES ('strata.buckets' = '{buckets}', 'strata.bucket_by' = '{json.dumps(self.bucket_by)}')")
        if parts:
            self.spark.sql(f"ALTER TABLE {self.name}__v{version} ADD " + " ".join(f"PARTITION ({BATCH}='{a}', {BUCKET}={b})" for a, b in parts))
        return version


def write_or_merge(warehouse, table: str, df: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None = None,
                   null_safe: bool | Sequence[str] = False, types: dict[str, str] | None = None, create: bool = True,
                   bucket_by: Sequence[str] | None = None, placement: Placement | None = None) -> DataFrame:
    """Create the merge table ``table`` from ``df`` when absent, else merge ``df`` into it.

    Running it twice with the same input leaves the table unchanged.  A plain table made elsewhere
    is rewritten whole.  ``create=False`` is the existing-target mode: the table must exist.
    ``placement`` is what dealt the rows of ``df``, if anything did.
    """
    merged = MergeTable(warehouse, table, keys, bucket_by, null_safe)
    source = conform(df, types) if types else df
    if merged.versions():
        merged.merge(source, update_cols)
    elif merged.exists():
        source = source.drop(TASK)
        report_unshared(warehouse, table, source)
        warehouse.replace(table, merge_upsert(warehouse.read(table), source, keys, update_cols, null_safe))
    elif not create:
        raise ValueError(f"target table {table} does not exist")
    else:
        merged.write(source, placement)
    return merged.read()
