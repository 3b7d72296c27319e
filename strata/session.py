"""Session settings and the shared work folder.

`build_session` gives the settings this library is tuned for: adaptive query
execution (runtime join selection, partition coalescing, skew-join splitting),
a bounded broadcast threshold and UTC as session time zone.  On a cluster the
platform usually owns the session; `recommended_conf` can be merged into its
configuration instead.

Tables that queries create (merge targets, staging copies, stream checkpoints)
live under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the operators are designed around.  The broadcast threshold is the
# size check behind every dimension join: Spark broadcasts a side only when its
# estimated (or, under AQE, measured) size is below it and plans a sort-merge
# join otherwise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Spark removes checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def build_session(app_name: str = "strata", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = recommended_conf()
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: a machine-local temporary folder would not
    survive the loss of an executor.  Only in local mode (one process, as in
    tests) is a new scratch folder taken when none is named; the executors of a
    local cluster are processes with folders of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="strata-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def one_state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in no more partitions than there are cores.

    Every micro-batch opens and commits each partition of the state, empty ones too.  For state with few
    keys, the many partitions that suit a large shuffle would take nearly all of its time.  A stream that
    is started again keeps the number in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(spark.sparkContext.defaultParallelism, 1))))
    try:
        yield
    finally:
        spark.conf.set(name, before)
