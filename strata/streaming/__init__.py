"""Structured Streaming jobs: keep the fact, daily volumes, payload records and schema drift current.

Every job reads a streaming DataFrame, checkpoints its progress under a
folder the caller names (on a cluster: under ``spark.checkpoint.dir``) and
writes through ``foreachBatch`` in a way that makes a replayed micro-batch
harmless, so a restart after a stop or a lost executor neither loses nor
repeats rows.
"""
