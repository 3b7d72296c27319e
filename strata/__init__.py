"""strata: layered supply-chain ETL on Spark.

Raw landing (CSV uploads, JSON API payloads) -> staging (full refresh, incremental by
load mark) -> transform (date parsing, latest-version dedup, dimension enrichment,
row metrics) -> business (grouped KPIs merged into typed targets), plus schema
snapshots with drift detection and data-quality checks.  Every operator is a lazy
DataFrame function; nothing is collected to the driver except scalar checks.
"""

__all__ = ["session"]
