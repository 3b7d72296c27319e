"""Source tables named by database, schema and table, as a warehouse names them.

Spark's own catalogs have such names if one is configured for the database.  Elsewhere schemas stand for
Spark databases: ``erp.raw.ORDERS`` is the table ``orders`` of the database ``erp_raw``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# A part of a name: in double quotes or backticks, which stand twice inside, or plain.
PART = re.compile(r'"(?:[^"]|"")+"|`(?:[^`]|``)+`|[^."`\s]+')


class MissingSources(ValueError):
    """Some source tables don't exist; the message names all of them."""


@dataclass(frozen=True)
class SourceTable:
    """A table of a database and schema; ``name`` is the full name as given."""

    name: str
    database: str
    schema: str
    table: str

    @classmethod
    def parse(cls, name: str) -> SourceTable:
        """Split ``database.schema.table``, any part of which may be quoted."""
        parts = PART.findall(name.strip())
        if len(parts) != 3 or ".".join(parts) != name.strip():
            raise ValueError(f"not a name of the form database.schema.table: {name}")
        return cls(name.strip(), *(p[1:-1].replace(p[0] * 2, p[0]) if p[0] in '"`' else p for p in parts))

    def in_schema(self, schema: str, table: str) -> SourceTable:
        """A table of another schema in the same database."""
        return SourceTable(f"{self.database}.{schema}.{table}", self.database, schema, table)

    @property
    def staging(self) -> SourceTable:
        """Where the table's staging copy lies: schema STG of its own database, named STG_ and the table."""
        return self.in_schema("stg", self.table if self.table.upper().startswith("STG_") else f"STG_{self.table}")

    def namespace(self, spark: SparkSession) -> str:
        """The quoted Spark database that holds the table."""
        if self.database == "spark_catalog" or spark.conf.get(f"spark.sql.catalog.{self.database}", None):
            return f"{_quoted(self.database)}.{_quoted(self.schema)}"
        return _quoted(f"{self.database}_{self.schema}".lower())

    def identifier(self, spark: SparkSession) -> str:
        return f"{self.namespace(spark)}.{_quoted(self.table.lower())}"

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.identifier(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.identifier(spark))


def _quoted(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def existing_sources(spark: SparkSession, names: Iterable[str]) -> list[SourceTable]:
    """The named tables; raises :class:`MissingSources` with the names of all that don't exist."""
    sources = [SourceTable.parse(n) for n in names]
    missing = [s.name for s in sources if not s.exists(spark)]
    if missing:
        raise MissingSources(f"source tables don't exist: {', '.join(missing)}")
    return sources
