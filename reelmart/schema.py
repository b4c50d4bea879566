"""Table specifications: schema, constraints and storage layout."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Partitioning:
    """Hive-style partitioning into ``name=value`` directories. ``expression`` is an integer-valued SQL expression."""

    name: str
    expression: str

    def values_in(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        return [
            value for (value,) in df.selectExpr(self.expression).distinct().collect()
        ]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema (column name to SQL type) and constraints.

    ``key`` is the primary key and ``unique`` is a unique key. Primary key and ``required`` columns are
    non-nullable. The table has a foreign key to each of its ``parents``, named after the parent's primary key.
    ``uuids`` lists string columns that hold a UUID. ``audit`` columns record row lineage; they are
    stored with the row, are nullable, and are read only on request.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()
    partitioning: Partitioning | None = None
    uuids: tuple[str, ...] = ()
    audit: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def stored(self) -> TableSpec:
        """The physical schema of the data files, including audit columns."""
        return TableSpec(self.name, {**self.columns, **self.audit})

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema, built so the optimizer can eliminate joins against it."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")


def quarantine_table(name: str, columns: Mapping[str, str]) -> TableSpec:
    """Build a table spec for rejected rows, with audit columns for source (``delivery``) and order (``load_no``)."""
    return TableSpec(name, columns, audit=dict(delivery="string", load_no="bigint"))
