"""Folder-backed storage for the star schema, used as the target of loads."""

from __future__ import annotations

from collections.abc import Callable, Collection
from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import model
from reelmart.functions.days import in_year
from reelmart.operators.constraints import (
    RowRules,
    find_duplicate_keys,
    enforce_constraints,
)
from reelmart.operators.joins import (
    lookup_join,
    materialize_for_size_estimate,
    prefilter_by_keys,
)
from reelmart.operators.reshape import align_to_schema
from reelmart.runtime import run_in_parallel, new_scratch_path
from reelmart.schema import TableSpec
from reelmart.sources.tables import Delivery, Table
from reelmart.star import StarSchema


class Warehouse(StarSchema):
    """A star schema stored in a folder, with one subfolder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.delivery: Delivery | None = None
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def for_delivery(self, delivery: Delivery | None) -> Warehouse:
        """Return a view of this warehouse with idempotent writes: each table commits ``delivery`` only once."""
        bound = copy(self)
        bound.delivery = delivery
        return bound

    @property
    def delivery_name(self) -> Column:
        """The value of the ``delivery`` audit column for the current load."""
        return F.lit(self.delivery and self.delivery.source).cast("string")

    def has_loaded(self, *specs: TableSpec) -> bool:
        """Return whether all the given tables have committed the current delivery."""
        return self.delivery is not None and all(
            self.table(spec).holds(self.delivery) for spec in specs
        )

    def table(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self.spark, f"{self.folder}/{spec.name}", spec)
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def facts_of_year(self, year: int) -> DataFrame:
        return (
            self.table(model.FACT_REVENUE).read_partitions([year]).where(in_year(year))
        )

    def create_tables(self) -> None:
        """Create any missing star schema tables."""
        run_in_parallel(
            self.spark, *(self.table(spec).create for spec in model.ALL_TABLES)
        )

    def append(
        self, spec: TableSpec, rows: DataFrame, keys_are_new: bool = False
    ) -> DataFrame:
        """Append rows atomically and return them as stored. Nothing is added if any row violates a constraint.

        ``keys_are_new`` skips the uniqueness check, for loads that have just grouped their rows with the stored keys.
        """
        existing = None if keys_are_new or not spec.key else self.read(spec)
        return self.table(spec).append(
            rows, self.delivery, check=partial(self.validate, spec, beside=existing)
        )

    def replace(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return its new contents."""
        return self.table(spec).replace(rows, self.delivery)

    def rewrite(
        self,
        spec: TableSpec,
        transform: Callable[[DataFrame], DataFrame],
        partitions: list[int] | None = None,
    ) -> None:
        """Overwrite a table, or only the given ``partitions``, with the result of applying ``transform`` to its rows."""
        self.table(spec).rewrite(transform, partitions, self.delivery)

    def swap(
        self,
        spec: TableSpec,
        to_delete: DataFrame,
        to_insert: DataFrame,
        chosen_by: Column | None = None,
    ) -> None:
        """Delete some of a table's ``located`` rows and insert others in a single write. See ``Table.swap``."""
        self.retire_keys(spec, to_delete)
        self.table(spec).swap(to_delete, to_insert, self.delivery, chosen_by)

    def quarantine(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Append rejected rows to a quarantine table and return the rows added.

        A named delivery is appended only once. An unnamed run may be a rerun, so rows that are already
        quarantined are skipped, regardless of their ``reason``.
        """
        table = self.table(spec)
        rows = align_to_schema(rows, spec.columns)
        if table.version and not self.delivery:
            row_hash = F.md5(
                F.to_json(
                    F.struct(*(name for name in spec.columns if name != "reason"))
                )
            )
            rows = rows.withColumn("_content", row_hash)
            existing = table.read().select(row_hash.alias("_content"))
            rows = rows.join(
                prefilter_by_keys(existing, rows, ["_content"]), "_content", "left_anti"
            ).drop("_content")
        return self.append(
            spec,
            rows.withColumns(
                {"delivery": self.delivery_name, "load_no": F.lit(table.version)}
            ),
        )

    def retire_keys(self, spec: TableSpec, rows: DataFrame) -> None:
        """Record the highest surrogate key among ``rows`` being deleted from a dimension, so that it is never reused."""
        if len(spec.key) == 1 and spec.columns[spec.key[0]] == "bigint":
            self._retired(spec).append(
                rows.select(*spec.key).orderBy(F.desc(spec.key[0])).limit(1)
            )

    def keys_given(self, spec: TableSpec) -> DataFrame:
        """Return a dimension's surrogate keys, including the highest one ever assigned."""
        keys = self.read(spec).select(*spec.key)
        retired = self._retired(spec)
        return keys.union(retired.read()) if retired.version else keys

    def compact_written(self) -> None:
        """Compact the tables written by the current delivery."""
        run_in_parallel(
            self.spark,
            *(
                table.compact
                for table in list(self._tables.values())
                if table.holds(self.delivery)
            ),
        )

    def validate(
        self,
        spec: TableSpec,
        rows: DataFrame,
        beside: DataFrame | None,
        columns: Collection[str] | None = None,
    ) -> None:
        """Raise if ``rows`` violate a not-null, foreign key or uniqueness constraint.

        Uniqueness is checked only if ``beside``, the existing rows, is given. Not-null and foreign key constraints
        are checked in one pass. If ``columns`` is given, only constraints on those columns are checked.
        """
        checked_columns = set(spec.columns if columns is None else columns)
        flagged, violations = rows, {}
        if required := [
            name for name in (*spec.key, *spec.required) if name in checked_columns
        ]:
            # Flag nulls before the lookup joins, so that they shuffle one flag instead of the values.
            flagged = rows.withColumn(
                "_incomplete", F.expr(" OR ".join(f"`{n}` IS NULL" for n in required))
            )
            violations[f"{spec.name} rows that lack a value"] = F.col("_incomplete")
        for parent in (
            parent
            for parent in spec.parents
            if checked_columns.intersection(parent.key)
        ):
            parent_keys = self.read(parent).selectExpr(
                *parent.key, f"true AS _in_{parent.name}"
            )
            flagged = lookup_join(
                flagged, parent_keys, parent.key, "left", keys_from=rows
            )
            violations[f"{spec.name} rows unknown to {parent.name}"] = F.isnull(
                f"_in_{parent.name}"
            )
        keys = (
            []
            if beside is None
            else filter(checked_columns.intersection, (spec.key, spec.unique))
        )
        duplicates = {
            f"repeated ({', '.join(key)}) in {spec.name}": find_duplicate_keys(
                rows, key, beside
            )
            for key in keys
        }
        enforce_constraints(
            duplicates, RowRules(flagged, violations, list(spec.columns))
        )

    def validate_removal(
        self, spec: TableSpec, to_delete: DataFrame, remaining: DataFrame
    ) -> None:
        """Raise if a star schema table references a key that is in ``to_delete`` but not in ``remaining``."""
        if children := [child for child in model.ALL_TABLES if spec in child.parents]:
            key = list(spec.key)
            deleted_keys = materialize_for_size_estimate(
                to_delete.select(key).join(remaining.select(key), key, "left_anti")
            )
            orphaned = {
                child.name: lookup_join(
                    self.read(child).select(key), deleted_keys, key, "left_semi"
                )
                for child in children
            }
            enforce_constraints(
                {
                    f"{name} rows that would lose their {spec.name} row": rows
                    for name, rows in orphaned.items()
                }
            )

    def _retired(self, spec: TableSpec) -> Table:
        retired_spec = TableSpec(spec.name, dict.fromkeys(spec.key, "bigint"))
        return Table(
            self.spark, f"{self.folder}/retired_keys/{spec.name}", retired_spec
        )
