"""Access to a data folder: the raw feeds and a stored star schema, each table as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import model
from reelmart.feeds import CSV_LINES, FILM_DOCUMENTS, FILM_RESPONSES, REVENUE_REPORTS
from reelmart.functions.days import calendar
from reelmart.runtime import estimate_size_bytes, run_in_parallel
from reelmart.schema import TableSpec
from reelmart.sources.folders import Folder
from reelmart.star import StarSchema
from reelmart.warehouse import Warehouse

MEGABYTE = 2**20
ROW_GROUP_BYTES = 128 * MEGABYTE

STORED_PEOPLE = TableSpec(
    "stored_people",
    dict(person_id="bigint", person_name="string", credit_role="string"),
)
STORED_CREDITS = TableSpec(
    "stored_credits", dict(movie_id="bigint", person_id="bigint", credit_role="string")
)

# Warehouse tables that a data folder stores with the same schema under a different name.
SNAPSHOT_TABLE_NAMES = {
    model.FACT_REVENUE.name: "stored_revenue",
    model.DIM_MOVIES.name: "stored_films",
    model.DIM_DISTRIBUTION.name: "stored_distributors",
    model.GENRES.dimension.name: "stored_genres",
    model.GENRES.bridge.name: "stored_film_genres",
}

_SNAPSHOT_ONLY_TABLES = (
    REVENUE_REPORTS,
    FILM_DOCUMENTS,
    CSV_LINES,
    FILM_RESPONSES,
    STORED_PEOPLE,
    STORED_CREDITS,
)

# Every table in a data folder, keyed by file name.
FOLDER_TABLES = {
    **{spec.name: spec for spec in _SNAPSHOT_ONLY_TABLES},
    **{
        SNAPSHOT_TABLE_NAMES[spec.name]: spec
        for spec in model.LOADED_TABLES
        if spec.name in SNAPSHOT_TABLE_NAMES
    },
}


class Snapshot(StarSchema):
    """A read-only view of a data folder. Only the tables that are accessed need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[TableSpec, DataFrame] = {}

    @property
    def reports(self) -> DataFrame:
        return self._scan(REVENUE_REPORTS)

    @property
    def documents(self) -> DataFrame:
        return self._scan(FILM_DOCUMENTS)

    @property
    def csv_lines(self) -> DataFrame:
        return self._scan(CSV_LINES)

    @property
    def responses(self) -> DataFrame:
        """The raw API responses. Bodies compress so well that a small file is worth repartitioning across all cores."""
        df = self._scan(FILM_RESPONSES)
        cores = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(cores, "response_id")
            if MEGABYTE < estimate_size_bytes(df) < cores * ROW_GROUP_BYTES
            else df
        )

    @property
    def people(self) -> DataFrame:
        return self._scan(STORED_PEOPLE)

    @property
    def credits(self) -> DataFrame:
        return self._scan(STORED_CREDITS)

    def read(self, spec: TableSpec) -> DataFrame:
        if spec is model.DIM_DATE:
            return calendar(self.spark)
        for role in model.CREDIT_LISTS:
            if spec in (role.dimension, role.bridge):
                df = self.people if spec is role.dimension else self.credits
                return (
                    df.where(F.col("credit_role") == role.name)
                    .drop("credit_role")
                    .toDF(*spec.columns)
                )
        return self._scan(spec)

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        **dataframes: DataFrame,
    ) -> DataFrame:
        """Like ``StarSchema.sql``, but feeds and stored tables can also be referenced by file name."""
        tables = {
            name: self._scan(spec)
            for name, spec in FOLDER_TABLES.items()
            if name in statement.lower()
        }
        return super().sql(statement, parameters, **(tables | dataframes))

    def copy(self, specs: Iterable[TableSpec], folder: str | None = None) -> Warehouse:
        """Create a warehouse seeded with the given stored tables, in ``folder`` or in scratch space.

        Tables that already match the warehouse schema are shallow clones that share the data folder's files, so
        copying the fact table costs the same at any size.
        """
        if folder and Folder(self.spark, folder).names():
            raise FileExistsError(f"{folder} is not empty")
        warehouse = (
            Warehouse(self.spark, folder) if folder else Warehouse.scratch(self.spark)
        )

        def copy_table(spec: TableSpec) -> None:
            if spec.name in SNAPSHOT_TABLE_NAMES:
                warehouse.table(spec).adopt(self._path(spec))
            else:
                warehouse.replace(spec, self.read(spec))

        run_in_parallel(self.spark, *(partial(copy_table, spec) for spec in specs))
        return warehouse

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{SNAPSHOT_TABLE_NAMES.get(spec.name, spec.name)}.parquet"

    def _scan(self, spec: TableSpec) -> DataFrame:
        if spec not in self._opened:
            self._opened[spec] = self.spark.read.schema(spec.ddl).parquet(
                self._path(spec)
            )
        return self._opened[spec]
