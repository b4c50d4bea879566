"""Read access to the star schema, independent of where its tables are stored."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import model
from reelmart.functions.days import in_year
from reelmart.operators.joins import lookup_join
from reelmart.operators.reshape import union_all
from reelmart.schema import TableSpec

# Temp views are session-scoped, so a thread must not register any while another thread's query is being resolved.
_TEMP_VIEW_LOCK = Lock()


class StarSchema(ABC):
    """The read interface for reports and checks. Subclasses only need to implement ``read``."""

    spark: SparkSession

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Return the current rows of one table."""

    @property
    def facts(self) -> DataFrame:
        return self.read(model.FACT_REVENUE)

    @property
    def calendar(self) -> DataFrame:
        return self.read(model.DIM_DATE)

    @property
    def films(self) -> DataFrame:
        return self.read(model.DIM_MOVIES)

    @property
    def distributors(self) -> DataFrame:
        return self.read(model.DIM_DISTRIBUTION)

    @property
    def genres(self) -> DataFrame:
        return self.read(model.GENRES.dimension)

    @property
    def film_genres(self) -> DataFrame:
        return self.read(model.GENRES.bridge)

    @property
    def people(self) -> DataFrame:
        """The union of the three person dimensions, as ``person_id``, ``person_name`` and ``credit_role``."""
        return union_all(
            self.read(role.dimension)
            .toDF("person_id", "person_name")
            .withColumn("credit_role", F.lit(role.name))
            for role in model.CREDIT_LISTS
        )

    @property
    def credits(self) -> DataFrame:
        """The union of the three person bridge tables, as ``movie_id``, ``person_id`` and ``credit_role``."""
        return union_all(
            self.read(role.bridge)
            .toDF("movie_id", "person_id")
            .withColumn("credit_role", F.lit(role.name))
            for role in model.CREDIT_LISTS
        )

    def facts_of_year(self, year: int) -> DataFrame:
        return self.facts.where(in_year(year))

    def dated(self, facts: DataFrame) -> DataFrame:
        """Inner join ``facts`` to the date dimension, adding ``full_date`` and ``revenue_year``."""
        return lookup_join(
            facts,
            self.calendar.selectExpr("date_id", "full_date", "year AS revenue_year"),
            "date_id",
        )

    def genre_links(self, genre: str | None = None) -> DataFrame:
        """Return ``movie_id`` and ``genre_name`` for bridge rows whose genre exists, optionally filtered to ``genre``."""
        genres = (
            self.genres
            if genre is None
            else self.genres.where(F.col("genre_name") == genre)
        )
        return lookup_join(self.film_genres, genres, "genre_id").drop("genre_id")

    def row_counts(self, specs: Iterable[TableSpec] = model.ALL_TABLES) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
        specs = list(specs)
        table_names = self.spark.range(1).select(
            F.explode(F.lit([spec.name for spec in specs])).alias("table_name")
        )
        tagged_rows = (
            self.read(spec).selectExpr(f"'{spec.name}' AS table_name", "true AS is_row")
            for spec in specs
        )
        counts = (
            union_all([table_names, *tagged_rows])
            .groupBy("table_name")
            .agg(F.expr("count(is_row) AS row_count"))
        )
        return counts.orderBy("table_name")

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        **dataframes: DataFrame,
    ) -> DataFrame:
        """Run a query that references tables and any extra ``dataframes`` by name, with ``:name`` parameter markers.

        Spark binds the parameters as values, which prevents SQL injection. The current versions of the
        tables that the statement mentions are registered as temporary views. Anything but a query
        raises a ``ParseException``; use ``loads.statements`` to modify tables subject to their constraints.
        """
        self.spark._jsparkSession.sessionState().sqlParser().parseQuery(
            statement.rstrip("; \t\r\n")
        )
        tables = {
            spec.name: self.read(spec)
            for spec in model.ALL_TABLES
            if spec.name in statement.lower()
        }
        with _TEMP_VIEW_LOCK:
            for name, df in (tables | dataframes).items():
                df.createOrReplaceTempView(name)
            return self.spark.sql(statement, args=dict(parameters or {}))
