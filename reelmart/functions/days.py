"""Date dimension helpers. The date key is an integer in YYYYMMDD format."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default date range for a new warehouse.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2030, 12, 31)

# SQL expression for a report's arrival delay, and the maximum delay that counts as on time.
DELAY_DAYS = "datediff(date(received_at), report_date)"
LATE_AFTER_DAYS = 7


def calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE'{start_date.isoformat()}', int(id)) AS full_date"
    ).selectExpr(
        "year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS date_id",
        "full_date",
        "year(full_date) AS year",
        "month(full_date) AS month",
        "day(full_date) AS day",
    )


def in_year(year: int) -> Column:
    """Build a year filter as a ``date_id`` range, which allows Parquet predicate pushdown."""
    return F.col("date_id").between(year * 10000 + 101, year * 10000 + 1231)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))
