"""Backfill: replay archived feeds into landing folders for the file and streaming jobs to pick up."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.sources.landing import FILE_CHUNKS

LINES_PER_CHUNK = 100_000


def deliveries(
    rows: DataFrame, order_col: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``rows`` into ``num_batches`` consecutive ranges of similar size by a non-null numeric or time column."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    data_type = rows.select(order_col).schema[0].dataType
    boundaries = (
        rows.agg(
            F.percentile_approx(order_col, quantiles, 100).cast("array<string>")
        ).first()[0]
        if quantiles
        else None
    )
    remaining = rows
    for boundary in boundaries or [None] * len(quantiles):
        upper_bound = F.lit(boundary).cast(data_type)
        yield remaining.where(order_col <= upper_bound)
        remaining = rows.where(order_col > upper_bound)
    yield remaining


def land_rows(rows: DataFrame, folder: str) -> None:
    """Append typed feed rows to a landing folder of Parquet files."""
    rows.write.mode("append").parquet(folder)


def land_csv_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``line_text``) out as CSV files.

    A long file is split into chunks of consecutive lines, so no single task writes all of it. Readers recover
    file names and line numbers from the ``FILE_CHUNKS`` manifest. Chunks get a byte order mark and CRLF endings,
    both of which readers strip, so every line round-trips unchanged. Stop any stream on the folder while writing.
    """
    bucket_keys = ["file_name", "stretch"]
    bucketed = lines.selectExpr(
        "*", f"floor((line_no - 1) / {lines_per_piece:d}) AS stretch"
    )
    island_id = F.col("line_no") - F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy("line_no")
    )
    first_line = F.min("line_no").over(Window.partitionBy(*bucket_keys, "run"))
    chunks = bucketed.withColumn("run", island_id).withColumn("first_line", first_line)
    chunks = chunks.withColumn(
        "piece", F.concat_ws("-", F.md5("file_name"), "first_line")
    )

    manifest = chunks.where("line_no = first_line").withColumnRenamed(
        "file_name", "whole_file"
    )
    manifest.select(*FILE_CHUNKS.columns).write.mode("append").parquet(
        f"{folder}/{FILE_CHUNKS.name}"
    )
    bom = F.when(F.col("line_no") == F.col("first_line"), "\N{BYTE ORDER MARK}")
    output_lines = chunks.sortWithinPartitions("piece", "line_no").select(
        "piece", F.concat_ws("", bom, "line_text")
    )
    output_lines.write.mode("append").partitionBy("piece").text(folder, lineSep="\r\n")
