"""Readers for landing folders: line-oriented text files, plain CSV files, and film API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelmart.feeds import FILM_RESPONSES
from reelmart.functions.csv_fields import SEPARATORS
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.operators.ordering import add_row_numbers
from reelmart.operators.reshape import align_to_schema
from reelmart.runtime import materialize
from reelmart.schema import TableSpec
from reelmart.sources.folders import Folder

# A file may land in chunks, each in a ``piece=...`` subfolder. This manifest, in the same landing folder,
# maps each chunk to its source file and first line number.
FILE_CHUNKS = TableSpec(
    "_pieces/list", dict(piece="string", whole_file="string", first_line="bigint")
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for every line of every file under ``folder``."""
    return number_lines(scan_folder(spark, folder)).select(
        "file_name", "line_no", "line_text"
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines under ``folder`` with the position columns from ``add_line_positions``."""
    return add_line_positions(scan_lines(spark.read, folder), folder)


def scan_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read lines with their file path and block offset, as a batch or a stream. Accepts LF and CRLF line endings."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "IF(endswith(value, char(13)), left(value, length(value) - 1), value) AS line_text",
    )


def add_line_positions(raw_lines: DataFrame, folder: str) -> DataFrame:
    """Add ``file_name`` and the position columns needed for line numbering to the output of ``scan_lines``."""
    spark = raw_lines.sparkSession
    manifest_path = f"{folder}/{FILE_CHUNKS.name}"
    lines = raw_lines.withColumn("place", F.monotonically_increasing_id())
    if not Folder(spark, manifest_path).exists():
        return lines.selectExpr(
            "path AS file_name", "1L AS first_line", "block", "place", "line_text"
        )
    lines = lines.withColumn(
        "piece", F.expr("substring_index(substring_index(path, '/piece=', -1), '/', 1)")
    )
    joined = lookup_join(
        lines,
        spark.read.schema(FILE_CHUNKS.ddl).parquet(manifest_path),
        "piece",
        "left",
    ).fillna({"first_line": 1})
    return joined.selectExpr(
        "coalesce(whole_file, path) AS file_name",
        "first_line",
        "block",
        "place",
        "line_text",
    )


def get_first_lines(positioned_lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for each file's first line, which is always in its first block."""
    first_blocks = positioned_lines.where("first_line = 1 AND block = 0")
    return first_blocks.groupBy("file_name").agg(
        F.expr("min_by(line_text, place) AS line_text")
    )


def number_lines(positioned_lines: DataFrame) -> DataFrame:
    """Materialize the lines once, including any derived columns, and add ``line_no``.

    A large file is read in blocks by many tasks. Lines are numbered within each block and offset by the
    line count of the preceding blocks, so no file is sorted or moved to a single partition.
    """
    lines = materialize(positioned_lines)
    block_keys = ["file_name", "first_line", "block"]
    block_stats = lines.groupBy(block_keys).agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name", "first_line").orderBy("block")
    )
    offsets = block_stats.select(
        *block_keys,
        (F.col("first_line") - 1 + running_count - F.col("last_place")).alias("shift"),
    )
    numbered = lookup_join(
        lines, materialize_for_size_estimate(offsets), block_keys
    ).withColumn("line_no", F.col("place") + F.col("shift"))
    return numbered.drop("first_line", "block", "place", "shift")


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, **options: str | bool
) -> DataFrame:
    """Read well-formed CSV files with the schema of ``spec``. Columns match by position; a bad value fails the read.

    The separator is the most frequent one in the first header. ``options`` are passed to Spark's CSV reader;
    ``multiLine=True``, for instance, allows line breaks inside quotes.
    """
    header = spark.read.text(path).first()
    separator = max(SEPARATORS, key=(header.value if header else "").count)
    csv_options = (
        dict(header=True, sep=separator, escape='"', mode="FAILFAST") | options
    )
    return spark.read.schema(spec.ddl).options(**csv_options).csv(path)


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append API responses to a landing folder as JSON Lines, keeping each body as raw text."""
    writer = align_to_schema(responses, FILM_RESPONSES.columns).write.mode("append")
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses written by ``land_responses``. A corrupt file fails the read; a malformed body does not."""
    return spark.read.schema(FILM_RESPONSES.ddl).json(
        folder, mode="FAILFAST", recursiveFileLookup=True
    )


def read_raw_documents(
    spark: SparkSession, folder: str, one_per_file: bool = False
) -> DataFrame:
    """Read JSON documents saved without a status code, one per line or per file, as HTTP 200 responses."""
    if one_per_file:
        files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
        documents = files.selectExpr(
            "_metadata.file_path AS file_name", "1 AS line_no", "value AS line_text"
        )
    else:
        documents = read_lines(spark, folder)
    numbered = add_row_numbers(documents, ["file_name", "line_no"], "response_id")
    responses = numbered.selectExpr(
        "response_id", "200 AS status_code", "line_text AS body_text"
    )
    return align_to_schema(responses, FILM_RESPONSES.columns)
