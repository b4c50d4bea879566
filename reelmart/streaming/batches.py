"""Shared streaming helpers: feed readers, deduplication, and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.operators.ordering import first_per_key
from reelmart.runtime import short_lived_scratch
from reelmart.schema import TableSpec
from reelmart.sources.tables import Delivery
from reelmart.warehouse import Warehouse

# Every micro-batch adds small folders to its tables, which would slow down later reads without compaction.
BATCHES_PER_COMPACTION = 50


def read_feed(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream."""
    return spark.readStream.schema(spec.ddl).parquet(folder)


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Emit one row per key across all batches: the lowest by ``order`` in the first batch that contains the key.

    The aggregation picks that row and reduces hot keys before the shuffle; the ``dropDuplicates`` state
    records that the key was emitted. There is no watermark, so duplicates are dropped however late they arrive.
    """
    # A separate key column moves the second state store to another stage; Spark cannot open both in one task.
    return (
        first_per_key(stream, key, order)
        .withColumn("_key", F.struct(*key))
        .dropDuplicates(["_key"])
        .drop("_key")
    )


def source_name(name: str) -> str:
    """Return the delivery source that identifies writes from the stream ``name``."""
    return f"stream {name}"


def checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.folder}/_streams/{name}"


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_handler: Callable[[Warehouse, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and a warehouse scoped to it, so retries are idempotent.

    The checkpoint is stored in the warehouse, so a restarted query resumes. The query triggers every
    ``interval`` (such as "1 minute"), or without one processes the available files and stops. If the checkpoint
    is lost, batch ids would reset; the tables detect the new query id and the stream fails.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_warehouse = warehouse.for_delivery(
            Delivery(source_name(name), batch_id, query_id)
        )
        with short_lived_scratch():
            batch_handler(batch_warehouse, batch_df)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            batch_warehouse.compact_written()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", checkpoint_folder(warehouse, name)
    ).start()
