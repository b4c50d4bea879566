"""Match a stream of reports to a stream of film documents that may arrive much earlier or somewhat later.

A stream-stream join would have to keep every document in state indefinitely and would send all reports for
a hot title to one task. Instead, the state store holds each title's earliest document, and a table holds
the pending reports.

Both streams may arrive out of order, and either may run ahead. A report expires once documents fetched after
its deadline have arrived. If an earlier document for its title arrives late, the report is re-evaluated.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.text import title_key
from reelmart.operators.joins import lookup_join, materialize_for_size_estimate
from reelmart.operators.reshape import union_all
from reelmart.runtime import materialize
from reelmart.schema import TableSpec
from reelmart.sources.tables import Delivery
from reelmart.streaming.batches import start
from reelmart.warehouse import Warehouse

MATCH_TIMEOUT = timedelta(hours=720)

# Single-row table holding the high-water mark: the latest document timestamp seen so far.
DOCUMENT_CLOCK = TableSpec("document_clock", dict(fetched_at="timestamp_ntz"))
WAITING_REPORTS = TableSpec(
    "waiting_reports",
    dict(row_no="bigint", title_key="string", received_at="timestamp_ntz"),
)

_SETTLED_COLUMNS = dict(
    **WAITING_REPORTS.columns, doc_no="bigint", match_state="string"
)
MATCHED_REPORTS = TableSpec("matched_reports", _SETTLED_COLUMNS)
EXPIRED_REPORTS = TableSpec("expired_reports", _SETTLED_COLUMNS)

_MATCH_STATE_SQL = """
    CASE WHEN first.fetched_at <= received_at THEN 'ready'
         WHEN first.fetched_at <= deadline THEN 'waited'
         WHEN first IS NOT NULL OR deadline < clock THEN 'expired' END
"""


def match_reports(
    warehouse: Warehouse,
    reports: DataFrame,
    documents: DataFrame,
    patience: timedelta = MATCH_TIMEOUT,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each report to its title's earliest document, waiting up to ``patience`` after the report was received."""
    join_key = title_key("title").alias("title_key")
    reports = reports.where("title IS NOT NULL").select(
        "row_no", join_key, "received_at"
    )
    fetches = documents.where("title IS NOT NULL").select(
        join_key, F.struct("fetched_at", "doc_no").alias("document")
    )
    # Emit the earliest document seen so far for every title in the micro-batch, whether from a report or a document.
    titles = (
        union_all([fetches, reports])
        .groupBy("title_key")
        .agg(F.min("document").alias("first"))
    )
    events = union_all([reports.dropDuplicates(["row_no"]), fetches, titles])
    return start(
        events,
        warehouse,
        "waiting_reports",
        partial(_process_batch, patience=patience),
        interval,
    )


def expire_waiting_reports(warehouse: Warehouse) -> None:
    """Expire all pending reports. Call this once no more documents are expected."""
    closing_warehouse = warehouse.for_delivery(
        Delivery("closing", warehouse.table(WAITING_REPORTS).version)
    )
    _set_document_clock(closing_warehouse, datetime.max)
    closing_warehouse.append(
        EXPIRED_REPORTS,
        warehouse.read(WAITING_REPORTS).withColumn("match_state", F.lit("expired")),
    )
    closing_warehouse.rewrite(WAITING_REPORTS, lambda df: df.limit(0))


def read_settled_reports(warehouse: Warehouse) -> DataFrame:
    """Return each settled report with its document number and ``match_state``: ready, waited or expired."""
    settled = warehouse.read(MATCHED_REPORTS).union(warehouse.read(EXPIRED_REPORTS))
    return settled.select("row_no", "doc_no", "match_state")


def _process_batch(
    warehouse: Warehouse, events: DataFrame, patience: timedelta
) -> None:
    events = materialize(events)
    titles = materialize_for_size_estimate(
        events.where("first IS NOT NULL").select("title_key", "first")
    )
    (previous_clock,) = warehouse.read(DOCUMENT_CLOCK).first() or [datetime.min]
    min_fetched_at, max_fetched_at = events.selectExpr(
        "min(document.fetched_at)", "max(document.fetched_at)"
    ).first()
    clock = max(previous_clock, max_fetched_at or previous_clock)

    # A settled report can only change if its title's earliest document is late (at or before the previous clock).
    reopened = {
        spec: warehouse.table(spec).located().limit(0)
        for spec in (MATCHED_REPORTS, EXPIRED_REPORTS)
    }
    if min_fetched_at and min_fetched_at <= previous_clock:
        late_documents = events.where(
            f"document.fetched_at <= {_to_timestamp_literal(previous_clock)}"
        ).selectExpr("title_key", "document AS first")
        changed_titles = materialize(
            titles.join(late_documents, ["title_key", "first"], "left_semi")
        )
        if not changed_titles.isEmpty():
            for spec in reopened:
                reopened[spec] = lookup_join(
                    warehouse.table(spec).located(),
                    changed_titles,
                    "title_key",
                    "left_semi",
                )

    open_reports = [
        events.where("row_no IS NOT NULL"),
        warehouse.read(WAITING_REPORTS),
        *reopened.values(),
    ]
    evaluated = materialize(
        lookup_join(
            union_all(df.select(*WAITING_REPORTS.columns) for df in open_reports),
            titles,
            "title_key",
            "left",
        )
        .withColumns(
            {
                "deadline": F.col("received_at") + F.lit(patience),
                "clock": F.expr(_to_timestamp_literal(clock)),
            }
        )
        .selectExpr(
            *WAITING_REPORTS.columns,
            "IF(first.fetched_at <= deadline, first.doc_no, NULL) AS doc_no",
            f"{_MATCH_STATE_SQL} AS match_state",
        )
    )
    # Write order matters: a report's target table is written before its source, so a retry still finds it in the source.
    warehouse.swap(
        MATCHED_REPORTS,
        reopened[MATCHED_REPORTS],
        evaluated.where("match_state != 'expired'"),
    )
    warehouse.swap(
        EXPIRED_REPORTS,
        reopened[EXPIRED_REPORTS],
        evaluated.where("match_state = 'expired'"),
    )
    warehouse.rewrite(
        WAITING_REPORTS,
        lambda _: evaluated.where("match_state IS NULL").select(
            *WAITING_REPORTS.columns
        ),
    )
    _set_document_clock(warehouse, clock)


def _set_document_clock(warehouse: Warehouse, timestamp: datetime) -> None:
    warehouse.rewrite(
        DOCUMENT_CLOCK,
        lambda _: warehouse.spark.sql(
            f"SELECT {_to_timestamp_literal(timestamp)} AS fetched_at"
        ),
    )


def _to_timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ'{timestamp.isoformat()}'"
