"""Command-line interface. Run with ``python -m reelmart <command>`` or through ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from inspect import getdoc
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

from reelmart import feeds, model
from reelmart.analytics import box_office, feed_quality, models, people, rankings
from reelmart.loads import (
    checks,
    csv_tables,
    dimensions,
    extraction,
    facts,
    marts,
    merges,
    revenue_files,
    statements,
)
from reelmart.loads.build import (
    QUARANTINE_TABLES,
    BuildOptions,
    build_from_feeds,
    build_from_files,
    fetch_and_build,
    load_staged,
)
from reelmart.plans.catalog import JOBS
from reelmart.runtime import build_session, short_lived_scratch
from reelmart.sources.film_service import FilmService
from reelmart.sources.landing import scan_folder
from reelmart.sources.snapshot import Snapshot
from reelmart.streaming import loads as stream_loads, totals as stream_totals
from reelmart.streaming.batches import read_feed
from reelmart.warehouse import Warehouse

REPORTS = {
    "daily-chart": box_office.daily_chart,
    "runs": box_office.film_runs,
    "decay": box_office.revenue_decay,
    "market-share": box_office.distributor_market_share,
    "genre-shares": box_office.genre_revenue_allocated,
    "genre-trend": box_office.monthly_revenue_trend,
    "top-people": people.top_people,
    "partnerships": people.director_actor_pairs,
    "similar-films": people.similar_films,
    "gaps": feed_quality.reporting_gaps,
    "suspect-days": feed_quality.suspect_takings,
}

# Streams that read typed rows from a landing folder, as (job, input feed, output tables).
FEED_STREAMS = {
    "facts": (
        stream_loads.load_arriving_reports,
        feeds.REVENUE_REPORTS,
        [model.FACT_REVENUE],
    ),
    "members": (
        stream_loads.load_arriving_members,
        feeds.FILM_DOCUMENTS,
        model.MEMBER_DIMENSIONS,
    ),
    "daily-totals": (
        stream_totals.keep_daily_totals,
        feeds.REVENUE_REPORTS,
        [stream_totals.DAILY_TOTALS],
    ),
    "top-titles": (
        stream_totals.keep_weekly_top_titles,
        feeds.REVENUE_REPORTS,
        [stream_totals.WEEKLY_TOP_TITLES],
    ),
}


def fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the film service for the titles in the CSV files and save the raw responses."""
    reports = revenue_files.get_valid_lines(
        revenue_files.parse_files(scan_folder(spark, args.csv))
    )
    requests = extraction.title_requests(
        reports, constants=dict(args.param), order=model.REPORT_ORDER
    )
    responses = extraction.fetch_documents(
        requests, FilmService(args.url), args.responses, args.allowance
    )
    statuses = requests.join(
        extraction.get_request_status(responses).withColumnRenamed(
            "asked_title", "title"
        ),
        "title",
        "left",
    )
    return (
        statuses.fillna({"request_state": "not_asked"})
        .groupBy("request_state")
        .count()
        .orderBy("request_state")
    )


def build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed CSV files and responses into a warehouse; with --url, also fetch metadata for the staged titles."""
    if not args.url:
        return build_from_files(
            spark, args.csv, args.responses, args.warehouse, _get_build_options(args)
        ).row_counts()
    response_source = extraction.make_live_source(FilmService(args.url), args.responses)
    return fetch_and_build(
        spark, args.csv, response_source, args.warehouse, _get_build_options(args)
    ).row_counts()


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load staged data, such as reports ingested by 'stream csv', into the star schema."""
    return load_staged(
        spark, args.warehouse, BuildOptions(forgiving_titles=args.forgiving_titles)
    ).row_counts()


def replace(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite a table from CSV files of any dialect, mapping fields to columns by position."""
    warehouse = Warehouse(spark, args.warehouse)
    spec = model.TABLES_BY_NAME[args.table]
    csv_tables.load_by_position(warehouse, args.csv, spec)
    return warehouse.row_counts([spec, revenue_files.REJECTED_LINES])


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a data folder's typed reports and parsed documents into a new or existing warehouse."""
    snapshot = Snapshot(spark, args.data)
    return build_from_feeds(
        snapshot.reports, snapshot.documents, args.warehouse, _get_build_options(args)
    ).row_counts()


def adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a warehouse from the star schema in a data folder. The folder must remain in place afterwards."""
    return (
        Snapshot(spark, args.data)
        .copy([model.DIM_DATE, *model.LOADED_TABLES], args.warehouse)
        .row_counts()
    )


def retry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess quarantined reports whose missing film or date dimension row is now available."""
    warehouse = _open_existing_warehouse(spark, args)
    if args.widen_calendar:
        dimensions.extend_calendar(
            warehouse,
            warehouse.read(facts.REJECTED_REPORTS).where("reason = 'no_date'"),
        )
    recovered = facts.retry_quarantine(warehouse, args.forgiving_titles)
    return recovered.selectExpr(
        "count(*) AS recovered_reports", "sum(revenue) AS recovered_revenue"
    )


def withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back a named delivery's facts and load the later reports that they had blocked."""
    changes = facts.roll_back_delivery(
        _open_existing_warehouse(spark, args), args.delivery, args.forgiving_titles
    )
    return changes.groupBy("change_kind").count().orderBy("change_kind")


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge revenue corrections, current film attributes or genres from a data folder into the warehouse."""
    warehouse = _open_existing_warehouse(spark, args)
    snapshot = Snapshot(spark, args.data)
    if args.merge == "revenue":
        return (
            merges.merge_revenue_corrections(warehouse, snapshot.reports)
            .groupBy("merge_action")
            .count()
        )
    if args.merge == "films":
        return (
            merges.merge_current_films(warehouse, snapshot.documents)
            .groupBy("merge_action")
            .count()
        )
    return (
        merges.sync_genre_bridge(warehouse, snapshot.documents)
        .groupBy("change_kind")
        .count()
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stream updates from a landing folder into warehouse tables. A restart resumes where the stream stopped."""
    warehouse = (
        _open_existing_warehouse(spark, args)
        if args.stream == "facts"
        else Warehouse(spark, args.warehouse)
    )
    if args.stream == "csv":
        query = stream_loads.stage_landing_files(warehouse, args.landing, args.every)
        tables = [model.STG_REVENUES]
    else:
        job, feed, tables = FEED_STREAMS[args.stream]
        query = job(
            warehouse, read_feed(spark, args.landing, feed), interval=args.every
        )
    query.awaitTermination()
    return warehouse.row_counts(tables)


def rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the titles or genres with the highest revenue."""
    warehouse = _open_existing_warehouse(spark, args)
    if args.ranking == "genres":
        return rankings.top_genres(warehouse, args.genre, args.year, args.top)
    return rankings.top_movies(
        warehouse, args.genre, args.year, args.top, args.count_once
    )


def filters(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the choices for --genre and --year."""
    return rankings.get_filter_options(_open_existing_warehouse(spark, args)).orderBy(
        "filter_name", "sort_no"
    )


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the star schema and quarantine tables."""
    warehouse = _open_existing_warehouse(spark, args)
    quarantine_dfs = {
        spec.name: warehouse.table(spec).read(audit=True) for spec in QUARANTINE_TABLES
    }
    return warehouse.sql(args.statement, dict(args.param), **quarantine_dfs)


def change(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an INSERT, UPDATE or DELETE on a star schema table, unless it would violate a constraint."""
    changed_count = statements.execute(
        _open_existing_warehouse(spark, args), args.statement, dict(args.param)
    )
    return spark.createDataFrame([(changed_count,)], "changed_rows bigint")


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict each film's total gross from its opening week, using a saved model or, with --train, a new one."""
    warehouse = _open_existing_warehouse(spark, args)
    if args.train:
        return _write_and_reload(
            models.predict_gross(warehouse, args.model), args.output
        )
    return _write_and_reload(
        models.score_gross(models.build_opening_features(warehouse), args.model),
        args.output,
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a report from the warehouse."""
    return _write_and_reload(
        REPORTS[args.report](_open_existing_warehouse(spark, args)), args.output
    )


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate all foreign keys in the warehouse and fail on orphan rows."""
    warehouse = _open_existing_warehouse(spark, args)
    return checks.check_foreign_keys(
        warehouse, warehouse.table(checks.ORPHAN_ROWS), purged_names=(), strict=True
    )


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export one denormalized row per fact, partitioned by year, and count the rows in each partition."""
    exported = marts.export_wide_revenue(
        args.target, _open_existing_warehouse(spark, args), args.year
    )
    return exported.groupBy("revenue_year").count().orderBy("revenue_year")


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a table's small files and list the folders that it no longer references."""
    table = _open_existing_warehouse(spark, args).table(
        model.TABLES_BY_NAME[args.table]
    )
    table.compact()
    return spark.createDataFrame(
        [(path,) for path in table.unused_paths()], "unused_folder string"
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job on a data folder without modifying the folder."""
    return _write_and_reload(JOBS[args.name](spark, args.data), args.output)


def _write_and_reload(df: DataFrame, folder: str | None) -> DataFrame:
    if not folder:
        return df
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _get_build_options(args: Namespace) -> BuildOptions:
    return BuildOptions(
        args.delivery, args.strict, args.forgiving_titles, stop_after=args.stop_after
    )


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.table(model.FACT_REVENUE).version:
        raise SystemExit(f"there is no warehouse in {args.warehouse}")
    return warehouse


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


ARGUMENTS = {
    "--warehouse": dict(help="the warehouse folder", required=True),
    "--csv": dict(help="the folder of revenue CSV files", required=True),
    "--responses": dict(
        help="the folder of landed film service responses", required=True
    ),
    "--data": dict(help="a folder of <table>.parquet", required=True),
    "--url": dict(
        help="the film service's address; its key is read from FILM_SERVICE_KEY",
        default="",
    ),
    "--allowance": dict(
        help="ask for this many titles at most, not for all that have no answer yet",
        type=int,
    ),
    "--widen-calendar": dict(
        help="first add the days that reports are waiting for", action="store_true"
    ),
    "--model": dict(help="the model's folder", required=True),
    "--train": dict(
        help="fit the model and save it in its folder, which must be new",
        action="store_true",
    ),
    "delivery": dict(help="the name that the delivery was loaded under"),
    "--param": dict(
        help="NAME=VALUE; may be repeated",
        type=_name_and_value,
        action="append",
        default=[],
    ),
    "--delivery": dict(
        help="a name for exactly this input; a restart then skips the finished steps"
    ),
    "--strict": dict(
        help="fail on bad input instead of quarantining it", action="store_true"
    ),
    "--forgiving-titles": dict(
        help="match titles whatever their dots, outer spaces or case",
        action="store_true",
    ),
    "--stop-after": dict(
        help="end the run early; running again completes it",
        choices=["staging", "dimensions"],
    ),
    "merge": dict(
        help="what to bring up to date", choices=["revenue", "films", "genres"]
    ),
    "stream": dict(help="what to keep current", choices=["csv", *FEED_STREAMS]),
    "--landing": dict(help="the folder in which new files appear", required=True),
    "--every": dict(
        help="how often to look for files, such as '1 minute'; without it, take what is there and end"
    ),
    "ranking": dict(help="what to rank", choices=["movies", "genres"]),
    "--genre": dict(help="keep one genre", default=rankings.ALL),
    "--year": dict(help="keep one year", default=rankings.ALL),
    "--top": dict(
        help="the length of the ranking", type=int, default=rankings.RANKING_LENGTH
    ),
    "--count-once": dict(
        help="count a fact once, not once per genre of its film", action="store_true"
    ),
    "statement": dict(help="SQL in which :name stands for a --param"),
    "report": dict(help="which report", choices=list(REPORTS)),
    "--target": dict(help="the export folder", required=True),
    "table": dict(
        help="a table of the star", choices=list(model.TABLES_BY_NAME), metavar="table"
    ),
    "name": dict(help="one of the jobs below", choices=list(JOBS), metavar="name"),
    "--output": dict(help="a new folder for the whole result, as Parquet"),
}

_LOAD_ARGUMENTS = (
    "--warehouse",
    "--delivery",
    "--strict",
    "--forgiving-titles",
    "--stop-after",
)

COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame], Sequence[str]] = {
    fetch: ("--csv", "--responses", "--url", "--allowance", "--param"),
    build: ("--csv", "--responses", "--url", *_LOAD_ARGUMENTS),
    load: ("--warehouse", "--forgiving-titles"),
    replace: ("table", "--csv", "--warehouse"),
    refresh: ("--data", *_LOAD_ARGUMENTS),
    adopt: ("--data", "--warehouse"),
    retry: ("--warehouse", "--forgiving-titles", "--widen-calendar"),
    withdraw: ("delivery", "--warehouse", "--forgiving-titles"),
    merge: ("merge", "--data", "--warehouse"),
    stream: ("stream", "--landing", "--warehouse", "--every"),
    rank: ("ranking", "--warehouse", "--genre", "--year", "--top", "--count-once"),
    filters: ("--warehouse",),
    sql: ("statement", "--warehouse", "--param"),
    change: ("statement", "--warehouse", "--param"),
    predict: ("--warehouse", "--model", "--train", "--output"),
    report: ("report", "--warehouse", "--output"),
    check: ("--warehouse",),
    export: ("--warehouse", "--target", "--year"),
    compact: ("table", "--warehouse"),
    run: ("name", "--data", "--output"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reelmart", description="Build and query a box-office warehouse on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
        if command is run:
            subparser.formatter_class = RawDescriptionHelpFormatter
            subparser.epilog = "\n\n".join(
                f"{name}\n{indent(getdoc(job), '    ')}" for name, job in JOBS.items()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    with short_lived_scratch():
        args.command(SparkSession.getActiveSession() or build_session(), args).show(
            args.rows, truncate=False
        )
