"""Command-line interface with one subcommand per job.

Each command is a function that takes the Spark session; its other parameters become CLI options.
Sources and sinks use the syntax ``[FORMAT=]PATH[,OPTION=VALUE...]``, for example ``/data/plans``,
``json=/data/export`` or ``kafka=,subscribePattern=plan-.*,kafka.bootstrap.servers=host:9092``.
"""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverloom.jobs import cost_analytics, plan_quality, staged_exports
from coverloom.jobs import warehouse as loads
from coverloom.jobs.reports import REPORTS, Filters
from coverloom.jobs.snapshots import write_bulk_edit
from coverloom.operators import bulk_edits, encoding
from coverloom.plans import (
    analytics,
    insights,
    loading,
    quality,
    reports,
    search,
    streams,
    upkeep,
)
from coverloom.plans import requests as request_queries
from coverloom.schemas import TABLES
from coverloom.session import build_session
from coverloom.sources.collection import scan_plans
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.store import Store
from coverloom.streaming import (
    compact_index,
    event_logs,
    event_windows,
    live_costs,
    live_plans,
    node_index,
    service_links,
    summary_index,
    warehouse_sync,
    write_path,
)

_AREAS = (
    analytics,
    insights,
    loading,
    quality,
    reports,
    request_queries,
    search,
    streams,
    upkeep,
)
QUERIES = {
    name: function
    for module in _AREAS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
CONSUMERS = {
    "node-index": (node_index.start, "queue_messages"),
    "summary-index": (summary_index.start, "topic_messages"),
    "compact-index": (compact_index.start, "topic_messages"),
    "counters": (summary_index.start_counters, "topic_messages"),
    "hourly-windows": (event_windows.start, "topic_messages"),
    "live-plans": (live_plans.start, "topic_messages"),
}
FOLLOWERS = {
    "daily-costs": live_costs.start_daily_costs,
    "anomalies": live_costs.start_anomalies,
    "service-links": service_links.start,
}
EDITS = {
    "insert": bulk_edits.insert_plans,
    "replace": bulk_edits.replace_plans,
    "append": bulk_edits.append_services,
    "delete": bulk_edits.delete_plans,
}
_CHOICES = {
    "name": sorted(QUERIES),
    "consumer": CONSUMERS,
    "follower": FOLLOWERS,
    "edit": EDITS,
    "report": REPORTS,
}


def query(
    spark: SparkSession, name: str, data_dir: str, target: Endpoint | None = None
) -> None:
    """Run a predefined query on a directory of tables; show the result or write a new table."""
    _write_or_show(QUERIES[name](spark, data_dir), target)


def analyze_costs(spark: SparkSession, source: Endpoint, target: Endpoint) -> None:
    """Overwrite the four cost analytics tables."""
    cost_analytics.run(spark, source, target)


def grade_plans(
    spark: SparkSession,
    source: Endpoint,
    store: str,
    run_date: date,
    run_id: str | None = None,
) -> None:
    """Validate every plan against the data quality rules and store the results once per run id."""
    plans_df = scan_plans(spark, source)
    plan_quality.validate_collection(
        plans_df, Store(spark, store), run_date, run_id=run_id
    )


def adopt_warehouse(
    spark: SparkSession, source: Endpoint, warehouse: str, also: str | None = None
) -> None:
    """Bootstrap a warehouse from an existing one's keyed dimensions and any tables in --also."""
    table_names = [*loads.KEYED_DIMENSIONS, *(also.split(",") if also else [])]
    existing_tables = {
        name: source.table(name).read(spark, TABLES[loads.IMPORTABLE_TABLES[name]])
        for name in table_names
    }
    loads.import_existing_tables(
        existing_tables, loads.open_warehouse(spark, warehouse)
    )


def clean_facts(spark: SparkSession, warehouse: str) -> None:
    """Quarantine duplicate, superseded and orphaned fact rows."""
    loads.clean_facts(loads.open_warehouse(spark, warehouse))


def warehouse_report(
    spark: SparkSession,
    warehouse: str,
    report: str,
    target: Endpoint | None = None,
    year: int | None = None,
    plan_type: str | None = None,
    status: str | None = None,
    table: str | None = None,
    limit: int | None = None,
) -> None:
    """Run a report on the current warehouse state; show the result or write a new table."""
    table_store = loads.open_warehouse(spark, warehouse)
    if not table_store.written:
        raise FileNotFoundError(f"There is no warehouse in {warehouse}.")
    _write_or_show(
        REPORTS[report](table_store, Filters(year, plan_type, status, table, limit)),
        target,
    )


def nightly_load(
    spark: SparkSession, source: Endpoint, warehouse: str, run_date: date
) -> None:
    """Load the collection into the warehouse, keeping plan history."""
    loads.nightly_load(
        scan_plans(spark, source), loads.open_warehouse(spark, warehouse), run_date
    )


def overwrite_load(spark: SparkSession, source: Endpoint, warehouse: str) -> None:
    """Load the collection into the warehouse, overwriting stored plans."""
    loads.overwrite_load(
        scan_plans(spark, source), loads.open_warehouse(spark, warehouse)
    )


def insert_load(spark: SparkSession, source: Endpoint, warehouse: str) -> None:
    """Insert only the plans that are not already in the warehouse."""
    loads.insert_load(scan_plans(spark, source), loads.open_warehouse(spark, warehouse))


def staged_load(spark: SparkSession, source: Endpoint, warehouse: str) -> None:
    """Stage JSON exports and load the new ones into the warehouse."""
    table_store = loads.open_warehouse(spark, warehouse)
    staged_exports.stage_payloads(
        source.read(spark, TABLES["staged_plans"]), table_store
    )
    staged_exports.load(table_store)


def monthly_service_costs(spark: SparkSession, warehouse: str) -> None:
    """Rebuild the warehouse's monthly service cost aggregate."""
    loads.refresh_monthly_service_costs(loads.open_warehouse(spark, warehouse))


def sync_warehouse(
    spark: SparkSession,
    source: Endpoint,
    feed: Endpoint,
    warehouse: str,
    every: str | None = None,
) -> None:
    """Sync the warehouse from the change feed, after an initial load if the warehouse is new."""
    table_store = loads.open_warehouse(spark, warehouse)
    warehouse_sync.run_initial_load(scan_plans(spark, source), table_store)
    warehouse_sync.start(
        _read_stream(spark, feed, "plan_changes"), table_store, every
    ).awaitTermination()


def bulk_edit(
    spark: SparkSession, edit: str, source: Endpoint, requests: Endpoint, target: str
) -> None:
    """Apply all requests of one type as a single batch and write the results to a new directory."""
    requests_df = requests.read(spark, TABLES["plan_requests"])
    write_bulk_edit(EDITS[edit](scan_plans(spark, source), requests_df), target)


def apply_requests(
    spark: SparkSession,
    source: Endpoint,
    feed: Endpoint,
    store: str,
    queue_sink: Endpoint | None = None,
    compact_sink: Endpoint | None = None,
    full_sink: Endpoint | None = None,
    every: str | None = None,
) -> None:
    """Apply a stream of requests to the collection and publish the changes."""
    sinks_by_encoder = {
        encoding.queue_messages: queue_sink,
        encoding.compact_events: compact_sink,
        encoding.full_events: full_sink,
    }
    publishers = [
        write_path.Publisher(encoder, sink)
        for encoder, sink in sinks_by_encoder.items()
        if sink
    ]
    table_store = Store(spark, store)
    write_path.bootstrap_collection(scan_plans(spark, source), table_store)
    requests_df = _read_stream(spark, feed, "plan_requests")
    write_path.start(requests_df, table_store, publishers, every).awaitTermination()


def route(
    spark: SparkSession,
    topics: Endpoint,
    queue: Endpoint,
    sink: Endpoint,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Decode topic and queue messages into a single change log."""
    event_logs.start_routing(
        spark, topics, queue, sink, checkpoint, every
    ).awaitTermination()


def consume(
    spark: SparkSession,
    consumer: str,
    feed: Endpoint,
    store: str,
    every: str | None = None,
) -> None:
    """Consume queue or topic messages to update an index or live metrics."""
    start_consumer, like_table = CONSUMERS[consumer]
    start_consumer(
        _read_stream(spark, feed, like_table), Store(spark, store), every
    ).awaitTermination()


def follow(
    spark: SparkSession,
    follower: str,
    source: Endpoint,
    feed: Endpoint,
    store: str,
    every: str | None = None,
) -> None:
    """Maintain metrics on the collection from its snapshot and change feed."""
    plans_df = scan_plans(spark, source)
    changes_df = _read_stream(spark, feed, "plan_changes")
    FOLLOWERS[follower](
        plans_df, changes_df, Store(spark, store), every
    ).awaitTermination()


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact each table of an idle store into one directory and list the directories in use."""
    table_store = Store(spark, store)
    table_store.compact()
    print(*table_store.folders_in_use(), sep="\n")


COMMANDS: Sequence[Callable[..., None]] = (
    query,
    analyze_costs,
    grade_plans,
    adopt_warehouse,
    clean_facts,
    warehouse_report,
    nightly_load,
    overwrite_load,
    insert_load,
    staged_load,
    monthly_service_costs,
    sync_warehouse,
    bulk_edit,
    apply_requests,
    route,
    consume,
    follow,
    compact_store,
)


def endpoint(text: str) -> Endpoint:
    """Parse ``[FORMAT=]PATH[,OPTION=VALUE...]``. Option values may contain commas."""
    location, *raw_options = re.split(r",(?=[\w.]+=)", text)
    format_name, path = re.fullmatch(r"(?:([\w.]+)=)?(.*)", location).groups()
    options = dict(option.split("=", 1) for option in raw_options)
    return Endpoint(path or None, format_name or "parquet", options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Job errors propagate and terminate the process."""
    options = vars(_parser().parse_args(argv))
    options.pop("command")(build_session(), **options)


def _parser() -> argparse.ArgumentParser:
    converters = {Endpoint: endpoint, date: date.fromisoformat, int: int}
    converters |= {
        arg_type | None: converter for arg_type, converter in converters.items()
    }
    parser = argparse.ArgumentParser(prog="coverloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converters.get(parameter.annotation, str),
                required=parameter.default is parameter.empty,
                choices=_CHOICES.get(parameter.name),
            )
    return parser


def _write_or_show(df: DataFrame, target: Endpoint | None) -> None:
    if target:
        target.create(df)
    else:
        df.show(50, truncate=40)


def _read_stream(spark: SparkSession, feed: Endpoint, like_table: str) -> DataFrame:
    return feed.stream(spark, TABLES[like_table])
