"""Cost metrics maintained incrementally from the collection's change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverloom.functions.amounts import zero_if_null
from coverloom.operators import outliers
from coverloom.operators.change_feed import (
    document_states,
    snapshot_to_states,
    get_written_documents,
)
from coverloom.operators.joins import lookup_join
from coverloom.schemas import TABLES
from coverloom.session import run_concurrently
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import materialize
from coverloom.sources.store import Draft, Store, Tables, bucket_by
from coverloom.streaming.arrivals import get_latest_updates, get_new_records
from coverloom.streaming.runner import start_merge_stream

DAILY_COSTS = "live_daily_plan_costs"
ANOMALIES = "cost_anomalies"
_DOCUMENTS = "document_costs"
_MEMBERS = "group_members"
_BASELINE = "cost_baseline"
_GROUP_KEY = ["creation_date", "plan_type"]


def start_daily_costs(
    documents: DataFrame, changes: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain cost aggregates of the live documents per creation date and plan type.

    Each group that a batch's documents leave or enter is recomputed from its members, because
    subtracting old values would accumulate rounding errors indefinitely. Costs are stored both by
    document and by group, so that a batch reads only the documents and groups it affects.
    """
    bucket_keys = {
        _DOCUMENTS: "doc_id",
        _MEMBERS: "cost_group",
        DAILY_COSTS: "creation_date",
    }
    for table_name, key in bucket_keys.items():
        store.partitions[table_name] = bucket_by(store.spark, key)
    if _DOCUMENTS not in store.written:
        with store.commit() as tables:
            tables.replace(_DOCUMENTS, _extract_costs(snapshot_to_states(documents)))
            costs_df = tables.read(_DOCUMENTS)
            run_concurrently(
                tables.spark,
                lambda: tables.replace(_MEMBERS, costs_df),
                lambda: tables.replace(DAILY_COSTS, _aggregate_daily_costs(costs_df)),
            )
    return start_merge_stream(
        _extract_costs(document_states(changes)),
        store,
        "daily_costs",
        _merge_batch,
        interval,
    )


def start_anomalies(
    documents: DataFrame, changes: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Log the changed plans whose cost is an outlier for their plan type, once per change.

    Baseline statistics are computed from ``documents`` on the first start and persisted in
    ``store``, so that scores are consistent across restarts.
    """
    if _BASELINE not in store.written:
        totals = outliers.get_typed_plan_totals(documents)
        with store.commit() as tables:
            tables.replace(
                _BASELINE,
                outliers.compute_cost_statistics(totals, "plan_type", "total_cost"),
            )
    changed_totals_df = outliers.get_typed_plan_totals(
        get_written_documents(changes), "change_id"
    )
    return start_merge_stream(
        changed_totals_df, store, "cost_anomalies", _append_anomalies, interval
    )


def read_anomalies(store: Tables) -> DataFrame:
    """Return the anomalies detected so far; empty until the first change is processed."""
    empty_df = get_written_documents(
        create_empty_df(store.spark, TABLES["plan_changes"])
    )
    return store.read(
        ANOMALIES,
        _detect_anomalies(store, outliers.get_typed_plan_totals(empty_df, "change_id")),
    )


def _append_anomalies(tables: Draft, totals: DataFrame) -> None:
    tables.append(
        ANOMALIES,
        get_new_records(
            _detect_anomalies(tables, totals), tables, ANOMALIES, "change_id"
        ),
    )


def _detect_anomalies(tables: Tables, totals: DataFrame) -> DataFrame:
    with_baseline_df = lookup_join(
        totals, tables.read(_BASELINE), "plan_type", ["change_id"], "inner"
    )
    anomalies_df = outliers.filter_by_z_score(
        with_baseline_df, "total_cost", outliers.Z_SCORE_THRESHOLD
    )
    return anomalies_df.select(*totals.columns, "mean_cost", "z_score")


def _extract_costs(states: DataFrame) -> DataFrame:
    return states.select(
        "doc_id",
        "change_id",
        "is_live",
        F.struct(*_GROUP_KEY).alias("cost_group"),
        zero_if_null("plan_cost_shares.deductible").alias("deductible"),
        zero_if_null("plan_cost_shares.copay").alias("copay"),
    )


def _aggregate_daily_costs(documents: DataFrame) -> DataFrame:
    return (
        documents.filter("is_live")
        .select("cost_group.*", "deductible", "copay")
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count("*").alias("total_plans"),
            F.avg("deductible").alias("avg_deductible"),
            F.avg("copay").alias("avg_copay"),
            F.expr("sum(deductible + copay)").alias("total_cost"),
        )
    )


def _merge_batch(tables: Draft, states: DataFrame) -> None:
    updates_df = get_latest_updates(states, tables, _DOCUMENTS, "doc_id", "change_id")
    doc_ids_df = updates_df.select("doc_id")
    new_members_df = updates_df.filter("is_live")
    existing_df = tables.read_near(_DOCUMENTS, updates_df).join(
        doc_ids_df, "doc_id", "left_semi"
    )
    old_members_df = materialize(existing_df.filter("is_live"))
    affected_groups_df = materialize(
        old_members_df.unionByName(new_members_df).select("cost_group").distinct()
    )
    candidates_df = tables.read_near(_MEMBERS, affected_groups_df)
    members_df = lookup_join(
        candidates_df, affected_groups_df, "cost_group", ["doc_id"], "left_semi"
    )
    current_df = members_df.join(doc_ids_df, "doc_id", "left_anti").unionByName(
        updates_df
    )
    group_keys_df = affected_groups_df.select("cost_group.*")
    run_concurrently(
        tables.spark,
        lambda: tables.upsert(_DOCUMENTS, updates_df, ["doc_id"]),
        lambda: tables.upsert(
            _MEMBERS, new_members_df, ["cost_group", "doc_id"], old_members_df
        ),
        lambda: tables.upsert(
            DAILY_COSTS, _aggregate_daily_costs(current_df), _GROUP_KEY, group_keys_df
        ),
    )
