"""Replay a request log in order, so each request sees the effects of earlier ones.

Only determining which writes apply requires a sequential scan, which is handled by
:mod:`coverloom.operators.write_sequences`. Request bodies are validated before the scan. Afterwards,
reads and writes that can never apply are resolved from the preceding state, and the documents are
reconstructed with a join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.plan import plan_struct
from coverloom.operators.ordering import RunningColumns, first_per_key, in_order
from coverloom.operators.requests import (
    WRITE_METHODS,
    deduplicate_by_plan_id,
    find_plans,
    new_doc_id,
    parse_requests,
)
from coverloom.operators.skew import get_min_block_rows
from coverloom.operators.write_sequences import resolve_writes
from coverloom.schemas import SNAPSHOT_POSITION
from coverloom.sources.frames import union_all
from coverloom.sources.scratch import materialize

_REQUEST_COLUMNS = ["target_id", "request_id", "http_method", "etag"]
_BASE_KEY = ["target_id", "base_id"]
_IS_REQUEST = f"request_id > {SNAPSHOT_POSITION}"
_IS_WRITE_CANDIDATE = f"""is_valid AND target_id IS NOT NULL AND http_method IN {WRITE_METHODS}
    AND (etag IS NOT NULL OR http_method IN ('POST', 'DELETE'))"""
_APPLIED_OUTCOME = """CASE http_method
    WHEN 'POST' THEN 'created' WHEN 'DELETE' THEN 'deleted' ELSE 'updated' END"""


@dataclass(frozen=True)
class ReplayResult:
    """A replayed request log, with each write resolved as applied or not applied."""

    documents: DataFrame
    requests: DataFrame
    writes: DataFrame
    decisions: DataFrame

    def rejected(self) -> DataFrame:
        """Return the requests that failed validation, with their body and violations."""
        return self.requests.filter("NOT is_valid").drop("is_valid", "plan")

    def outcomes(self) -> DataFrame:
        """Return each request's outcome and the resulting link count of its target plan."""
        resolved_writes = self.decisions.selectExpr(
            *_REQUEST_COLUMNS,
            "true AS is_valid",
            "is_applied",
            "struct(tag, services_count) AS state",
        )
        other_requests = self.requests.filter(f"NOT ({_IS_WRITE_CANDIDATE})").select(
            *_REQUEST_COLUMNS, "is_valid"
        )
        running_cols = RunningColumns(previous={"before": "state"})
        timeline = in_order(
            union_all([resolved_writes, other_requests]),
            "target_id",
            ["request_id"],
            running_cols,
        )
        request_states = timeline.filter(_IS_REQUEST).withColumn(
            "state", F.coalesce("state", "before")
        )
        return request_states.selectExpr(
            "request_id",
            "target_id",
            f"""CASE
                WHEN http_method NOT IN {("GET", *WRITE_METHODS)} THEN 'unsupported'
                WHEN NOT is_valid THEN 'invalid'
                WHEN is_applied THEN {_APPLIED_OUTCOME}
                WHEN http_method = 'POST' THEN 'already_exists'
                WHEN state.tag IS NULL THEN 'not_found'
                WHEN http_method = 'GET' THEN if(etag = state.tag, 'not_modified', 'modified')
                ELSE 'precondition_failed' END AS outcome""",
            "state.services_count",
        )

    def changes(self) -> DataFrame:
        """Return each applied write with the resulting ``plan``, or the removed plan for a delete."""
        return self._built(self._applied())

    def changed_ids(self) -> DataFrame:
        """Return the ``object_id`` of every plan changed by a request."""
        return self._applied().selectExpr("target_id AS object_id").distinct()

    def changed_documents(self, changes: DataFrame) -> DataFrame:
        """Return the latest document for each plan in :meth:`changes`, excluding deleted plans."""
        latest_changes = first_per_key(changes, ["target_id"], [F.desc("request_id")])
        inserts = self._with_bodies(
            self.decisions.filter("is_applied AND http_method = 'POST'")
        )
        doc_ids = inserts.groupBy("target_id").agg(
            F.expr("max_by(doc_id, request_id) AS doc_id")
        )
        upserts = latest_changes.filter("outcome <> 'deleted'")
        return upserts.join(doc_ids, "target_id").select("doc_id", "plan.*")

    def snapshot(self) -> DataFrame:
        """Return the collection after the last request, with one document per plan id."""
        unchanged_df = deduplicate_by_plan_id(self.documents).join(
            self.changed_ids(), "object_id", "left_anti"
        )
        latest_writes = first_per_key(
            self._applied(), ["target_id"], [F.desc("request_id")]
        )
        return self.changed_documents(self._built(latest_writes)).unionByName(
            unchanged_df
        )

    def _applied(self) -> DataFrame:
        return self.decisions.filter(f"is_applied AND {_IS_REQUEST}")

    def _with_bodies(self, decisions: DataFrame) -> DataFrame:
        join_keys = ["target_id", "request_id"]
        bodies = self.writes.select(*join_keys, "doc_id", "plan")
        return bodies.join(decisions.select(*join_keys, "base_id", "added"), join_keys)

    def _built(self, applied_writes: DataFrame) -> DataFrame:
        """Reconstruct the resulting plan for the given applied writes only.

        One aggregation collects all links appended to each base version, in order, which amounts
        to a single document. Each write then takes the prefix that existed at that point. The
        writes for a base are salted into buckets with roughly equal numbers of links to copy.
        """
        spark = applied_writes.sparkSession
        base_and_append_writes = self.decisions.filter(
            "is_applied AND (request_id = base_id OR size(added) > 0)"
        )
        added_links_sql = (
            "transform(added, place -> plan.linked_plan_services[place]) AS links"
        )
        appends_sql = f"collect_list(struct(request_id, {added_links_sql})) FILTER (WHERE size(added) > 0)"
        base_plans = (
            self._with_bodies(base_and_append_writes)
            .groupBy(*_BASE_KEY)
            .agg(
                F.min_by("plan", "request_id").alias("base"),
                F.expr(f"flatten(sort_array({appends_sql}).links) AS appended"),
            )
        )
        bucket_sql = f"bigint(services_count) * services_count div {2 * get_min_block_rows(spark)}"
        salted_writes = applied_writes.withColumn(
            "part", F.expr(f"xxhash64(stretch, {bucket_sql})")
        )
        replicated_bases = base_plans.join(
            salted_writes.select(*_BASE_KEY, "part").distinct(), _BASE_KEY
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        repartitioned_writes = salted_writes.repartition(
            num_partitions, *_BASE_KEY, "part"
        )
        joined_df = repartitioned_writes.join(
            replicated_bases.hint("merge"), [*_BASE_KEY, "part"]
        )
        outcome = F.expr(_APPLIED_OUTCOME).alias("outcome")
        return joined_df.select(
            "request_id", "received_at", "target_id", outcome, _reconstruct_plan()
        )


def replay_requests(documents: DataFrame, requests: DataFrame) -> ReplayResult:
    """Replay ``requests`` in ascending ``request_id`` order against the plans in ``documents``."""
    return replay_parsed_requests(documents, materialize(parse_requests(requests)))


def replay_parsed_requests(
    documents: DataFrame, parsed_requests: DataFrame
) -> ReplayResult:
    """Like :func:`replay_requests`, for requests that are already parsed and materialized."""
    initial_writes = materialize(
        _to_initial_writes(find_plans(documents, parsed_requests.select("target_id")))
    )
    writes = union_all(
        [
            initial_writes,
            parsed_requests.filter(_IS_WRITE_CANDIDATE).withColumn(
                "doc_id", new_doc_id()
            ),
        ]
    )
    return ReplayResult(documents, parsed_requests, writes, resolve_writes(writes))


def _to_initial_writes(documents: DataFrame) -> DataFrame:
    """Convert existing plans to synthetic POSTs that precede all requests."""
    return documents.select(
        F.col("object_id").alias("target_id"),
        F.lit(SNAPSHOT_POSITION).alias("request_id"),
        F.lit("POST").alias("http_method"),
        "doc_id",
        plan_struct().alias("plan"),
    )


def _reconstruct_plan() -> Column:
    """Extend ``base`` with ``appended`` links up to ``services_count``, or all of them for a delete."""
    base_links_sql = "coalesce(base.linked_plan_services, array())"
    append_count_sql = (
        f"coalesce(services_count - size({base_links_sql}), size(appended))"
    )
    links_sql = f"if({append_count_sql} = 0, base.linked_plan_services, {base_links_sql} || slice(appended, 1, {append_count_sql}))"
    return (
        F.col("base").withField("linked_plan_services", F.expr(links_sql)).alias("plan")
    )
