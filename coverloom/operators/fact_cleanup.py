"""Identify orphaned, superseded and duplicate facts left by repeated loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverloom.operators.joins import lookup_join


def get_latest_writes(
    plans: DataFrame, plan_facts: DataFrame, service_facts: DataFrame
) -> DataFrame:
    """Return the latest write of each stored plan version that has facts.

    The ``last`` struct holds the write's timestamp and its highest plan ``fact_key``.
    """
    writes = plan_facts.select("plan_key", "created_at", "fact_key").unionByName(
        service_facts.select("plan_key", "created_at"), allowMissingColumns=True
    )
    latest_writes = writes.groupBy("plan_key").agg(
        F.max(F.struct("created_at", "fact_key")).alias("last")
    )
    return latest_writes.join(plans, "plan_key", "left_semi")


def with_cleanup_outcome(
    facts: DataFrame, latest_writes: DataFrame, one_per_version: bool
) -> DataFrame:
    """Add an ``outcome`` column with the first of these values that applies to each fact.

    - ``orphan``: its plan version is not in the dimension.
    - ``superseded``: its plan version has a later write.
    - ``duplicate``: ``one_per_version`` is set and the same write has a higher ``fact_key``.
    - ``kept``: none of the above.
    """
    outcome = f"""CASE
        WHEN last IS NULL THEN 'orphan'
        WHEN created_at < last.created_at THEN 'superseded'
        WHEN {one_per_version} AND fact_key < last.fact_key THEN 'duplicate'
        ELSE 'kept' END AS outcome"""
    return lookup_join(facts, latest_writes, "plan_key", ["fact_key"]).selectExpr(
        *facts.columns, outcome
    )
