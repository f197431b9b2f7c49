"""Resample sources to target weights without sorting the documents.

Each document gets a hash-based sample key (``draw``). A source is repeated in full as many times as
fits its token target, and documents whose key is below a threshold get one extra copy. The
threshold comes from a histogram of token counts by source and hash bucket, in which only the
boundary bucket is refined. All budgets share the same keys, so a smaller mix is always a subset of
a larger one.

A null source is treated as its own source, and a null text has no tokens. Rows with the same id and
text get the same key and the same number of copies. Empty input yields an empty plan and mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverloom.operators.joins import lookup_join
from coverloom.operators.ordering import with_global_row_number
from coverloom.sources.frames import union_all
from coverloom.sources.scratch import leaving_only_result, materialize

MAX_REPEATS = 3

_SAMPLE_KEY_BITS = 60
_BUCKET_BITS = 10


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("origin")


def _sample_key(seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(doc_hash, 64 - _SAMPLE_KEY_BITS).alias("draw")


def compute_document_stats(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, token count (``size``) and sample key (``draw``).

    Tokens are delimited by whitespace.
    """
    token_count = F.regexp_count("text", F.lit(r"\S+"))
    size = F.zeroifnull(token_count).cast("bigint").alias("size")
    return materialize(documents.select("doc_id", "source", size, _sample_key(seed)))


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources in code point order, nulls last."""
    sources = with_global_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source", F.lit(list(weight_cycle))[weight_index].alias("weight")
    )


@leaving_only_result
def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Compute ``source_size``, ``target``, ``whole`` and ``threshold`` per budget and source.

    ``whole`` is the number of full repeats of the source. ``sizes`` is the output of
    :func:`compute_document_stats`, and ``weights`` has ``source`` and ``weight`` columns; sources
    without a positive weight are not sampled. A budget is a fraction of the total token count. Each
    target is capped at ``max_repeats`` times the source size, and the excess is redistributed to
    the other sources by weight.
    """
    doc_stats = sizes.select(_source_join_key(), "size", "draw")
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_stats.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = union_all(
        _compute_token_targets(sources, budget, max_repeats) for budget in set(budgets)
    )
    targets = targets.selectExpr(
        "*",
        "bigint(round(target)) div greatest(source_size, 1) AS whole",
        "bigint(round(target)) % greatest(source_size, 1) AS missing",
    )
    return targets.join(
        _compute_sampling_thresholds(doc_stats, targets), ["origin", "budget"], "left"
    ).select(
        "budget",
        "origin.source",
        "source_size",
        "target",
        "whole",
        F.zeroifnull("threshold").alias("threshold"),
    )


def _compute_token_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute targets by raising the tokens per unit weight until uncapped sources fill the budget."""
    max_tokens = F.col("source_size") * max_repeats
    tokens_per_weight = 0.0
    while True:
        is_uncapped = F.col("weight") * tokens_per_weight < max_tokens
        remaining_tokens = F.sum("source_size") * budget - F.sum(
            F.when(is_uncapped, 0).otherwise(max_tokens)
        )
        (next_tokens_per_weight,) = sources.agg(
            F.try_divide(remaining_tokens, F.sum(F.when(is_uncapped, F.col("weight"))))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            target = F.least(F.col("weight") * tokens_per_weight, max_tokens).alias(
                "target"
            )
            budget_col = F.lit(float(budget)).alias("budget")
            return sources.select("origin", budget_col, "source_size", target)
        tokens_per_weight = next_tokens_per_weight


def _compute_sampling_thresholds(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the sample key cutoff that best approximates each target's ``missing`` token count."""
    pending = targets.filter("missing > 0").selectExpr(
        "struct(origin, 0L AS bucket) AS cell", "budget", "missing"
    )
    thresholds = []
    for shift in range(_SAMPLE_KEY_BITS, 0, -_BUCKET_BITS):
        cell = F.struct("origin", F.shiftright("draw", shift).alias("bucket"))
        doc_stats = doc_stats.withColumn("cell", cell)
        if thresholds:
            pending_cells = pending.select("cell").distinct()
            doc_stats = materialize(
                lookup_join(doc_stats, pending_cells, "cell", ["draw"], "left_semi")
            )
        boundary_buckets = materialize(
            _token_histogram(doc_stats, shift - _BUCKET_BITS)
            .join(pending, "cell")
            .withColumn("missing", F.col("missing") - F.col("before"))
            .filter("missing >= 0 AND missing < tokens")
        )
        thresholds.append(
            boundary_buckets.filter("low = high").selectExpr(
                "cell.origin", "budget", "low + int(2 * missing > tokens) AS threshold"
            )
        )
        pending = boundary_buckets.filter("low < high").selectExpr(
            "struct(cell.origin AS origin, bucket) AS cell", "budget", "missing"
        )
        if pending.isEmpty():
            break
    return union_all(thresholds)


def _token_histogram(doc_stats: DataFrame, shift: int) -> DataFrame:
    buckets = doc_stats.groupBy(
        "cell", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    running_total = F.sum("tokens").over(Window.partitionBy("cell").orderBy("bucket"))
    return buckets.withColumn("before", running_total - F.col("tokens"))


def with_copies(df: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have ``source`` and ``draw``."""
    budget_plan = plan.filter(F.col("budget") == budget).select(
        _source_join_key(), "source_size", "target", "whole", "threshold"
    )
    joined = lookup_join(
        df.select("*", _source_join_key()), budget_plan, "origin", ["draw"]
    )
    copies = F.expr("whole + int(draw < threshold)")
    return joined.withColumn("copies", copies).drop("origin", "whole", "threshold")


def mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Resample ``documents`` to the source weights, emitting one full row per sampled copy."""
    plan = plan_mix(
        compute_document_stats(documents, seed), weights, [budget], max_repeats
    )
    keyed_rows = documents.select(
        "source", _sample_key(seed), F.struct("*").alias("row")
    )
    sampled = with_copies(keyed_rows, plan, budget).filter("copies > 0")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
