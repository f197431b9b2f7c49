"""Order-dependent transformations that avoid sending a large group to a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverloom.operators.joins import bloom_filter_condition
from coverloom.operators.skew import (
    transform_with_skew_split,
    get_max_blocks,
    get_min_block_rows,
)
from coverloom.sources.scratch import materialize

SortOrder = Sequence[Column | str]
FirstPerKey = Callable[[DataFrame, Sequence[str], SortOrder], DataFrame]


def first_per_key(rows: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in sort order.

    Spark plans this as a window group limit: each task keeps one row per key before the shuffle,
    so a hot key shuffles at most one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def may_have_duplicate_key(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a Bloom filter condition that matches every row with a duplicate key.

    A few false positives are possible. Only the key columns are read.
    """
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("_copies"))
    return bloom_filter_condition(
        rows, materialize(key_counts.filter("_copies > 1").select(*key))
    )


def first_per_key_in_place(
    rows: DataFrame,
    key: Sequence[str],
    order: SortOrder,
    may_repeat: Column | None = None,
) -> DataFrame:
    """Apply :func:`first_per_key` to wide rows that are cheap to rescan and needed in full.

    Only rows matching ``may_repeat`` are sorted and shuffled. The condition defaults to
    :func:`may_have_duplicate_key`.
    """
    if may_repeat is None:
        may_repeat = may_have_duplicate_key(rows, key)
    deduplicated_df = materialize(first_per_key(rows.filter(may_repeat), key, order))
    return rows.filter(~may_repeat).unionByName(deduplicated_df)


def filter_from_batch_start(
    stored_df: DataFrame, batch_df: DataFrame, position_col: str
) -> DataFrame:
    """Return stored rows at or after the batch's minimum position. The scan skips earlier files."""
    return stored_df.filter(
        F.col(position_col) >= batch_df.agg(F.min(position_col)).scalar()
    )


def top(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, with a 1-based row number ``place`` as the second column."""
    if limit < 0:
        raise ValueError(f"The limit must not be negative, got {limit}.")
    row_number = F.row_number().over(Window.orderBy(*order)).alias("place")
    first_col, *other_cols = rows.columns
    return rows.orderBy(*order).limit(limit).select(first_col, row_number, *other_cols)


def with_global_row_number(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add a 1-based row number ``place`` as the second column, using a distributed sort."""
    first_col, *other_cols = rows.columns
    numbered_df, _ = _number_rows_across_blocks(
        _materialize_sorted_blocks(rows.repartitionByRange(*order), order), F.lit(True)
    )
    return numbered_df.select(first_col, "place", *other_cols)


def with_row_number_where(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Add a gapless, 1-based row number ``place`` to matching rows, in no particular order.

    Returns all rows and the number of rows that match ``condition``.
    """
    return _number_rows_across_blocks(
        _materialize_sorted_blocks(rows, [condition.desc()]), condition
    )


def _number_rows_across_blocks(
    blocks: DataFrame, condition: Column
) -> tuple[DataFrame, int]:
    # One row per partition. Collect it here so each use of the result does not recompute the counts.
    block_stats = (
        blocks.groupBy("_block").agg(F.min("_row"), F.count_if(condition)).collect()
    )
    offsets, total_count = {}, 0
    for block_id, first_row_id, row_count in sorted(block_stats):
        offsets[block_id] = total_count - first_row_id + 1
        total_count += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(block_id, 0)}L"
        for block_id in range(max(offsets, default=0) + 1)
    )
    row_number = F.when(condition, F.expr(f"_row + array({offsets_sql})[_block]"))
    return blocks.withColumn("place", row_number).drop("_block", "_row"), total_count


def range_partition_blocks(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition rows into sorted blocks, adding ``_block`` and ``_row``.

    The number of blocks is capped by :func:`get_max_blocks`.
    """
    spark, rows = rows.sparkSession, materialize(rows)
    num_blocks = min(
        rows.count() // get_min_block_rows(spark) + 2, get_max_blocks(spark)
    )
    return _materialize_sorted_blocks(
        rows.repartitionByRange(num_blocks, *order), order
    )


@dataclass(frozen=True)
class RunningColumns:
    """Window columns to compute per key, each specified as ``{output column: source column}``.

    ``previous`` is the last non-null value before the current row, ``following`` is the next row's
    value (the source must have no nulls), and ``total`` is the running sum through the current row.
    """

    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)
    total: Mapping[str, str] = field(default_factory=dict)


def in_order(
    rows: DataFrame, key: str, order: SortOrder, wanted: RunningColumns
) -> DataFrame:
    """Add running columns per key: :func:`in_blocks` for hot keys, :func:`in_window` otherwise."""
    window_kwargs = {"key": [key], "order": order, "wanted": wanted}
    return transform_with_skew_split(
        rows,
        key,
        partial(in_window, **window_kwargs),
        partial(in_blocks, **window_kwargs),
    )


def in_window(
    rows: DataFrame, key: Sequence[str], order: SortOrder, wanted: RunningColumns
) -> DataFrame:
    """Add running columns using a standard window, which sends all rows of a key to one task."""
    window = Window.partitionBy(*key).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns(
        {
            **{
                name: F.last(source, True).over(preceding_window)
                for name, source in wanted.previous.items()
            },
            **{
                name: F.lead(source).over(window)
                for name, source in wanted.following.items()
            },
            **{
                name: F.sum(F.zeroifnull(source)).over(cumulative_window)
                for name, source in wanted.total.items()
            },
        }
    )


def in_blocks(
    rows: DataFrame, key: Sequence[str], order: SortOrder, wanted: RunningColumns
) -> DataFrame:
    """Add running columns for keys of any size, or over the whole table if ``key`` is empty.

    Rows are range-partitioned into evenly sized blocks and the window is evaluated within each
    block. The results are then combined with the carryover from the key's other blocks.
    """
    blocks = range_partition_blocks(rows, [*key, *order])
    partition_cols = [*key, "_block"]
    join_condition = [F.expr(f"{name} <=> _of_{name}") for name in partition_cols]
    carryover_df = F.broadcast(_compute_block_carryover(blocks, key, wanted))
    joined_df = in_window(blocks, partition_cols, ["_row"], wanted).join(
        carryover_df, join_condition, "left"
    )
    adjusted_cols = {
        **{
            name: F.coalesce(name, f"_in_{name}")
            for name in [*wanted.previous, *wanted.following]
        },
        **{name: F.expr(f"{name} + coalesce(_in_{name}, 0)") for name in wanted.total},
    }
    return joined_df.withColumns(adjusted_cols).drop(
        "_block", "_row", *carryover_df.columns
    )


def _materialize_sorted_blocks(
    partitioned_df: DataFrame, order: SortOrder
) -> DataFrame:
    """Sort each partition and add block and row ids.

    The result is materialized because range boundaries are sampled and may change on recomputation.
    """
    id_cols = {
        "_block": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(partitioned_df.sortWithinPartitions(*order).withColumns(id_cols))


def _compute_block_carryover(
    blocks: DataFrame, key: Sequence[str], wanted: RunningColumns
) -> DataFrame:
    """Compute the values carried into each block for keys that span multiple blocks.

    Only a block's first and last keys can span blocks, so the result has at most two rows per block.
    """
    block_aggregates = blocks.groupBy(*key, "_block").agg(
        *[
            F.expr(f"max_by({source}, _row) FILTER (WHERE {source} IS NOT NULL)").alias(
                name
            )
            for name, source in wanted.previous.items()
        ],
        *[
            F.min_by(source, "_row").alias(name)
            for name, source in wanted.following.items()
        ],
        *[F.sum(source).alias(name) for name, source in wanted.total.items()],
    )
    window = Window.partitionBy(*key).orderBy("_block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return block_aggregates.select(
        *[F.col(name).alias(f"_of_{name}") for name in [*key, "_block"]],
        *[
            F.last(name, True).over(preceding_window).alias(f"_in_{name}")
            for name in wanted.previous
        ],
        *[F.lead(name).over(window).alias(f"_in_{name}") for name in wanted.following],
        *[
            F.sum(name).over(preceding_window).alias(f"_in_{name}")
            for name in wanted.total
        ],
        F.count("*").over(Window.partitionBy(*key)).alias("_parts"),
    ).filter("_parts > 1")
