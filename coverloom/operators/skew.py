"""Data skew handling: detection of hot keys, which have enough rows to cause straggler tasks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.session import run_concurrently
from coverloom.sources.frames import union_all

Transform = Callable[[DataFrame], DataFrame]

MIN_BLOCK_ROWS = "spark.coverloom.minBlockRows"
# Blocks are hash-partitioned, so several per partition are needed to balance partition sizes.
_BLOCKS_PER_PARTITION = 4
# Sampling this many rows from a minimum-size block estimates its size to within about 10%.
_SAMPLES_PER_BLOCK = 100


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the minimum block size in rows, up to which splitting is not worthwhile."""
    return int(spark.conf.get(MIN_BLOCK_ROWS, "10000"))


def get_max_blocks(spark: SparkSession) -> int:
    """Return the number of equal-sized blocks that a large table is split into."""
    return _BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that span more than one block, with their block count in ``_blocks``.

    There are fewer than :func:`get_max_blocks` hot keys, regardless of table size. Counts are
    estimated from a sample, which is sufficient because they only affect how work is distributed.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_BLOCK / get_min_block_rows(spark))
    sample_df = df.select(key).sample(fraction, seed=0)
    key_counts_df = sample_df.groupBy(key).agg((F.count("*") / fraction).alias("count"))
    block_rows = F.greatest(
        F.sum("count") / get_max_blocks(spark), F.lit(get_min_block_rows(spark))
    )
    num_blocks = F.ceil(F.col("count") / key_counts_df.agg(block_rows).scalar())
    return key_counts_df.select(key, num_blocks.alias("_blocks")).filter("_blocks > 1")


def transform_with_skew_split(
    df: DataFrame, key: str, default_fn: Transform, hot_key_fn: Transform
) -> DataFrame:
    """Apply ``hot_key_fn`` to rows with hot keys and the cheaper ``default_fn`` to the rest."""
    hot_keys = [value for (value,) in find_hot_keys(df, key).select(key).collect()]
    if not hot_keys:
        return default_fn(df)
    is_non_null_hot = F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    is_hot = F.when(F.isnull(key), None in hot_keys).otherwise(is_non_null_hot)
    results = run_concurrently(
        df.sparkSession,
        lambda: default_fn(df.filter(~is_hot)),
        lambda: hot_key_fn(df.filter(is_hot)),
    )
    return union_all(results)
