"""Join strategies for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.operators.skew import find_hot_keys
from coverloom.sources.frames import estimate_size_bytes
from coverloom.sources.scratch import materialize

MAX_BROADCAST_BYTES = "spark.coverloom.maxBroadcastBytes"
_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 2**20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key``, using an inner or left-type join.

    The lookup table is broadcast if it is small enough by the planner's estimate or, failing that,
    by its materialized size. Otherwise this falls back to :func:`salted_join`. In that case, inner
    and left semi joins use a Bloom filter to drop most unmatched rows before the shuffle.
    """
    if not can_broadcast(lookup_df):
        lookup_df = materialize(lookup_df)
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    if how in ("inner", "left_semi"):
        df = df.filter(bloom_filter_condition(df, lookup_df.select(key)))
    return salted_join(df, lookup_df, key, salt_cols, how)


def bloom_filter_condition(df: DataFrame, keys_df: DataFrame) -> Column:
    """Build a Bloom filter predicate on ``df`` that is false only for keys not in ``keys_df``.

    Matching is null-safe. The predicate is always true if the key types differ or the filter would
    be saturated at its maximum size.
    """
    key_cols = keys_df.columns
    num_words = keys_df.count() // _KEYS_PER_FILTER_WORD + 1
    if (
        num_words > 8 * _MAX_FILTER_WORDS
        or df.select(key_cols).dtypes != keys_df.dtypes
    ):
        return F.lit(True)
    num_words = min(num_words, _MAX_FILTER_WORDS)
    word_index = F.pmod(F.hash(*key_cols), F.lit(num_words))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({seed}, {', '.join(key_cols)}))" for seed in range(3)
        )
    )
    populated_words = keys_df.groupBy(word_index.alias("id")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    all_words = keys_df.sparkSession.range(num_words).join(
        populated_words, "id", "left"
    )
    word_array = F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"].alias(
        "words"
    )
    bloom_filter = materialize(all_words.agg(word_array)).scalar()
    return F.get(bloom_filter, word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast threshold."""
    max_bytes = int(df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(10 * 2**20)))
    return estimate_size_bytes(df) <= max_bytes


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join like :func:`lookup_join`, for a lookup table known to be too large to broadcast.

    Rows with a hot key are salted by the hash of ``salt_cols``, which should vary among those rows.
    Only the lookup rows for hot keys are replicated.
    """
    hot_keys = materialize(find_hot_keys(df, key))
    if can_broadcast(hot_keys):
        hot_keys = F.broadcast(hot_keys)
    num_salts = F.coalesce("_blocks", F.lit(1))
    row_hash = F.xxhash64(*salt_cols)
    # Null keys never match, so they can go to any partition.
    salt = F.when(F.isnull(key), row_hash).otherwise(F.pmod(row_hash, num_salts))
    salted_df = df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_blocks")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = (
        lookup_df.join(hot_keys, key, "left")
        .withColumn("_salt", all_salts)
        .drop("_blocks")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
