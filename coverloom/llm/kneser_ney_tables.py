"""The models of :mod:`coverloom.llm.kneser_ney` as Spark tables, which may have any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverloom.llm.kneser_ney import DISCOUNT_RANGE, NGRAM_ORDER, SYMBOL_BITS
from coverloom.operators.joins import lookup_join
from coverloom.sources.scratch import materialize

# One entry per order, starting at 1: discounted n-gram probabilities and context backoff weights.
# Each table has one row per ``key``, with a ``values`` map keyed by language.
ModelTables = list[tuple[DataFrame, DataFrame]]


def _ngram_suffix(length: int) -> Column:
    ngram = F.col("gram")
    return (
        ngram
        if length == NGRAM_ORDER
        else ngram.bitwiseAND(2 ** (SYMBOL_BITS * length) - 1)
    )


def _ngram_context(ngram: Column) -> Column:
    return F.shiftrightunsigned(ngram, SYMBOL_BITS)


def _collect_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    values_by_lang = F.map_from_entries(F.collect_list(F.struct("lang", value)))
    return df.groupBy(F.col(key).alias("key")).agg(values_by_lang.alias("values"))


def estimate_model_tables(counts: DataFrame, output_dir: str) -> ModelTables:
    """Estimate models from counts ``n`` by ``lang`` and ``gram``; write them to a new directory."""
    n1, n2 = (F.count_if(F.col("n") == frequency) for frequency in (1, 2))
    min_discount, max_discount = map(F.lit, DISCOUNT_RANGE)
    discount = F.least(
        F.greatest(n1 / F.greatest(n1 + 2 * n2, F.lit(1)), min_discount), max_discount
    )
    # Window partitions are bounded: a context has at most one row per symbol.
    context_window = Window.partitionBy("lang", "context")
    tables = []
    for order in range(NGRAM_ORDER, 0, -1):
        count_expr = F.sum("n") if order == NGRAM_ORDER else F.count("*")
        counts = materialize(
            counts.groupBy("lang", _ngram_suffix(order).alias("gram")).agg(
                count_expr.alias("n")
            )
        )
        discounts = counts.groupBy("lang").agg(discount.alias("discount"))
        ngrams = counts.join(F.broadcast(discounts), "lang")
        ngrams = ngrams.withColumn("context", _ngram_context(F.col("gram")))
        discounted_prob = (F.col("n") - F.col("discount")) / F.sum("n").over(
            context_window
        )
        backoff_weight = F.expr(
            "float(first(discount) * count(*) / sum(n)) AS leftover"
        )
        probs_df = _collect_by_key(
            ngrams.withColumn("share", discounted_prob.cast("float")), "gram", "share"
        )
        backoff_df = _collect_by_key(
            ngrams.groupBy("lang", "context").agg(backoff_weight), "context", "leftover"
        )
        probs_df = materialize(probs_df, f"{output_dir}/shares-{order}")
        tables.insert(
            0, (probs_df, materialize(backoff_df, f"{output_dir}/leftovers-{order}"))
        )
    return tables


def compute_surprisal_table(
    tables: ModelTables, languages: Sequence[str], ngrams: DataFrame
) -> DataFrame:
    """Return each ``gram`` with the per-language surprisal of its last symbol as ``bits``.

    ``ngrams`` must already be deduplicated.
    """
    for order, (probs_df, backoff_df) in enumerate(tables, 1):
        ngrams = _join_model_values(
            ngrams,
            backoff_df,
            _ngram_context(_ngram_suffix(order)),
            order - 1,
            f"left_{order}",
        )
        ngrams = _join_model_values(
            ngrams, probs_df, _ngram_suffix(order), order, f"share_{order}"
        )

    def surprisal(lang: Column) -> Column:
        probability = F.lit(2.0**-SYMBOL_BITS)
        for order in range(1, NGRAM_ORDER + 1):
            probability *= F.coalesce(
                F.try_element_at(f"left_{order}", lang), F.lit(1.0)
            )
            probability += F.coalesce(
                F.try_element_at(f"share_{order}", lang), F.lit(0.0)
            )
        return -F.log2(probability)

    return ngrams.select(
        "gram", F.transform(F.lit(list(languages)), surprisal).alias("bits")
    )


def _join_model_values(
    ngrams: DataFrame, table: DataFrame, key: Column, key_length: int, output_col: str
) -> DataFrame:
    ngrams = ngrams.withColumn("key", key)
    table = table.withColumnRenamed("values", output_col)
    # Few distinct n-grams share all but one symbol, so only shorter join keys can be skewed.
    if key_length < NGRAM_ORDER - 1:
        return lookup_join(ngrams, table, "key", ["gram"]).drop("key")
    return ngrams.join(table, "key", "left").drop("key")
