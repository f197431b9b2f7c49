"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest per-character cross-entropy. It is rejected if
that cross-entropy is still higher than that of nearly all held-out texts in the language.

Models too large to broadcast are stored in tables. In that case only the surprisals of frequent
n-grams are broadcast, and the remaining n-grams are joined to the tables, with the same result.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.functions.text import digest
from coverloom.llm.arrays import to_list_array, chunk_batches, chunk_slices
from coverloom.llm.documents import row_hash, unpack_row_columns
from coverloom.llm.kneser_ney import (
    CharacterModel,
    extract_char_ngrams,
    estimate_model,
    compute_surprisal,
    build_symbol_table,
)
from coverloom.llm.kneser_ney_tables import (
    ModelTables,
    estimate_model_tables,
    compute_surprisal_table,
)
from coverloom.operators.joins import lookup_join
from coverloom.sources.scratch import (
    leaving_only_result,
    materialize,
    temporary_work_tables,
    new_work_path,
)

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "struct<lang: string, score: double, cross_entropy: double, rejected: boolean>"
)
_SLICE_BYTES = 2**21
_HOLDOUT_MODULUS = 10
_BINS_PER_BIT = 32


class StoredModels(NamedTuple):
    """Models stored in work tables, with precomputed surprisals for the ``frequent`` n-grams.

    ``bits`` holds those surprisals, one row per language.
    """

    tables: ModelTables
    frequent: np.ndarray
    bits: np.ndarray


class LanguageModels(NamedTuple):
    """Sorted languages, their models, and their cross-entropy rejection thresholds."""

    languages: Sequence[str]
    models: Sequence[CharacterModel] | StoredModels
    limits: Sequence[float]


def fit_language_models(
    labelled_df: DataFrame,
    false_rejection: float = 0.005,
    min_margin_bits: float = 1.0,
    max_grams: int = 2_000_000,
) -> LanguageModels:
    """Fit one model per language on all rows that have a ``lang`` and a ``text`` with letters.

    A 10% holdout set is scored by models trained on the remaining texts. A language's rejection
    threshold is the ``1 - false_rejection`` quantile of its holdout cross-entropies, and at least
    ``min_margin_bits`` above their median. A language without holdout texts falls back to the
    highest threshold of the others, if any. The final models use all counts from all texts.
    ``max_grams`` caps the number of n-grams collected and broadcast, and does not affect results.
    """
    texts = labelled_df.select(
        F.col("lang").cast("string").alias("lang"),
        (F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0).alias("held_back"),
        F.make_valid_utf8("text").alias("text"),
    ).where("lang IS NOT NULL")
    spark = labelled_df.sparkSession
    model_dir = new_work_path(spark)
    with temporary_work_tables(spark):
        counts = _count_ngrams(texts)
        calibration_models = _estimate_models(
            counts.where("NOT held_back"), max_grams, new_work_path(spark)
        )
        histograms = _cross_entropy_histogram(
            texts.where("held_back"), calibration_models
        )
        del calibration_models
        final_models = _estimate_models(counts, max_grams, model_dir)
    thresholds = {
        lang: max(
            _histogram_quantile(bins, 1 - false_rejection),
            _histogram_quantile(bins, 0.5) + min_margin_bits,
        )
        for lang, bins in histograms.groupby("lang")
    }
    max_threshold = max(thresholds.values(), default=np.inf)
    return final_models._replace(
        limits=[thresholds.get(lang, max_threshold) for lang in final_models.languages]
    )


def _count_ngrams(texts: DataFrame) -> DataFrame:
    partial_counts = texts.mapInArrow(
        _count_batch_ngrams, "lang string, held_back boolean, gram bigint, n bigint"
    )
    return materialize(
        partial_counts.groupBy("lang", "held_back", "gram").agg(F.sum("n").alias("n"))
    )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_table = build_symbol_table()
    for batch in batches:
        labels = batch.select(["lang", "held_back"])
        for row_indices in (
            labels.to_pandas().groupby(labels.schema.names).indices.values()
        ):
            texts = batch["text"].take(row_indices)
            chunk_counts = [
                pd.Series(
                    extract_char_ngrams(texts[chunk], symbol_table).values
                ).value_counts(sort=False)
                for chunk in chunk_slices(texts, _SLICE_BYTES)
            ]
            counts = pd.concat(chunk_counts).groupby(level=0).sum()
            yield (
                labels.take(np.full(len(counts), row_indices[0]))
                .append_column(
                    "gram", pa.array(counts.index.to_numpy(np.uint64).view(np.int64))
                )
                .append_column("n", pa.array(counts.to_numpy(np.int64)))
            )


def _estimate_models(
    counts: DataFrame, max_grams: int, model_dir: str
) -> LanguageModels:
    if counts.count() > max_grams:
        return _estimate_stored_models(counts, max_grams, model_dir)
    models = {
        lang: estimate_model(
            lang_counts.gram.to_numpy().view(np.uint64), lang_counts.n.to_numpy()
        )
        for lang, lang_counts in counts.toArrow().to_pandas().groupby("lang")
    }
    return LanguageModels(list(models), list(models.values()), [np.inf] * len(models))


def _estimate_stored_models(
    counts: DataFrame, max_grams: int, model_dir: str
) -> LanguageModels:
    languages = sorted(lang for (lang,) in counts.select("lang").distinct().collect())
    tables = estimate_model_tables(counts, model_dir)
    frequent_ngrams = _select_frequent_ngrams(counts, max_grams // len(languages))
    scored = compute_surprisal_table(tables, languages, frequent_ngrams).toArrow()
    surprisals = (
        pc.list_flatten(scored["bits"]).to_numpy().reshape(-1, len(languages)).T.copy()
    )
    stored_models = StoredModels(tables, scored["gram"].to_numpy(), surprisals)
    return LanguageModels(languages, stored_models, [np.inf] * len(languages))


def _select_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` top n-grams, as broadcasting these shrinks the join the most."""
    totals = materialize(counts.groupBy("gram").agg(F.sum("n").alias("n")))
    bins = (
        totals.groupBy("n")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("n", ascending=False)
    )
    excluded_counts = bins.n[bins["count"].cumsum() > limit]
    return totals.where(F.col("n") > int(max(excluded_counts, default=0))).select(
        "gram"
    )


def _cross_entropy_histogram(texts: DataFrame, models: LanguageModels) -> pd.DataFrame:
    """Build a per-language cross-entropy histogram of the correctly classified texts."""
    predictions = _with_prediction(texts, "lang", models)
    upper_edge = F.ceil(F.col("guess.cross_entropy") * _BINS_PER_BIT) / _BINS_PER_BIT
    entropy_bin = F.when(F.col("guess.lang") == F.col("lang"), upper_edge).alias("bits")
    return (
        predictions.groupBy("lang", entropy_bin)
        .count()
        .toArrow()
        .to_pandas()
        .dropna()
        .sort_values("bits")
    )


def _histogram_quantile(bins: pd.DataFrame, quantile: float) -> float:
    reaches_quantile = bins["count"].cumsum() >= quantile * bins["count"].sum()
    return float(bins.bits[reaches_quantile].iloc[0])


def _with_prediction(rows: DataFrame, column: str, models: LanguageModels) -> DataFrame:
    """Return each row's ``column`` and the prediction for its text as ``guess``."""
    if not isinstance(models.models, StoredModels):
        return rows.select(
            column, _predict_with_broadcast(rows.sparkSession, models).alias("guess")
        )
    keyed_df = rows.select(column, _text_key())
    return lookup_join(
        keyed_df, _predict_with_join(rows, models), "text_key", [column]
    ).drop("text_key")


def _text_key() -> Column:
    return digest(F.coalesce("text", F.lit(""))).alias("text_key")


def _predict_with_broadcast(spark: SparkSession, models: LanguageModels) -> Column:
    broadcast_models = spark.sparkContext.broadcast(tuple(models))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_models = LanguageModels(*broadcast_models.value)
        symbol_table = build_symbol_table()
        for texts in batches:
            chunks = chunk_slices(texts, _SLICE_BYTES)
            yield pa.concat_arrays(
                [
                    _predict_batch(texts[chunk], local_models, symbol_table)
                    for chunk in chunks
                ]
            )

    return predict(F.make_valid_utf8("text"))


def _predict_batch(
    texts: pa.Array, models: LanguageModels, symbol_table: np.ndarray
) -> pa.Array:
    ngrams, offsets = extract_char_ngrams(texts, symbol_table)
    lengths = np.diff(offsets)
    has_letters = lengths > 0
    encoded = pc.dictionary_encode(pa.array(ngrams))
    distinct_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    total_bits = np.zeros((len(texts), max(len(models.models), 1)))
    for lang_index, model in enumerate(models.models):
        surprisals = compute_surprisal(model, distinct_ngrams)[indices]
        total_bits[has_letters, lang_index] = np.add.reduceat(
            surprisals, offsets[:-1][has_letters]
        )
    return _build_predictions(total_bits, lengths, models.languages, models.limits)


def _build_predictions(
    total_bits: np.ndarray,
    lengths: np.ndarray,
    languages: Sequence[str],
    thresholds: Sequence[float],
) -> pa.Array:
    has_letters = lengths > 0
    is_classified = has_letters & bool(languages)
    best_index = np.where(is_classified, total_bits.argmin(axis=1), len(languages))
    min_bits = total_bits.min(axis=1)
    cross_entropy = min_bits / np.maximum(lengths, 1)
    return pa.record_batch(
        {
            "lang": pa.array([*languages, UNDETERMINED]).take(best_index),
            "score": is_classified
            / np.exp2(min_bits[:, None] - total_bits).sum(axis=1),
            "cross_entropy": pa.array(cross_entropy, mask=~is_classified),
            "rejected": ~has_letters
            | (cross_entropy > np.array([*thresholds, np.inf])[best_index]),
        }
    ).to_struct_array()


@leaving_only_result
def _predict_with_join(rows: DataFrame, models: LanguageModels) -> DataFrame:
    """Return one prediction, as ``guess``, per distinct ``text_key``."""
    languages, stored_models, thresholds = models
    texts = _score_frequent_ngrams(rows, stored_models)
    texts = materialize(texts.withColumn("id", F.monotonically_increasing_id()))
    rare_ngrams = texts.select("id", F.explode("rare").alias("gram"))
    scored = compute_surprisal_table(
        stored_models.tables,
        languages,
        materialize(rare_ngrams.select("gram").distinct()),
    )
    sums = F.array(*[F.sum(F.col("bits")[i]) for i in range(len(languages))]).alias(
        "rest"
    )
    rare_totals = (
        lookup_join(rare_ngrams, materialize(scored), "gram", ["id"])
        .groupBy("id")
        .agg(sums)
    )
    total_bits = F.coalesce(F.zip_with("bits", "rest", lambda x, y: x + y), "bits")

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(bits: pa.Array, lengths: pa.Array) -> pa.Array:
        bits_by_language = bits.flatten().to_numpy().reshape(-1, len(languages))
        return _build_predictions(
            bits_by_language, lengths.to_numpy(), languages, thresholds
        )

    prediction = predict(total_bits, "length").alias("guess")
    return (
        texts.join(rare_totals, "id", "left")
        .select("text_key", prediction)
        .dropDuplicates(["text_key"])
    )


def _score_frequent_ngrams(rows: DataFrame, stored_models: StoredModels) -> DataFrame:
    """Score each text's frequent n-grams using the broadcast surprisals.

    Returns the n-gram count as ``length``, the per-language total surprisal of the frequent
    n-grams as ``bits``, and the remaining unscored n-grams as ``rare``.
    """
    broadcast_lookup = rows.sparkSession.sparkContext.broadcast(
        (stored_models.frequent, stored_models.bits)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent_ngrams, frequent_bits), symbol_table = (
            broadcast_lookup.value,
            build_symbol_table(),
        )
        ngram_index = pd.Index(frequent_ngrams)
        for batch in chunk_batches(batches):
            ngrams, offsets = extract_char_ngrams(batch["text"], symbol_table)
            ngrams, lengths, num_rows = (
                ngrams.view(np.int64),
                np.diff(offsets),
                len(batch),
            )
            row_indices, positions = np.repeat(
                np.arange(num_rows), lengths
            ), ngram_index.get_indexer(ngrams)
            is_rare = positions < 0
            rare_ngrams = to_list_array(row_indices[is_rare], ngrams[is_rare], num_rows)
            row_indices, positions = row_indices[~is_rare], positions[~is_rare]
            sums = [
                np.bincount(row_indices, lang_bits[positions], num_rows)
                for lang_bits in frequent_bits
            ]
            bits = np.stack(sums, axis=1, dtype=np.float64).ravel()
            yield pa.record_batch(
                {
                    "text_key": batch["text_key"],
                    "length": lengths,
                    "bits": to_list_array(
                        np.repeat(np.arange(num_rows), len(sums)), bits, num_rows
                    ),
                    "rare": rare_ngrams,
                }
            )

    schema = "text_key binary, length bigint, bits array<double>, rare array<bigint>"
    texts = rows.select(_text_key(), F.make_valid_utf8("text").alias("text"))
    return texts.mapInArrow(score_batches, schema)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each row.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` (in bits) and ``rejected``.

    ``score`` is the posterior probability under a uniform prior over the known languages. Ties
    are broken alphabetically. A null text or one without letters is labelled ``und`` with score 0
    and rejected. If no language was fitted, all other texts are also ``und``, but not rejected.
    The prediction depends only on the full text, so duplicate rows get the same result.
    """
    predictions = _with_prediction(documents, "doc_id", models).select(
        "doc_id", "guess.*"
    )
    return predictions.withColumnRenamed("lang", "lang_pred")


def drop_rejected(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the rest unchanged."""
    if not isinstance(models.models, StoredModels):
        return documents.where(
            ~_predict_with_broadcast(documents.sparkSession, models)["rejected"]
        )
    rejected_keys = (
        _predict_with_join(documents, models).where("guess.rejected").select("text_key")
    )
    packed_df = documents.select(_text_key(), F.struct("*").alias("row"))
    packed_df = packed_df.withColumn("row_hash", row_hash(F.col("row")))
    return lookup_join(
        packed_df, rejected_keys, "text_key", ["row_hash"], "left_anti"
    ).select(unpack_row_columns(documents))
