"""Predefined ``(spark, data_dir)`` queries over the documents, pages and benchmark tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.llm import (
    decontamination,
    language_id,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    sharding,
    spans,
    substring_dedup,
    url_filter,
)
from coverloom.llm.documents import read_corpus_table
from coverloom.llm.url_filter import UrlRule
from coverloom.sources.scratch import materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on the rule labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.fit_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    documents = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tokens sampled from each document for a mix the size of the corpus."""
    doc_stats = mixing.compute_document_stats(read_corpus_table(spark, data_dir))
    plan = mixing.plan_mix(
        doc_stats, mixing.assign_round_robin_weights(doc_stats, SOURCE_WEIGHTS)
    )
    return mixing.with_copies(doc_stats, plan).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and holding out the rest for testing."""
    documents = read_corpus_table(spark, data_dir)
    models = language_id.fit_language_models(documents.filter(~_is_held_out()))
    predictions = language_id.identify_languages(documents, models)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), *predictions.columns[1:]
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard licenses each document mentions or consists of, comma-separated."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.nullif(F.array_join("licenses", ","), F.lit("")).alias("licenses"),
        F.size("licenses").alias("n_licenses"),
        "is_license",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    documents = read_corpus_table(spark, data_dir)
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    doc_metadata = documents.select(
        "doc_id", sharding.stored_size().alias("size"), checksum
    )
    links = sharding.equal_text_links(documents)
    return sharding.assign_shards(
        materialize(doc_metadata), links, size=F.col("size")
    ).select(
        *doc_metadata.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeated 200-byte substrings and a hash of the remainder."""
    return substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        spans.total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicate texts."""
    return near_dedup.cluster_near_duplicates(read_corpus_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier corpus lines removed."""
    texts = read_corpus_table(spark, data_dir).select("doc_id", "text")
    deduped = line_dedup.remove_duplicate_lines(texts)
    return deduped.select("doc_id", F.size("removed_lines").alias("n_removed"), "text")
