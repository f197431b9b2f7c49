"""Helpers for reading corpus tables and deriving document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.session import configure
from coverloom.sources.frames import estimate_size_bytes
from coverloom.sources.tables import get_table_endpoint

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_SPLIT_BYTES = 2**27


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return ensure_parallelism(
        configure(spark).read.parquet(get_table_endpoint(data_dir, name).path)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its input files are too few and too small to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_size_bytes(df) < num_cores * _SPLIT_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df


def doc_key() -> Column:
    """Return the document key, a non-null struct that sorts by ID with null IDs first."""
    fields = F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )
    # Match the key's persisted type so that joins avoid a cast and the extra shuffle it causes.
    return F.struct(*fields).cast(DOC_KEY_TYPE).alias("doc_key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_key`` and ``text``."""
    return documents.select(doc_key(), "text")


def pack_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return documents.select(doc_key(), F.struct("*").alias("row"))


def unpack_row_columns(documents: DataFrame, **overrides: Column) -> list[Column]:
    """Extract the columns of ``documents`` from ``row``, replacing or adding ``overrides``."""
    columns = {name: F.col("row")[name] for name in documents.columns}
    original_names = {name.lower(): name for name in columns}
    columns |= {
        original_names.get(name, name): value for name, value in overrides.items()
    }
    return [value.alias(name) for name, value in columns.items()]


def row_hash(row: Column) -> Column:
    """Hash a struct with fields of any type, for use as a tiebreaker between rows."""
    return F.xxhash64(row.cast("string"))
