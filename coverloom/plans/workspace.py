"""Helpers that create isolated output locations for the predefined queries."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverloom.jobs.warehouse import IMPORTABLE_TABLES, KEYED_DIMENSIONS, open_warehouse
from coverloom.sources import files
from coverloom.sources.endpoints import Endpoint
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import new_folder
from coverloom.sources.store import Store
from coverloom.sources.tables import read_table

RUN_DATE = date(2026, 1, 1)


def create_store(spark: SparkSession, label: str) -> Store:
    """Create an empty table store in the shared directory."""
    return Store(spark, new_folder(spark, label))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = tuple(KEYED_DIMENSIONS)
) -> Store:
    """Create a warehouse seeded with the given tables from ``data_dir``."""
    seed_dfs = {
        name: read_table(spark, data_dir, IMPORTABLE_TABLES[name]) for name in tables
    }
    return open_warehouse(spark, new_folder(spark, "warehouse"), seed_dfs)


def write_and_read_back(name: str, df: DataFrame) -> DataFrame:
    """Commit ``df`` as the only table of a new store and read it back."""
    store = create_store(df.sparkSession, name)
    with store.commit() as transaction:
        transaction.replace(name, df)
    return store.read(name)


def read_published_messages(
    spark: SparkSession, sink: Endpoint, schema: StructType
) -> DataFrame:
    """Read the messages in a file sink, or return an empty DataFrame if none were published."""
    if not files.exists(spark, sink.path):
        return create_empty_df(spark, schema)
    return sink.published().read(spark, schema)
