"""Readers for the input tables, stored as ``<data_dir>/<name>.parquet`` (a file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from coverloom.schemas import TABLES
from coverloom.session import configure
from coverloom.sources.endpoints import Endpoint


def get_table_endpoint(data_dir: str, name: str) -> Endpoint:
    """Return the endpoint of an input table."""
    return Endpoint(str(data_dir)).table(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return get_table_endpoint(data_dir, name).read(configure(spark), TABLES[name])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plan document collection."""
    return read_table(spark, data_dir, "plan_docs")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return get_table_endpoint(data_dir, name).stream(configure(spark), TABLES[name])
