"""Shared fixtures for the Spark session and the input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from coverloom.operators.joins import MAX_BROADCAST_BYTES
from coverloom.operators.skew import MIN_BLOCK_ROWS
from coverloom.schemas import TABLES
from coverloom.session import build_session
from coverloom.sources.store import BUCKETS
from tests.support.builders import write_parquet_file
from tests.support.hostile import AdversarialDataGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST, to catch any time zone dependence."""
    settings = {
        "spark.driver.memory": "8g",
        # Tests generate a lot of short-lived code, so the optimizing JIT compiler isn't worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        BUCKETS: "3",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small tables: disable broadcasts and split skewed keys."""
    settings = {
        MIN_BLOCK_ROWS: "5",
        MAX_BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of adversarial tables, each written as three Parquet part files."""
    output_dir = tmp_path_factory.mktemp("hostile")
    for name, rows in AdversarialDataGenerator(seed=1).tables().items():
        for part in range(3):
            write_parquet_file(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::3],
            )
    return str(output_dir)


@pytest.fixture
def hostile_and_huge(hostile: str, as_if_huge: None) -> str:
    """Return the adversarial data directory with large-scale code paths enabled."""
    return hostile


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_parquet_file(output_dir / f"{name}.parquet", name, [])
    return str(output_dir)


@pytest.fixture(params=["sample", "hostile_and_huge", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, adversarial and empty datasets."""
    return request.getfixturevalue(request.param)
