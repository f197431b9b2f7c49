"""Work tables: intermediate results materialized in the cluster's shared directory.

A materialized table survives executor loss, truncates lineage, allows column pruning on later
reads and gives the optimizer accurate size statistics.
"""

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from coverloom.sources.files import resolve_hadoop_path

_active_work_dir: ContextVar[str | None] = ContextVar("open_work_folder", default=None)
_shuffle_cleanup_enabled: ContextVar[bool] = ContextVar("frees_shuffles", default=False)
# Shorter jobs leave too little shuffle data to justify a garbage collection.
_LONG_JOB_SECONDS = 1.5


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="coverloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_work_path(spark: SparkSession) -> str:
    """Return a unique path for a work table."""
    return f"{_active_work_dir.get() or get_shared_dir(spark)}/work-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, path: str | None = None, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a work table with the given Parquet ``options`` and read it back."""
    spark = df.sparkSession
    start_time = time.monotonic()
    path = path or new_work_path(spark)
    df.write.options(**(options or {})).parquet(path)
    if (
        _shuffle_cleanup_enabled.get()
        and time.monotonic() - start_time > _LONG_JOB_SECONDS
    ):
        _clean_up_shuffles(spark)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_work_tables(spark: SparkSession) -> Iterator[None]:
    """Store work tables created in this context in a temporary directory, deleted on exit."""
    work_dir = new_folder(spark, "work")
    token = _active_work_dir.set(work_dir)
    try:
        yield
    finally:
        _active_work_dir.reset(token)
        file_system, path = resolve_hadoop_path(spark, work_dir)
        file_system.delete(path, True)


def leaving_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-job step to materialize its result and clean up its intermediate data.

    A long job's shuffle files are removed once its work table is written. Intermediate work
    tables are deleted when the step ends.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **options) -> DataFrame:
        path = new_work_path(df.sparkSession)
        token = _shuffle_cleanup_enabled.set(True)
        try:
            with temporary_work_tables(df.sparkSession):
                return materialize(step(df, *args, **options), path)
        finally:
            _shuffle_cleanup_enabled.reset(token)

    return wrapper


def _clean_up_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark's ContextCleaner removes unreferenced shuffles.

    The last query's plan survives the first GC, hence the dummy query and second GC. Spark's
    setting for shuffle cleanup at query end is not an option: it causes stages abandoned by
    adaptive query execution to hang.
    """
    spark._jvm.System.gc()
    spark.range(0).collect()
    spark._jvm.System.gc()
