"""A file-based table store with atomic multi-table commits.

Files cannot be updated in place, and a job must not overwrite its own input. Every write
therefore goes to a new directory, and a run commits by creating a small manifest that lists each
table's directories. A run that stops before committing has no visible effect, and a replayed
micro-batch is detected by the batch id in the manifest. A store supports one writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverloom.operators.joins import can_broadcast, bloom_filter_condition
from coverloom.sources import files
from coverloom.sources.frames import create_empty_df
from coverloom.sources.scratch import materialize, temporary_work_tables

BUCKETS = "spark.coverloom.storeBuckets"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionSpec(NamedTuple):
    """An integer partition column ``name``, derived from ``source`` by the SQL in ``value``.

    If ``spans_several`` is true, a write may cover several partitions and is repartitioned first.
    """

    name: str
    source: str
    value: str
    spans_several: bool = True


class TableMetadata(NamedTuple):
    """A table's file format, JSON schema, partition spec and single-partition data directories."""

    format: str
    schema: dict
    partition: PartitionSpec | None
    folders: list[str]


def bucket_by(spark: SparkSession, key: str) -> PartitionSpec:
    """Return a spec that hash-partitions by ``key``, by default into one bucket per core."""
    num_buckets = int(
        spark.conf.get(BUCKETS, str(spark.sparkContext.defaultParallelism))
    )
    return PartitionSpec("bucket", key, f"int(pmod(xxhash64({key}), {num_buckets}))")


class Tables:
    """Read access to the tables of a store.

    For tables that have not been written yet, ``initial`` provides the data and ``partitions`` the
    partition spec to write them with. ``identity`` is the store's unique id.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: Mapping[str, DataFrame]
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial
        self.identity = uuid.uuid4().hex
        self.partitions: dict[str, PartitionSpec] = {}
        self.written: dict[str, TableMetadata] = {}

    def read(
        self,
        name: str,
        template_df: DataFrame | None = None,
        only: Column | None = None,
    ) -> DataFrame:
        """Read a table. A missing one yields an empty DataFrame with ``template_df``'s schema.

        ``only`` is a partition pruning predicate; non-matching partitions may be skipped.
        """
        if name in self.written:
            columns = StructType.fromJson(self.written[name].schema).names
            return self.read_partitioned(name, only).select(columns)
        if name in self.initial:
            return self.initial[name]
        if template_df is None:
            raise KeyError(f"There is no table {name!r} in {self.root}.")
        return create_empty_df(self.spark, template_df.schema)

    def read_near(
        self, name: str, df: DataFrame, template_df: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but pruned to the partitions that the rows of ``df`` map to."""
        partition = name in self.written and self.written[name].partition
        if not partition:
            return self.read(name, template_df)
        partition_values = [
            value for (value,) in df.selectExpr(partition.value).distinct().collect()
        ]
        return self.read(name, only=F.col(partition.name).isin(partition_values))

    def read_partitioned(self, name: str, only: Column | None = None) -> DataFrame:
        """Read a table with its partition column, so that later filters can prune partitions."""
        if name not in self.written:
            partition = self.partitions[name]
            return self.read(name).withColumn(partition.name, F.expr(partition.value))
        return self._scan(name, self.written[name].folders, only)

    def _scan(
        self, name: str, folders: Sequence[str], only: Column | None = None
    ) -> DataFrame:
        table = self.written[name]
        paths = [f"{self.root}/{folder}" for folder in folders]
        schema = StructType.fromJson(table.schema)
        if not table.partition:
            return self.spark.read.load(paths, table.format, schema)
        schema = schema.add("write", "string").add(table.partition.name, "integer")
        if not paths:
            return create_empty_df(self.spark, schema).drop("write")
        df = self.spark.read.load(
            paths, table.format, schema, basePath=f"{self.root}/{name}"
        )
        return (df if only is None else df.filter(only)).drop("write")

    def _folders_of(self, write_dir: str, partition: PartitionSpec | None) -> list[str]:
        if not partition:
            return [write_dir]
        names = files.list_directory(self.spark, f"{self.root}/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{partition.name}=")
        ]


class Draft(Tables):
    """The tables with a run's uncommitted writes. Different tables may be written concurrently."""

    def __init__(self, committed: Tables, format: str, batch_id: int):
        super().__init__(committed.spark, committed.root, committed.initial)
        self.identity = committed.identity
        self.partitions = committed.partitions
        self.written.update(committed.written)
        self.format = format
        self.batch_id = batch_id

    def replace(self, name: str, df: DataFrame, is_partitioned: bool = False) -> None:
        """Overwrite the table with ``df``.

        Set ``is_partitioned`` to skip the shuffle if ``df`` derives from a co-partitioned table.
        """
        table = self.written.get(name) or TableMetadata(
            self.format, {}, self.partitions.get(name), []
        )
        partitioned_df = (
            df if is_partitioned else _repartition_for_write(df, table.partition)
        )
        folders = self._write(name, partitioned_df, table.format, table.partition)
        self.written[name] = table._replace(
            schema=df.schema.jsonValue(), folders=folders
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        if name not in self.written:
            self.replace(name, self.read(name, df).unionByName(df))
        else:
            self._add(
                name,
                _repartition_for_write(
                    self._conformed(name, df), self.written[name].partition
                ),
            )

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Like :meth:`upsert`, but rewrite the whole table. Prefer this for small tables."""
        keys_df = (df if replacing is None else replacing).select(*key).distinct()
        self.replace(
            name, _anti_join(self.read(name, df), keys_df, key).unionByName(df)
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Delete the existing rows whose key appears in ``replacing``, then insert ``df``.

        ``replacing`` defaults to ``df``, and key matching is null-safe. Only the affected
        partitions are rewritten; an unpartitioned table is rewritten in full. Retained rows are
        copied from file to file without a shuffle.
        """
        if name not in self.written:
            self.merge(name, df, key, replacing)
            return
        df = self._conformed(name, df)
        # Cast keys to the table's types, because the bucket hash depends on the data type.
        key_cols = [F.col(column).cast(dict(df.dtypes)[column]) for column in key]
        keys_df = materialize((df if replacing is None else replacing).select(key_cols))
        if can_broadcast(keys_df):
            keys_df, may_match = F.broadcast(keys_df), None
        else:
            may_match = bloom_filter_condition(df, keys_df)
        partition = self.written[name].partition
        affected_folders = self._touched(name, keys_df, may_match)
        if not affected_folders:
            self._add(name, _repartition_for_write(df, partition))
            return
        existing_df = self._scan(name, affected_folders).select(df.columns)
        if may_match is None:
            retained_df = _anti_join(existing_df, keys_df, key)
        else:
            retained_df = existing_df.filter(~may_match)
            df = _anti_join(existing_df.filter(may_match), keys_df, key).unionByName(df)
        self._add(
            name,
            retained_df.unionByName(_repartition_for_write(df, partition)),
            affected_folders,
        )

    def _touched(
        self, name: str, keys_df: DataFrame, may_match: Column | None
    ) -> list[str]:
        """Return the directories that may contain the keys.

        If the keys lack the partition's source column, the table is scanned to locate them.
        """
        table = self.written[name]
        partition = table.partition
        if keys_df.isEmpty():
            return []
        if not partition:
            return table.folders
        if partition.source not in keys_df.columns:
            candidates_df = (
                self.read(name)
                if may_match is None
                else self.read(name).filter(may_match)
            )
            keys_df = _null_safe_join(
                candidates_df, keys_df, keys_df.columns, "left_semi"
            )
        partition_dirs = {
            f"{partition.name}={_NULL_PARTITION if value is None else value}"
            for (value,) in keys_df.selectExpr(partition.value).distinct().collect()
        }
        return [
            folder
            for folder in table.folders
            if posixpath.basename(folder) in partition_dirs
        ]

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        schema = StructType.fromJson(self.written[name].schema)
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(f"{name} holds {schema.simpleString()}, not {df.dtypes}.")
        return df.select(schema.names)

    def _add(
        self, name: str, df: DataFrame, replaced_folders: Sequence[str] = ()
    ) -> None:
        table = self.written[name]
        removed_folders = set(replaced_folders)
        retained_folders = [
            folder for folder in table.folders if folder not in removed_folders
        ]
        new_folders = self._write(name, df, table.format, table.partition)
        self.written[name] = table._replace(folders=retained_folders + new_folders)

    def _write(
        self, name: str, df: DataFrame, format: str, partition: PartitionSpec | None
    ) -> list[str]:
        write_dir = f"{name}/write={uuid.uuid4().hex}"
        partition_cols = None
        if partition:
            partition_cols = [partition.name]
            df = df.withColumn(partition.name, F.expr(partition.value))
        df.write.save(f"{self.root}/{write_dir}", format, partitionBy=partition_cols)
        return self._folders_of(write_dir, partition)


class Store(Tables):
    """The tables under ``root`` as of the latest commit. New tables are written in ``format``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
        format: str = "parquet",
    ):
        super().__init__(spark, root, initial or {})
        self.format = format
        self._last_batches: dict[str, int] = {}
        self._commits = self._count_commits()
        if self._commits:
            manifest = json.loads(
                files.read_text(spark, self._commit_file(self._commits))
            )
            self.identity = manifest["identity"]
            self._last_batches = manifest["batches"]
            for name, (*format_and_schema, partition, folders) in manifest[
                "tables"
            ].items():
                if not all(isinstance(folder, str) for folder in folders):
                    raise ValueError(f"The store in {self.root} has an older layout.")
                partition = partition and PartitionSpec(*partition)
                self.written[name] = TableMetadata(
                    *format_and_schema, partition, folders
                )

    def last_batch(self, writer: str) -> int:
        """Return the id of the last batch committed by ``writer``, or -1 if there is none."""
        return self._last_batches.get(writer, -1)

    def has_batch(self, writer: str, batch_id: int = 0) -> bool:
        """Return whether ``writer`` has already committed this batch."""
        return self.last_batch(writer) >= batch_id

    @contextmanager
    def commit(self, writer: str | None = None, batch_id: int = 0) -> Iterator[Draft]:
        """Commit all writes in the block atomically, or none of them if it raises.

        Raises ``FileExistsError`` if another run has committed in the meantime.
        """
        transaction = Draft(self, self.format, batch_id)
        version = self._commits + 1
        with temporary_work_tables(self.spark):
            yield transaction
        batches = self._last_batches | ({writer: batch_id} if writer else {})
        manifest = json.dumps(
            {
                "identity": self.identity,
                "tables": transaction.written,
                "batches": batches,
            }
        )
        files.create_text(self.spark, self._commit_file(version), manifest)
        self.written, self._last_batches, self._commits = (
            transaction.written,
            batches,
            version,
        )

    def compact(self) -> None:
        """Rewrite each fragmented table into a single directory that any tool can read."""
        with self.commit() as transaction:
            for name, table in self.written.items():
                write_dirs = _get_write_dirs(table)
                if write_dirs and table.folders != self._folders_of(
                    write_dirs[0], table.partition
                ):
                    transaction.replace(name, transaction.read(name))

    def folders_in_use(self) -> list[str]:
        """Return the write directories that hold current rows. All others can be expired."""
        write_dirs = {
            write_dir
            for table in self.written.values()
            for write_dir in _get_write_dirs(table)
        }
        return sorted(f"{self.root}/{write_dir}" for write_dir in write_dirs)

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version}.json"

    def _count_commits(self) -> int:
        """Count commits by exponential search; versions are contiguous, so no listing is needed."""
        count, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_file(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count


def _get_write_dirs(table: TableMetadata) -> list[str]:
    """Return the ``write=<id>`` directory for each of a table's data directories."""
    return [
        posixpath.dirname(folder) if table.partition else folder
        for folder in table.folders
    ]


def _repartition_for_write(df: DataFrame, partition: PartitionSpec | None) -> DataFrame:
    """Repartition ``df`` so that each task writes to only a few table partitions."""
    if not (partition and partition.spans_several):
        return df
    with_partition_df = df.withColumn(partition.name, F.expr(partition.value))
    rebalanced_df = with_partition_df.hint("rebalance", partition.name)
    return rebalanced_df.sortWithinPartitions(partition.name, partition.source).select(
        df.columns
    )


def _anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``."""
    return _null_safe_join(df, keys_df, key, "left_anti")


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    renamed_df = keys_df.withColumnsRenamed({name: f"_key_{name}" for name in key})
    return df.join(renamed_df, [F.expr(f"{name} <=> _key_{name}") for name in key], how)
