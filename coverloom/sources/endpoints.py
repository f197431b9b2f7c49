"""Configurable sources and sinks, defined by a Spark format and a path or options."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverloom.sources import files

# Option key for the table name in formats that have no path.
_TABLE_OPTIONS = {"jdbc": "dbtable", "mongodb": "collection"}


@dataclass(frozen=True)
class Endpoint:
    """A directory of files, a database table, a document collection or a set of Kafka topics."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> "Endpoint":
        """Return the endpoint for the named table in this directory or database."""
        if self.path:
            return replace(self, path=f"{self.path.rstrip('/')}/{name}")
        return replace(
            self, options={**self.options, _TABLE_OPTIONS[self.format]: name}
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source as a batch, using an explicit schema to avoid schema inference."""
        reader = spark.read.format(self.format).options(**self.options)
        if self.format == "jdbc":
            return reader.load().select(*schema.names)
        return reader.schema(schema).load(self.path)

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the source as a stream. Kafka records use the ``topic_messages`` schema."""
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.format == "kafka":
            return from_kafka(reader.option("includeHeaders", "true").load())
        path = self.path
        if path and files.is_file(spark, path):
            # The streaming file source rejects a single file path but accepts a glob matching it.
            parent_dir, file_name = posixpath.split(path)
            path = posixpath.join(parent_dir, f"{{{file_name}}}")
        return reader.schema(schema).load(path)

    def create(self, df: DataFrame) -> None:
        """Write ``df`` to a new directory or table, failing if it already exists."""
        df.write.save(self.path, self.format, "errorifexists", **self.options)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite a database table or collection. Use a table store to replace files."""
        if self.path or "path" in self.options:
            raise ValueError("Existing files are never overwritten.")
        df.write.save(None, self.format, "overwrite", **self.options)

    def publish(self, messages_df: DataFrame, writer_id: str, batch_id: int) -> None:
        """Publish one micro-batch of messages from the given writer.

        File sinks are idempotent: each batch is written once, to its own subdirectory. Batch IDs
        are only unique per writer, so a directory rejects all writers but its first. Other sinks
        have at-least-once delivery; this library's consumers tolerate the duplicates.
        """
        if self.path:
            spark = messages_df.sparkSession
            batch_endpoint = self.table(f"batch-{batch_id}")
            self._claim(spark, writer_id)
            if not files.exists(spark, batch_endpoint.path):
                with files.appearing_whole(spark, batch_endpoint.path) as temp_path:
                    replace(self, path=temp_path).create(messages_df)
        else:
            records_df = (
                to_kafka(messages_df) if self.format == "kafka" else messages_df
            )
            records_df.write.save(None, self.format, "append", **self.options)

    def published(self) -> "Endpoint":
        """Return a source for all batches that :meth:`publish` has written to this directory."""
        return replace(self, options={**self.options, "recursiveFileLookup": "true"})

    def _claim(self, spark: SparkSession, writer_id: str) -> None:
        marker_path = self.table("_writer").path
        if files.exists(spark, marker_path):
            has_other_writer = files.read_text(spark, marker_path) != writer_id
        elif not (
            has_other_writer := files.has_glob_match(spark, self.table("batch-*").path)
        ):
            files.create_text(spark, marker_path, writer_id)
        if has_other_writer:
            raise FileExistsError(
                f"{self.path} holds the messages of another store or envelope."
            )


def create_jdbc_endpoint(
    url: str, properties: Mapping[str, str] | None = None
) -> Endpoint:
    """Create a JDBC endpoint. ``numPartitions`` in ``properties`` limits concurrent connections."""
    options = {
        "numPartitions": "8",
        "batchsize": "10000",
        **(properties or {}),
        "url": url,
    }
    return Endpoint(format="jdbc", options=options)


def in_memory_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of an embedded in-memory Derby database (local sessions only)."""
    # Derby would otherwise leave a log file in the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", null_stream_method
    )
    return "jdbc:derby:memory:coverloom;create=true"


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``topic_messages`` schema.

    Event time comes from the ``event-time`` header, falling back to the value's ``timestamp``
    field and then the broker timestamp. Timestamps without a time zone are treated as UTC.
    """

    def parse_timestamp(expr: str) -> str:
        return f"coalesce(try_cast({expr} || 'Z' AS timestamp), try_cast({expr} AS timestamp))"

    def to_utc_ntz(expr: str) -> str:
        return f"timestamp_ntz '1970-01-01' + unix_micros({expr}) * interval '0.000001' second"

    header_ts = parse_timestamp(
        "string(get(filter(headers, each -> each.key = 'event-time'), 0).value)"
    )
    payload_ts = parse_timestamp("get_json_object(string(value), '$.timestamp')")
    return records_df.selectExpr(
        "topic",
        "partition AS msg_partition",
        "offset AS msg_offset",
        f"{to_utc_ntz(f'coalesce({header_ts}, {payload_ts}, timestamp)')} AS event_time",
        f"{to_utc_ntz('timestamp')} AS logged_at",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "CAST(headers AS array<struct<header_key: string, header_value: string>>) AS headers",
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert events to Kafka records, partitioned by key and sorted to preserve request order."""
    sorted_df = messages_df.repartition("msg_key").sortWithinPartitions("msg_offset")
    return sorted_df.select(
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.col("headers").cast("array<struct<key: string, value: binary>>"),
    )
