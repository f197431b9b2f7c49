"""An incremental suffix index, stored as a logarithmic number of sparse suffix arrays (levels).

Each *window* of ``min_bytes`` bytes selects one suffix that starts inside it, based only on its
content (a minimizer), so equal windows select suffixes with the same prefix. Only the selected
suffixes are indexed, about one in ninety, and no repeat is missed. They are sorted by that prefix.

A level is a Parquet table, bucketed and sorted by ``prefix``. Finding equal prefixes in two levels
and merging the levels are therefore sort-merge joins without a shuffle.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    chunk_batches,
    to_utf8_buffer,
)
from coverloom.llm.documents import DOC_KEY_TYPE, doc_key
from coverloom.operators.joins import lookup_join
from coverloom.sources import files
from coverloom.sources.frames import union_all
from coverloom.sources.scratch import temporary_work_tables

MIN_REPEAT_BYTES = 200

# A suffix starts ``lead`` bytes into its *context*, the bytes of the windows that selected it.
SUFFIX_TYPE = (
    f"struct<doc_key: {DOC_KEY_TYPE}, start: bigint, end: bigint, lead: bigint>"
)

_ENTRY_SCHEMA = f"prefix binary, suffix {SUFFIX_TYPE}"
_CHUNK_BYTES = 2**16


def prefix_bytes(min_bytes: int) -> int:
    """Return the length in bytes of the prefix that suffixes are sorted by."""
    if not 8 <= min_bytes <= _CHUNK_BYTES // 2:
        raise ValueError(
            f"min_bytes must be from 8 to {_CHUNK_BYTES // 2}, got {min_bytes}."
        )
    return 8 * min(3, max(1, min_bytes // 16))


def sample_suffixes(
    documents: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Return the ``prefix`` and location of each selected ``suffix``.

    A context that recurs nearby, as in a text that repeats one word, is emitted only once. Its
    occurrences are already known to be repeats, and are returned as spans with a null ``prefix``
    and ``lead``.
    """
    texts = documents.select(doc_key(), F.col("text").cast("binary").alias("text"))
    sample_partition = partial(
        _sample_batch_suffixes, width=min_bytes, depth=prefix_bytes(min_bytes)
    )
    return texts.mapInArrow(sample_partition, _ENTRY_SCHEMA)


def _sample_batch_suffixes(
    batches: Iterator[pa.RecordBatch], width: int, depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        data, offsets = to_utf8_buffer(batch["text"])
        for chunk_start in range(0, len(data) - width + 1, _CHUNK_BYTES - width + 1):
            chunk = data[chunk_start : chunk_start + _CHUNK_BYTES]
            yield _build_index_entries(
                chunk, offsets - chunk_start, batch["doc_key"], width, depth
            )


def _find_minimizers(chunk: bytes, width: int, depth: int) -> np.ndarray:
    """Return the position of the lowest-hash prefix in each window. Ties go to the first."""
    uint64_words = sliding_uint64(chunk)
    num_positions = len(chunk) - depth + 1
    hashes = np.zeros(num_positions, np.uint64)
    for offset in range(0, depth, 8):
        hashes += uint64_words[offset : offset + num_positions]
        hashes *= np.uint64(GOLDEN_GAMMA)
    minima = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
        num_positions, dtype=np.uint32
    )
    num_covered, num_candidates = 1, width - depth + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        num_covered = num_covered + step
    return minima & 0xFFFF


def _build_index_entries(
    chunk: bytes, offsets: np.ndarray, doc_keys: pa.Array, width: int, depth: int
) -> pa.RecordBatch:
    minimizers = _find_minimizers(chunk, width, depth)
    is_boundary = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_boundary[np.clip([offsets, offsets - width + 1], 0, len(minimizers))] = True
    boundaries = np.flatnonzero(is_boundary)
    starts, ends = boundaries[:-1], boundaries[1:] + width - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_one_text = ends <= offsets[rows + 1]
    rows, starts, ends = rows[in_one_text], starts[in_one_text], ends[in_one_text]

    seen: dict[bytes, int] = {}
    contexts = (chunk[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    first_occurrences = np.array(
        [seen.setdefault(context, i) for i, context in enumerate(contexts)], int
    )
    unique_indices = np.flatnonzero(
        first_occurrences == np.arange(len(first_occurrences))
    )
    repeat_indices = np.flatnonzero(
        np.bincount(first_occurrences)[first_occurrences] > 1
    )
    run_first, run_last = find_overlapping_runs(
        rows[repeat_indices], starts[repeat_indices], ends[repeat_indices]
    )

    first = np.append(unique_indices, repeat_indices[run_first])
    last = np.append(unique_indices, repeat_indices[run_last])
    is_span = np.arange(len(first)) >= len(unique_indices)
    prefixes = [
        chunk[pos : pos + depth] for pos in minimizers[starts[unique_indices]].tolist()
    ]
    suffixes = {
        "doc_key": doc_keys.take(rows[first]),
        "start": starts[first] - offsets[rows[first]],
        "end": ends[last] - offsets[rows[first]],
        "lead": pa.array(minimizers[starts[first]] - starts[first], mask=is_span),
    }
    return pa.record_batch(
        {
            "prefix": pa.array(prefixes + [None] * len(run_first), pa.binary()),
            "suffix": pa.record_batch(suffixes).to_struct_array(),
        }
    )


def find_overlapping_runs(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of overlapping or adjacent ranges in a row.

    The ranges must be in ascending order.
    """
    is_gap = np.ones(len(rows) + 1, bool)
    is_gap[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
    gaps = np.flatnonzero(is_gap)
    return gaps[:-1], gaps[1:] - 1


class IndexLevel(NamedTuple):
    """A suffix array with one row per prefix. ``suffix`` is null for prefixes known to repeat."""

    folder: str
    rows: int


class SuffixIndex:
    """A suffix index stored in ``root``, resumed from the last committed :meth:`add` if any.

    ``buckets`` is the number of tasks that process a level; it is fixed by the first batch. All
    batches must be sampled with the same ``min_bytes``. Levels written by this instance are deleted
    once merged; levels from earlier runs are left to the storage's expiration policy.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[IndexLevel] = []
        self._matches: list[str] = []
        self._written: set[IndexLevel] = set()
        num_batches = next(
            n for n in count() if not files.exists(spark, self._manifest(n + 1))
        )
        if num_batches:
            manifest = json.loads(files.read_text(spark, self._manifest(num_batches)))
            self.buckets = manifest["buckets"]
            self._matches = manifest["matches"]
            self.levels = [IndexLevel(*level) for level in manifest["levels"]]

    def add(self, entries: DataFrame) -> None:
        """Index a batch from :func:`sample_suffixes`, recording within- and cross-batch matches."""
        suffixes = entries.filter("prefix IS NOT NULL")
        unique_suffix = F.when(F.count("*") == 1, F.first("suffix")).alias("suffix")
        new_level = self._write(suffixes.groupBy("prefix").agg(unique_suffix))
        match_folders = [*self._matches, f"matches-{uuid.uuid4().hex}"]
        with temporary_work_tables(self.spark):
            shared_prefixes = (
                self._read(new_level).filter("suffix IS NULL").select("prefix")
            )
            within_batch_matches = lookup_join(
                suffixes, shared_prefixes, "prefix", ["suffix"], "left_semi"
            ).select("suffix")
            both_suffixes = F.explode(F.array_compact(F.array("old", "new"))).alias(
                "suffix"
            )
            cross_batch_matches = [
                self._joined(level, new_level, "inner").select(both_suffixes)
                for level in self.levels
            ]
            known_repeats = entries.filter("prefix IS NULL").select("suffix")
            union_all(
                [known_repeats, within_batch_matches, *cross_batch_matches]
            ).write.parquet(f"{self.root}/{match_folders[-1]}")

        levels = list(self.levels)
        while levels and levels[-1].rows <= 1.5 * new_level.rows:
            suffix_expr = "if(in_old AND in_new, NULL, coalesce(old, new)) AS suffix"
            merged = self._joined(levels.pop(), new_level, "full")
            new_level = self._write(merged.selectExpr("prefix", suffix_expr))
        self._commit([*levels, new_level], match_folders)

    def matches(self) -> DataFrame:
        """Return every ``suffix`` with a shared prefix at least once, plus known repeated spans."""
        paths = [f"{self.root}/{folder}" for folder in self._matches]
        return self.spark.read.schema(f"suffix {SUFFIX_TYPE}").parquet(*paths)

    def _joined(self, old: IndexLevel, new: IndexLevel, how: str) -> DataFrame:
        left, right = (
            self._read(level).selectExpr(
                "prefix", f"suffix AS {name}", f"true AS in_{name}"
            )
            for level, name in [(old, "old"), (new, "new")]
        )
        return left.join(right.hint("merge"), "prefix", how)

    def _commit(self, levels: list[IndexLevel], match_folders: list[str]) -> None:
        manifest_json = json.dumps(
            {"buckets": self.buckets, "levels": levels, "matches": match_folders}
        )
        files.create_text(self.spark, self._manifest(len(match_folders)), manifest_json)
        self.levels, self._matches = levels, match_folders
        for obsolete_level in self._written - set(levels):
            file_system, path = files.resolve_hadoop_path(
                self.spark, f"{self.root}/{obsolete_level.folder}"
            )
            file_system.delete(path, True)
        self._written &= set(levels)

    def _manifest(self, batches: int) -> str:
        return f"{self.root}/_batches/{batches}.json"

    @contextmanager
    def _table(self, folder: str) -> Iterator[str]:
        """Temporarily register a level as a table, as Spark gets bucketing only from the catalog."""
        table_name = f"suffixes_{uuid.uuid4().hex}"
        location = f"{self.root}/{folder}".replace("'", r"\'")
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet OPTIONS (compression 'zstd')
            CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.buckets} BUCKETS
            LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _read(self, level: IndexLevel) -> DataFrame:
        with self._table(level.folder) as table_name:
            return self.spark.table(table_name)

    def _write(self, df: DataFrame) -> IndexLevel:
        folder = f"level-{uuid.uuid4().hex}"
        with self._table(folder) as table_name:
            df.write.insertInto(table_name)
            level = IndexLevel(folder, self.spark.table(table_name).count())
        self._written.add(level)
        return level
