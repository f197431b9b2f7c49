"""Cluster similar texts, using buckets that similar texts are likely or guaranteed to share.

The document with the lowest key in a bucket is its leader. A leader and the members of all its
buckets form a candidate group. A task compares the group's texts exactly and returns only enough
edges to connect the similar ones. A large group is split into blocks that each include the leader,
which resolves a group of near-duplicates in linear time. Only members that remain outside the
group's main cluster are then compared with the other blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverloom.functions.text import digest
from coverloom.llm.arrays import (
    Multisets,
    multisets_to_sets,
    to_list_array,
    chunk_batches,
)
from coverloom.llm.documents import DOC_KEY_TYPE, doc_key, pack_keyed_rows, row_hash
from coverloom.operators.components import connected_components
from coverloom.operators.joins import lookup_join, salted_join
from coverloom.operators.ordering import first_per_key
from coverloom.sources.scratch import leaving_only_result, materialize

BLOCK_BYTES = 2**21

_MAX_BLOCK_ROWS = 512
# Above this many blocks, pruning members is cheaper than comparing the blocks pairwise.
_SMALL_GROUP_MAX_BLOCKS = 8
_MAX_MATRIX_CELLS = 2**22
_EPSILON = 1e-9


class SimilarityMeasure(NamedTuple):
    """Texts are similar if the multiset Jaccard of their ``bags`` is at least ``threshold``.

    ``buckets`` returns each text's bucket keys and the minimum number of them that it shares with
    any similar text.
    """

    bags: Callable[[pa.Array], Multisets]
    buckets: Callable[[pa.Array], tuple[Multisets, np.ndarray]]
    threshold: float


@leaving_only_result
def similarity_classes(
    documents: DataFrame, measure: SimilarityMeasure, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_key`` and ``class_key``, the lowest key in its connected component.

    Identical texts are always connected, and null is treated as empty. The result doesn't depend
    on ``block_bytes``, which is about half the amount of text that a task compares at once.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = documents.select(doc_key(), text.alias("text"))
    effective_bytes = F.greatest(
        F.octet_length("text"), F.lit(block_bytes / _MAX_BLOCK_ROWS)
    )
    weight = F.least(effective_bytes / block_bytes, F.lit(0.5))
    bucketed_docs = materialize(
        texts.withColumns(
            {"digest": digest(F.col("text")), "weight": weight}
        ).mapInArrow(
            partial(_with_buckets, measure=measure),
            f"doc_key {DOC_KEY_TYPE}, digest binary, weight double, buckets array<long>, needed long",
        )
    )
    unique_docs = materialize(first_per_key(bucketed_docs, ["digest"], ["doc_key"]))
    members = _build_candidate_groups(unique_docs)
    candidate_keys = members.select("doc_key").distinct()
    texts = lookup_join(texts, candidate_keys, "doc_key", ["doc_key"], "left_semi")
    texts = materialize(texts.dropDuplicates(["doc_key"]))

    components = connected_components(
        _find_similarity_edges(_blocks(members), texts, measure)
    )
    multi_block_members = _with_cluster_key(members.filter("blocks > 1"), components)
    if not multi_block_members.isEmpty():
        edges = _find_similarity_edges(
            _build_block_pairs(
                _prune_by_overlap_bound(multi_block_members, texts, measure)
            ),
            texts,
            measure,
        )
        components = (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    clusters = _with_cluster_key(unique_docs, components).select("digest", "class_key")
    return salted_join(bucketed_docs, clusters, "digest", ["doc_key"]).select(
        "doc_key", "class_key"
    )


def to_duplicate_labels(clusters: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` (true unless first in its cluster)."""
    return clusters.selectExpr(
        "doc_key.doc_id",
        "class_key.doc_id AS class_id",
        "doc_key != class_key AS is_duplicate",
    )


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one unmodified row for the first document of each cluster."""
    unique_rows = first_per_key(
        pack_keyed_rows(documents), ["doc_key"], [row_hash(F.col("row"))]
    )
    representative_keys = (
        clusters.filter("doc_key = class_key").select("doc_key").distinct()
    )
    return unique_rows.join(representative_keys, "doc_key").select("row.*")


def _with_buckets(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        buckets, min_shared_buckets = measure.buckets(batch["text"])
        yield _replace_text_column(batch, "buckets", buckets).append_column(
            "needed", pa.array(min_shared_buckets)
        )


def _with_hash_sets(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        yield _replace_text_column(
            batch, "hashes", multisets_to_sets(measure.bags(batch["text"]))
        )


def _replace_text_column(
    batch: pa.RecordBatch, column_name: str, multisets: Multisets
) -> pa.RecordBatch:
    list_array = to_list_array(
        multisets.rows, multisets.elements.view(np.int64), len(batch)
    )
    return batch.drop_columns(["text"]).append_column(column_name, list_array)


def _with_cluster_key(df: DataFrame, components: DataFrame) -> DataFrame:
    cluster_keys = components.selectExpr("high AS doc_key", "low AS class_key")
    return df.join(cluster_keys, "doc_key", "left").withColumn(
        "class_key", F.coalesce("class_key", "doc_key")
    )


def _build_candidate_groups(unique_docs: DataFrame) -> DataFrame:
    """Return each ``leader`` with its members (itself included) and its number of ``blocks``."""
    entries = unique_docs.select(
        "doc_key", "weight", "needed", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    shared_entries = lookup_join(
        entries, shared_buckets, "bucket", ["doc_key"], "left_semi"
    )
    with_counts = shared_entries.withColumn(
        "found", F.count("*").over(Window.partitionBy("doc_key"))
    )
    candidates = materialize(with_counts.filter("found >= needed"))

    leaders = candidates.groupBy("bucket").agg(
        F.min("doc_key").alias("leader"), F.count("*").alias("n")
    )
    with_leaders = lookup_join(
        candidates, materialize(leaders.filter("n > 1")), "bucket", ["doc_key"], "inner"
    )
    members = materialize(with_leaders.select("leader", "doc_key", "weight").distinct())
    block_counts = members.groupBy("leader").agg(
        F.ceil(F.sum("weight")).alias("blocks")
    )
    multi_block_groups = materialize(block_counts.filter("blocks > 1"))
    return lookup_join(members, multi_block_groups, "leader", ["doc_key"]).fillna(
        1, "blocks"
    )


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "doc_key"), num_blocks_col)


def _blocks(members: DataFrame) -> DataFrame:
    """Assign members to one ``tile`` per block of their group, replicating the leader to each."""
    leader_blocks = F.when(
        F.expr("doc_key = leader"), F.expr("sequence(0, blocks - 1)")
    )
    block = F.explode(leader_blocks.otherwise(F.array(_assign_block("blocks")))).alias(
        "block"
    )
    return members.select("*", block).selectExpr(
        "struct(leader, block) AS tile", "doc_key"
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster groups, with block counts outside and inside ``main``."""
    cluster_weights = members.groupBy("leader", "class_key").agg(
        F.sum("weight").alias("weight")
    )
    groups = cluster_weights.groupBy("leader").agg(
        F.expr("max_by(class_key, struct(weight, class_key)) AS main"),
        F.expr("ceil(sum(weight) - max(weight)) AS outer_blocks"),
        F.expr("ceil(max(weight)) AS main_blocks"),
    )
    multi_cluster_groups = materialize(groups.filter("outer_blocks > 0"))
    return lookup_join(members, multi_cluster_groups, "leader", ["doc_key"], "inner")


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Build one ``tile`` per pair of blocks in a group, unless both are in its main cluster."""
    is_main = F.expr("class_key = main")
    main_block = F.when(is_main, F.col("outer_blocks") + _assign_block("main_blocks"))
    num_paired_blocks = F.col("outer_blocks") + F.when(is_main, 0).otherwise(
        F.col("main_blocks")
    )
    return (
        _find_unresolved_members(members)
        .withColumn("a", main_block.otherwise(_assign_block("outer_blocks")))
        .withColumn("b", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .selectExpr(
            "struct(leader, least(a, b) AS a, greatest(a, b) AS b) AS tile", "doc_key"
        )
    )


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Drop members of very large groups that overlap too little with all other clusters combined.

    The bound is exact, and avoids comparing pages that share only a template.
    """
    is_large = F.col("blocks") > _SMALL_GROUP_MAX_BLOCKS
    if members.filter(is_large).isEmpty():
        return members
    unresolved = materialize(
        _find_unresolved_members(members.filter(is_large)).select(*members.columns)
    )
    hash_sets = materialize(
        texts.join(
            unresolved.select("doc_key", "class_key").distinct(), "doc_key"
        ).mapInArrow(
            partial(_with_hash_sets, measure=measure),
            f"doc_key {DOC_KEY_TYPE}, class_key {DOC_KEY_TYPE}, hashes array<bigint>",
        )
    )
    elements = hash_sets.withColumn("size", F.size("hashes")).selectExpr(
        "*", "explode(hashes) AS hash"
    )
    hash_flags = elements.groupBy("hash").agg(
        F.expr("min(class_key) != max(class_key) AS several")
    )
    cross_cluster_elements = salted_join(
        elements, hash_flags.filter("several"), "hash", ["doc_key"], "left_semi"
    )
    overlap_counts = cross_cluster_elements.groupBy("doc_key", "size").agg(
        F.count("*").alias("shared")
    )

    max_union_size = F.col("shared") / (measure.threshold - _EPSILON)
    candidates = materialize(
        unresolved.join(
            overlap_counts.filter(max_union_size >= F.col("size")), "doc_key"
        )
    )
    min_sizes = candidates.groupBy("leader").agg(F.min("size").alias("smallest"))
    min_union_size = F.expr("size + greatest(smallest - shared, 0)")
    candidates = lookup_join(candidates, min_sizes, "leader", ["doc_key"]).filter(
        max_union_size >= min_union_size
    )
    return members.filter(~is_large).union(candidates.select(*members.columns))


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return edges ``high > low`` that connect the similar texts within each tile."""
    to_bags = measure.bags
    threshold = measure.threshold - _EPSILON

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = multisets_to_sets(to_bags(tile["text"].combine_chunks()))
        sizes = np.bincount(sets.rows)
        intersections = _pairwise_intersection_sizes(sets, len(tile))
        roots = _find_component_roots(
            intersections >= threshold * (sizes[:, None] + sizes - intersections)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        doc_keys = tile["doc_key"]
        return pa.table(
            {"a": doc_keys.take(non_roots), "b": doc_keys.take(roots[non_roots])}
        )

    texts_by_tile = tiles.join(texts, "doc_key").groupBy("tile")
    edges = texts_by_tile.applyInArrow(
        find_tile_edges, f"a {DOC_KEY_TYPE}, b {DOC_KEY_TYPE}"
    )
    return materialize(
        edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )


def _pairwise_intersection_sizes(sets: Multisets, num_sets: int) -> np.ndarray:
    """Return a matrix of intersection sizes. Only the off-diagonal entries are meaningful."""
    _, element_ids, frequencies = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    rows = sets.rows[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]
    num_columns = np.sum(frequencies > 1)
    chunk_width = _MAX_MATRIX_CELLS // num_sets + 1
    intersections = np.zeros((num_sets, num_sets))
    for start in range(0, num_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (num_sets, min(chunk_width, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
