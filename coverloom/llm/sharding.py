"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Linked documents start out evenly distributed. In each pass, they propose a move to the shard that
holds most of their neighbors, and moves are approved as shard capacity allows. See Ugander and
Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). Unlinked documents
are then assigned to balance the shards, large ones first.
"""

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from coverloom.functions.text import digest
from coverloom.llm.documents import row_hash, unpack_row_columns
from coverloom.operators.joins import lookup_join
from coverloom.operators.skew import get_max_blocks
from coverloom.session import MAX_CONCURRENT_WRITERS_KEY
from coverloom.sources.frames import estimate_size_bytes, create_literal_df, union_all
from coverloom.sources.scratch import leaving_only_result, materialize

NUM_SHARDS = 24
BALANCE_TOLERANCE = 0.005
MAX_PASSES = 10

_RECORD_HEADER_BYTES = 8
_MOVE_GROUP_COLUMNS = ["shard", "wanted", "urgency", "lot"]
_PRIORITY_LEVELS = 4
_MAX_MOVE_GROUPS = 2**16
_EDGE_BYTES_PER_TASK = 2**23


def stored_size() -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus the record header size."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + _RECORD_HEADER_BYTES


@leaving_only_result
def equal_text_links(documents: DataFrame) -> DataFrame:
    """Link each ``doc_id`` to the lowest ``other_id`` with the same text. Nulls never match."""
    texts = documents.filter("text IS NOT NULL")
    digests = materialize(texts.select("doc_id", digest(F.col("text")).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("n")
    )
    duplicates = lookup_join(
        digests, groups.filter("n > 1"), "digest", ["doc_id"], "inner"
    )
    return duplicates.select("doc_id", "other_id").filter("doc_id != other_id")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    shards: int = NUM_SHARDS,
    size: Column | None = None,
    slack: float = BALANCE_TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based shuffled position within the shard.

    ``links`` holds undirected ``doc_id`` and ``other_id`` pairs; links to unknown or null ids are
    ignored. Moves keep each shard's total ``size`` (default :func:`stored_size`) within ``slack``
    of the mean, so a group larger than a shard is split. Rows that share an id, or have a null id
    and the same size, are linked and each get their own slot. Existing ``shard`` and ``slot``
    columns are replaced. The result is independent of row order, and is empty for empty input.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, got {shards}.")
    size = F.zeroifnull(stored_size() if size is None else size).cast("bigint")
    keyed_rows = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(size)).alias("id"),
        size.alias("size"),
        F.struct("*").alias("row"),
    )
    id_window = Window.partitionBy("id")
    node = F.struct("id", F.row_number().over(id_window.orderBy("size")).alias("copy"))
    placements = _compute_placements(
        keyed_rows.select(node.alias("node"), "size"), links, shards, slack, max_passes
    )

    copy_number = F.row_number().over(id_window.orderBy("size", row_hash(F.col("row"))))
    assigned = keyed_rows.join(placements, "id").select(
        "row", F.element_at("places", copy_number).alias("place")
    )
    return assigned.select(
        unpack_row_columns(
            documents, shard=F.col("place.shard"), slot=F.col("place.slot")
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    conf = sharded_df.sparkSession.conf
    original_max_writers = conf.get(MAX_CONCURRENT_WRITERS_KEY)
    # A task that hits the concurrent writer limit would re-sort its remaining rows by shard only.
    conf.set(MAX_CONCURRENT_WRITERS_KEY, "0")
    try:
        sorted_df.write.partitionBy("shard").parquet(path)
    finally:
        conf.set(MAX_CONCURRENT_WRITERS_KEY, original_max_writers)


@leaving_only_result
def _compute_placements(
    nodes: DataFrame, links: DataFrame, shards: int, slack: float, max_passes: int
) -> DataFrame:
    """Return, per ``id``, a ``places`` array with the shard and slot of each of its rows."""
    nodes = materialize(nodes.withColumn("draw", F.xxhash64("node")))
    edges = materialize(_build_symmetric_edges(nodes, links))
    linked_nodes = edges.select("node", F.lit(True).alias("is_linked")).distinct()
    is_large = F.col("size") > nodes.agg(F.avg("size")).scalar()
    tier = (
        F.when(F.col("is_linked"), "linked").when(is_large, "large").otherwise("small")
    )
    nodes = materialize(
        nodes.join(linked_nodes, "node", "left").withColumn("tier", tier)
    )
    tier_sizes = dict(nodes.groupBy("tier").sum("size").collect())

    def assign_tier(tier: str, loads: np.ndarray) -> DataFrame:
        return _assign_to_least_loaded(
            nodes.filter(F.col("tier") == tier), tier_sizes.get(tier, 0), loads
        )

    labels = assign_tier("linked", np.zeros(shards))
    target_load = sum(tier_sizes.values()) / shards
    loads = _compute_shard_loads(labels, shards)
    for iteration in range(max_passes):
        if (
            new_labels := _propagate_labels(
                labels, edges, loads, target_load, slack, iteration
            )
        ) is None:
            break
        labels, loads = new_labels, _compute_shard_loads(new_labels, shards)
    labels = labels.union(assign_tier("large", loads))
    labels = labels.union(assign_tier("small", _compute_shard_loads(labels, shards)))

    shuffled = labels.withColumns({"draw": F.xxhash64("draw"), "size": F.lit(1)})
    placement = F.struct("node.copy", "shard", F.col("before").alias("slot"))
    by_id = _with_cumulative_size(shuffled, "shard").groupBy("node.id")
    return by_id.agg(F.sort_array(F.collect_list(placement)).alias("places"))


def _build_symmetric_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return distinct (``node``, ``other``) edges, with each link in both directions."""

    def first_node_key(id_col: str) -> Column:
        return F.struct(
            F.col(id_col).cast("bigint").alias("id"), F.lit(1).alias("copy")
        )

    link_edges = links.filter("doc_id != other_id").select(
        first_node_key("doc_id"), first_node_key("other_id")
    )
    duplicate_id_edges = nodes.filter("node.copy > 1").select(
        "node", first_node_key("node.id")
    )
    edges = union_all(
        df.toDF("node", "other") for df in (link_edges, duplicate_id_edges)
    )
    return edges.union(edges.select("other", "node")).distinct()


def _compute_shard_loads(labels: DataFrame, shards: int) -> np.ndarray:
    size_by_shard = dict(labels.groupBy("shard").sum("size").collect())
    return np.array([size_by_shard.get(shard, 0) for shard in range(shards)], float)


def _with_cumulative_size(nodes: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``before``, the total size of all preceding nodes when ordered by the ``draw`` hash.

    The hashes are uniform, so their leading bits split the ordering into a bounded number of
    evenly sized blocks.
    """
    block_bits = get_max_blocks(nodes.sparkSession).bit_length()
    with_blocks = nodes.withColumn("block", F.shiftright("draw", 64 - block_bits))

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("size").over(window) - F.col("size")

    block_sizes = with_blocks.groupBy(*partition_cols, "block").agg(
        F.sum("size").alias("size")
    )
    block_offset = exclusive_prefix_sum(
        Window.partitionBy(*partition_cols).orderBy("block")
    ).alias("start")
    with_offsets = with_blocks.join(
        F.broadcast(block_sizes.select(*partition_cols, "block", block_offset)),
        [*partition_cols, "block"],
    )
    offset_in_block = exclusive_prefix_sum(
        Window.partitionBy(*partition_cols, "block").orderBy("draw", "node")
    )
    return with_offsets.withColumn("before", F.col("start") + offset_in_block)


def _assign_to_least_loaded(
    nodes: DataFrame, total_size: int, loads: np.ndarray
) -> DataFrame:
    """Assign nodes totaling ``total_size`` to the least loaded shards, equalizing their loads."""
    fill_level = np.min(
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    )
    boundaries = F.lit(np.cumsum(np.maximum(fill_level - loads, 0))[:-1].tolist()).cast(
        "array<double>"
    )
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint)).alias(
        "shard"
    )
    return materialize(
        _with_cumulative_size(nodes).select("node", "size", "draw", shard)
    )


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    loads: np.ndarray,
    even: float,
    slack: float,
    iteration: int,
) -> DataFrame | None:
    """Run one label propagation pass and return the new labels, or None if no node can move.

    Moves are approved in groups, whose count depends on the number of shards, not documents.
    The edges are usually much smaller than the corpus, so their size sets the number of files.
    """
    parallelism = labels.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, estimate_size_bytes(edges) // _EDGE_BYTES_PER_TASK
    )
    proposals = materialize(
        _propose_moves(labels, edges, iteration).coalesce(num_partitions)
    )
    if proposals.isEmpty():
        return None
    num_buckets = max(_MAX_MOVE_GROUPS // (_PRIORITY_LEVELS * len(loads) ** 2), 1)
    improving_moves = _filter_improving_moves(proposals, edges).coalesce(num_partitions)
    candidate_moves = materialize(
        improving_moves.withColumns(
            {
                "urgency": F.ceil(F.col("priority.share") * _PRIORITY_LEVELS),
                "lot": F.pmod("priority.luck", F.lit(num_buckets)),
            }
        )
    )
    move_groups = candidate_moves.groupBy(
        F.struct(*_MOVE_GROUP_COLUMNS).alias("parcel")
    ).agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
    approved_keys = approve_moves(sorted(move_groups.collect()), loads, even, slack)
    if not approved_keys:
        return None
    approved_keys_df = create_literal_df(
        labels.sparkSession, move_groups.select("parcel.*").schema, approved_keys
    )
    group_key = F.struct(*_MOVE_GROUP_COLUMNS).alias("parcel")
    keyed_moves = candidate_moves.select("*", group_key)
    approved_moves = lookup_join(
        keyed_moves, approved_keys_df.select(group_key), "parcel", ["node"], "left_semi"
    )
    with_moves = labels.join(
        approved_moves.select("node", "wanted"), "node", "left"
    ).coalesce(num_partitions)
    return materialize(
        with_moves.withColumn("shard", F.coalesce("wanted", "shard")).drop("wanted")
    )


def _propose_moves(labels: DataFrame, edges: DataFrame, iteration: int) -> DataFrame:
    """Return the nodes that have ``gain`` more neighbors in shard ``wanted`` than in their own."""
    neighbor_labels = labels.selectExpr("node AS other", "shard AS wanted")
    neighbor_counts = (
        lookup_join(edges, neighbor_labels, "other", ["node"], "inner")
        .groupBy("node", "wanted")
        .count()
    )
    shard_tie_breaker = F.xxhash64("draw", "wanted", F.lit(iteration))
    by_node = neighbor_counts.join(labels, "node").groupBy(
        "node", "size", "draw", "shard"
    )
    proposals = by_node.agg(
        F.max_by("wanted", F.struct("count", shard_tie_breaker)).alias("wanted"),
        F.expr("max(count) - sum(if(wanted = shard, count, 0))").alias("gain"),
        F.sum("count").alias("degree"),
    ).filter("gain > 0")
    priority_tie_breaker = F.xxhash64("draw", F.lit(iteration)).alias("luck")
    return proposals.withColumn(
        "priority", F.struct(F.expr("gain / degree AS share"), priority_tie_breaker)
    )


def _filter_improving_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep the proposals whose gain stays positive even if higher-priority neighbors move first.

    This prevents neighbors from simply swapping shards, so every pass reduces the edge cut.
    """
    move = F.struct("shard", "wanted", "priority")
    edges_with_moves = lookup_join(
        edges, proposals.select("node", move.alias("a")), "node", ["other"], "inner"
    )
    neighbor_moves = proposals.select(F.col("node").alias("other"), move.alias("b"))
    loss = """int(b.shard = a.wanted) + int(b.wanted = a.shard)
        - int(b.shard = a.shard) - int(b.wanted = a.wanted)"""
    losses = (
        lookup_join(edges_with_moves, neighbor_moves, "other", ["node"], "inner")
        .filter("b.priority > a.priority")
        .groupBy("node")
        .agg(F.expr(f"sum(greatest({loss}, 0))").alias("loss"))
    )
    return proposals.join(losses, "node", "left").filter("gain > coalesce(loss, 0)")


def approve_moves(
    move_groups: Sequence[Row], loads: np.ndarray, even: float, slack: float
) -> list[Row]:
    """Return the keys of the move groups that fit within the shard load limits.

    Each row has a group key (``parcel``), ``size`` and ``gain``, and ``even`` is the target load per
    shard. All groups start out approved, so that moves in opposite directions offset each other.
    Those with the lowest gain per byte are then revoked while any shard exceeds its capacity or the
    unlinked documents could not bring every shard up to its minimum load.
    """
    capacity = np.maximum(loads, even * (1 + slack))
    min_load = np.full(len(loads), even * (1 - slack))
    max_deficit = max(
        even * len(loads) - loads.sum(), np.maximum(min_load - loads, 0).sum()
    )
    loads, approved = loads.copy(), set()
    inbound, outbound = ([[] for _ in loads] for _ in range(2))

    def toggle_approval(index: int) -> None:
        approved.symmetric_difference_update([index])
        group_key, size, _ = move_groups[index]
        loads[group_key.wanted] += size if index in approved else -size
        loads[group_key.shard] -= size if index in approved else -size

    def select_revocation_queue() -> list[tuple[float, int]] | None:
        if (loads > capacity).any():
            return inbound[np.argmax(loads - capacity)]
        if np.maximum(min_load - loads, 0).sum() > max_deficit:
            return next(
                outbound[shard] for shard in np.argsort(loads) if outbound[shard]
            )
        return None

    ranked = sorted(
        (gain / max(size, 1), i) for i, (_, size, gain) in enumerate(move_groups)
    )
    for gain_per_byte, index in ranked:
        toggle_approval(index)
        inbound[move_groups[index].parcel.wanted].append((gain_per_byte, index))
        outbound[move_groups[index].parcel.shard].append((gain_per_byte, index))
    while queue := select_revocation_queue():
        if (index := heapq.heappop(queue)[1]) in approved:
            toggle_approval(index)
    return [move_groups[index].parcel for index in sorted(approved)]
