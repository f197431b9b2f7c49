"""Tests for sharding: balanced sizes, contiguous slots and few cross-shard links."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import Row

from coverloom.llm.sharding import (
    assign_shards,
    equal_text_links,
    approve_moves,
    write_shards,
)
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows_equal, collect_rows


def assert_shards_balanced(rows, num_shards, tolerance):
    shard_bytes = Counter()
    for row in rows:
        shard_bytes[row.shard] += len((row.text or "").encode()) + 8
    for shard in range(num_shards):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
        assert (
            abs(shard_bytes[shard] * num_shards / shard_bytes.total() - 1) <= tolerance
        )


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(5, 60)) for _ in range(900)]
    input_df = documents(
        spark,
        make_document_rows(texts + texts[:20] * 2 + [generate_text(rng, 30)] * 500),
    )
    sharded_rows = assign_shards(
        input_df, equal_text_links(input_df), shards=6
    ).collect()
    assert_shards_balanced(sharded_rows, 6, 0.02)
    shard_count_by_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert sum(shard_count_by_text[text] > 1 for text in texts) <= 4


def test_detects_communities_when_every_document_is_linked(spark):
    rng = random.Random(2)
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(3)
    ]
    links_df = spark.createDataFrame(
        [*links, (1, 999), (None, 1)], "doc_id bigint, other_id bigint"
    )
    input_df = documents(spark, make_document_rows(["same size"] * 400))
    sharded_rows = assign_shards(
        input_df, links_df, shards=4, slack=0.05, max_passes=4
    ).collect()
    assert_shards_balanced(sharded_rows, 4, 0.051)
    shard_by_doc_id = {row.doc_id: row.shard for row in sharded_rows}
    assert sum(
        shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in links
    ) < 0.25 * len(links)


def test_sharding_preserves_edge_case_rows_and_is_order_independent(spark, tmp_path):
    input_df = documents(spark, make_edge_case_rows())
    links_df = equal_text_links(input_df)
    sharded_df = assign_shards(input_df, links_df, shards=3)
    assert sharded_df.columns == input_df.columns
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), collect_rows(input_df.drop("shard", "slot"))
    )
    assert_shards_balanced(sharded_df.collect(), 3, tolerance=2)
    assert_rows_equal(
        assign_shards(documents(spark, make_edge_case_rows()[::-1]), links_df, 3),
        collect_rows(sharded_df),
    )

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_full_shards_can_swap_but_not_overflow():
    def make_move(source_shard, target_shard, gain):
        return Row(
            parcel=Row(shard=source_shard, wanted=target_shard, lot=gain),
            size=10,
            gain=gain,
        )

    moves = [make_move(0, 1, 5), make_move(0, 1, 1), make_move(1, 0, 2)]
    approved = approve_moves(moves, np.array([100.0, 100.0]), even=100, slack=0.01)
    assert approved == [moves[0].parcel, moves[2].parcel]
