"""Test the corpus pipeline on a corpus seeded with known bad rows."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coverloom.sources.scratch import materialize
from tests.llm.corpus import (
    to_arrow_table,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_rows

RNG = random.Random(1)
PASSAGE = generate_text(RNG, 15)
CLEAN_ROWS = [(n, generate_text(RNG, 150), "en", "abc"[n % 3]) for n in range(120)]
BAD_ROWS_BY_STAGE = {
    "language_id": [
        (200, "съешь же ещё этих мягких булок", None, "a"),
        (201, "1234", "en", "a"),
    ],
    "near_dedup": [
        (202, *CLEAN_ROWS[0][1:]),
        (203, replace_random_words(RNG, CLEAN_ROWS[1][1], 1), "en", "a"),
    ],
    "decontamination": [(204, f"{generate_text(RNG, 80)} {PASSAGE}", "en", "a")],
}
ALL_BAD_ROWS = [row for rows in BAD_ROWS_BY_STAGE.values() for row in rows]


@pytest.fixture
def folder(tmp_path):
    benchmark_items = to_arrow_table([(1, PASSAGE)]).rename_columns(
        {"doc_id": "item_id"}
    )
    pq.write_table(benchmark_items, tmp_path / "benchmark.parquet")
    return tmp_path


def test_each_stage_removes_its_bad_rows_and_preserves_columns(spark, folder):
    docs = input_df = documents(
        spark, CLEAN_ROWS + ALL_BAD_ROWS + make_edge_case_rows()
    )
    expected_ids = {row[0] for row in CLEAN_ROWS + ALL_BAD_ROWS}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(folder)))
        assert docs.columns == input_df.columns
        if name in BAD_ROWS_BY_STAGE:
            expected_ids -= {row[0] for row in BAD_ROWS_BY_STAGE[name]}
            assert {row[0] for row in collect_rows(docs)} & set(
                range(300)
            ) == expected_ids
            assert set(collect_rows(docs)) <= set(collect_rows(input_df))


def test_sharded_output_matches_source_weights(spark, folder):
    pq.write_table(
        to_arrow_table(CLEAN_ROWS + ALL_BAD_ROWS), folder / "documents.parquet"
    )
    sharded_rows = corpus_pipeline.run(spark, str(folder)).collect()
    assert Counter(row.source for row in sharded_rows) == {"a": 20, "b": 40, "c": 60}
    assert {row[:4] for row in sharded_rows} <= set(CLEAN_ROWS)
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)


def test_empty_input_produces_no_shards(spark, folder):
    pq.write_table(to_arrow_table([]), folder / "documents.parquet")
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
