"""Tests for the built-in queries on sample and empty tables."""

import os
from inspect import getmembers, isfunction
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coverloom.llm import queries, queries_sql
from tests.support.compare import assert_matches_sql, read_table_rows
from tests.support.parallel import run_cases_in_parallel

QUERIES = [
    query
    for name, query in getmembers(queries, isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def results(spark, sample):
    return run_cases_in_parallel(lambda query: query(spark, sample), QUERIES)


@pytest.fixture(scope="module")
def empty_results(spark, sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents.parquet", "pages.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample, name)).empty_table(), data_dir / name
        )
    return run_cases_in_parallel(
        lambda query: query(spark, os.fspath(data_dir)), QUERIES
    )


@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_input_row(sample, results, empty_results, query):
    result_df = results[query].result()
    empty_df = empty_results[query].result()
    key = result_df.columns[0]
    input_rows = read_table_rows(sample, "pages" if key == "page_id" else "documents")
    assert sorted(row[key] for row in result_df.collect()) == sorted(
        row[key] for row in input_rows
    )
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicates]
)
def test_query_matches_reference_sql(sample, results, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_matches_sql(results[query].result(), statement, sample)


def test_identifies_language_of_held_out_documents(sample, results):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    predictions = (
        results[queries.document_languages].result().filter("held_out").collect()
    )
    assert len(predictions) > len(labels) / 5
    assert sum(row.lang_pred == labels[row.doc_id] for row in predictions) > 0.98 * len(
        predictions
    )
    assert sum(row.rejected for row in predictions) < 0.02 * len(predictions)
