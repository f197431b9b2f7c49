"""Tests for unrolled loops against plain Python, for lengths below and above the unroll limit."""

from functools import reduce
from operator import xor

from coverloom.llm.unrolled import UNROLL_LIMIT, unrolled_transform, unrolled_xor


def test_processes_all_elements_for_any_array_length(spark):
    lengths = (0, 1, UNROLL_LIMIT - 1, UNROLL_LIMIT, UNROLL_LIMIT + 1, 5 * UNROLL_LIMIT)
    arrays = [
        [None if i % 9 == 8 else i * i for i in range(length)] for length in lengths
    ]
    rows = [(array, list(range(len(array)))) for array in arrays]
    result_df = spark.createDataFrame(
        rows, "a array<bigint>, b array<bigint>"
    ).selectExpr(
        "a",
        unrolled_transform("{0} + 1", "a"),
        unrolled_transform("{0} - {1}", "a", "b"),
        unrolled_xor("{0} * 3", "a"),
    )
    assert not result_df.schema[1].dataType.containsNull
    for array, incremented, differences, xor_result in result_df.collect():
        assert incremented == [0 if value is None else value + 1 for value in array]
        assert differences == [
            0 if value is None else value - i for i, value in enumerate(array)
        ]
        assert xor_result == reduce(xor, (3 * (value or 0) for value in array), 0)
