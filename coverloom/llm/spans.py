"""Column expressions for spans: zero-based, half-open ranges of type ``struct<start, end>``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row even if used in a loop."""
    return F.transform(F.array(value), func)[0]


def merge_spans(start_col: str, end_col: str) -> Column:
    """Aggregate a group's ranges into sorted spans, merging those that overlap or are adjacent."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    starts, ends = (F.sort_array(F.collect_list(name)) for name in (start_col, end_col))
    return _evaluate_once(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def empty_if_null(spans_col: str) -> Column:
    """Replace null spans, such as those from an outer join, with an empty array."""
    return F.coalesce(spans_col, F.array().cast(SPANS_TYPE))


def total_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the text's UTF-8 bytes outside sorted, disjoint spans. Null is treated as empty."""
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], F.octet_length(text).cast("bigint"))

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # concat_ws only accepts strings, and casts between string and binary preserve the bytes.
    return F.concat_ws("", _evaluate_once(text.cast("binary"), extract_gaps)).cast(
        "binary"
    )
