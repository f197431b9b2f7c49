"""Build SQL that unrolls loops over short arrays so that Spark can generate code for them.

Spark interprets the lambda of a higher-order function node by node for every element. Here the
leading elements are unrolled into plain expressions, which support code generation, and only the
remaining elements go through the lambda. The unrolled expressions are grouped into blocks, and
blocks past the end of a short array are skipped. The result is the same for arrays of any length.

A ``template`` is an integer SQL expression with ``{0}`` as the element placeholder. A null result
is treated as 0. Arrays are passed as column names, since each is read many times.
"""

from collections.abc import Callable

UNROLL_LIMIT = 128

_BLOCK_SIZE = 32


def unrolled_transform(template: str, *arrays: str) -> str:
    """Build SQL equivalent to ``transform``, or to ``zip_with`` for two arrays of equal length.

    ``{1}`` is the placeholder for the second array's element. The result's element type is
    non-nullable, which makes sorting it much faster.
    """
    blocks = _blocks(
        template, arrays, lambda values: f"array({', '.join(values)})", "array()"
    )
    function_name, lambda_params = (
        ("transform", "_a") if len(arrays) == 1 else ("zip_with", "(_a, _b)")
    )
    lambda_expr = f"{lambda_params} -> {_render_template(template, ['_a', '_b'])}"
    tail_expr = f"{function_name}({', '.join(map(_slice_tail, arrays))}, {lambda_expr})"
    blocks.append(f"if(size({arrays[0]}) > {UNROLL_LIMIT}, {tail_expr}, array())")
    return f"slice(concat({', '.join(blocks)}), 1, size({arrays[0]}))"


def unrolled_xor(template: str, array: str) -> str:
    """Build SQL for the bitwise XOR of the template's values over all elements, as a bigint."""
    merge_expr = (
        f"(_bits, _element) -> _bits ^ {_render_template(template, ['_element'])}"
    )
    tail_expr = f"if(size({array}) > {UNROLL_LIMIT}, aggregate({_slice_tail(array)}, 0L, {merge_expr}), 0L)"
    return " ^ ".join([*_blocks(template, (array,), " ^ ".join, "0L"), tail_expr])


def _render_template(template: str, elements: list[str]) -> str:
    return f"coalesce({template.format(*elements)}, 0)"


def _blocks(
    template: str,
    arrays: tuple[str, ...],
    combine: Callable[[list[str]], str],
    default: str,
) -> list[str]:
    """Build SQL for each block's combined values, or ``default`` if the arrays end before it.

    Spark re-reads a column from the row for every element, but evaluates a slice of it only once,
    provided that the slice also appears outside any conditional. The first block is therefore
    unconditional.
    """
    heads = [f"slice({array}, 1, {UNROLL_LIMIT})" for array in arrays]
    values = [
        _render_template(template, [f"get({head}, {i})" for head in heads])
        for i in range(UNROLL_LIMIT)
    ]
    conditional_blocks = (
        f"if(size({arrays[0]}) > {start}, {combine(values[start : start + _BLOCK_SIZE])}, {default})"
        for start in range(_BLOCK_SIZE, UNROLL_LIMIT, _BLOCK_SIZE)
    )
    return [combine(values[:_BLOCK_SIZE]), *conditional_blocks]


def _slice_tail(array: str) -> str:
    return f"slice({array}, {UNROLL_LIMIT + 1}, size({array}))"
