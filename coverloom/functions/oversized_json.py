"""Fallback parser for JSON that exceeds Spark's limits on nesting depth or property name length."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType, VariantVal

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_PATTERN = re.compile(
    r"""(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    |(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
    |(?P<word>true|false|null)
    |[^ \t\n\r]""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_VALUE_START_TOKENS = frozenset(["string", "number", "word", *_CLOSING_BRACKETS])


def parse_oversized_json(json_col: Column, levels: int) -> Column:
    """Parse strict JSON of any size into a variant in linear time, returning null if invalid.

    The entire input is validated, but only ``levels`` levels of nesting are retained. Objects and
    arrays beyond that depth are present but empty, so callers must not read any deeper.
    """
    arrow_variant_type = to_arrow_type(VariantType())

    @F.arrow_udf(VariantType())
    def parse(json_strings: pa.Array) -> pa.Array:
        encoded = json_strings.dictionary_encode()
        pruned_strings = [
            _validate_and_prune(text, levels) for text in encoded.dictionary.to_pylist()
        ]
        variants = [
            pruned and vars(VariantVal.parseJson(pruned)) for pruned in pruned_strings
        ]
        return pa.array(variants, arrow_variant_type).take(encoded.indices)

    return parse(F.make_valid_utf8(json_col))


def _validate_and_prune(text: str, levels: int) -> str | None:
    output_tokens, bracket_stack = [], []
    expected_types = _VALUE_START_TOKENS
    is_key = False
    for match in _TOKEN_PATTERN.finditer(text):
        token_type = match.lastgroup or match[0]
        if token_type not in expected_types:
            return None
        if token_type in _CLOSING_BRACKETS.values():
            bracket_stack.pop()
        if len(bracket_stack) <= levels:
            output_tokens.append(_sanitize_token(token_type, match[0]))

        if token_type in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token_type])
        if token_type in ("{", "[", ",", ":"):
            is_key = token_type != ":" and bracket_stack[-1] == "}"
            expected_types = {
                *(["string"] if is_key else _VALUE_START_TOKENS),
                _CLOSING_BRACKETS.get(token_type),
            }
        elif is_key and token_type == "string":
            expected_types = {":"}
        else:
            expected_types = {",", bracket_stack[-1]} if bracket_stack else set()
    return None if expected_types else "".join(output_tokens)


def _sanitize_token(token_type: str, token: str) -> str:
    """Convert long numbers to doubles and lone surrogates to ``?``, matching Spark's parser."""
    if token_type == "number" and len(token) > 18:
        return f"{float(token):.17e}".replace("inf", "1e999")
    if token_type == "string" and "\\u" in token:
        return json.dumps(json.loads(token).encode(errors="replace").decode())
    return token
