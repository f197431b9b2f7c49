"""Strict parsing and schema validation for untrusted JSON.

On its own, ``from_json`` coerces numbers to strings, discards an array after one malformed element
and ignores trailing content after the first value. This module parses JSON into a variant, then
uses a *schema* (a Spark type whose fields use column names) to extract or validate its contents.
The expressions are generated recursively from the schema, so they are built as SQL strings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType, VariantType

from coverloom.functions.oversized_json import parse_oversized_json
from coverloom.schemas import DATE, INT, JSON_NAMES, DOUBLE, STRING, record
from coverloom.session import configure

_ISO_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MONTH_FIRST_DATE_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-((?!0000)[0-9]{4})\z"
# Spark builds variants recursively, so deeper JSON falls back to a non-recursive parser.
_SPARK_MAX_DEPTH = 200
_NO_LIMIT = 2**31 - 1
NO_VIOLATIONS = "CAST(array() AS array<struct<path: string, problem: string>>)"


def json_name(column: str) -> str:
    """Return the JSON property name for a column."""
    return JSON_NAMES.get(column, column)


def to_json_schema(
    schema: DataType, leaf: Callable[[DataType], DataType] | None = None
) -> DataType:
    """Return the schema with JSON property names, optionally mapping leaf types with ``leaf``.

    Struct casts are positional, so casting to this type renames fields at every nesting level.
    """
    if isinstance(schema, StructType):
        return record(
            **{json_name(f.name): to_json_schema(f.dataType, leaf) for f in schema}
        )
    if isinstance(schema, ArrayType):
        return ArrayType(to_json_schema(schema.elementType, leaf))
    return leaf(schema) if leaf else schema


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column via a generator so downstream filters don't each re-evaluate it."""
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def with_variant_column(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Add a variant column parsed for ``schema``; null unless the input is one strict JSON value.

    There is no limit on nesting depth or on the length of a property name, number or string. Only
    values that Spark's parser rejects are passed to the fallback Python UDF.
    """
    configure(df.sparkSession)
    parsed_df = with_column_evaluated_once(
        df, output_col, F.expr(_strict_parse_sql(json_col))
    )
    fallback = parse_oversized_json(
        F.when(F.isnull(output_col), F.col(json_col)), _schema_depth(schema)
    )
    return parsed_df.withColumn(output_col, F.coalesce(output_col, fallback))


def with_typed_struct(
    df: DataFrame, variant_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Add a struct column extracted from a variant; null unless the variant is a JSON object.

    Values of the wrong JSON type become null, and properties not in the schema are dropped.
    """
    intermediate_ddl = to_json_schema(schema, _intermediate_type).simpleString()
    extracted_df = df.selectExpr(
        "*", f"try_variant_get({variant_col}, '$', '{intermediate_ddl}') AS _members"
    )
    return with_column_evaluated_once(
        extracted_df, output_col, F.expr(_typed_value_sql("_members", schema))
    ).drop("_members")


def with_parsed_json(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Apply :func:`with_variant_column` and :func:`with_typed_struct` in one step."""
    return with_typed_struct(
        with_variant_column(df, json_col, schema, "_json"), "_json", schema, output_col
    ).drop("_json")


def first_string_sql(variant_col: str, *paths: str) -> str:
    """Build SQL that returns the first JSON string found at any of ``paths``."""
    candidates_sql = ", ".join(
        f"try_variant_get({variant_col}, '{path}', 'binary')" for path in paths
    )
    return f"string(coalesce({candidates_sql}))"


def cast_variant(variant_col: str, schema: StructType) -> Column:
    """Cast a variant column to a struct without type checks. Use only on validated JSON."""
    return F.try_variant_get(
        variant_col, "$", to_json_schema(schema).simpleString()
    ).cast(schema)


def violations(variant_col: str, schema: StructType, closed: bool = False) -> Column:
    """Return all schema violations in a variant column as an array of (path, problem) structs.

    All schema fields are required. ``path`` is a JSON Pointer, and ``problem`` is ``unreadable``,
    ``missing``, ``wrong_type``, ``bad_format`` or, for additional top-level properties when
    ``closed`` is true, ``not_allowed``. Children of an invalid value are not reported.
    """
    violations_sql = _find_violations_sql(variant_col, "$", "''", schema)
    if closed:
        actual_keys = (
            f"map_keys(try_variant_get({variant_col}, '$', 'map<string,variant>'))"
        )
        allowed_keys = ", ".join(f"'{json_name(name)}'" for name in schema.names)
        not_allowed_sql = _violation_sql("concat('/', extra)", "not_allowed")
        extra_violations_sql = f"transform(array_except({actual_keys}, array({allowed_keys})), extra -> {not_allowed_sql})"
        violations_sql = f"concat({violations_sql}, coalesce({extra_violations_sql}, {NO_VIOLATIONS}))"
    unreadable_sql = _violation_sql("''", "unreadable")
    return F.expr(
        f"if({variant_col} IS NULL, array({unreadable_sql}), {violations_sql})"
    )


def _strict_parse_sql(json_col: str) -> str:
    """Build SQL that parses the input as the first element of a two-element JSON array.

    The second element is a sentinel containing the input's hash. It ends up at index 1 only if
    there is no trailing content after the first value.
    """
    options = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
        'maxNestingDepth', '{_SPARK_MAX_DEPTH}',
        'maxNumLen', '{_NO_LIMIT}', 'maxStringLen', '{_NO_LIMIT}')"""
    sentinel = f"""'{{"seal":' || xxhash64({json_col}) || '}}'"""
    parsed_pair = f"from_json('[' || {json_col} || ',' || {sentinel} || ']', 'array<variant>', {options})"
    return f"transform(array({parsed_pair}), pair -> if(to_json(get(pair, 1)) = {sentinel}, pair[0], NULL))[0]"


def _schema_depth(schema: DataType) -> int:
    """Return the schema's nesting depth. Leaves add a level because exports can wrap them in objects."""
    if isinstance(schema, StructType):
        return 1 + max(_schema_depth(field.dataType) for field in schema)
    return 1 + (
        _schema_depth(schema.elementType) if isinstance(schema, ArrayType) else 0
    )


def _intermediate_type(leaf: DataType) -> DataType:
    """Return a leaf's initial read type. Any JSON value casts to string, but only strings to binary."""
    return BinaryType() if leaf == STRING else VariantType()


def _is_number_sql(value_sql: str) -> str:
    return f"substring_index(schema_of_variant({value_sql}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"


def _typed_value_sql(value_sql: str, schema: DataType) -> str:
    if isinstance(schema, StructType):
        field_exprs = {
            f.name: _typed_value_sql(f"{value_sql}.{json_name(f.name)}", f.dataType)
            for f in schema
        }
        struct_args = ", ".join(
            f"'{name}', {expr}" for name, expr in field_exprs.items()
        )
        return f"if({value_sql} IS NULL, NULL, named_struct({struct_args}))"
    if isinstance(schema, ArrayType):
        return f"transform({value_sql}, item -> {_typed_value_sql('item', schema.elementType)})"
    if schema == STRING:
        return f"string({value_sql})"
    if schema == DOUBLE:
        return f"if({_is_number_sql(value_sql)}, try_variant_get({value_sql}, '$', 'double'), NULL)"
    if schema == INT:
        number_sql = _typed_value_sql(value_sql, DOUBLE)
        return f"if({number_sql} = rint({number_sql}), try_cast({number_sql} AS int), NULL)"
    if schema == DATE:
        return _parse_date_sql(first_string_sql(value_sql, "$", '$["$date"]'))
    raise TypeError(f"JSON has no counterpart of {schema.simpleString()}.")


def _parse_date_sql(string_sql: str) -> str:
    """Build SQL that parses a valid ``yyyy-MM-dd`` prefix or an exact ``M-d-yyyy`` date."""
    iso_match = f"regexp_substr({string_sql}, r'{_ISO_DATE_PATTERN}')"
    month_first_match = f"regexp_substr({string_sql}, r'{_MONTH_FIRST_DATE_PATTERN}')"
    reordered = f"regexp_replace({month_first_match}, r'{_MONTH_FIRST_DATE_PATTERN}', '$3-$1-$2')"
    return f"try_cast(coalesce({iso_match}, {reordered}) AS date)"


def _violation_sql(pointer: str, problem: str) -> str:
    return f"named_struct('path', {pointer}, 'problem', '{problem}')"


def _find_violations_sql(
    variant_col: str, path: str, pointer: str, schema: DataType
) -> str:
    """Build SQL that lists the schema violations of the value at ``path`` in ``variant_col``."""

    def extract_as(sql_type: str = "variant") -> str:
        return f"try_variant_get({variant_col}, '{path}', '{sql_type}')"

    type_check = f"{extract_as('binary')} IS NOT NULL"
    content_violations = NO_VIOLATIONS
    if isinstance(schema, StructType):
        field_violations = [
            _find_violations_sql(
                variant_col,
                f"{path}.{name}",
                f"concat({pointer}, '/{name}')",
                field.dataType,
            )
            for field, name in zip(schema, map(json_name, schema.names), strict=True)
        ]
        type_check = f"{extract_as('struct<>')} IS NOT NULL"
        content_violations = f"concat({', '.join(field_violations)})"
    elif isinstance(schema, ArrayType):
        element_violations = _find_violations_sql(
            "item", "$", f"concat({pointer}, '/', place)", schema.elementType
        )
        type_check = f"{extract_as('array<struct<>>')} IS NOT NULL"
        content_violations = f"flatten(transform({extract_as('array<variant>')}, (item, place) -> {element_violations}))"
    elif schema == DOUBLE:
        type_check = _is_number_sql(extract_as())
    elif schema == DATE:
        date_sql = rf"try_cast(regexp_substr({extract_as('string')}, r'{_ISO_DATE_PATTERN}\z') AS date)"
        content_violations = f"if({date_sql} IS NULL, array({_violation_sql(pointer, 'bad_format')}), {NO_VIOLATIONS})"
    return f"""CASE
        WHEN {type_check} THEN {content_violations}
        WHEN {extract_as()} IS NULL THEN array({_violation_sql(pointer, "missing")})
        ELSE array({_violation_sql(pointer, "wrong_type")}) END"""
