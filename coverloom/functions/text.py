"""String expressions. Comparisons are exact, with no implicit trimming or normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(text: Column | str) -> Column:
    """Check whether the string is neither null nor empty. Never returns null."""
    return F.coalesce(text, F.lit("")) != ""


def default_if_empty(text: Column | str, default: Column | str) -> Column:
    """Replace a null or empty string with ``default`` (a column or a string literal)."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def digest(text: Column) -> Column:
    """Return a 16-byte truncated SHA-256 hash of the string, for equality comparisons."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def title_case(code: Column | str) -> Column:
    """Convert a code to title case: replace underscores with spaces and capitalize each word."""
    segments = F.regexp_extract_all(
        F.translate(code, "_", " "), F.lit(r"\p{L}+|\P{L}+"), 0
    )

    def capitalize(segment: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(segment, F.lit(1))), F.lower(F.substr(segment, F.lit(2)))
        )
        return F.when(segment.rlike(r"^\p{L}"), capitalized).otherwise(segment)

    return F.array_join(F.transform(segments, capitalize), "")


def slug(code: Column | str) -> Column:
    """Lowercase a code and replace each run of ASCII whitespace with a single underscore."""
    return F.regexp_replace(F.lower(code), r"\s+", "_")


def has_token(text: Column | str, term: str) -> Column:
    """Check whether ``term`` matches one of the string's alphanumeric tokens, ignoring case."""
    # Find token boundaries first: lowercasing can add a combining mark in the middle of a token.
    tokens = F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")), " ")
    return F.array_contains(F.array_remove(tokens, ""), F.lower(F.lit(term)))
