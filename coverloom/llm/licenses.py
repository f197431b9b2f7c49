"""Recognising licences by the digest of their canonical form, with built-in functions only.

The canonical form is in lower case, has no copyright lines, list numbers, punctuation or blanks,
and uses one spelling of equivalent words. A document is looked up as a whole, and so is each of
its paragraphs and lines, as a notice usually stands alone in one. A changed word is no match.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.functions.text import digest
from coverloom.llm.documents import doc_key, select_keyed_texts
from coverloom.llm.license_texts import standard_licenses
from coverloom.operators.joins import lookup_join
from coverloom.sources.scratch import materialize

# A line that begins with "copyright notice" or "copyright holders" is a licence's own, wrapped.
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright(?!\W*+(?:notice|holder|owner))\b|©|\(c\)(?=\h*+\d))[^\n]*+"
)
_LIST_NUMBER_PATTERN = r"(?:\d\d?+\.|\w\))(?=\h)"
_IGNORED_TEXT_PATTERN = (
    rf"(?md)^[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
)
# Version 2.0 is version 2.
_PUNCTUATION_PATTERN = r"\.(?<=\d\.)0(?!\d)|[^\p{L}\p{N}&]++"

# Spellings that mean the same in a licence, as they look without blanks, and the one that is kept.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "availableunder": "licensedunder",
    "copyrightowner": "copyrightholder",
    "distributedunder": "licensedunder",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "releasedunder": "licensedunder",
    "version": "v",
    "whilst": "while",
}

# Stems that no change of spelling brings into a text that has none of them.
_LICENSE_KEYWORDS = ("licen", "permi", "right", "under")


def _has_license_keyword(lowered: Column) -> Column:
    return reduce(or_, [lowered.contains(cue) for cue in _LICENSE_KEYWORDS])


def normalize_license_text(text: Column) -> Column:
    """What is left of a text when everything that can't change its terms is removed."""
    terms = F.regexp_replace(F.lower(text), _IGNORED_TEXT_PATTERN, "")
    letters = F.regexp_replace(terms, _PUNCTUATION_PATTERN, "")
    for variant, kept in EQUIVALENT_SPELLINGS.items():
        letters = F.replace(letters, F.lit(variant), F.lit(kept))
    return letters


def _full_text_variants() -> Column:
    """A text as it is and unwrapped, as wrapping can make terms look like a copyright line."""
    return F.array("text", F.replace("text", F.lit("\n"), F.lit(" ")))


def scan_licenses(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each row's ``doc_id``, its sorted ``licenses``, and whether it ``is_license`` as a whole.

    ``known`` has ``license`` and ``text``, by default the standard licences; a text that several
    share gives them all. A null or empty text has no licences. Repeated rows each get their
    result, other columns are ignored, and no documents give no rows.
    """
    known = standard_licenses(documents.sparkSession) if known is None else known
    digests = materialize(
        known.select("license", F.explode(_full_text_variants()).alias("text"))
        .select("license", normalize_license_text(F.col("text")).alias("form"))
        .filter("form != '' AND license IS NOT NULL")
        .groupBy(digest(F.col("form")).alias("digest"))
        .agg(
            F.collect_set("license").alias("named"),
            F.min(_has_license_keyword(F.col("form"))).alias("cued"),
        )
    )
    # If every known text has a cue, most of a corpus is ruled out without being normalised.
    all_cued = digests.filter("NOT cued").isEmpty()
    may_match = _has_license_keyword(F.lower("text")) if all_cued else F.lit(True)

    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*+\n")
    lines = F.split("text", "\n")
    # A text of one line has only part 0. Of any other, parts 0 and 1 are the whole.
    parts = F.posexplode(
        F.array_distinct(F.concat(_full_text_variants(), paragraphs, lines))
    )
    looked_up = (
        select_keyed_texts(documents)
        .filter(may_match)
        .select("doc_key", parts.alias("part", "text"))
        .filter(may_match)
        .select(
            "doc_key",
            "part",
            digest(normalize_license_text(F.col("text"))).alias("digest"),
        )
    )
    matches = lookup_join(looked_up, digests, "digest", ["doc_key"], "inner")
    found = matches.groupBy("doc_key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("named")))).alias(
            "licenses"
        ),
        F.min("part").alias("widest"),
    )
    every_row = documents.select(doc_key())
    return every_row.join(found, "doc_key", "left").select(
        "doc_key.doc_id",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.expr("(widest <= 1) IS TRUE").alias("is_license"),
    )
