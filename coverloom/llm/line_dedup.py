"""Near-duplicate line removal with an exact set-similarity join, using built-in functions only.

Two lines match if the Jaccard similarity of their lowercased word sets meets a threshold. With
words sorted rarest first, matching lines must share one of their first few words (the prefix
filter). Lines are joined on a prefix word and a length band. Length, positional and bitmap filters
prune most candidate pairs, and the rest are verified word by word. See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008), and Sandes et al., "Bitmap Filter" (2017).

One earlier match is enough to remove a line, so large duplicate groups are never expanded into all
of their pairs.
"""

import math
import string
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverloom.llm.documents import (
    pack_keyed_rows,
    select_keyed_texts,
    unpack_row_columns,
)
from coverloom.llm.unrolled import unrolled_transform, unrolled_xor
from coverloom.operators.joins import lookup_join, salted_join
from coverloom.operators.ordering import first_per_key
from coverloom.sources.scratch import leaving_only_result, materialize

THRESHOLD = 0.8
MAX_BUCKET = 4096

_IN_WORDS = r"\p{L}\p{M}\p{N}"
_COUNTERS = 2**18
_LEVEL_BITS = 8
_BAND_MASK = 31
_WIDENING = 32


def remove_duplicate_lines(
    documents: DataFrame, threshold: float = THRESHOLD, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Remove lines that match an earlier line and list their numbers in ``removed_lines``.

    Lines are split on line feeds and numbered from 0. They are ordered by ``doc_id`` (nulls first),
    then by line number; an earlier line counts as a match even if it is itself removed. Lines
    without words and null texts are left unchanged. Rows with the same id and text are treated as
    one document and get the same result. All rows and other columns are preserved, but an existing
    ``removed_lines`` column is replaced. ``max_bucket`` limits the number of lines a task compares
    for a single word and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}."
        )
    lines_to_keep = _find_lines_to_keep(
        documents, Fraction(threshold).limit_denominator(1000), max_bucket
    )
    df = lookup_join(pack_keyed_rows(documents), lines_to_keep, "doc_key", ["doc_key"])
    df = df.select("row", "kept", F.split("row.text", "\n").alias("lines"))
    all_indices = F.sequence(F.lit(0), F.array_size("lines") - 1)
    unlisted_indices = F.array_except(all_indices, F.coalesce("kept", F.array()))
    removed_indices = F.filter(
        unlisted_indices, lambda i: F.get("lines", i).rlike(f"[{_IN_WORDS}]")
    )
    df = df.select("row", "lines", removed_indices.alias("removed"))

    retained_indices = F.array_except(all_indices, "removed")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    text = F.when(F.array_size("removed") > 0, deduped_text).otherwise(
        F.col("row.text")
    )
    removed_lines = F.coalesce("removed", F.array())
    return df.select(
        unpack_row_columns(documents, text=text, removed_lines=removed_lines)
    )


def _tokenize_line(line: Column | str) -> Column:
    """Split a line into lowercased words. The result may contain empty strings.

    The regex only extracts runs of words and spaces, since splitting on a space needs no regex. Its
    first character class is redundant, but acts as a lookup table that lets most characters skip
    the Unicode category check.
    """
    pattern = f"[[{string.ascii_lowercase}{string.digits} ][{_IN_WORDS}]]+"
    return F.split(
        F.array_join(F.regexp_extract_all(F.lower(line), F.lit(pattern), 0), " "), " "
    )


def _materialize_without_dictionary(df: DataFrame) -> DataFrame:
    """Materialize without dictionary encoding, which doesn't pay off for high-cardinality data."""
    return materialize(df, options={"parquet.enable.dictionary": "false"})


def _aggregate_by_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate by ``doc_key``, grouping on its hash first to speed up sort-based list aggregation.

    A document's rows are spread across all tasks, so partial aggregation before the shuffle would
    save nothing.
    """
    repartitioned = df.withColumn("spread", F.xxhash64("doc_key")).repartition("spread")
    return repartitioned.groupBy("spread", "doc_key").agg(agg_expr).drop("spread")


@leaving_only_result
def _find_lines_to_keep(
    documents: DataFrame, threshold: Fraction, max_bucket: int
) -> DataFrame:
    """Return, per ``doc_key``, the numbers of the lines that have words and no earlier match."""
    signatures = _build_distinct_signatures(documents, threshold)
    candidates = _find_candidates(signatures, threshold, max_bucket)
    duplicates = _find_duplicate_lines(
        candidates,
        _fetch_line_words(documents, _get_line_positions(signatures, candidates)),
        threshold,
    )
    unique_lines = lookup_join(signatures, duplicates, "line", ["line"], "left_anti")
    return _aggregate_by_document(
        unique_lines.select("place.*"), F.collect_list("number").alias("kept")
    )


def _hash_line_words(documents: DataFrame) -> DataFrame:
    """Return each line's ``doc_key``, ``number`` and distinct word ``hashes``."""
    hashes = F.transform(_tokenize_line("line"), lambda word: F.xxhash64(word))
    distinct_hashes = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))
    return (
        select_keyed_texts(documents)
        .select("doc_key", F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .select("doc_key", "number", distinct_hashes.alias("hashes"))
    )


def _compute_frequency_levels(word_sets: DataFrame) -> DataFrame:
    """Return a single array of one-byte word frequency levels, ``ceil(2 * log2(line count))``.

    Words are hashed into shared counters. Any fixed word order yields the same matches, so
    collisions only cost a little run time.
    """
    counter_id = F.col("hash").bitwiseAND(_COUNTERS - 1).alias("id")
    observed_counts = (
        word_sets.select(F.explode("hashes").alias("hash")).groupBy(counter_id).count()
    )
    default_counts = word_sets.sparkSession.range(
        _COUNTERS, numPartitions=1
    ).withColumn("count", F.lit(1))
    counts = (
        observed_counts.union(default_counts)
        .groupBy("id")
        .agg(F.max("count").alias("count"))
    )
    packed_entry = f"shiftleft(id, {_LEVEL_BITS}) | ceil(2 * log2(count))"
    unpack_level = f"entry -> tinyint(entry & {2**_LEVEL_BITS - 1})"
    levels = (
        f"transform(sort_array(collect_list({packed_entry})), {unpack_level}) AS levels"
    )
    return materialize(counts.selectExpr(levels))


def _build_distinct_signatures(documents: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct word set's ``line`` id, first ``place``, size, prefix and bitmaps."""
    # The cache copies arrays in bulk, whereas Parquet would encode and decode every element.
    word_sets = _hash_line_words(documents).persist(StorageLevel.DISK_ONLY)
    try:
        digest_cols = ["digest", "second_digest"]
        deduped = first_per_key(
            _compute_line_signatures(word_sets, threshold), digest_cols, ["place"]
        ).drop(*digest_cols)
        return _materialize_without_dictionary(
            deduped.withColumn("line", F.monotonically_increasing_id())
        )
    finally:
        word_sets.unpersist(blocking=True)


def _compute_line_signatures(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute the position, digests, size, prefix and bitmaps of every line that has words.

    A token packs a word's frequency level into the high bits and its hash into the low bits, so
    tokens sort rarest first. Every word toggles a bit in the first bitmap, and half of all words
    also toggle that bit in the second.
    """
    counters = unrolled_transform(f"int({{0}} & {_COUNTERS - 1})", "hashes")
    all_bits = unrolled_xor("shiftleft(1L, {0})", "counters")
    half_bits = unrolled_xor(
        f"shiftleft(bigint({{0}} < {_COUNTERS // 2}), {{0}})", "counters"
    )
    level = f"shiftleft(bigint({{1}}), {64 - _LEVEL_BITS})"
    token = f"{level} | shiftrightunsigned({{0}}, {_LEVEL_BITS})"
    scaled_max_unmatched = (
        f"size(tokens) * {threshold.denominator - threshold.numerator}L"
    )
    return (
        word_sets.filter("size(hashes) > 0")
        .withColumn("counters", F.expr(counters))
        .withColumns({"all_bits": F.expr(all_bits), "half_bits": F.expr(half_bits)})
        # If added any earlier, the array would be copied into every row instead of being inlined.
        .withColumn("rarity", _compute_frequency_levels(word_sets).scalar())
        .withColumn(
            "levels", F.expr("transform(counters, counter -> get(rarity, counter))")
        )
        .withColumn(
            "tokens",
            F.sort_array(F.expr(unrolled_transform(token, "hashes", "levels"))),
        )
        .selectExpr(
            "struct(doc_key, number) AS place",
            "xxhash64(tokens) AS digest",
            "xxhash64(1, tokens) AS second_digest",
            "size(tokens) AS size",
            f"slice(tokens, 1, int({scaled_max_unmatched} div {threshold.denominator}) + 1) AS prefix",
            "all_bits",
            "half_bits",
        )
    )


def _build_prefix_index(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each line by its prefix tokens, with a length band in the low bits of each ``token``.

    Band k covers sizes in [2 ** k, 2 ** (k + 1)), and two lines are joined in the band of the
    shorter one. A line is therefore indexed in every band from that of its shortest possible match
    up to its own, each with the prefix length required by the shortest match in that band.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_match_size = f"(size * {numerator}L + {denominator - 1}) div {denominator}"
    bands = f"explode(sequence(length(bin({min_match_size})) - 1, length(bin(size)) - 1)) AS band"
    min_size_in_band = f"greatest({min_match_size}, shiftleft(1L, band))"
    max_unmatched = f"int((size * {denominator}L - {min_size_in_band} * {numerator}) div {denominator + numerator})"
    # Non-nullable columns let the join skip null checks for every pair.
    non_null_cols = [
        F.zeroifnull(name).alias(name)
        for name in ("line", "size", "all_bits", "half_bits")
    ]
    return (
        signatures.selectExpr("*", bands)
        .select(
            *non_null_cols,
            "band",
            F.expr(f"slice(prefix, 1, {max_unmatched} + 1) AS prefix"),
        )
        .select("*", F.posexplode("prefix").alias("position", "token"))
        .withColumn("token", F.expr(f"(token & {~_BAND_MASK}) | band"))
        .drop("band", "prefix")
    )


def _min_symmetric_difference() -> Column:
    """Return a lower bound on the number of words in exactly one of the lines ``a`` and ``b``."""
    half_bits_xor = "a.half_bits ^ b.half_bits"
    return F.expr(
        f"bit_count({half_bits_xor}) + bit_count({half_bits_xor} ^ a.all_bits ^ b.all_bits)"
    )


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Check the bitmap, length and positional filters for entries ``a`` and ``b`` of one token."""
    numerator, denominator = (
        F.lit(term).cast("bigint") for term in threshold.as_integer_ratio()
    )
    total_size = F.expr("a.size + b.size")
    max_overlap = F.expr("least(a.size - a.position, b.size - b.position)")
    return (
        (
            _min_symmetric_difference() * (denominator + numerator)
            <= total_size * (denominator - numerator)
        )
        & (
            F.least("a.size", "b.size") * denominator
            >= F.greatest("a.size", "b.size") * numerator
        )
        & (max_overlap * (denominator + numerator) >= total_size * numerator)
        & F.expr(f"shiftright(least(a.size, b.size), int(a.token & {_BAND_MASK})) = 1")
    )


def _find_candidates(
    signatures: DataFrame, threshold: Fraction, max_bucket: int
) -> DataFrame:
    """Return index entries that pass the filters against another line or have a frequent token.

    ``members`` is the number of entries for the token, and ``turn`` is a probe order below that
    count. A token's earliest entry has turn 0, and ``follows`` is true for all others. If an entry
    passes the filters against the earliest one, ``lead`` holds that line's id and ``apart`` a lower
    bound on the number of words in which they differ.
    """
    entries = _build_prefix_index(signatures, threshold)
    is_rare = F.shiftright("token", 64 - _LEVEL_BITS) <= int(2 * math.log2(max_bucket))
    rare_entries = entries.filter(is_rare)
    # A single opaque condition pushes no filters to either side, so both reuse the same shuffle.
    is_candidate_pair = F.coalesce(
        _passes_candidate_filters(threshold) & F.expr("a.line != b.line"), F.lit(False)
    )
    rare_candidates = rare_entries.alias("a").join(
        rare_entries.alias("b").hint("merge"),
        [F.expr("a.token = b.token"), is_candidate_pair],
        "left_semi",
    )
    candidate_entries = _materialize_without_dictionary(
        rare_candidates.union(entries.filter(~is_rare))
    )
    candidates = _materialize_without_dictionary(
        candidate_entries.join(
            _get_line_positions(signatures, candidate_entries), "line"
        )
    )

    entry = F.struct("place", *entries.columns)
    token_stats = candidates.groupBy("token").agg(
        F.count("*").alias("members"), F.min(entry).alias("b")
    )
    with_stats = salted_join(
        candidates, token_stats.filter("members > 1"), "token", ["line"], "inner"
    )
    is_not_earliest = F.expr("line != b.line")
    may_match_earliest = is_not_earliest & _passes_candidate_filters(threshold)
    return _materialize_without_dictionary(
        with_stats.withColumn("a", entry).select(
            *candidates.columns,
            "members",
            F.expr(
                "if(line = b.line, 0, pmod(xxhash64(place, token), members)) AS turn"
            ),
            is_not_earliest.alias("follows"),
            F.when(may_match_earliest, F.col("b.line")).alias("lead"),
            F.when(may_match_earliest, _min_symmetric_difference()).alias("apart"),
        )
    )


def _get_line_positions(signatures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the position (``place``) of each ``line`` that appears in ``entries``."""
    return _filter_lines(signatures.select("line", "place"), entries.select("line"))


def _filter_lines(df: DataFrame, wanted: DataFrame) -> DataFrame:
    return lookup_join(
        df, wanted.toDF("line").distinct(), "line", ["line"], "left_semi"
    )


def _fetch_line_words(documents: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the distinct, space-separated ``words`` of the ``line`` at each position."""
    line_refs = F.collect_list(F.struct("line", "number")).alias("wanted")
    refs_by_doc = _aggregate_by_document(positions.select("place.*", "line"), line_refs)
    texts = lookup_join(
        select_keyed_texts(documents), refs_by_doc, "doc_key", ["doc_key"], "inner"
    )
    lines = texts.select(F.split("text", "\n").alias("lines"), "wanted")
    words = F.array_join(
        F.array_except(_tokenize_line(F.get("lines", "number")), F.lit([""])), " "
    )
    line_words = lines.select("lines", F.inline("wanted")).select(
        "line", words.alias("words")
    )
    return _materialize_without_dictionary(line_words.distinct())


def _find_duplicate_lines(
    candidates: DataFrame, line_words: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``line`` that matches an earlier line.

    Each line is first verified against the likeliest match among its tokens' earliest lines.
    Unmatched lines then probe exponentially larger batches of the lines that share a token with
    them. A line therefore makes only a small multiple of the comparisons needed to find a match,
    and is compared with all of its candidates if it has no match.
    """
    leads_by_line = candidates.filter("lead IS NOT NULL").groupBy("line")
    duplicates = _verify_pairs(
        leads_by_line.agg(F.min_by("lead", "apart").alias("earlier")),
        line_words,
        threshold,
    )
    is_candidate = _passes_candidate_filters(threshold) & F.expr(
        "a.token = b.token AND b.place < a.place"
    )
    # If a token has only two entries, the later one can only match its lead.
    probes = candidates.filter("follows AND (members > 2 OR lead IS NOT NULL)")
    batch_start = 0
    while True:
        pending = probes.filter(F.col("members") > batch_start)
        probes = _materialize_without_dictionary(
            lookup_join(pending, duplicates, "line", ["token"], "left_anti")
        )
        if probes.isEmpty():
            return duplicates
        batch_end = max(batch_start, 1) * _WIDENING
        batch = candidates.filter(F.col("turn").between(batch_start, batch_end - 1))
        probe_tokens = probes.select("token").distinct()
        batch_candidates = lookup_join(
            batch, probe_tokens, "token", ["line"], "left_semi"
        )
        pairs = probes.alias("a").join(batch_candidates.alias("b"), is_candidate)
        pairs = pairs.selectExpr("a.line", "b.line AS earlier").distinct()
        duplicates = duplicates.union(_verify_pairs(pairs, line_words, threshold))
        batch_start = batch_end


def _verify_pairs(
    pairs: DataFrame, line_words: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = _materialize_without_dictionary(pairs)
    if pairs.isEmpty():
        return pairs.select("line")
    line_words = _filter_lines(
        line_words, pairs.select(F.explode(F.array("line", "earlier")))
    )
    with_earlier_words = salted_join(
        pairs, line_words.toDF("earlier", "others"), "earlier", ["line"], "inner"
    )
    word_sets = with_earlier_words.join(line_words, "line").selectExpr(
        "line", "split(words, ' ') AS a", "split(others, ' ') AS b"
    )
    numerator, denominator = threshold.as_integer_ratio()
    is_match = f"size(array_intersect(a, b)) * {denominator + numerator}L >= (size(a) + size(b)) * {numerator}L"
    match_flags = word_sets.groupBy("line").agg(F.expr(f"any({is_match}) AS found"))
    return _materialize_without_dictionary(match_flags.filter("found").select("line"))
