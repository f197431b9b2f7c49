"""Helpers for small test corpora. All texts here and in the tests that use them are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """doc_key row size count digest hash line words spans draw origin weight copies id node
    shard slot guess score kept places a.b""".split()

SYLLABLES = {
    "en": "the of and th er in ing ou sh wh ly".split(),
    "de": "der die und sch ung keit ü ä ein ge".split(),
    "es": "el los y ción ñ ado rr ll os ue".split(),
}
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate random words from the given language's syllables."""
    syllable_counts = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, empty, wordless and long texts, and duplicate ids and rows."""
    rng = random.Random(0)
    duplicate_row = (-3, generate_text(rng, 60), "en", "web")
    return [
        (-1, None, None, None),
        (-2, "", "en", ""),
        duplicate_row,
        duplicate_row,
        (-4, generate_text(rng, 50, "de"), "de", "web"),
        (-4, generate_text(rng, 50, "es"), "es", None),
        (None, generate_text(rng, 40), None, "Éé"),
        (None, None, "en", "web"),
        (-5, " \n\t?! \x00\n", "de", "web"),
        (-6, "😀 ünï\u2028中文 12", "es", "😀"),
        (-(2**63), generate_text(rng, 120_000), "en", "books"),
        (2**63 - 1, "again " * 20_000, "en", "books"),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build English web document rows with sequential ids starting at 0."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def to_arrow_table(rows: Sequence[tuple]) -> pa.Table:
    """Convert ``(doc_id, text, lang, source)`` tuples to an Arrow table."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose column name collisions."""
    table = to_arrow_table(rows)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def tokenize(text: str | None) -> list[str]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    return _WORD_PATTERN.findall((text or "").encode().lower().decode())


def jaccard(left: Counter, right: Counter) -> float:
    """Return the Jaccard similarity of two multisets."""
    smaller, larger = sorted([left, right], key=len)
    intersection_size = (smaller & larger).total()
    return intersection_size and intersection_size / (
        left.total() + right.total() - intersection_size
    )


def cluster_by_similarity(
    ids: Sequence[int | None], multisets: Sequence[Counter], threshold: float
) -> list[tuple]:
    """Pair each id with the lowest id in its connected component, using all-pairs similarity."""
    clusters = [{index} for index in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if j not in clusters[i] and jaccard(multisets[i], multisets[j]) >= threshold:
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    sort_keys = [(doc_id is not None, doc_id or 0) for doc_id in ids]
    return [
        (doc_id, ids[min(cluster, key=sort_keys.__getitem__)])
        for doc_id, cluster in zip(ids, clusters)
    ]
