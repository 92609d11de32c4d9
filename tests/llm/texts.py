"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "kept",
    "score",
    "words",
    "ids",
    "label",
    "matches",
    "size",
    "copies",
    "a.b",
    "two words",
]


def make_random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"e{seed}x{edit}"
        ] * rng.randrange(2)
    return " ".join(words)


LONG_TEXT = make_random_text(1, 40_000)

# Covers null, empty, blank and very long texts; null and duplicate IDs; a duplicate row; non-ASCII uppercase letters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, LONG_TEXT),
    (5, LONG_TEXT + " tail"),
    (6, make_random_text(6, 60)),
    (6, make_random_text(6, 60)),
    (7, make_random_text(7, 60)),
    (7, make_random_text(8, 60)),
    (None, make_random_text(7, 60)),
    (None, make_random_text(9, 60)),
    (None, None),
    (-8, "ÉTÉ İstanbul \u212a no\u00a0break 😀 \x00 x\x1fy"),
    (9, "One"),
    (10, "ONE"),
]


def make_documents_df(spark, rows: list[tuple], extra_schema: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(rows, "doc_id long, text string" + extra_schema)
    return docs.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMNS}
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
