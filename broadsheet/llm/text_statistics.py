"""Counts and ratios that describe the shape of a text, in built-in expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.evaluation import once
from broadsheet.llm.corpus import text_or_empty

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# Each ratio, with the counts that it divides.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, these counts and the :data:`RATIOS` for every row. Words are runs without ASCII white space.

    * ``n_words``, and ``word_chars``, the code points in them;
    * ``n_symbols`` (``#*$%&|<>``), ``n_marks`` (``!?``), ``n_stops`` (``.``), ``n_capitals`` and ``n_digits``;
    * ``n_lines`` with a word, and ``n_dup_lines``, those equal to an earlier line;
    * ``n_stutters``, the words equal to the word before;
    * ``n_repeat_words``, the words inside any three-word window that occurs more than once.

    Everything is 0 for a null or empty text, and texts of any length are counted whole, within their row.
    Null ids and repeated rows pass through. No rows give no rows.
    """
    text, words = F.col("text"), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_marks": F.regexp_count(text, F.lit("[!?]")),
        "n_stops": F.regexp_count(text, F.lit("[.]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_stutters": F.size(
            F.filter(_tail_indices(words), lambda at: words[at] == words[at - 1])
        ),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col("windows")),
    }
    return (
        docs.select("doc_id", text_or_empty())
        .withColumn(
            "words", once(F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0))
        )
        .withColumn("windows", once(_sorted_trigrams(words)))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            *[count.cast("long").alias(name) for name, count in counts.items()],
        )
        .withColumns(
            {
                name: F.col(part) / F.greatest(whole, F.lit(1))
                for name, (part, whole) in RATIOS.items()
            }
        )
    )


def _sorted_trigrams(words: Column) -> Column:
    """Every three consecutive words with the place of the first, sorted so that equal windows are neighbours."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [
        F.slice(words, start, count).alias(name) for start, name in enumerate("abc", 1)
    ]
    return F.sort_array(
        F.arrays_zip(
            *shifted, F.slice(F.sequence(F.lit(0), count), 1, count).alias("place")
        )
    )


def _count_words_in_repeated_trigrams(windows: Column) -> Column:
    def repeats_previous(at: Column) -> Column:
        a, b, c = (windows[at][name] == windows[at - 1][name] for name in "abc")
        return c & b & a

    def places(at: Column) -> Column:
        return F.array(
            *[
                windows[at - back]["place"] + step
                for back in (0, 1)
                for step in range(3)
            ]
        )

    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(F.filter(_tail_indices(windows), repeats_previous), places)
            )
        )
    )


def _tail_indices(items: Column) -> Column:
    """The indices of all elements but the first."""
    return F.when(F.size(items) > 1, F.sequence(F.lit(1), F.size(items) - 1)).otherwise(
        F.array().cast("array<int>")
    )
