"""Tokenise text for the clause grammar and learn an insult lexicon from labelled documents.

A term is either a stem, which matches every word with that prefix, or a whole word followed by ``$``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.clause_grammar import LINE_BREAK
from broadsheet.llm.words import (
    Words,
    to_list_array,
    map_slices,
    counts_to_offsets,
    run_indices,
    split_batches,
)

# Common English insults. Words that often have a harmless meaning get half the weight.
_INSULTS = "asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scum scumbag"
_MILD_INSULTS = "creep dumb filth fool freak jerk loser losers pathetic stupid ugly vermin worthless"
BUILT_IN_TERMS = {f"{word}$": 1.0 for word in _INSULTS.split()} | {
    f"{word}$": 0.5 for word in _MILD_INSULTS.split()
}

STEM_LENGTHS = range(3, 10)
MAX_TERM_LENGTH = 40
# A candidate must be at least this many times as frequent in toxic text as in clean text.
MIN_LIFT = 8
MAX_CANDIDATES = 20_000
# Minimum gain to select a term: toxic documents newly covered, minus a penalty for matches in clean ones.
MIN_GAIN = 1.5
# In clean texts with more characters than this, matches are normalised by length to reduce their penalty.
PASSAGE_CHARS = 1000

_PUNCTUATION = f'.!?;,"“”«»{LINE_BREAK}'


def tokens(texts: pa.Array) -> Words:
    """Split texts into lowercase words and the punctuation that delimits clauses and quotations."""
    raw_tokens = Words.split(pc.replace_substring(texts, "\n", f" {LINE_BREAK} "))
    normalized = pc.utf8_lower(raw_tokens.vocabulary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    cleaned = pc.replace_substring_regex(
        normalized.filter(has_non_alpha), rf"[^\pL\pM\pN{_PUNCTUATION}]+", " "
    )
    normalized = pc.replace_with_mask(
        normalized,
        has_non_alpha,
        pc.replace_substring_regex(cleaned, f"[{_PUNCTUATION}]", r" \0 "),
    )
    subtokens = Words.split(normalized)
    token_codes = raw_tokens.expand(to_list_array(subtokens.codes, subtokens.offsets))
    return Words(
        subtokens.vocabulary,
        token_codes.values.to_numpy(),
        token_codes.offsets.to_numpy(),
    )


def match_terms(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return one row per word with the indices in ``terms`` of the whole word and each stem, or -1 if absent."""
    forms = [pc.binary_join_element_wise(words, "$", "")]
    word_lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        forms.append(
            pc.if_else(
                pc.greater_equal(word_lengths, length),
                pc.utf8_slice_codeunits(words, 0, length),
                "",
            )
        )
    return np.column_stack(
        [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in forms]
    )


def learn_terms(examples: DataFrame) -> dict[str, float]:
    """Select terms that cover the toxic documents in ``examples``, and return each with its precision.

    ``examples`` must be a bounded, materialised sample of ``(text, label)`` rows.

    Rare words in a long or heavily duplicated toxic document look as predictive as real insults. Terms are
    therefore selected greedily, and each occurrence of a selected term halves its document's uncovered weight.
    """
    candidates = _find_candidate_terms(examples)
    if not candidates:
        return {}
    count_terms = partial(_count_terms, pa.array(candidates))
    term_counts = map_slices(
        count_terms, "terms array<long>, counts array<long>", F.col("text")
    ).alias("found")
    matches = (
        examples.select("label", F.length("text").alias("size"), term_counts)
        .select("label", "size", "found.*")
        .toArrow()
    )
    doc_indices = pc.list_parent_indices(matches["terms"]).to_numpy()
    term_indices, counts = (
        pc.list_flatten(matches[name]).to_numpy() for name in ("terms", "counts")
    )

    sum_by_term = partial(np.bincount, term_indices, minlength=len(candidates))
    uncovered_weights = matches["label"].to_numpy().astype(float)
    n_toxic = sum_by_term(uncovered_weights[doc_indices])
    n_docs = sum_by_term()
    coverage = 1 - 0.5**counts
    length_norm = np.maximum(matches["size"].to_numpy()[doc_indices] / PASSAGE_CHARS, 1)
    penalties = sum_by_term(
        (1 - uncovered_weights[doc_indices]) * (1 - 0.5 ** (counts / length_norm))
    )
    term_strings = np.array(candidates)
    # When gains are similar, prefer the longer term, which is less likely to cause false positives.
    gain_multipliers = 1 + 0.01 * np.char.str_len(term_strings)
    selected_terms = {}
    while True:
        gains = (
            sum_by_term(uncovered_weights[doc_indices] * coverage) - penalties
        ) * gain_multipliers
        best = gains.round(9).argmax()
        if gains[best] < MIN_GAIN:
            return selected_terms
        selected_terms[candidates[best]] = float(n_toxic[best] / (n_docs[best] + 1))
        uncovered_weights[doc_indices[term_indices == best]] *= (
            1 - coverage[term_indices == best]
        )
        gain_multipliers[
            np.char.startswith(term_strings, term_strings[best])
            | np.char.startswith(term_strings[best], term_strings)
        ] = 0


def _find_candidate_terms(examples: DataFrame) -> list[str]:
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    word_counts = (
        examples.mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(*sum_exprs)
    )
    stems = [
        F.when(F.length("word") >= length, F.left("word", F.lit(length)))
        for length in STEM_LENGTHS
    ]
    forms = F.array_compact(F.array(F.concat("word", F.lit("$")), *stems))
    term_counts = (
        word_counts.filter(F.length("word") < MAX_TERM_LENGTH)
        .withColumn("term", F.explode(forms))
        .groupBy("term")
        .agg(*sum_exprs)
    )

    chars_by_label = dict(
        examples.groupBy("label").agg(F.sum(F.length("text")).cast("double")).collect()
    )
    has_min_lift = F.col("toxic") * chars_by_label.get(0, 0) > MIN_LIFT * (
        F.col("clean") + 0.5
    ) * chars_by_label.get(1, 0)
    candidates = (
        term_counts.filter(has_min_lift & (F.col("toxic") >= 3))
        .orderBy(F.desc("toxic"), "term")
        .limit(MAX_CANDIDATES)
    )
    return candidates.toArrow()["term"].to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokens(batch["text"])
        is_toxic = np.repeat(batch["label"].to_numpy() == 1, words.counts)
        toxic_counts = np.bincount(
            words.codes[is_toxic], minlength=len(words.vocabulary)
        )
        clean_counts = np.bincount(words.codes) - toxic_counts
        counts = pa.record_batch(
            {"word": words.vocabulary, "toxic": toxic_counts, "clean": clean_counts}
        )
        yield counts.filter(
            pc.invert(pc.is_in(words.vocabulary, pa.array(_PUNCTUATION)))
        )


def _count_terms(terms: pa.Array, texts: pa.Array) -> pa.StructArray:
    words = tokens(texts)
    matches = match_terms(words.vocabulary, terms)
    match_positions = np.flatnonzero((matches >= 0).any(axis=1)[words.codes])
    term_indices = matches[words.codes[match_positions]]
    doc_term_keys = (
        run_indices(words.counts)[match_positions, None] * len(terms) + term_indices
    )[term_indices >= 0]
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    offsets = counts_to_offsets(
        np.bincount(doc_term_keys // len(terms), minlength=len(texts))
    )
    columns = [
        to_list_array(doc_term_keys % len(terms), offsets),
        to_list_array(counts, offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["terms", "counts"])
