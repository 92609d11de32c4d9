"""Score documents with a log-bilinear language model trained on the whole corpus.

A text is tokenised into words, with A to Z lowercased, followed by an end-of-text token. The network's
vocabulary holds the most frequent words. All others share one symbol, whose probability is divided among
them by their exact counts, with one extra share for unseen words, so token probabilities sum to one.

Training iterates over disjoint splits of the corpus: each task trains on its partition from the same
initial parameters, and Spark averages the results. Tasks hold the network and a bounded list of common
words. The full word count table stays distributed and is joined only to rare words, so there are no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.corpus import text_or_empty
from broadsheet.llm.log_bilinear import LogBilinear, Hyperparameters
from broadsheet.llm.words import (
    Words,
    to_list_array,
    map_slices,
    counts_to_offsets,
    positions_in_runs,
    run_indices,
    split_batches,
)
from broadsheet.session import materialize, scratch_space

# Limits on the number and byte length of the words sent to each task: at most 8 MB in total.
NUM_COMMON_WORDS = 131_072
MAX_COMMON_WORD_LENGTH = 64
RARE, END, FIRST_WORD = 0, 1, 2
_PARAMETERS_PER_ROW = 4096
# The common words are rehashed for every slice of text, so slices are larger here than elsewhere.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Lexicon:
    """The common words by descending frequency, their counts, and token totals for the training corpus."""

    words: pa.Array
    counts: np.ndarray
    n_ends: int
    n_tokens: int
    n_distinct: int

    def symbol_counts(self, shape: Hyperparameters) -> np.ndarray:
        """Return each symbol's count, with add-one smoothing for every token it represents and for unseen words."""
        in_vocab_counts = (
            np.append(self.n_ends, self.counts[: shape.symbols - FIRST_WORD]) + 1
        )
        smoothed_total = self.n_tokens + self.n_distinct + (self.n_ends == 0) + 1
        return np.append(smoothed_total - in_vocab_counts.sum(), in_vocab_counts)

    def ranks(self, words: Words) -> np.ndarray:
        """Return each word's frequency rank among the common words, or -1 if absent."""
        return (
            pc.index_in(words.vocabulary, self.words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the materialised ``(word, count)`` table of its training corpus."""

    counts: DataFrame
    lexicon: Lexicon
    shape: Hyperparameters
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame,
    shape: Hyperparameters = Hyperparameters(),
    parts: int = 2,
    epochs: int = 1,
    common_words: int = NUM_COMMON_WORDS,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train for ``epochs`` passes, averaging parameters after each of ``parts`` splits.

    A null or empty text has only an end-of-text token, and repeated rows are counted each time. With
    empty input, the model assigns equal probability to the end-of-text token and to any word.
    """
    texts = docs.select(text_or_empty())
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    lexicon = _build_lexicon(counts, common_words)

    parameters = LogBilinear(shape, lexicon.symbol_counts(shape)).parameters
    for step in range(parts * epochs):
        training_split = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(parts)) == step % parts
        )
        step_hyperparameters = replace(
            shape, learning_rate=shape.learning_rate / np.sqrt(step + 1)
        )
        train_fn = partial(
            _train_partition, lexicon, step_hyperparameters, parameters, step
        )
        partition_parameters = training_split.mapInArrow(
            train_fn, "row long, tokens double, values array<float>"
        )
        weighted_mean = vector_to_array(
            Summarizer.mean(array_to_vector("values"), F.col("tokens")), "float32"
        )
        averaged = (
            partition_parameters.groupBy("row")
            .agg(weighted_mean.alias("values"))
            .toArrow()
            .sort_by("row")
        )
        if len(averaged):
            parameters = pc.list_flatten(averaged["values"]).to_numpy()
    return LanguageModel(counts, lexicon, shape, parameters)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score, perplexity)`` for every row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same under a
    unigram model with add-one smoothing. ``n_known`` counts the tokens seen in training. A null or empty
    text has only an end-of-text token. Rows with null IDs and repeated rows are each scored on their own
    text. Empty input gives empty output.
    """
    lexicon = model.lexicon
    score_fn = partial(_score_common_words, lexicon, model.shape, model.parameters)
    score_schema = "n_tokens long, n_known long, log_counts double, score double, rare array<string>"
    scored = docs.select(
        "doc_id",
        map_slices(score_fn, score_schema, text_or_empty(), _SLICE_BYTES).alias("sums"),
    )
    with scratch_space(docs.sparkSession) as store:
        partial_scores = store(
            scored.select(
                "doc_id", "sums.*", F.monotonically_increasing_id().alias("row")
            ),
            "scores",
        )
        rare_word_counts = partial_scores.select(
            "row", F.explode("rare").alias("word")
        ).join(model.counts, "word")
        adjustments = rare_word_counts.groupBy("row").agg(
            F.count("*").alias("n_seen"),
            F.sum(F.log10(F.col("count") + 1)).alias("gain"),
        )
        with_adjustments = (
            partial_scores.drop("rare")
            .join(adjustments, "row", "left")
            .fillna({"n_seen": 0, "gain": 0.0})
        )
        log_total = float(np.log10(lexicon.n_tokens + lexicon.n_distinct + 1))
        result = with_adjustments.select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + n_seen AS n_known"),
            (F.expr("log_counts + gain") - F.col("n_tokens") * log_total).alias(
                "base_score"
            ),
            F.expr("score + gain AS score"),
        )
        return materialize(
            result.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)")),
            "text-scores",
        )


def _build_lexicon(counts: DataFrame, size: int) -> Lexicon:
    totals = counts.agg(
        F.sum(F.when(F.col("word") == "", F.col("count"))), F.sum("count"), F.count("*")
    ).first()
    eligible_words = counts.filter(
        F.octet_length("word").between(1, MAX_COMMON_WORD_LENGTH)
    )
    # At most 64 times ``size`` words can be this frequent, which bounds the sort below for any corpus.
    frequent_words = eligible_words.filter(
        F.col("count") >= (totals[1] or 0) / (64 * size)
    )
    top_words = frequent_words.orderBy(F.desc("count"), "word").limit(size).toArrow()
    return Lexicon(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        *[total or 0 for total in totals],
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts))


def _build_examples(
    words: Words, ranks: np.ndarray, shape: Hyperparameters
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and target symbol of every token. Contexts are padded with ``END`` at the start of a text."""
    symbols = np.where(
        (ranks >= 0) & (ranks < shape.symbols - FIRST_WORD), ranks + FIRST_WORD, RARE
    )
    symbols = np.insert(symbols, words.offsets[1:], END)
    positions = positions_in_runs(words.counts + 1)
    context_columns = [
        np.where(positions >= lag, np.roll(symbols, lag), END)
        for lag in range(1, shape.context + 1)
    ]
    return np.column_stack(context_columns), symbols


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, representing the end-of-text token as the empty string."""
    for batch in split_batches(batches, _SLICE_BYTES):
        words = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )
        yield pa.record_batch({"word": [""], "count": [len(batch)]})


def _train_partition(
    lexicon: Lexicon,
    shape: Hyperparameters,
    parameters: np.ndarray,
    step: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = LogBilinear(shape, lexicon.symbol_counts(shape), parameters)
    n_tokens = 0.0
    rng = np.random.default_rng([step, TaskContext.get().partitionId()])
    for batch in split_batches(batches, _SLICE_BYTES):
        words = _tokenize(batch["text"])
        network.learn(*_build_examples(words, lexicon.ranks(words), shape), rng)
        n_tokens += len(words.codes) + len(batch)
    if n_tokens:
        parameter_chunks = to_list_array(
            network.parameters,
            [*range(0, len(parameters), _PARAMETERS_PER_ROW), len(parameters)],
        )
        token_counts = np.full(len(parameter_chunks), n_tokens)
        yield pa.record_batch(
            {
                "row": np.arange(len(parameter_chunks)),
                "tokens": token_counts,
                "values": parameter_chunks,
            }
        )


def _score_common_words(
    lexicon: Lexicon, shape: Hyperparameters, parameters: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    """Compute partial scores per text, treating words outside the lexicon as unseen and listing them in ``rare``."""
    words = _tokenize(texts)
    symbol_counts = lexicon.symbol_counts(shape)
    ranks = lexicon.ranks(words)
    contexts, symbols = _build_examples(words, ranks, shape)
    counts = np.insert(
        np.append(lexicon.counts, 0)[ranks], words.offsets[1:], lexicon.n_ends
    )
    log_counts = np.log10(counts + 1)
    scores = LogBilinear(shape, symbol_counts, parameters).log_probabilities(
        contexts, symbols
    ) / np.log(10)
    scores += np.where(symbols == RARE, log_counts - np.log10(symbol_counts[RARE]), 0)

    sum_by_text = partial(np.bincount, run_indices(words.counts + 1))
    rare_words = to_list_array(
        words.vocabulary.take(words.codes[ranks < 0]),
        counts_to_offsets(ranks < 0)[words.offsets],
    )
    columns = [
        words.counts + 1,
        sum_by_text(counts > 0).astype(np.int64),
        sum_by_text(log_counts),
        sum_by_text(scores),
        rare_words,
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "n_known", "log_counts", "score", "rare"]
    )
