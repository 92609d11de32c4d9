"""``(spark, folder)`` entry points that run each operator on full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm import bpe, chat, toxicity
from broadsheet.llm.corpus import in_fold, text_or_empty
from broadsheet.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from broadsheet.llm.jaccard_join import find_near_duplicates
from broadsheet.llm.language_model import score_texts, train_language_model
from broadsheet.llm.license_templates import BASE_NAMES
from broadsheet.llm.licenses import format_labels, scan_licenses
from broadsheet.llm.mixing import (
    BLOCK_SIZE,
    build_mix_schedule,
    compute_tempered_weights,
)
from broadsheet.llm.quality_classifier import fit_quality, score_quality
from broadsheet.llm.quality_rules import apply_rules, learn_rules
from broadsheet.llm.text_statistics import compute_text_statistics
from broadsheet.operators.joins import union_all
from broadsheet.session import materialize

QUALITY_THRESHOLD = 0.7
# Declared length, bucketed by powers of two. Language and source are excluded to avoid biasing the scores.
QUALITY_METADATA = ["floor(log2(n_chars))"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the 25% held out for classifier evaluation."""
    return table(spark, folder, "labels").filter(~_is_label_held_out())


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with its licenses, and count and locate mentions of the four most common families."""
    matches = F.col("matches")
    base_matches = F.filter(matches, lambda match: match["template"] < len(BASE_NAMES))
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components, at 80% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(_read_texts(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = _read_texts(spark, folder)
    is_held_out = in_fold(2, 7)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document chunk a slot in a mixture that downweights large sources."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return build_mix_schedule(
        docs, compute_tempered_weights(docs, block_size=BLOCK_SIZE)
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, then hash the content recovered from each one's windows and loss masks."""
    return union_all(map(chat_digests, chat.format_in_parts(conversations)))


def chat_digests(windows: DataFrame) -> DataFrame:
    """Return counts and SHA-256 digests of each conversation's turns and loss targets from formatted ``windows``."""
    new_turns = F.filter(
        chat.parse_turns(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )
    lines = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    targets = chat.extract_loss_targets(F.col("text"), F.col("loss_spans"))
    parsed_window = F.struct(
        "first_turn", lines.alias("turns"), targets.alias("targets")
    )
    conversations_df = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_window)).alias("read"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.flatten("read.turns")
    loss_text = F.array_join(F.flatten("read.targets"), "")
    return conversations_df.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a factorization machine."""
    docs = table(spark, folder, "documents")
    model = fit_quality(
        docs, read_training_labels(spark, folder), metadata=QUALITY_METADATA
    )
    return _with_prediction(score_quality(docs, model), QUALITY_THRESHOLD)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents as kept or rejected by two fixed rules and a learned decision list, with the matching rule."""
    stats_df = materialize(
        compute_text_statistics(_read_texts(spark, folder)), "text-statistics"
    )
    results_df = apply_rules(
        stats_df, learn_rules(stats_df, read_training_labels(spark, folder))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    digest = F.sha2(remove_whitespace(text_or_empty()), 256)
    return find_exact_duplicates(_read_texts(spark, folder), text_sha256=digest)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with BPE, and hash the token IDs and decoded text."""
    return bpe.encode_and_decode(
        _read_texts(spark, folder), bpe.Vocabulary.load(spark)
    ).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` (in decimal form) and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity based on the clauses matched by the grammar."""
    docs = _read_texts(spark, folder)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, folder))
    return _with_prediction(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")


def _is_label_held_out() -> Column:
    return in_fold(2, 4).alias("held_out")


def _with_prediction(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_label_held_out(), "score", predicted, *scores_df.columns[2:]
    )
