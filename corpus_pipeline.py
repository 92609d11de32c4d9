"""Convert raw documents to token ids: filter toxic text, deduplicate, mix sources and tokenize.

Every stage processes texts without truncation and returns empty output for empty input. All but the last
return their input columns, regardless of name, so extra columns and their nulls pass through.
"""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.llm import bpe
from broadsheet.llm.exact_dedup import drop_exact_duplicates
from broadsheet.llm.jaccard_join import drop_near_duplicates
from broadsheet.llm.mixing import BLOCK_SIZE, mix_documents, compute_tempered_weights
from broadsheet.llm.queries import table, token_digests, read_training_labels
from broadsheet.llm.toxicity import drop_toxic, fit_toxicity
from broadsheet.session import materialize, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the clause grammar, fitted to the training labels in ``sf_dir``.

    Null and empty texts get the lowest score. Each row is scored on its own text, so null ids and duplicate
    rows get no special handling. Null labels are ignored in training; without labels the built-in terms are used.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace.

    The longest is kept, with ties broken by smallest id (nulls last). Null, empty and blank texts
    are duplicates of each other, and a duplicated row is kept at most once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates (80% Jaccard similarity on five-word shingles).

    The smallest id is kept (nulls last). Null, empty and blank texts match nothing and
    are all kept. A duplicated row is kept at most once.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights, keeping at least 80% of the text without oversampling.

    Null is treated as its own source, and deadline ties are broken by source sort order. Null and empty
    texts have size 1. Rows with null ids and each copy of a duplicated row are scheduled like any other row.
    The mixture ends on a block boundary, so it can miss the 80% target by less than one block.
    """
    return mix_documents(docs, compute_tempered_weights(docs, block_size=BLOCK_SIZE))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and of the decoded text.

    Null, empty and blank texts produce no tokens. Rows with null ids and duplicate rows are encoded independently.
    """
    return bpe.encode_and_decode(docs, bpe.Vocabulary.load(spark)).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results to shared storage."""
    *filter_stages, (mix_name, mix), (_, encode) = STAGES
    docs = table(spark, sf_dir, "documents")
    with scratch_space(spark) as materialize_temp:
        for name, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir), name)
        docs = materialize(mix(spark, docs, sf_dir), mix_name)
    return encode(spark, docs, sf_dir)
