"""Category prediction and unsupervised topic clustering based on article text.

The classifier is a table of counts, so it scales to any number of words and labels. Topic clustering hashes words
into a fixed number of features, so its model size does not grow with the data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.batches import limit_arrow_batches, release_memory
from broadsheet.functions.sparse import iter_row_sums
from broadsheet.functions.text import null_if_empty
from broadsheet.jobs.scrape import DEFAULT_CATEGORY
from broadsheet.operators.joins import broadcast_if_small, salted_left_join
from broadsheet.operators.pick import top_n_per_key
from broadsheet.session import Materializer, cached, materialize, scratch_space

NUM_WORD_FEATURES = 1 << 14

# Minimum number of articles for a category to be used as a label.
MIN_LABELLED = 20
NUM_FOLDS = 3
# Additive smoothing applied to every (word, label) count.
SMOOTHING = 0.1
# Log probabilities are summed in fixed point so that predictions do not depend on summation order.
_FIXED_POINT_UNIT = 1e-6
# Bias feature present in every text. Its weights are the label priors.
_PRIOR_FEATURE = -1
# Approximate number of words per scoring block. A block receives only the weights of its own words, but frequent
# words make up most of the model, so small blocks would shuffle more weights than words.
WORDS_PER_BLOCK = 2_000_000
# Blocks are assigned before tokenization, so word counts are estimated from the text size.
_BYTES_PER_WORD = 6

NUM_TOPICS = 12
# Minimum number of texts a word must appear in to contribute to clustering.
MIN_DOC_FREQ = 5
TEXTS_PER_TASK = 100_000
MIN_TASKS = 8
WORDS_PER_TOPIC = 10


@dataclass(frozen=True)
class TopicClusteringResult:
    """Each article's ``cluster``, and each cluster's number of ``articles`` and most distinctive ``words``."""

    articles: DataFrame
    descriptions: DataFrame


def predict_categories(staged: DataFrame) -> DataFrame:
    """Return each article's ``label``, if any, the label ``predicted`` from its text, and the ``confidence``.

    Articles are split into folds by URL, and each fold is scored by a naive Bayes model trained on
    the others. This prevents leakage: no article is scored by a model trained on it or a re-scrape of it.
    """
    articles = staged.withColumn(
        "group", F.xxhash64(F.coalesce(null_if_empty("url"), "article_id"))
    )
    labels = materialize(
        articles.filter(F.col("category") != DEFAULT_CATEGORY)
        .groupBy("category")
        .agg(
            F.count("*").alias("articles"),
            F.min("group").alias("lowest"),
            F.max("group").alias("highest"),
        )
        .filter(F.col("articles") >= MIN_LABELLED)
        .orderBy("category")
        .withColumn("label_no", F.monotonically_increasing_id()),
        "labels",
    )
    label_lookup = labels.select(
        "category", F.col("category").alias("label"), "label_no"
    )
    texts = articles.select("article_id", "category", _fold(labels), _article_text())
    blocks_per_fold = _blocks_per_fold(texts)
    block_id = F.pmod(
        F.hash("article_id", "text"), F.lit(blocks_per_fold)
    ) * NUM_FOLDS + F.col("fold")
    labelled = salted_left_join(
        texts, label_lookup, ["category"], spread_by=["article_id"]
    )
    partitioned = labelled.withColumn("block", block_id).repartitionById(
        blocks_per_fold * NUM_FOLDS, "block"
    )
    word_hashes = F.transform(
        _tokenize(F.col("text")), lambda word: F.shiftrightunsigned(F.xxhash64(word), 1)
    )
    features = F.array_append(F.array_distinct(word_hashes), _PRIOR_FEATURE).alias(
        "features"
    )
    blocks = partitioned.select(
        "block", "fold", "article_id", "label", "label_no", features
    )

    limit_arrow_batches(staged.sparkSession)
    # Caching preserves the block partitioning, so training and scoring do not reshuffle the texts.
    with scratch_space(staged.sparkSession) as materializer, cached(blocks) as blocks:
        scored = _predict_labels(
            blocks,
            blocks_per_fold * NUM_FOLDS,
            materializer(_train_naive_bayes(blocks, materializer), "model"),
            materializer,
        )
        label_names = broadcast_if_small(
            labels.select("label_no", F.col("category").alias("predicted"))
        )
        predictions = scored.join(label_names, "label_no", "left").select(
            "article_id", "label", "predicted", "confidence"
        )
        return materialize(predictions, "predictions")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return prediction accuracy per label, plus an overall row with a null label."""
    is_correct = F.col("predicted").eqNullSafe(F.col("label"))
    return (
        predictions.filter(F.isnotnull("label"))
        .select("label", is_correct.cast("int").alias("right"))
        .rollup("label")
        .agg(F.count("*").alias("articles"), F.avg("right").alias("accuracy"))
    )


def cluster_topics(
    staged: DataFrame, topics: int = NUM_TOPICS, seed: int = 1
) -> TopicClusteringResult:
    """Cluster articles with spherical k-means on IDF-weighted word features.

    Training texts are deduplicated, then partitioned and sorted by content, so the
    clusters do not depend on the input's partitioning or row order.
    """
    articles = staged.select("article_id", "category", _article_text())
    clustered = _with_word_features(articles, "present")
    if article_count := articles.count():
        num_partitions = max(MIN_TASKS, math.ceil(article_count / TEXTS_PER_TASK))
        texts = (
            articles.select("text")
            .distinct()
            .repartition(num_partitions, F.xxhash64("text"))
            .sortWithinPartitions("text")
        )
        with cached(
            _with_word_features(texts, "present").select("present")
        ) as training:
            idf = (
                IDF(inputCol="present", outputCol="weighted", minDocFreq=MIN_DOC_FREQ)
                .fit(training)
                .idf
            )
            # Add an epsilon to every weight because cosine distance is undefined for zero vectors.
            weights = Vectors.dense(idf.toArray() + 1e-6)
            idf_scaler = ElementwiseProduct(
                scalingVec=weights, inputCol="present", outputCol="features"
            )
            k_means = KMeans(
                k=topics, seed=seed, distanceMeasure="cosine", predictionCol="cluster"
            )
            clustered = k_means.fit(idf_scaler.transform(training)).transform(
                idf_scaler.transform(clustered)
            )
    else:
        clustered = clustered.withColumn("cluster", F.lit(0))
    with cached(
        clustered.select("article_id", "category", "cluster", "words")
    ) as clustered:
        return TopicClusteringResult(
            materialize(clustered.drop("words"), "clusters"),
            materialize(_summarize_clusters(clustered), "topics"),
        )


def _summarize_clusters(clustered: DataFrame, n: int = WORDS_PER_TOPIC) -> DataFrame:
    """Return each cluster's size and top ``n`` words: those frequent in the cluster and rare outside it."""
    words = clustered.select(
        "cluster", F.explode(F.array_distinct("words")).alias("word")
    )
    counts = words.groupBy("cluster", "word").count()
    # Each word has one row per cluster here. The empty token is in every article, so its count is the cluster size.
    relevance = (
        F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("word")) ** 1.5
    )
    is_size_row = F.col("word") == ""
    top_words = top_n_per_key(
        counts.withColumn("telling", relevance),
        ["cluster"],
        [~is_size_row, F.desc("telling"), "word"],
        n + 1,
    )
    ranked_words = F.sort_array(
        F.collect_list(F.when(~is_size_row, F.struct("place", "word")))
    )
    return top_words.groupBy("cluster").agg(
        F.max(F.when(is_size_row, F.col("count"))).alias("articles"),
        F.array_join(ranked_words["word"], " ").alias("words"),
    )


def _article_text() -> Column:
    return F.concat_ws(" ", "title", "content").alias("text")


def _tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase words. The result always includes an empty token."""
    return F.split(F.lower(F.concat(text, F.lit(" "))), r"[^\p{L}\p{M}\p{N}]+")


def _with_word_features(rows: DataFrame, name: str) -> DataFrame:
    """Tokenize ``text`` into ``words`` and add their hashed binary feature vector as column ``name``."""
    hashing_tf = HashingTF(
        inputCol="words", outputCol=name, numFeatures=NUM_WORD_FEATURES, binary=True
    )
    return hashing_tf.transform(rows.withColumn("words", _tokenize(F.col("text"))))


def _fold(labels: DataFrame) -> Column:
    """Assign each ``group`` to a cross-validation fold by its hash.

    The lowest and highest labelled groups are pinned to different folds, so that even in a tiny
    table no fold holds all the training data. If only one group is labelled, it gets its own fold.
    """
    group = F.col("group")
    min_group, max_group = labels.agg(F.min("lowest"), F.max("highest")).first()
    default_fold = (
        F.lit(1) if min_group == max_group else F.pmod(group, F.lit(NUM_FOLDS))
    )
    return (
        F.when(group == min_group, 0)
        .when(group == max_group, 1)
        .otherwise(default_fold)
        .cast("int")
        .alias("fold")
    )


def _blocks_per_fold(texts: DataFrame) -> int:
    """Return the number of blocks per fold needed to fit the largest fold and give every core a block."""
    fold_sizes = texts.groupBy("fold").agg(F.sum(F.octet_length("text")).alias("bytes"))
    max_fold_words = (fold_sizes.agg(F.max("bytes")).first()[0] or 0) / _BYTES_PER_WORD
    return math.ceil(
        max(
            max_fold_words / WORDS_PER_BLOCK,
            texts.sparkSession.sparkContext.defaultParallelism / NUM_FOLDS,
        )
    )


def _train_naive_bayes(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Train each fold's model on the other folds and return ``(fold, feature, labels, weights, per_word)``.

    ``labels`` and ``weights`` are sparse: they list only labels seen with the feature. A word's weight is its
    log-likelihood gain over an unseen word. ``per_word`` holds the unseen-word log-likelihoods and is set
    only on the ``_PRIOR_FEATURE`` row.
    """
    fold_counts = materializer(
        _explode_features(texts.filter(F.isnotnull("label_no")))
        .groupBy("fold", "label_no", "feature")
        .agg(F.count("*").alias("texts"), F.sum("n_words").alias("n_words")),
        "counts",
    )
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
    )
    training_counts = (
        fold_counts.withColumn("fold", other_folds)
        .groupBy("fold", "feature", "label_no")
        .agg(F.sum("texts").alias("texts"), F.sum("n_words").alias("n_words"))
    )
    is_prior = F.col("feature") == _PRIOR_FEATURE
    vocab_size = fold_counts.agg(F.count_distinct("feature")).scalar()
    weight = F.when(is_prior, F.log(F.col("texts") + SMOOTHING)).otherwise(
        F.log1p(F.col("texts") / SMOOTHING)
    )
    unseen_log_prob = F.when(
        is_prior, -F.log(F.col("n_words") / SMOOTHING + vocab_size)
    )
    fixed_point_cols = {
        "weight": F.floor(weight / _FIXED_POINT_UNIT).cast("int"),
        "per_word": F.floor(unseen_log_prob / _FIXED_POINT_UNIT).cast("int"),
    }
    entries = F.collect_list(F.struct("label_no", *fixed_point_cols)).alias("entries")
    feature_entries = (
        training_counts.withColumns(fixed_point_cols)
        .groupBy("fold", "feature")
        .agg(entries)
    )
    # Primitive arrays take less than a third of the shuffle space of one array of structs.
    array_cols = {
        "labels": F.col("entries.label_no"),
        "weights": F.col("entries.weight"),
    }
    return feature_entries.withColumns(
        array_cols | {"per_word": F.when(is_prior, F.col("entries.per_word"))}
    ).drop("entries")


def _explode_features(texts: DataFrame) -> DataFrame:
    return texts.withColumn("n_words", F.size("features") - 1).withColumn(
        "feature", F.explode("features")
    )


def _predict_labels(
    blocks: DataFrame, num_blocks: int, model: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``(article_id, label, label_no, confidence)``, where ``label_no`` identifies the predicted label.

    A frequent word has a weight for nearly every label, so joining the model to individual texts would produce a row
    per text, word and label. Instead, a word's weights are shuffled once to each block containing it and summed there.
    """
    block_features = blocks.select(
        "block", "fold", F.explode("features").alias("feature")
    ).distinct()
    weights = model.join(
        materializer(block_features, "wanted").hint("merge"), ["fold", "feature"]
    ).repartitionById(num_blocks, "block")
    texts = blocks.select("block", "article_id", "label", "features")
    cogrouped = texts.groupBy("block").cogroup(weights.groupBy("block"))
    output_schema = blocks.select(
        "article_id",
        "label",
        "label_no",
        F.lit(None).cast("double").alias("confidence"),
    ).schema
    return cogrouped.applyInArrow(_score_block, output_schema).withColumn(
        "confidence", F.round("confidence", 9)
    )


def _score_block(texts: pa.Table, model: pa.Table) -> pa.Table:
    """Return each text's most likely label and its probability, or nulls if ``model`` is empty.

    Ties resolve to the highest ``label_no``.
    """
    predicted = pa.nulls(len(texts), pa.int64())
    confidence = pa.nulls(len(texts), pa.float64())
    if len(model):
        predicted, confidence = _predict_batch(
            texts["features"].combine_chunks(), model.sort_by("feature")
        )
        release_memory()
    return (
        texts.select(["article_id", "label"])
        .append_column("label_no", predicted)
        .append_column("confidence", confidence)
    )


def _predict_batch(
    features: pa.ListArray, model: pa.Table
) -> tuple[pa.Array, pa.Array]:
    """Predict a label and probability for each list of ``features``. The first row of ``model`` must hold the priors."""
    priors = pa.table(
        {name: model[name][0].values for name in ("labels", "weights", "per_word")}
    )
    labels, log_prior, unseen_log_prob = (
        column.to_numpy()
        for column in priors.sort_by([("labels", "descending")]).columns
    )
    feature_labels, weights = (
        model[name].combine_chunks()[1:] for name in ("labels", "weights")
    )
    entries = pa.StructArray.from_arrays(
        [feature_labels.values, weights.values], ["label_no", "weight"]
    )
    weight_rows = pa.chunked_array(
        [pa.ListArray.from_arrays(feature_labels.offsets, entries)]
    )
    base_counts = np.column_stack(
        [features.value_lengths().to_numpy() - 1.0, np.ones(len(features))]
    )
    base_weights = np.array([unseen_log_prob, log_prior], float)
    # The combined probability of labels this far below the top score is under floating-point precision.
    max_score_gap = math.log(len(labels) / np.finfo(float).epsneg) / _FIXED_POINT_UNIT

    predicted = np.zeros(len(features), np.int64)
    confidence = np.zeros(len(features))
    for chunk, scores in iter_row_sums(
        features, model["feature"][1:], weight_rows, labels
    ):
        scores += base_counts[chunk] @ base_weights
        best_indices = scores.argmax(axis=1, keepdims=True)
        scores -= np.take_along_axis(scores, best_indices, axis=1)
        candidate_indices = np.flatnonzero(scores > -max_score_gap)
        row_offsets = np.searchsorted(
            candidate_indices, np.arange(len(scores)) * len(labels)
        )
        predicted[chunk] = labels[best_indices[:, 0]]
        confidence[chunk] = 1 / np.add.reduceat(
            np.exp(scores.take(candidate_indices) * _FIXED_POINT_UNIT), row_offsets
        )
    return pa.array(predicted), pa.array(confidence)
