"""An exact Jaccard self-join on word shingles, based on partitioning the shingle universe.

Follows Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins", 2015. Two matching sets differ in at most H shingles. Each band of set sizes hashes shingles
into its own segments, and a pair is searched for in the band of its larger set. That set allocates
H + 1 probes across its segments: the first probe of a segment finds the sets whose segment is equal,
and the second finds those whose segment differs by one shingle, using one-deletion neighbourhoods.
By the pigeonhole principle, any such allocation finds every match, so each set probes the shortest
posting lists. Candidates are filtered by two cheap exact bounds, then verified on their actual shingles.

Three optimisations keep the cost close to linear:

* A set with more than H segments that occur in no other text cannot match and needs no probes.
  One pass prunes these sets, which are most of a corpus, and neighbourhoods are built only for the rest.
* Identical texts are indexed only once.
* To form groups, each set is first compared with a few centres of the posting lists that it probes.
  This connects large clusters of near duplicates. The remaining candidate pairs are then compared
  only if they span different groups.

Posting lists are materialised before joining, so adaptive query execution can split the skewed ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.batches import limit_arrow_batches
from broadsheet.llm.corpus import filter_by_decisions, row_key, text_or_empty
from broadsheet.llm.segments import BITMAP_LONGS, ShingleSets, Similarity
from broadsheet.llm.shared_keys import (
    PACKED_KEYS_SCHEMA,
    count_distinguishable_keys,
    pack_keys,
    estimate_num_shards,
    find_shared_keys,
)
from broadsheet.llm.words import (
    map_slices,
    positions_in_runs,
    run_indices,
    split_batches,
)
from broadsheet.operators.components import connected_components
from broadsheet.operators.joins import broadcast_if_small, union_all
from broadsheet.operators.pick import top_n_per_key
from broadsheet.session import Materializer, materialize, scratch_space

# Only a band's first segments have neighbourhoods and allow a second probe. Larger sets have enough spare first probes.
DEEP_SEGMENTS = 64
MAX_CENTRES = 3

# A posting list holds the nodes that have a signature, either as a whole segment or after a deletion.
_POSTING_LIST_KEYS = ["signature", "deleted"]
_POSTINGS_SCHEMA = (
    "node long, spare_units int, segment int, signature long, deleted boolean"
)


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labelling each connected component by its smallest ID.

    Words are split on ASCII whitespace, with A to Z lowercased. A null, empty or blank text has no
    shingles and no matches. Texts are compared in full, regardless of length. Repeated rows and rows
    that share an ID are each reported based on their own text. A row with a null ID is matched like any
    other, but ``component_id`` is null only if no member has an ID. Empty input gives empty output.
    """
    return _assign_groups(docs, similarity).select(
        "key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group: the one with the smallest ID, with all its columns."""
    members = _assign_groups(docs, similarity)
    decisions = members.groupBy("key", F.expr("key = first AS kept")).agg(
        F.count("*").alias("copies")
    )
    return filter_by_decisions(docs, materialize(decisions, "near-duplicate-verdicts"))


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``(doc_id, other_id, n_shared, n_either)`` for every matching pair of distinct texts.

    Identical texts are represented by their smallest ID. A cluster of near duplicates produces
    quadratically many pairs, so prefer :func:`find_near_duplicates` when only the groups are needed.
    """
    with scratch_space(docs.sparkSession) as store:
        index = _Index.build(docs, similarity, store)
        edges = index.verified(
            index.pairs_across(index.texts.selectExpr("node", "node AS component"))
        )
        doc_ids = (
            index.sets.join(index.texts, "digest")
            .groupBy("node")
            .agg(F.min("key.doc_id"))
        )
        edges_with_ids = edges.join(doc_ids.toDF("node", "id"), "node").join(
            doc_ids.toDF("other", "other_id"), "other"
        )
        sorted_ids = F.array_sort(F.array("id", "other_id"))
        pairs = edges_with_ids.select(
            sorted_ids[0].alias("doc_id"),
            sorted_ids[1].alias("other_id"),
            "n_shared",
            "n_either",
        )
        return materialize(pairs, "similar-pairs")


def _assign_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(key, n_shingles, first)`` per row, where ``first`` is its group's smallest key, with null IDs last."""
    with scratch_space(docs.sparkSession) as store:
        index = _Index.build(docs, similarity, store)
        group_key = F.struct(
            "component",
            F.when(F.isnull("component"), F.col("digest")).alias("digest"),
            F.when(F.col("n_shingles") == 0, F.col("key")).alias("alone"),
        )
        labelled = index.sets.join(index.components(), "digest", "left")
        rows = store(
            labelled.select("key", "n_shingles", group_key.alias("group")), "rows"
        )
        first_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
        groups = rows.groupBy("group").agg(
            first_key.alias("first"), F.count("*").alias("size")
        )
        with_first_key = rows.join(
            store(groups.filter("size > 1"), "groups"), "group", "left"
        )
        return materialize(
            with_first_key.selectExpr(
                "key", "n_shingles", "coalesce(first, key) AS first"
            ),
            "near-duplicates",
        )


@dataclass(frozen=True)
class _Index:
    """The materialised tables used by one similarity join."""

    similarity: Similarity
    store: Materializer
    # One row per input row: its key, text digest and shingle set statistics.
    sets: DataFrame
    # One row per distinct text that may have a match: node, digest, text and a sketch of its shingle set.
    texts: DataFrame
    # Entries of the posting lists that can yield a pair. ``looks_up`` says which of the signature's lists to probe.
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, similarity: Similarity, store: Materializer
    ) -> "_Index":
        limit_arrow_batches(docs.sparkSession)
        rows = docs.select(row_key(), text_or_empty()).withColumn(
            "digest", F.unhex(F.sha2("text", 256))
        )
        overlap_bounds = map_slices(
            partial(_compute_overlap_bounds, similarity),
            "n_shingles long, slack array<long>",
            F.col("text"),
        )
        sets = store(
            rows.withColumn("measures", overlap_bounds).select(
                "key", "digest", "measures.*"
            ),
            "sets",
        )

        candidates = broadcast_if_small(
            store(_find_candidates(rows, sets, similarity), "contenders")
        )
        distinct_texts = (
            rows.drop("key")
            .join(candidates, _text_fingerprint() == F.col("tag"), "left_semi")
            .dropDuplicates(["digest"])
        )
        nodes = store(
            distinct_texts.withColumn("node", F.monotonically_increasing_id()),
            "numbered",
        )
        texts = store(_build_candidate_sketches(nodes, similarity), "texts")

        entries = texts.select("node", "text").mapInArrow(
            partial(_entries, similarity), _POSTINGS_SCHEMA
        )
        list_sizes = entries.groupBy("signature").agg(
            F.count_if(~F.col("deleted")).alias("n_whole"),
            F.count_if("deleted").alias("n_deleted"),
        )
        shared_signatures = store(
            list_sizes.filter("n_whole > 0 AND n_whole + n_deleted > 1"), "lists"
        )
        return cls(
            similarity,
            store,
            sets,
            texts,
            store(
                _allocate_probes(entries.join(shared_signatures, "signature")),
                "postings",
            ),
        )

    def components(self) -> DataFrame:
        """Return ``(digest, component)`` for the texts that may have a match."""
        initial_components = connected_components(
            self.verified(self.pairs_with_centres()), self.store
        )
        merged = connected_components(
            self.verified(self.pairs_across(initial_components)), self.store
        ).toDF("component", "merged")
        labelled = _with_component(self.texts, initial_components).join(
            merged, "component", "left"
        )
        return labelled.selectExpr("digest", "coalesce(merged, component) AS component")

    def pairs_with_centres(self) -> DataFrame:
        """Pair each node with the most frequent centres of the posting lists that it probes.

        A list's centre is the member whose segments are most widely shared.
        """
        centre_exprs = [
            F.max_by("node", F.when(F.col("deleted") == is_deleted, F.col("standing")))
            for is_deleted in (False, True)
        ]
        centres = self.postings.groupBy("signature").agg(
            F.array(*centre_exprs).alias("centres"), _is_probed()
        )
        centre_counts = (
            _select_probes(self.postings)
            .join(self.store(centres.filter("looked_up"), "centres"), "signature")
            .groupBy("node", F.expr("centres[int(deleted)] AS other"))
            .count()
            .filter("node != other")
        )
        top_centres = top_n_per_key(
            centre_counts, ["node"], [F.desc("count"), "other"], MAX_CENTRES
        )
        return top_centres.selectExpr("node", "other", "node AS a", "other AS b")

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs ``(node, other)`` that span two ``components``, identified by ``a`` and ``b``.

        Only members outside the component of a posting list's centre are compared with the list's other members.
        """
        nodes = self.store(
            _with_component(self.texts.select("node", "sketch"), components), "nodes"
        )
        labelled = self.postings.join(
            broadcast_if_small(nodes.select("node", "component", "sketch.size")), "node"
        )
        list_stats = labelled.groupBy("signature").agg(
            F.max_by("component", "standing").alias("central"),
            F.min("size").alias("least_size"),
            (F.min("component") < F.max("component")).alias("mixed"),
            _is_probed(),
        )
        cross_component_postings = labelled.join(
            self.store(list_stats.filter("mixed AND looked_up"), "mixed"), "signature"
        )
        rows = cross_component_postings.join(nodes.drop("component"), "node").filter(
            _has_sufficient_overlap("sketch", "least_size", self.similarity)
        )
        columns = ["node", "component", "deleted", "looks_up", "sketch"]
        rows = self.store(rows.select("signature", "central", *columns), "unsettled")

        other_rows = rows.select(
            "signature", *[F.col(name).alias(f"other_{name}") for name in columns]
        )
        pairs = (
            rows.filter("component != central")
            .join(other_rows, "signature")
            .filter("component != other_component")
        )
        is_larger = F.array("sketch.size", "node") > F.array(
            "other_sketch.size", "other_node"
        )
        is_probe_hit = F.when(is_larger, F.expr("looks_up = other_deleted")).otherwise(
            F.expr("other_looks_up = deleted")
        )
        pair_exprs = [
            "least(node, other_node) AS node",
            "greatest(node, other_node) AS other",
        ]
        pair_exprs += [
            "least(component, other_component) AS a",
            "greatest(component, other_component) AS b",
        ]
        return (
            pairs.filter(is_probe_hit & _may_be_similar(self.similarity))
            .selectExpr(*pair_exprs)
            .distinct()
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Keep the ``(node, other)`` pairs that meet the similarity threshold, adding ``n_shared`` and ``n_either``."""
        texts = self.texts.select("node", "sketch", F.col("text").cast("binary"))
        text_pairs = pairs.join(texts, "node").join(
            texts.toDF("other", "other_sketch", "other_text"), "other"
        )
        compute_overlaps = partial(_compute_overlaps, self.similarity)
        overlap = map_slices(
            compute_overlaps,
            "n_shared long, n_either long",
            F.struct("text", "other_text"),
        )
        with_overlap = text_pairs.filter(_may_be_similar(self.similarity)).withColumn(
            "overlap", overlap
        )
        meets_threshold = f"100 * n_shared >= {self.similarity.percent} * n_either"
        return with_overlap.select(*pairs.columns, "overlap.*").filter(meets_threshold)


def _find_candidates(
    rows: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the fingerprint (``tag``) of each text with too few unique segments in some band to rule out a match."""
    # Across its one or two bands, a set has about half as many segments as shingles.
    num_shards = estimate_num_shards(sets, F.col("n_shingles") / 2)

    def emit_segment_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for band_offset, segmentation in enumerate(
                ShingleSets.of(batch["text"], similarity).segmented()
            ):
                owner_ids = np.repeat(
                    2 * batch["tag"].to_numpy()[segmentation.rows] + band_offset,
                    segmentation.n_segments,
                )
                non_empty = segmentation.filled()
                yield from pack_keys(
                    segmentation.signatures[non_empty], owner_ids[non_empty], num_shards
                )

    shared_segments = find_shared_keys(
        rows.select(_text_fingerprint().alias("tag"), "text").mapInArrow(
            emit_segment_keys, PACKED_KEYS_SCHEMA
        )
    )
    band_limits = sets.select(
        "digest", F.posexplode("slack").alias("step", "allowed")
    ).filter(F.isnotnull("allowed"))
    owner_rows = union_all(
        [
            shared_segments,
            band_limits.select(
                (2 * _text_fingerprint() + F.col("step")).alias("owner"), "allowed"
            ),
        ]
    )
    candidate_flags = owner_rows.groupBy("owner").agg(
        F.expr("count_if(allowed IS NULL) > min(allowed) AS crowded")
    )
    return candidate_flags.filter("crowded").select(
        F.shiftright("owner", 1).alias("tag")
    )


def _build_candidate_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep texts that share enough shingles to match, adding a ``sketch`` of size, bitmap and maximum overlap."""
    # A word and its trailing space take about six bytes.
    num_shards = estimate_num_shards(texts, F.octet_length("text") / 6)

    def emit_shingle_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = ShingleSets.of(batch["text"], similarity)
            yield from pack_keys(
                sets.hashes, np.repeat(batch["node"].to_numpy(), sets.sizes), num_shards
            )

    shared_counts = (
        find_shared_keys(
            texts.select("node", "text").mapInArrow(
                emit_shingle_keys, PACKED_KEYS_SCHEMA
            )
        )
        .toDF("node")
        .groupBy("node")
        .count()
    )
    local_sketch = map_slices(
        partial(_compute_sketches, similarity),
        "size long, bitmap array<long>, uncounted long",
        F.col("text"),
    )
    sketch = F.struct(
        "own.size",
        "own.bitmap",
        F.expr("least(count + own.uncounted, own.size) AS most_shared"),
    )
    with_sketch = (
        texts.withColumn("own", local_sketch)
        .join(shared_counts, "node")
        .select(*texts.columns, sketch.alias("sketch"))
    )
    return with_sketch.filter(
        f"100 * sketch.most_shared >= {similarity.percent} * sketch.size"
    )


def _text_fingerprint() -> Column:
    """Hash the text's digest to a short fingerprint. Collisions can only add false-positive candidates."""
    return F.shiftright(F.xxhash64("digest"), 1)


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Drop each node's most expensive spare probes, adding ``looks_up`` (list to probe) and ``standing`` (centrality).

    The cost of a segment's second probe includes that of its first, so the second is always dropped earlier.
    """
    node_window = Window.partitionBy("node")
    segment_window = Window.partitionBy("node", "segment")
    is_whole = ~F.col("deleted")
    is_own_band = F.isnotnull("segment")
    is_deep = F.col("segment") < DEEP_SEGMENTS
    n_exact_matches = F.when(is_whole & is_own_band, F.col("n_whole") - 1)
    n_deletion_matches = F.when(is_whole, F.col("n_deleted")).otherwise(
        F.col("n_whole")
    )
    default_probe_level = F.when(is_own_band, 1 + F.col("deleted").cast("int"))
    probe_levels = F.when(is_whole & is_deep, F.lit([1, 2])).otherwise(
        F.array(default_probe_level)
    )
    cost = F.when(F.col("unit") == 1, n_exact_matches).when(
        F.col("unit") == 2, n_deletion_matches
    )
    is_allocated = F.dense_rank().over(
        node_window.orderBy(F.desc("total"), F.desc("unit"), "segment")
    ) > F.col("spare_units")
    # A whole segment's second probe searches the deletion list. Its row is only a probe and belongs to no posting list.
    is_probe_only = is_whole & F.col("unit").eqNullSafe(2)
    return (
        postings.withColumn(
            "standing",
            F.sum(n_exact_matches).over(node_window)
            + F.pmod(F.hash("node"), F.lit(1024)) / 1024,
        )
        .withColumn("unit", F.explode(probe_levels))
        .withColumn("total", F.sum(cost).over(segment_window.orderBy("unit")))
        .withColumn("looks_up", F.when(is_allocated & (cost > 0), is_probe_only))
        .select(
            "signature",
            F.when(~is_probe_only, F.col("deleted")).alias("deleted"),
            "node",
            "looks_up",
            "standing",
        )
        .filter("deleted IS NOT NULL OR looks_up")
        .fillna({"standing": 0})
    )


def _select_probes(postings: DataFrame) -> DataFrame:
    """Return the rows that probe a posting list, with ``deleted`` identifying the target list."""
    return postings.filter(F.isnotnull("looks_up")).withColumn(
        "deleted", F.col("looks_up")
    )


def _is_probed() -> Column:
    return (F.count("looks_up") > 0).alias("looked_up")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _has_sufficient_overlap(
    sketch_col: str, other_size_col: str, similarity: Similarity
) -> Column:
    """Check whether a set's maximum overlap is enough to match a set of the size in ``other_size_col``."""
    scaled_min_overlap = similarity.percent * (
        F.col(sketch_col)["size"] + F.col(other_size_col)
    )
    return (100 + similarity.percent) * F.col(sketch_col)[
        "most_shared"
    ] >= scaled_min_overlap


def _may_be_similar(similarity: Similarity) -> Column:
    """Check whether ``sketch`` and ``other_sketch`` pass the overlap and bitmap filters for a match."""
    left = F.col("sketch")
    right = F.col("other_sketch")
    hamming_distance = sum(
        F.bit_count(left["bitmap"][i].bitwiseXOR(right["bitmap"][i]))
        for i in range(BITMAP_LONGS)
    )
    return (
        _has_sufficient_overlap("sketch", "other_sketch.size", similarity)
        & _has_sufficient_overlap("other_sketch", "sketch.size", similarity)
        & (
            hamming_distance * (100 + similarity.percent)
            <= (left["size"] + right["size"]) * (100 - similarity.percent)
        )
    )


def _compute_overlap_bounds(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    """Return each text's shingle count and, per band, how many segments it can share while still ruling out a match."""
    sets = ShingleSets.of(texts, similarity)
    slack = np.ma.masked_all((len(texts), 2), np.int64)
    for band_offset, segmentation in enumerate(sets.segmented()):
        non_empty = segmentation.filled()
        n_keys = count_distinguishable_keys(
            segmentation.signatures[non_empty],
            run_indices(segmentation.n_segments)[non_empty],
            len(segmentation.rows),
        )
        slack[segmentation.rows, band_offset] = n_keys - (
            segmentation.most_differences + 1
        )
    slack_lists = pa.array(slack.tolist(), pa.list_(pa.int64()))
    return pa.StructArray.from_arrays(
        [sets.sizes, slack_lists], ["n_shingles", "slack"]
    )


def _compute_sketches(similarity: Similarity, texts: pa.Array) -> pa.StructArray:
    sets = ShingleSets.of(texts, similarity)
    n_collisions = sets.sizes - count_distinguishable_keys(
        sets.hashes, run_indices(sets.sizes), len(texts)
    )
    return pa.StructArray.from_arrays(
        [sets.sizes, sets.bitmaps(), n_collisions], ["size", "bitmap", "uncounted"]
    )


def _entries(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a posting for each segment and one-deletion neighbour.

    ``segment`` is null in the next band, where a node is indexed but does not probe.
    """
    for batch in split_batches(batches):
        sets = ShingleSets.of(batch["text"], similarity)
        for segmentation in sets.segmented():
            segments = positions_in_runs(segmentation.n_segments).astype(np.int32)
            sizes = sets.sizes[segmentation.rows]
            n_probes = segmentation.n_segments + np.minimum(
                segmentation.n_segments, DEEP_SEGMENTS
            )
            is_deep = segments[segmentation.homes] < DEEP_SEGMENTS
            segment_indices = np.concatenate(
                [np.arange(len(segments)), segmentation.homes[is_deep]]
            )
            row_indices = run_indices(segmentation.n_segments)[segment_indices]
            yield pa.record_batch(
                {
                    "node": batch["node"].to_numpy()[segmentation.rows][row_indices],
                    "spare_units": (
                        n_probes - similarity.most_differences(sizes, sizes) - 1
                    ).astype(np.int32)[row_indices],
                    "segment": (
                        segments[segment_indices]
                        if segmentation.is_own_band
                        else pa.nulls(len(segment_indices), pa.int32())
                    ),
                    "signature": np.concatenate(
                        [
                            segmentation.signatures,
                            segmentation.deletion_signatures()[is_deep],
                        ]
                    ),
                    "deleted": np.arange(len(segment_indices)) >= len(segments),
                }
            )


def _compute_overlaps(similarity: Similarity, pairs: pa.StructArray) -> pa.StructArray:
    intersection_sizes, union_sizes = np.zeros((2, len(pairs)), np.int64)
    for i, pair in enumerate(pairs.to_pylist()):
        left, right = map(similarity.shingles, pair.values())
        intersection_sizes[i] = len(left & right)
        union_sizes[i] = len(left) + len(right) - intersection_sizes[i]
    return pa.StructArray.from_arrays(
        [intersection_sizes, union_sizes], ["n_shared", "n_either"]
    )
