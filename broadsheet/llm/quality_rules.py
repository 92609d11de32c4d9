"""Learn quality rules as a decision list using sequential covering (Fürnkranz and Widmer, 1994).

A rule is a conjunction of thresholds on text statistics. It is grown on two thirds of the labelled
rows by greedily adding the condition with the highest information gain, then pruned to the prefix that
performs best on the remaining third. The rows it covers are removed before the next rule is learned.

Training uses all labelled rows. Each step is one Spark aggregation that returns at most one row per
statistic and threshold. The learned list is a single human-readable, editable ``CASE WHEN`` expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.corpus import get_valid_labels
from broadsheet.llm.text_statistics import RATIOS
from broadsheet.session import scratch_space

# Candidate split thresholds: round numbers from 0.001 to 7,000.
THRESHOLDS = [
    float(f"{mantissa}e{exponent}")
    for exponent in range(-3, 4)
    for mantissa in (1, 1.5, 2, 3, 5, 7)
]


@dataclass(frozen=True)
class Rule:
    """A rule that rejects rows matching all SQL predicates in ``conditions``.

    ``n_bad`` and ``n_good`` count the labelled rows it covered during training.
    """

    conditions: tuple[str, ...]
    n_bad: int = 0
    n_good: int = 0

    def __str__(self) -> str:
        return " AND ".join(self.conditions)


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the SQL text of the first rule that matches a row of statistics, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(F.expr(str(rule)), F.lit(str(rule)))
    return case_expr


def apply_rules(
    stats_df: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rule`` (the first match) to the output of ``compute_text_statistics``.

    Texts that are too short (including null and empty texts) or too repetitive fail regardless of ``rules``.
    Rows are processed independently, so null IDs and duplicate rows pass through. Empty input yields empty output.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    rule = first_matching_rule(rules)
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & F.isnull(rule),
            "rule": rule,
        }
    )


def learn_rules(
    stats_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    features: Sequence[str] = tuple(RATIOS),
    min_precision: float = 0.8,
    min_coverage: float = 0.005,
) -> list[Rule]:
    """Learn an ordered list of rules that reject the rows of ``stats_df`` whose ``label_col`` is 0.

    Learning stops at the first rule with precision below ``min_precision``, or that covers fewer than three
    bad rows or less than a ``min_coverage`` fraction of them. Null labels and IDs are ignored, and no rules are
    learned unless both classes are present. Ties between thresholds are broken by taking the middle one.
    """
    examples_df = stats_df.join(get_valid_labels(labels, label_col), "doc_id").select(
        *features,
        F.array(*[_bucketize(F.col(name)) for name in features]).alias("reached"),
        (F.col("label") == 0).alias("bad"),
        (F.xxhash64("doc_id") % 3 == 0).alias("for_pruning"),
    )
    rules = []
    with scratch_space(stats_df.sparkSession) as store:
        uncovered_df = store(examples_df, "examples")
        min_bad_rows = max(3, min_coverage * uncovered_df.filter("bad").count())
        while conditions := _grow_rule(
            uncovered_df.filter("NOT for_pruning"), features
        ):
            rule = _prune_rule(uncovered_df, conditions)
            if rule.n_bad < max(
                min_bad_rows, min_precision * (rule.n_bad + rule.n_good)
            ):
                break
            rules.append(rule)
            uncovered_df = uncovered_df.filter(f"NOT ({rule})")
    return rules


def _bucketize(value: Column) -> Column:
    return F.size(F.filter(F.lit(THRESHOLDS), lambda threshold: value >= threshold))


def _grow_rule(examples_df: DataFrame, features: Sequence[str]) -> list[str]:
    """Greedily add the best condition until none has positive gain or the rule covers no good rows."""
    conditions = []
    while True:
        buckets_df = examples_df.select(
            F.posexplode("reached").alias("feature", "reached"), "bad"
        )
        histogram = (
            buckets_df.groupBy("feature", "reached")
            .agg(F.count_if("bad"), F.count("*"))
            .collect()
        )
        splits = [
            list(
                _iter_candidate_splits(
                    name, [row[1:] for row in histogram if row.feature == feature_index]
                )
            )
            for feature_index, name in enumerate(features)
        ]
        best_gain = max(
            (gain for candidates in splits for gain, _, _ in candidates), default=0
        )
        if best_gain <= 0:
            return conditions
        tied_splits = max(
            (
                [split for split in candidates if split[0] == best_gain]
                for candidates in splits
            ),
            key=len,
        )
        _, condition, is_pure = tied_splits[len(tied_splits) // 2]
        conditions.append(condition)
        if is_pure:
            return conditions
        examples_df = examples_df.filter(condition)


def _iter_candidate_splits(
    feature: str, histogram: list[tuple[int, int, int]]
) -> Iterator[tuple[float, str, bool]]:
    """Yield ``(gain, sql, is_pure)`` for each condition on ``feature`` that covers at least one bad row.

    A condition is pure if it covers only bad rows.
    """
    total_bad = sum(n_bad for _, n_bad, _ in histogram)
    total_rows = sum(n_rows for _, _, n_rows in histogram)
    for i, threshold in enumerate(THRESHOLDS):
        bad_above = sum(n_bad for bucket, n_bad, _ in histogram if bucket > i)
        rows_above = sum(n_rows for bucket, _, n_rows in histogram if bucket > i)
        for op, n_bad, n_rows in [
            (">=", bad_above, rows_above),
            ("<", total_bad - bad_above, total_rows - rows_above),
        ]:
            if n_bad:
                yield n_bad * log2(
                    n_bad * total_rows / (n_rows * total_bad)
                ), f"{feature} {op} {threshold:g}", n_bad == n_rows


def _prune_rule(examples_df: DataFrame, conditions: list[str]) -> Rule:
    """Prune ``conditions`` to the prefix with the highest smoothed precision on the pruning set (shortest on ties)."""
    prefixes = [tuple(conditions[: i + 1]) for i in range(len(conditions))]
    subsets = ["bad AND for_pruning", "for_pruning", "bad", "NOT bad"]
    counts = [
        F.array(
            *[F.expr(f"count_if({Rule(prefix)} AND {subset})") for subset in subsets]
        )
        for prefix in prefixes
    ]
    scored_rules = [
        ((pruning_bad + 1) / (pruning_rows + 2), Rule(prefix, n_bad, n_good))
        for prefix, (pruning_bad, pruning_rows, n_bad, n_good) in zip(
            prefixes, examples_df.agg(*counts).first()
        )
    ]
    return max(scored_rules, key=lambda candidate: candidate[0])[1]
