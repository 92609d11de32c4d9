"""Accuracy tests for sketches and ML models against exact results and held-out data."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.jobs.models import stage_articles
from broadsheet.plans import insights, warehouse
from broadsheet.reports import sketches, subjects
from tests.brute_force import group_by, pick
from tests.helpers import (
    make_article,
    assert_same_rows,
    make_df,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
)


@pytest.fixture(scope="session")
def staged(spark, folder):
    return collect_dicts(warehouse.stg_articles(spark, folder))


def make_staged_df(spark, records):
    return stage_articles(
        make_df(spark, "articles_gold", [record | {"date": None} for record in records])
    )


def truncate_date(timestamp, unit="D"):
    return timestamp.astype(f"datetime64[{unit}]").astype("datetime64[D]")


def test_distinct_counts_are_within_five_percent(spark, folder, staged):
    dated_rows = [row for row in staged if row["published_at"] is not None]
    rows_by_period = group_by(
        [
            row
            | {
                "grain": grain,
                "start": unit and truncate_date(row["published_at"], unit),
            }
            for row in dated_rows
            for grain, unit in (("day", "D"), ("month", "M"), ("all", None))
        ],
        "grain",
        "start",
    )

    estimates = collect_dicts(insights.approx_distinct_counts(spark, folder))

    assert len(estimates) == len(rows_by_period)
    for estimate in estimates:
        rows = rows_by_period[estimate["grain"], estimate["period_start"]]
        assert estimate["article_count"] == len(rows)
        for column in ("source", "author", "url"):
            exact_count = len({row[column] for row in rows} - {None})
            assert (
                abs(estimate[f"approx_{column}s"] - exact_count) <= 0.05 * exact_count
            )


def assert_frequent_authors(estimates, exact_counts):
    total = exact_counts.total()
    assert {author for author, n in exact_counts.items() if n >= 0.005 * total} <= {
        row["author"] for row in estimates
    }
    for row in estimates:
        assert (
            exact_counts[row["author"]]
            >= 0.003 * total
            == 0.003 * row["total_articles"]
        )
        assert abs(row["approx_count"] - exact_counts[row["author"]]) <= math.ceil(
            0.001 * total
        )


def test_frequent_authors(spark, folder, staged):
    exact_counts = Counter(row["author"] for row in staged if row["author"] is not None)
    assert_frequent_authors(
        collect_dicts(insights.approx_top_authors(spark, folder)), exact_counts
    )


def test_frequent_authors_when_cardinality_exceeds_sketch_capacity(spark):
    author = F.expr("string(if(id % 3 = 0, -floor(sqrt(id % 9973)), id))")
    articles_df = spark.range(300_000).select(author.alias("author"))

    exact_counts = Counter(articles_df.toArrow()["author"].to_pylist())
    assert_frequent_authors(
        collect_dicts(sketches.estimate_frequent_authors(articles_df)), exact_counts
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    rows = [
        r
        for r in read_table(folder, "articles_gold")
        if r["date"] is not None and r["processed_at"] is not None
    ]
    for row in rows:
        row["week"] = np.busday_offset(
            truncate_date(row["processed_at"]), 0, "backward", "Mon"
        )
    weeks = group_by(rows, "week")

    estimates = collect_dicts(insights.approx_lag_quantiles(spark, folder))

    assert len(estimates) == len(weeks)
    for estimate in estimates:
        lags = sorted(
            (r["processed_at"] - r["date"]) // np.timedelta64(1, "s")
            for r in weeks[estimate["week_start"],]
        )
        assert estimate["articles"] == len(lags)
        for percentile in (50, 90, 99):
            min_rank, max_rank = (
                math.ceil((percentile + tolerance) * len(lags) / 100)
                for tolerance in (-0.5, 0.5)
            )
            assert (
                lags[min_rank - 1]
                <= estimate[f"p{percentile}_seconds"]
                <= lags[max_rank - 1]
            )


def test_forecast_outperforms_mean_baseline(spark, folder, staged):
    valid_rows = [
        row
        for row in staged
        if row["source"] is not None and row["ingested_at"] is not None
    ]
    counts = Counter(
        (row["source"], truncate_date(row["ingested_at"])) for row in valid_rows
    )
    days = (
        np.arange(min(d for _, d in counts), max(d for _, d in counts))
        if counts
        else []
    )
    means = {
        source: fmean(counts[source, d] for d in days[:-14])
        for source in {source for source, _ in counts}
    }

    rows = collect_dicts(insights.volume_forecast(spark, folder))

    errors = {
        name: sum((row[name] - row["actual"]) ** 2 for row in rows)
        for name in ("forecast", "baseline")
    }
    assert len(staged) < 1000 or errors["forecast"] < errors["baseline"]
    assert all(0 <= row.pop("forecast") < math.inf for row in rows)
    assert_same_rows(
        rows,
        [
            {
                "source": source,
                "processed_day": d,
                "actual": counts[source, d],
                "baseline": mean,
            }
            for source, mean in means.items()
            for d in days[-14:]
            if mean
        ],
    )


def test_categories_are_predicted_for_held_out_articles(spark, folder, staged):
    class_sizes = Counter(
        row["category"] for row in staged if row["category"] != "General"
    )
    labels = {
        row["article_id"]: (
            row["category"] if class_sizes[row["category"]] >= 20 else None
        )
        for row in staged
    }

    predictions_df = insights.category_prediction(spark, folder)
    rows = collect_dicts(predictions_df)

    assert (
        len(rows) == len(staged)
        and {row["article_id"]: row["label"] for row in rows} == labels
    )
    assert all(
        class_sizes[row["predicted"]] >= 20 and 0 <= row["confidence"] <= 1
        for row in rows
    )
    is_correct = [
        row["predicted"] == row["label"] for row in rows if row["label"] is not None
    ]
    assert len(is_correct) < 1000 or fmean(is_correct) >= 0.6
    labelled_rows = [
        row | {"right": row["predicted"] == row["label"]}
        for row in rows
        if row["label"] is not None
    ]
    groups = group_by(labelled_rows, "label") | (
        {(None,): labelled_rows} if labelled_rows else {}
    )
    assert_same_rows(
        collect_dicts(insights.category_accuracy(spark, folder)),
        [
            {
                "label": label,
                "articles": len(group),
                "accuracy": fmean(row["right"] for row in group),
            }
            for (label,), group in groups.items()
        ],
    )


def test_rarest_of_many_labels_can_be_predicted(spark):
    sizes = {f"tag{i}": 21 for i in range(600)} | {"rarest": 20}
    records = [
        make_article(
            f"{label}-{n}", category=label, title="", content=f"all about {label}"
        )
        for label, size in sizes.items()
        for n in range(size)
    ]

    predictions_df = subjects.predict_categories(make_staged_df(spark, records))

    assert Counter(collect_sorted_tuples(predictions_df, "label", "predicted")) == {
        (label, label): size for label, size in sizes.items()
    }


def test_no_label_leakage_between_articles_with_same_url(spark):
    def make_duplicates(category):
        return [
            make_article(
                f"{category}{n}", category=category, url=category, content=category * 5
            )
            for n in range(20)
        ]

    def predict(records):
        return set(
            collect_sorted_tuples(
                subjects.predict_categories(make_staged_df(spark, records)),
                "label",
                "predicted",
            )
        )

    assert predict(make_duplicates("Space") + make_duplicates("Games")) == {
        ("Space", "Games"),
        ("Games", "Space"),
    }
    assert predict(make_duplicates("Space") + make_duplicates("General")) == {
        ("Space", None),
        (None, "Space"),
    }


def test_topic_clusters_align_with_categories(spark, folder, staged):
    rows = collect_dicts(insights.topic_clusters(spark, folder))

    assert_same_rows(
        *[
            [pick(row, "article_id", "category") for row in dataset]
            for dataset in (rows, staged)
        ]
    )
    assert {row["cluster"] for row in rows} <= set(range(12))
    cluster_sizes = collect_sorted_tuples(
        insights.topic_cluster_words(spark, folder), "cluster", "articles"
    )
    assert dict(cluster_sizes) == Counter(row["cluster"] for row in rows)
    categorised = [row for row in rows if row["category"] != "General"]
    if len(categorised) >= 1000:
        clusters = [
            Counter(row["category"] for row in rows)
            for rows in group_by(categorised, "cluster").values()
        ]
        assert len(clusters) >= 6
        assert sum(max(cluster.values()) for cluster in clusters) >= 0.35 * len(
            categorised
        )


def test_topic_clusters_report_top_words_and_ignore_row_order(spark):
    rng = random.Random(5)
    vocabularies = [
        "rocket orbit launch moon comet".split(),
        "goal match coach league score".split(),
    ]
    records = [
        make_article(
            str(n), title="", content=" ".join(rng.sample(vocabularies[n % 2], 4))
        )
        for n in range(60)
    ]

    first, second = (
        subjects.cluster_topics(make_staged_df(spark, rows), topics=2)
        for rows in (records, records[::-1])
    )

    assert collect_sorted_tuples(first.articles) == collect_sorted_tuples(
        second.articles
    )
    descriptions = {
        (count, frozenset(words.split()))
        for _, count, words in collect_sorted_tuples(first.descriptions)
    }
    assert descriptions == {(30, frozenset(words)) for words in vocabularies}
