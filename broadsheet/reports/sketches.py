"""Fixed-memory approximations for when exact distinct counts, ranks and percentiles are too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import to_day, month_start, week_start
from broadsheet.reports.timeliness import LAG_PERCENTILES, with_lag

# 2 ** 14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The count error is at most 3.5 / 2 ** 14 of all rows, or 0.02%.
MAX_AUTHORS_TRACKED = 12_000
# A percentile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

_DISTINCT_COUNT_COLUMNS = {
    "approx_sources": "source",
    "approx_authors": "author",
    "approx_urls": "url",
}


def build_daily_sketches(staged: DataFrame) -> DataFrame:
    """Return the article count and HyperLogLog sketches of sources, authors and URLs per publication ``day``."""
    # Prefix every value because the sketch skips empty strings.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit("="), name), HLL_LG_CONFIG_K).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS.values()
    ]
    dated_articles = staged.filter(F.isnotnull("published_at"))
    return dated_articles.groupBy(to_day("published_at").alias("day")).agg(
        F.count("*").alias("article_count"), *sketches
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches to estimate distinct counts per day, per month and overall."""
    period_starts = {
        "day": F.col("day"),
        "month": month_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["article_count", *_DISTINCT_COUNT_COLUMNS.values()],
        list(period_starts),
        "grain",
        "period_start",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("article_count").alias("article_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name)
            for name, sketch in _DISTINCT_COUNT_COLUMNS.items()
        ],
    )


def estimate_frequent_authors(staged: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return authors with an estimated article share of at least ``min_share``, using one frequent-items sketch per task."""
    top_k = math.ceil(2 / min_share)
    summary = staged.filter(F.isnotnull("author")).agg(
        F.expr(
            f"approx_top_k(author, {top_k}, {max(top_k, MAX_AUTHORS_TRACKED)})"
        ).alias("top"),
        F.count("*").alias("total_articles"),
    )
    authors = summary.select(
        F.inline("top").alias("author", "approx_count"), "total_articles"
    )
    return authors.filter(F.col("approx_count") >= min_share * F.col("total_articles"))


def weekly_lag_quantiles(gold: DataFrame) -> DataFrame:
    """Estimate percentiles of the publication-to-ingestion lag for each ingestion week."""
    quantiles = [percent / 100 for percent in LAG_PERCENTILES.values()]
    weekly_stats = (
        with_lag(gold)
        .groupBy(week_start("processed_at").alias("week_start"))
        .agg(
            F.count("*").alias("articles"),
            F.percentile_approx("lag", quantiles, QUANTILE_ACCURACY).alias("lags"),
        )
    )
    return weekly_stats.withColumns(
        {name: F.col("lags")[i] for i, name in enumerate(LAG_PERCENTILES)}
    ).drop("lags")
