"""Volume reports on staged articles that supplement the four marts: breakdowns, trends and a forecast."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.dates import to_day, month_start
from broadsheet.operators.joins import join_null_safe
from broadsheet.operators.pick import top_n_per_key
from broadsheet.session import materialize

AUTHORS_PER_SOURCE = 10
FORECAST_DAYS = 14
# Pseudocount added to each weekday's observed and expected totals. Shrinks factors toward 1 when history is sparse.
WEEKDAY_PRIOR = 10


def cube(staged: DataFrame) -> DataFrame:
    """Count articles and distinct authors for every combination of source, category and month.

    Rows are pre-aggregated by author, so the cube's eightfold expansion applies to counts rather than articles.
    """
    grouping_flags = {
        "by_source": "source",
        "by_category": "category",
        "by_month": "published_month",
    }
    dimensions = list(grouping_flags.values())
    counts = (
        staged.withColumn("published_month", month_start("published_at"))
        .groupBy(*dimensions, "author")
        .count()
    )
    totals = counts.cube(*dimensions).agg(
        *[
            (F.grouping(dimension) == 0).alias(flag)
            for flag, dimension in grouping_flags.items()
        ],
        F.sum("count").alias("article_count"),
        F.count_distinct("author").alias("author_count"),
    )
    return totals.select(*grouping_flags, *dimensions, "article_count", "author_count")


def top_authors_per_source(staged: DataFrame, n: int = AUTHORS_PER_SOURCE) -> DataFrame:
    """Return each source's top ``n`` authors by article count, with their share of its articles that have an author."""
    counts = (
        staged.filter(F.isnotnull("author"))
        .groupBy("source", "author")
        .agg(F.count("*").alias("article_count"))
    )
    totals = counts.groupBy("source").agg(F.sum("article_count").alias("total"))
    top_authors = top_n_per_key(
        counts, ["source"], [F.desc("article_count"), "author"], n
    )
    return join_null_safe(top_authors, totals, ["source"]).select(
        "source",
        "place",
        "author",
        "article_count",
        (F.col("article_count") / F.col("total")).alias("share"),
    )


def source_trend(staged: DataFrame) -> DataFrame:
    """Return zero-filled daily ingestion counts per source, with a 7-day moving average and a running total.

    The windows operate on one row per day, not per article.
    """
    source_window = Window.partitionBy("source").orderBy("processed_day")
    day = F.col("processed_day")
    count = F.col("article_count")
    # Fill date gaps by expanding each row up to the next day with articles.
    intervals = _count_by_source_and_day(staged).withColumn(
        "days", F.datediff(F.lead(day).over(source_window), day)
    )
    daily_counts = intervals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.coalesce("days", F.lit(1)) - 1))
    ).select(
        "source",
        F.date_add(day, F.col("later")).alias("processed_day"),
        F.when(F.col("later") == 0, count).otherwise(0).alias("article_count"),
    )
    return daily_counts.withColumns(
        {
            "avg_7d": F.avg(count).over(source_window.rowsBetween(-6, 0)),
            "running_total": F.sum(count).over(
                source_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "week_change": count - F.lag(count, 7).over(source_window),
        }
    )


def forecast_backtest(
    staged: DataFrame, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast each source's last ``horizon_days`` complete days from earlier data, alongside the actual counts.

    The forecast is the source's daily mean (``baseline``) times a weekday seasonality factor. Factors
    are pooled across sources because most have too few articles to estimate their own seasonality.
    """
    daily_counts = materialize(
        _count_by_source_and_day(staged).withColumn(
            "day", F.unix_date("processed_day")
        ),
        "counts",
    )
    first_day, incomplete_day = (
        day or 0 for day in daily_counts.agg(F.min("day"), F.max("day")).first()
    )
    history_days = range(first_day, incomplete_day - horizon_days)
    history = daily_counts.filter(F.col("day") < history_days.stop)

    observed = dict(
        history.groupBy(F.pmod("day", F.lit(7))).agg(F.sum("article_count")).collect()
    )
    daily_mean = sum(observed.values()) / max(len(history_days), 1)
    expected = [
        daily_mean * len(history_days[(weekday - first_day) % 7 :: 7])
        for weekday in range(7)
    ]
    factors = [
        (observed.get(weekday, 0) + WEEKDAY_PRIOR) / (expected[weekday] + WEEKDAY_PRIOR)
        for weekday in range(7)
    ]

    return (
        history.groupBy("source")
        .agg((F.sum("article_count") / max(len(history_days), 1)).alias("baseline"))
        .withColumn(
            "day", F.explode(F.lit(list(range(history_days.stop, incomplete_day))))
        )
        .join(daily_counts, ["source", "day"], "left")
        .select(
            "source",
            F.date_from_unix_date("day").alias("processed_day"),
            F.coalesce("article_count", F.lit(0)).alias("actual"),
            "baseline",
            (F.col("baseline") * F.get(F.lit(factors), F.pmod("day", F.lit(7)))).alias(
                "forecast"
            ),
        )
    )


def _count_by_source_and_day(staged: DataFrame) -> DataFrame:
    valid_articles = staged.filter(F.isnotnull("source") & F.isnotnull("ingested_at"))
    day = to_day("ingested_at").alias("processed_day")
    return valid_articles.groupBy("source", day).agg(
        F.count("*").alias("article_count")
    )
