"""Reports on ingestion lag and source freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import to_day, epoch_seconds, seconds_between
from broadsheet.operators.ordered import exact_percentiles, merge_spans

# A source is stale when it is further behind than the interval of the daily run.
STALE_AFTER_SECONDS = 86_400
LAG_PERCENTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def with_lag(gold: DataFrame) -> DataFrame:
    """Add ``lag``, the whole seconds from publication to ingestion, dropping rows that lack either timestamp."""
    timestamped = gold.filter(F.isnotnull("date") & F.isnotnull("processed_at"))
    return timestamped.withColumn(
        "lag", seconds_between(F.col("date"), F.col("processed_at"))
    )


def lag_by_source(gold: DataFrame) -> DataFrame:
    """Compute exact lag percentiles per source without sorting an entire source in one task."""
    return exact_percentiles(
        with_lag(gold),
        ["source"],
        "lag",
        {**LAG_PERCENTILES, "max_seconds": 100},
        articles=F.sum("occurrences"),
        negative_lags=F.sum(
            F.when(F.col("lag") < 0, F.col("occurrences")).otherwise(0)
        ),
    )


def source_freshness(
    gold: DataFrame, sources: DataFrame, stale_after: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Return each listed source's lag behind the latest article overall, and its longest ingestion gap.

    Gaps are measured in whole seconds, so articles are pre-aggregated into one span per second.
    This limits each source to 86,400 rows per day, regardless of volume.
    """
    timestamped = gold.filter(F.isnotnull("processed_at"))
    per_second_spans = timestamped.groupBy(
        "source", epoch_seconds(F.col("processed_at")).alias("second")
    ).agg(
        F.min("processed_at").alias("first"),
        F.max("processed_at").alias("last"),
        F.count("*").alias("articles"),
        F.when(F.count("*") > 1, F.lit(0)).alias("pause"),
    )
    max_gap = F.max(
        F.greatest("pause", seconds_between(F.col("previous"), F.col("first")))
    )
    source_spans = merge_spans(
        per_second_spans,
        ["source"],
        to_day("first"),
        articles=F.sum("articles"),
        pause=max_gap,
    )

    seconds_behind = seconds_between(
        F.col("last"), timestamped.agg(F.max("processed_at")).scalar()
    )
    return (
        sources.join(source_spans, "source", "left")
        .select(
            "source",
            F.coalesce("articles", F.lit(0)).alias("articles"),
            F.col("last").alias("last_processed_at"),
            seconds_behind.alias("seconds_behind"),
            F.col("pause").alias("longest_pause_seconds"),
        )
        .withColumn(
            "stale",
            F.isnull("seconds_behind") | (F.col("seconds_behind") > stale_after),
        )
    )
