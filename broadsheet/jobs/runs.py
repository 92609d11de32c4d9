"""Scheduled pipeline runs. A failed stage aborts the run, and the next run picks up the unprocessed data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from broadsheet.jobs.clean import clean_bronze
from broadsheet.jobs.ingest import Downloads, land_batch_runs, publish_streaming_runs
from broadsheet.jobs.load import Load, load_with_quarantine, report_load
from broadsheet.jobs.models import build_models
from broadsheet.jobs.quality import QualityReport, run_model_tests
from broadsheet.sources.lake import Lake
from broadsheet.sources.topic import read_lake_stream
from broadsheet.streaming.consumers import drain_to_bronze


@dataclass(frozen=True)
class DailyRunResult:
    """The load result, models and data quality report of a daily run."""

    load: Load
    models: dict[str, DataFrame]
    quality: QualityReport


def clean_and_load(lake: Lake) -> Load:
    """Process all pending Bronze and Silver data into Gold. The daily and hourly runs may call this concurrently."""
    clean_bronze(lake)
    load_result = load_with_quarantine(lake)
    report_load(lake, load_result)
    return load_result


def daily_run(lake: Lake, downloads: Downloads) -> DailyRunResult:
    """Load batch runs into Bronze, Silver and Gold, then build and test the models. Test failures cause no rollback."""
    land_batch_runs(lake, downloads)
    load_result = clean_and_load(lake)
    models = build_models(lake)
    return DailyRunResult(
        load_result, models, run_model_tests(lake, models, downloads.sources)
    )


def hourly_run(lake: Lake, downloads: Downloads) -> Load:
    """Publish streaming runs to the topic, then load them into Bronze, Silver and Gold."""
    publish_streaming_runs(lake, downloads)
    drain_to_bronze(lake, read_lake_stream(lake))
    return clean_and_load(lake)
