"""One command per job, for a scheduler to call. The exit status is 1 if a data test fails or a strict load stops."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from broadsheet.jobs import clean, ingest, load, migrate, models, quality, runs, serve
from broadsheet.jobs.scrape import STREAMING_QUOTA
from broadsheet.plans import cleaning, insights, loading, scraping, streams, warehouse
from broadsheet.plans import runs as whole_runs
from broadsheet.session import build_session
from broadsheet.sources import topic
from broadsheet.sources.database import Database
from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import Snapshot
from broadsheet.streaming import closed_days, consumers, live_tables

PASSWORD_ENV_VAR = "BROADSHEET_DATABASE_PASSWORD"

CONSUMERS = {
    "bronze": consumers.drain_to_bronze,
    "bronze-from-commits": consumers.resume_from_commits,
    "gold": consumers.stream_to_gold,
    "closed-days": closed_days.close_days,
    "daily-volume": live_tables.daily_volume,
    "source-totals": live_tables.source_totals,
    "source-bursts": live_tables.source_bursts,
    "first-seen-urls": live_tables.first_seen_urls,
}


def discover_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            whole_runs,
            scraping,
            cleaning,
            loading,
            warehouse,
            streams,
            insights,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Maps each command to its help text and space-separated argument names.
COMMANDS = {
    "daily": ("land, clean, load, build the models and test them", "lake snapshot"),
    "hourly": ("publish, consume, clean and load", "lake snapshot"),
    "land": ("scrape new batch runs into Bronze", "lake snapshot"),
    "publish": (
        "scrape new streaming runs into the topic",
        "lake snapshot --quota --kafka",
    ),
    "consume": ("read the topic until caught up", "lake into --kafka"),
    "clean": (
        "clean pending Bronze files into Silver and archive them",
        "lake --stream",
    ),
    "reclean": (
        "replace Silver files by cleaning their archived originals again",
        "lake",
    ),
    "load": ("insert Silver's new ids into Gold", "lake --strict --replay"),
    "merge": ("update Gold to the latest version of each id", "lake"),
    "models": ("rebuild the four marts", "lake --daily-only"),
    "test": ("run the data tests on the built models", "lake snapshot"),
    "deliver": (
        "insert Gold's new rows into a database",
        "lake url --user --jdbc-class --replay",
    ),
    "deliver-marts": (
        "rebuild the marts and replace them in a database",
        "lake url --user --jdbc-class",
    ),
    "dashboard": ("store the data of the six dashboard cards", "lake"),
    "restore": ("start layers of a lake from a snapshot", "lake snapshot layers"),
    "import-gold": (
        "add a database's articles to Gold",
        "lake url --user --jdbc-class",
    ),
    "import-silver": ("add JSON files that are clean already to Silver", "lake folder"),
    "export-silver": ("write Silver out as JSON files", "lake folder"),
    "compact": (
        "rewrite a layer as one commit and print the folders that it no longer needs",
        "lake layer",
    ),
    "show": ("show one of the lake's tables", "lake table --output"),
    "plans": ("list the jobs and reports that can be run on a snapshot", ""),
    "plan": ("run one of them; the snapshot is not changed", "snapshot name --output"),
}

_ARGUMENTS = {
    "lake": {"help": "the lake's folder"},
    "snapshot": {"help": "a folder of input tables"},
    "folder": {"help": "the folder that holds cleaned_news/"},
    "into": {"choices": CONSUMERS},
    "layer": {
        "choices": [
            "silver_articles",
            "articles_gold",
            "quarantine",
            "dead_letters",
            "load_reports",
        ]
    },
    "layers": {"nargs": "+", "choices": Lake.RESTORABLE},
    "name": {"choices": discover_plans(), "metavar": "name"},
    "table": {"help": "such as articles_gold, quarantine or mart_daily_volume"},
    "url": {"help": "a JDBC URL"},
    "--daily-only": {
        "action": "store_true",
        "help": "only renew the daily mart's days that gained articles",
    },
    "--jdbc-class": {"help": "such as org.postgresql.Driver"},
    "--kafka": {
        "nargs": 2,
        "metavar": ("SERVERS", "TOPIC"),
        "help": "use this Kafka topic",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
    "--quota": {
        "type": int,
        "default": STREAMING_QUOTA,
        "help": "the most messages per run",
    },
    "--replay": {
        "action": "store_true",
        "help": "read all of the input, not only what is new",
    },
    "--stream": {
        "action": "store_true",
        "help": "work through the files in micro-batches",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at the first file with a bad record",
    },
    "--user": {
        "help": f"the database user, whose password is read from ${PASSWORD_ENV_VAR}"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("broadsheet").setLevel(logging.INFO)
    if args.command == "plans":
        for name, plan in discover_plans().items():
            print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")
        return 0

    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "plan":
        _write_or_show(discover_plans()[args.name](spark, args.snapshot), args.output)
        return 0
    return 0 if _run_job(Lake(spark, args.lake, args.bronze), args) else 1


def _run_job(lake: Lake, args: argparse.Namespace) -> bool:
    snapshot = Snapshot(lake.spark, args.snapshot) if "snapshot" in args else None
    match args.command:
        case "restore":
            lake.restore(snapshot, *args.layers)
        case "daily":
            return runs.daily_run(lake, ingest.Downloads.of(snapshot)).quality.passed
        case "hourly":
            runs.hourly_run(lake, ingest.Downloads.of(snapshot))
        case "land":
            ingest.land_batch_runs(lake, ingest.Downloads.of(snapshot))
        case "publish":
            ingest.publish_streaming_runs(
                lake, ingest.Downloads.of(snapshot), quota=args.quota
            )
            if args.kafka:
                topic.forward_messages(
                    lake, dict(zip(["kafka.bootstrap.servers", "topic"], args.kafka))
                )
        case "consume":
            messages_df = (
                topic.read_kafka_stream(lake.spark, *args.kafka)
                if args.kafka
                else topic.read_lake_stream(lake)
            )
            CONSUMERS[args.into](lake, messages_df)
        case "clean":
            (consumers.watch_bronze if args.stream else clean.clean_bronze)(lake)
        case "reclean":
            clean.rebuild_from_archive(lake)
        case "load":
            load_result = (
                load.load_until_bad_file if args.strict else load.load_with_quarantine
            )(lake, args.replay)
            load.report_load(lake, load_result)
            return load_result.stopped_by is None
        case "merge":
            load.merge_latest(lake)
        case "models":
            (models.refresh_daily_volume if args.daily_only else models.build_models)(
                lake
            )
        case "test":
            return quality.run_model_tests(
                lake, models.load_models(lake), snapshot.table("feed_sources")
            ).passed
        case "deliver":
            serve.deliver_gold(lake, _create_database(lake.spark, args), args.replay)
        case "deliver-marts":
            serve.deliver_marts(lake, _create_database(lake.spark, args))
        case "dashboard":
            serve.refresh_dashboard(lake)
        case "import-gold":
            migrate.import_gold(lake, _create_database(lake.spark, args))
        case "import-silver":
            migrate.import_silver_files(lake, args.folder)
        case "export-silver":
            migrate.export_silver_files(lake, args.folder)
        case "compact":
            print(*lake.table(args.layer).compact().unused_folders(), sep="\n")
        case "show":
            _write_or_show(lake.table(args.table).read(), args.output)
    return True


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    properties = {
        "user": args.user,
        "driver": args.jdbc_class,
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }
    return Database(
        spark,
        args.url,
        properties={name: value for name, value in properties.items() if value},
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="broadsheet", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (help_text, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        if "lake" in arg_names:
            subparser.add_argument(
                "--bronze",
                help="keep Bronze here, such as in a bucket, instead of in the lake",
            )
    return parser
