"""Analyse vehicle motion recordings with Spark.

Arguments can be kept in a file and passed as @FILE. The database password is taken from the
environment variable FLEETMOTION_DB_PASSWORD.
"""

import argparse
import logging
import os
import shlex
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import batched, chain

from pyspark.sql import DataFrame, SparkSession

from fleetmotion.functions.clock import epoch_micros
from fleetmotion.operators import reports
from fleetmotion.plans.catalog import PLANS
from fleetmotion.session import build_session, tuned_for_small_files
from fleetmotion.sinks import csv_files
from fleetmotion.sinks.classified import ClassifiedStore
from fleetmotion.sinks.database import Database
from fleetmotion.sinks.snapshots import find_obsolete_folders
from fleetmotion.sources.recordings import audit_headers, read_recordings
from fleetmotion.sources.unified import read_unified
from fleetmotion.streaming.classification import ClassificationStream
from fleetmotion.streaming.job import Pace

Arguments = argparse.Namespace


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report mean acceleration per series and the greatest jerk per axis."""
    return reports.build_batch_report(read_recordings(spark, args.folder))


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Query recordings through the views sensor_readings and sensor_jerk."""
    reports.register_views(read_recordings(spark, args.folder))
    return spark.sql(args.query)


def explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarise unified CSV files, and list their jerk in a range of time."""
    readings = read_unified(spark, csv_files.latest_export_path(spark, args.folder))
    return reports.build_exploration_report(
        readings, epoch_micros(args.start), epoch_micros(args.end)
    )


def audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the recordings whose header is not the standard one."""
    return audit_headers(spark, args.folder).where("status <> 'standard'")


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Copy recordings to another folder in the standard layout."""
    return (
        csv_files.repair_layouts(spark, args.folder, args.target)
        .groupBy("action")
        .count()
    )


def quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the good lines of recordings into one table, and the bad ones into another."""
    _, bad = csv_files.quarantine_lines(spark, args.folder, args.target)
    return bad.groupBy("reason").count()


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the recordings that a manifest lists into one unified CSV data set."""
    manifest = spark.read.parquet(args.manifest)
    folder = csv_files.export_unified(spark, args.folder, manifest, args.target)
    return spark.sql("SELECT :folder AS exported_to", {"folder": folder})


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Watch a folder and keep the table of classified seconds current."""
    job = _create_classification_stream(spark, args, args.threshold)
    watch = job.watch_unified if args.unified else job.watch_recordings
    watch(
        args.folder, Pace(args.interval, args.files_per_trigger, args.drain)
    ).awaitTermination()
    return job.store.counts()


def reset(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the classified table by an empty one, and forget the stream's progress."""
    job = _create_classification_stream(spark, args)
    job.reset()
    return job.store.counts()


def count(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows and flags in the classified table."""
    return _create_classification_stream(spark, args).store.counts()


def refused(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the files that the stream did not read because of their header."""
    return _create_classification_stream(spark, args).refused_files()


def obsolete(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the data folders that earlier runs left behind and that can be deleted."""
    return spark.createDataFrame(
        zip(find_obsolete_folders(spark, args.state)), "folder string"
    )


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a plan over a data folder."""
    return PLANS[args.plan](spark, args.data_dir)


def _create_classification_stream(
    spark: SparkSession, args: Arguments, threshold: float | None = None
) -> ClassificationStream:
    database = None
    if args.jdbc_url:
        password = os.environ.get("FLEETMOTION_DB_PASSWORD")
        login = {
            "driver": args.jdbc_driver,
            "user": args.jdbc_user,
            "password": password,
        }
        database = Database(
            args.jdbc_url, args.jdbc_table, {k: v for k, v in login.items() if v}
        )
    store = ClassifiedStore.open(spark, args.state, database)
    return ClassificationStream(spark, args.state, store, threshold)


class _ArgFileParser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgFileParser(
        prog="fleetmotion", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, **positional: str) -> argparse.ArgumentParser:
        purpose = command.__doc__
        sub = commands.add_parser(command.__name__, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        for name, meaning in positional.items():
            sub.add_argument(name, help=meaning)
        sub.add_argument(
            "--app-name", default="fleetmotion", help="name of the Spark application"
        )
        sub.add_argument("--rows", type=int, help="most rows to print; by default all")
        sub.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        return sub

    recordings = "folder tree of CSV recordings"
    target = "folder to write to"
    add(report, folder=recordings)
    add(sql, folder=recordings, query="a Spark SQL query")
    exploring = add(
        explore, folder="a unified CSV file, a folder of them, or an export's target"
    )
    for bound in ("--start", "--end"):
        exploring.add_argument(
            bound, type=datetime.fromisoformat, required=True, help="ISO, UTC"
        )
    add(audit, folder=recordings)
    add(repair, folder=recordings, target=target)
    add(quarantine, folder=recordings, target=target)
    add(
        export,
        folder=recordings,
        manifest="Parquet table of file_name, event_type",
        target=target,
    )

    streaming = add(stream, folder="the folder to watch")
    streaming.add_argument(
        "--unified", action="store_true", help="the files are unified CSV"
    )
    streaming.add_argument(
        "--interval", default=Pace.interval, help="time between triggers"
    )
    streaming.add_argument(
        "--files-per-trigger", type=int, default=Pace.files_per_trigger
    )
    streaming.add_argument(
        "--drain", action="store_true", help="stop when the backlog is done"
    )
    streaming.add_argument(
        "--threshold", type=float, help="fixed yaw threshold for turns"
    )
    for sub in (streaming, add(reset), add(count), add(refused)):
        sub.add_argument(
            "--state", required=True, help="shared folder for progress and tables"
        )
        sub.add_argument(
            "--jdbc-url", help="keep the classified table in this database"
        )
        sub.add_argument("--jdbc-table", default=Database.table)
        sub.add_argument("--jdbc-user")
        sub.add_argument(
            "--jdbc-driver", help="JDBC class, such as org.postgresql.Driver"
        )
    add(obsolete, state="the --state folder of a stream")

    running = add(run)
    running.formatter_class = argparse.RawDescriptionHelpFormatter
    running.epilog = "\n".join(
        f"{name}\n    {plan.__doc__}" for name, plan in PLANS.items()
    )
    running.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="one of the plans below"
    )
    running.add_argument("data_dir", help="folder of Parquet tables")
    return parser


def _print_table(result: DataFrame) -> None:
    """Print every row as a table, holding one partition and aligning one page at a time."""
    rows = chain([result.columns], result.toLocalIterator())
    for page in batched(rows, 10_000):
        cells = [
            ["NULL" if value is None else str(value) for value in row] for row in page
        ]
        widths = [max(map(len, column)) for column in zip(*cells, strict=True)]
        for row in cells:
            print("", *map(str.ljust, row, widths), "", sep="|")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetmotion").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.app_name)
    with tuned_for_small_files(spark):
        result = args.command(spark, args)
        if args.save:
            result.write.parquet(args.save)
        else:
            _print_table(result if args.rows is None else result.limit(args.rows))
