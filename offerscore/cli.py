"""Run a job, a stream or a query. Arguments may also come from a file, one per line: @FILE."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, time, timedelta

from pyspark.sql import SparkSession

from offerscore import queries
from offerscore.errors import ConfigurationError, OfferScoreError
from offerscore.functions.dates import utc_today
from offerscore.plans import runner
from offerscore.plans.day import ScoringDay, Settings, StoredDay
from offerscore.session import build_session
from offerscore.streaming.catalog import CatalogUpsert
from offerscore.streaming.centroids import CentroidUpdates
from offerscore.streaming.events import EventLanding, HourlyOfferCtr, ImpressionOutcomes
from offerscore.streaming.serving import ServingRefresh
from offerscore.streaming.users import (
    ChangedUserJob,
    UserOfferCtr,
    UserRescoring,
    UserTagCtr,
)

log = logging.getLogger(__name__)

STREAMS = {
    job.name: job
    for job in (
        EventLanding,
        HourlyOfferCtr,
        ImpressionOutcomes,
        CatalogUpsert,
        UserOfferCtr,
        UserTagCtr,
        UserRescoring,
        CentroidUpdates,
        ServingRefresh,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 on an ``OfferScoreError`` and 2 on a usage error."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("offerscore").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except OfferScoreError as error:
        log.error("stopped: %s", error)
        return 1
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = Settings(
        options.sources,
        options.warehouse,
        clusters=options.clusters,
        publish_time=options.publish_time,
        ttl=timedelta(seconds=options.ttl_seconds),
        catalog_tables=dict(options.table),
        model_dir=options.model,
    )
    runner.run(
        spark, options.name, options.date or utc_today(), settings, options.resume
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream_cls = STREAMS[options.name]
    if options.date is None and issubclass(stream_cls, ChangedUserJob):
        raise ConfigurationError(
            f"{options.name} keeps its state by run date and needs --date"
        )
    tables = dict(options.table)
    run_date = options.date or utc_today()
    settings = Settings(
        options.sources,
        options.warehouse,
        catalog_tables=tables,
        model_dir=options.model,
    )
    # Use the stored batch run for this date if it exists; otherwise fall back to the sources.
    day = StoredDay(spark, run_date, settings)
    if not day.warehouse.scores.has(run_date):
        day = ScoringDay(spark, run_date, settings)
    stream_cls(day).start(options.every).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = queries.get_query_registry()[options.name]
    date_kwargs = {"run_date": options.date} if options.date else {}
    if date_kwargs and "run_date" not in inspect.signature(query).parameters:
        raise ConfigurationError(f"{options.name} covers all dates and takes no --date")
    result = query(spark, options.sources, **date_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "offerscore", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    job = subparsers.add_parser(
        "run", help="run a job, or a sequence of jobs, for a date"
    )
    job.set_defaults(command=_run_job)
    job.add_argument("name", choices=[*runner.PIPELINES, *runner.JOBS])
    job.add_argument(
        "--resume", action="store_true", help="skip the jobs that have finished"
    )
    job.add_argument(
        "--clusters", type=int, default=Settings.clusters, help="k for training"
    )
    job.add_argument(
        "--publish-time", type=time.fromisoformat, default=Settings.publish_time
    )
    job.add_argument("--ttl-seconds", type=int, default=Settings.ttl.total_seconds())

    stream = subparsers.add_parser("stream", help="keep a table current as files land")
    stream.set_defaults(command=_run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )

    query = subparsers.add_parser(
        "query", help="answer one question from the source tables"
    )
    query.set_defaults(command=_run_query)
    query.add_argument("name", choices=queries.get_query_registry())
    query.add_argument(
        "--date", type=date.fromisoformat, help="the run date, as YYYY-MM-DD"
    )
    query.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )

    for command in (job, stream, query):
        command.add_argument(
            "--sources", required=True, help="the folder of source tables"
        )
    for command in (job, stream):
        command.add_argument(
            "--warehouse", required=True, help="the folder of stored tables"
        )
        command.add_argument(
            "--date", type=date.fromisoformat, help="the run date; usually today"
        )
        command.add_argument(
            "--model", help="the model's folder, if not that in the warehouse"
        )
        command.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("SOURCE", "TABLE"),
            help="read a source from a table of the Spark catalog instead of the folder",
        )
    return parser
