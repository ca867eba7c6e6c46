"""Build and run the incident warehouse and lakehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierhouse.config import ConfigError, LakehouseConfig, read_config
from tierhouse.jobs import JOBS, JOBS_BY_TOPIC
from tierhouse.plans.cold_path import find_missing_dimensions, load_dimensions
from tierhouse.plans.key_audits import verify_dimensions
from tierhouse.plans.lakehouse import HotPath, open_lakehouse, rebuild_lakehouse
from tierhouse.runtime.session import build_session
from tierhouse.sinks.database import Database


def _get_doc_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _open_database(config: LakehouseConfig) -> Database:
    return open_lakehouse(build_session(), config.name, config.location)


def _build_hot_path(config: LakehouseConfig) -> HotPath:
    database = _open_database(config)
    if find_missing_dimensions(database):
        load_dimensions(config.sources, database)
    return HotPath.of_lakehouse(database, config.landing_folder, config.other_fields)


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the jobs that run on a snapshot."""
    width = max(map(len, JOBS))
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:{width}}  {_get_doc_summary(job)}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a snapshot."""
    job = JOBS[options.job]
    if options.database and "database" not in inspect.signature(job).parameters:
        raise ConfigError(f"{options.job} stores no table, so it takes no --database.")
    spark = build_session(options.job)
    job_kwargs = (
        {"database": Database(spark, *options.database)} if options.database else {}
    )
    _write_or_show(job(spark, options.snapshot, **job_kwargs), options.output)


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild the lakehouse from all sources and show the gold counts per victim."""
    config = read_config(options.config)
    gold_df = rebuild_lakehouse(
        build_session(),
        config.name,
        config.location,
        config.sources,
        config.landing_folder,
        config.other_fields,
    )
    _write_or_show(gold_df, options.output)


def _load_dimensions(options: argparse.Namespace) -> None:
    """Load the four dimensions and show counts of loaded rows and rejected inputs."""
    config = read_config(options.config)
    _write_or_show(
        load_dimensions(config.sources, _open_database(config)), options.output
    )


def _catch_up(options: argparse.Namespace) -> None:
    """Ingest pending landing files into bronze and silver, and show row counts per file."""
    hot_path = _build_hot_path(read_config(options.config))
    hot_path.catch_up()
    _write_or_show(hot_path.deliveries(), options.output)


def _verify(options: argparse.Namespace) -> None:
    """Update bronze and show each dimension's row count, key integrity and coverage of bronze reports."""
    hot_path = _build_hot_path(read_config(options.config))
    hot_path.bronze.catch_up()
    _write_or_show(
        verify_dimensions(hot_path.bronze.read(), hot_path.dimensions), options.output
    )


def _stream(options: argparse.Namespace) -> None:
    """Run the bronze and silver streams continuously, logging each micro-batch's row count and latency."""
    with _build_hot_path(read_config(options.config)).running(
        options.interval
    ) as monitor:
        monitor.watch()


def _build_parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument("config", help="the lakehouse's TOML settings file")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )

    parser = argparse.ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_get_doc_summary(action),
            description=_get_doc_summary(action),
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("jobs", _list_jobs)
    run_parser = add_command("run", _run, output_parser)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that 'jobs' lists"
    )
    run_parser.add_argument(
        "snapshot", help="the folder with the snapshot's Parquet tables"
    )
    run_parser.add_argument(
        "--database",
        nargs=2,
        metavar=("NAME", "LOCATION"),
        help="keep the job's tables and progress",
    )
    add_command("rebuild", _rebuild, config_parser, output_parser)
    add_command("load-dimensions", _load_dimensions, config_parser, output_parser)
    add_command("verify", _verify, config_parser, output_parser)
    add_command("catch-up", _catch_up, config_parser, output_parser)
    stream_parser = add_command("stream", _stream, config_parser)
    stream_parser.add_argument(
        "--interval", default="30 seconds", help="how often to look for new files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    try:
        options.action(options)
    except ConfigError as error:
        parser.error(str(error))
