"""Command-line interface. Run with ``python -m lendfunnel COMMAND`` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from lendfunnel.catalog import discover_queries
from lendfunnel.config import CAMPAIGN, Campaign
from lendfunnel.jobs.refresh import ALL_REPORTS, REPORTS_FOLDER, refresh
from lendfunnel.jobs.runs import Run
from lendfunnel.operators.slices import select_slice
from lendfunnel.plans.datasets import Datasets
from lendfunnel.reports.dashboards import Reports
from lendfunnel.runtime import build_session
from lendfunnel.sources.folders import Folder
from lendfunnel.sources.sinks import read_report
from lendfunnel.streaming.feeds import open_live_sources
from lendfunnel.streaming.jobs import JOBS, open_job


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendfunnel").setLevel(logging.INFO)
    options.command(options)


def _run_refresh(options: argparse.Namespace) -> None:
    if not options.source and not options.replay:
        raise SystemExit("refresh needs --source unless it is a --replay")
    campaign = _load_campaign(options)
    refresh(
        build_session(),
        campaign.run_date,
        options.source,
        options.output,
        campaign=campaign,
        replay=options.replay,
        incremental=options.incremental,
        tracking_dir=options.tracking,
    )


def _run_query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    kwargs = {"output_dir": options.output} if options.output else {}
    if kwargs and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} keeps no tables of its own; use --save for its rows"
        )
    _output_results(
        query(build_session(), options.source, _load_campaign(options), **kwargs),
        options,
    )


def _show_report(options: argparse.Namespace) -> None:
    output = Folder(build_session(), options.output)
    if options.within:
        run = Run.published(output)
        reports = Reports(run.cubes(), run.campaign).within(**dict(options.within))
        _output_results(getattr(reports, options.name)(), options)
    else:
        _output_results(read_report(output / REPORTS_FOLDER, options.name), options)


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session()
    sources = open_live_sources(
        spark, options.source, JOBS[options.name].streamed, options.max_files
    )
    datasets = Datasets(sources, _load_campaign(options))
    job = open_job(options.name, datasets, Folder(spark, options.output))
    if options.every:
        with job.following(options.every) as query:
            query.awaitTermination()
    else:
        _output_results(job.catch_up(), options)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _load_campaign(options: argparse.Namespace) -> Campaign:
    campaign = Campaign.from_toml(options.config) if options.config else CAMPAIGN
    return campaign.as_of(options.run_date) if options.run_date else campaign


def _output_results(df: DataFrame, options: argparse.Namespace) -> None:
    filtered_df = select_slice(df, **dict(options.where))
    if options.save:
        filtered_df.write.parquet(options.save)
    else:
        filtered_df.show(options.rows, truncate=False)


def _parse_date(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def _parse_filter(text: str) -> tuple[str, str]:
    column, value = text.split("=", 1)
    return column, value


def _build_parser() -> argparse.ArgumentParser:
    config_args = argparse.ArgumentParser(add_help=False)
    config_args.add_argument("--config", help="TOML file of campaign settings")
    config_args.add_argument(
        "--run-date", type=_parse_date, help="last day covered: YYYY-MM-DD or 'today'"
    )

    result_args = argparse.ArgumentParser(add_help=False)
    result_args.add_argument(
        "--where", type=_parse_filter, nargs="+", default=[], metavar="COLUMN=VALUE"
    )
    result_args.add_argument("--rows", type=int, default=20, help="rows to print")
    result_args.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="lendfunnel")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    command = commands.add_parser(
        "refresh", parents=[config_args], help="rebuild cubes and reports"
    )
    command.add_argument("--source", help="folder of source tables")
    command.add_argument(
        "--output", required=True, help="folder for snapshots and reports"
    )
    command.add_argument(
        "--replay", action="store_true", help="use the published snapshots"
    )
    command.add_argument(
        "--incremental", action="store_true", help="parse only new log rows"
    )
    command.add_argument(
        "--tracking", help="output folder of tracking_log_load, read for tracks"
    )
    command.set_defaults(command=_run_refresh)

    command = commands.add_parser(
        "show", parents=[result_args], help="print a slice of a stored report"
    )
    command.add_argument("name", choices=ALL_REPORTS, metavar="REPORT")
    command.add_argument("--output", required=True, help="output folder of a refresh")
    command.add_argument(
        "--within",
        type=_parse_filter,
        nargs="+",
        metavar="FILTER=VALUE",
        help="compute the report anew from this part of the published cubes",
    )
    command.set_defaults(command=_show_report)

    command = commands.add_parser(
        "query", parents=[config_args, result_args], help="run a named query"
    )
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    command.add_argument("--source", required=True, help="folder of source tables")
    command.add_argument("--output", help="folder for the tables that the query keeps")
    command.set_defaults(command=_run_query)

    command = commands.add_parser(
        "stream", parents=[config_args, result_args], help="run a streaming job"
    )
    command.add_argument("name", choices=JOBS)
    command.add_argument(
        "--source", required=True, help="folder of source table folders"
    )
    command.add_argument(
        "--output", required=True, help="folder for this job's tables and state"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    command.add_argument("--max-files", type=int, help="files of each stream per batch")
    command.set_defaults(command=_run_stream)

    commands.add_parser("list", help="describe the named queries").set_defaults(
        command=_list_queries
    )
    return parser
