"""Command-line interface. Run ``python -m topicloom <command>`` or pass ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from topicloom.config import ALS, RECENCY, TFIDF, AlsSettings, Rules
from topicloom.day import Day
from topicloom.functions.days import get_default_as_of_date
from topicloom.jobs.compaction import compact_day
from topicloom.jobs.daily import backfill, publish_day
from topicloom.jobs.erasure import erase_accounts
from topicloom.jobs.history import load_reports
from topicloom.jobs.nightly import run_night
from topicloom.plans import REPORTS
from topicloom.session import build_session
from topicloom.sources.locations import Locations, Source
from topicloom.streaming.activation import UserActivation
from topicloom.streaming.base import StreamJob, watch_stream
from topicloom.streaming.factor_refresh import AlsRefresh
from topicloom.streaming.ingest import WatchIngest
from topicloom.streaming.tag_views import SlidingTagViews
from topicloom.streaming.viewers import RecentTags, TfidfTopics

MODELS = {"tfidf": TFIDF, "recency": RECENCY, "als": ALS}
STREAMS: dict[str, Callable[[Day, str], StreamJob]] = {
    "ingest": lambda pipeline, path: WatchIngest(pipeline.spark, path),
    "tfidf": TfidfTopics,
    "recent-tags": RecentTags,
    "tag-views": SlidingTagViews,
    "activation": UserActivation,
    "als": AlsRefresh,
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("inputs")
    group.add_argument(
        "--data",
        help="folder with one <table>.parquet for each input that is not given below",
    )
    group.add_argument(
        "--sources",
        type=Path,
        help="TOML file with the path, format, options and columns of inputs",
    )
    for field in fields(Locations):
        group.add_argument(_to_cli_flag(field.name), metavar="PATH")
    return parser


def _build_settings_parser() -> argparse.ArgumentParser:
    """Build a parser with one option per field of ``Rules`` and ``AlsSettings`` (the latter prefixed with ``als``)."""
    parser = argparse.ArgumentParser(add_help=False)
    for settings_cls, prefix in ((Rules, ""), (AlsSettings, "als_")):
        group = parser.add_argument_group(settings_cls.__name__, settings_cls.__doc__)
        for field in fields(settings_cls):
            if isinstance(field.default, bool):
                arg_options = {"action": "store_true"}
            elif isinstance(field.default, tuple):
                arg_options = {"nargs": "+", "metavar": "TEXT"}
            else:
                arg_options = {"type": type(field.default), "metavar": "VALUE"}
            flag = _to_cli_flag(prefix + field.name)
            group.add_argument(
                flag, default=field.default, help="default: %(default)s", **arg_options
            )
    return parser


def _parse_locations(args: argparse.Namespace) -> Locations:
    source_configs = (
        tomllib.loads(args.sources.read_text(encoding="utf-8")) if args.sources else {}
    )
    sources = {table: Source(**config) for table, config in source_configs.items()}
    sources |= {
        field.name: path
        for field in fields(Locations)
        if (path := getattr(args, field.name))
    }
    if args.data:
        return replace(Locations.of(args.data), **sources)
    if missing := [
        _to_cli_flag(field.name)
        for field in fields(Locations)
        if field.name not in sources
    ]:
        raise SystemExit(f"give --data, or also {', '.join(missing)}")
    return Locations(**sources)


def _parse_settings(args: argparse.Namespace) -> dict[str, Rules | AlsSettings]:
    def get_field_values(settings_cls: type, prefix: str) -> dict[str, object]:
        values = {
            field.name: getattr(args, prefix + field.name)
            for field in fields(settings_cls)
        }
        return {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }

    return {
        "rules": Rules(**get_field_values(Rules, "")),
        "als": AlsSettings(**get_field_values(AlsSettings, "als_")),
    }


def _show(df: DataFrame) -> None:
    df.show(200, truncate=False)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    models = [MODELS[name] for name in args.models]
    options = {
        "resume": args.resume,
        "landed_before": args.landed_before,
        **_parse_settings(args),
    }
    print(
        publish_day(
            spark, _parse_locations(args), args.output, args.as_of, models, **options
        )
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    models = [MODELS[name] for name in args.models]
    options = {"resume": not args.redo, **_parse_settings(args)}
    print(
        *backfill(
            spark,
            _parse_locations(args),
            args.output,
            args.first,
            args.last,
            models,
            **options,
        ),
        sep="\n",
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(compact_day(spark, args.table, args.day, args.max_files))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(
        load_reports(
            spark.read.parquet(args.reports), args.output, args.quarantine
        ).orderBy("watch_day")
    )


def _night(spark: SparkSession, args: argparse.Namespace) -> None:
    args.watch_history = args.history
    output_paths = {
        "history": args.history,
        "quarantine": args.quarantine,
        "output": args.output,
    }
    print(
        run_night(
            spark.read.parquet(args.reports),
            _parse_locations(args),
            args.as_of,
            **output_paths,
            **_parse_settings(args),
        )
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(
        erase_accounts(
            spark.read.parquet(args.accounts), args.history, args.topics
        ).orderBy("store", "day")
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    options = {"as_of": args.as_of, "output": args.store}
    supported_options = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(report).parameters
    }
    report_df = report(spark, _parse_locations(args), **supported_options)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        _show(report_df)


def _list_reports() -> None:
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(report).splitlines()[0]}"
            for name, report in REPORTS.items()
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.name](
        Day(spark, _parse_locations(args), args.as_of, **_parse_settings(args)),
        args.output,
    )
    job.start(
        watch_stream(spark, args.landing, args.max_files), args.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topicloom", description="Scored topics for every viewer."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    input_parser = _build_input_parser()
    settings_parser = _build_settings_parser()
    as_of_parser = argparse.ArgumentParser(add_help=False)
    as_of_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=get_default_as_of_date(),
        help="default: yesterday",
    )

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler, command=name)
        return subparser

    daily_parser = add_command(
        "daily",
        _daily,
        "publish one day's topics",
        as_of_parser,
        input_parser,
        settings_parser,
    )
    daily_parser.add_argument("--output", required=True, help="the topic table")
    daily_parser.add_argument(
        "--models", nargs="+", choices=MODELS, default=list(MODELS)
    )
    daily_parser.add_argument(
        "--resume", action="store_true", help="skip the models that are complete"
    )
    daily_parser.add_argument(
        "--landed-before",
        type=datetime.fromisoformat,
        help="ignore rows that landed from then on",
    )

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "publish a range of past days",
        input_parser,
        settings_parser,
    )
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    backfill_parser.add_argument("--output", required=True, help="the topic table")
    backfill_parser.add_argument(
        "--models", nargs="+", choices=MODELS, default=["tfidf", "recency"]
    )
    backfill_parser.add_argument(
        "--redo", action="store_true", help="also replace the days that are complete"
    )

    compact_parser = add_command(
        "compact", _compact, "remove repeated rows from one day of the topic table"
    )
    compact_parser.add_argument("table")
    compact_parser.add_argument("day", type=date.fromisoformat)
    compact_parser.add_argument("--max-files", type=int, default=200)

    load_parser = add_command("load", _load, "merge raw watch reports into day folders")
    load_parser.add_argument("reports")
    load_parser.add_argument("--output", required=True)
    load_parser.add_argument("--quarantine", required=True)

    night_parser = add_command(
        "night",
        _night,
        "load a delivery of reports and publish the day",
        as_of_parser,
        input_parser,
        settings_parser,
    )
    night_parser.add_argument("reports")
    night_parser.add_argument(
        "--history",
        required=True,
        help="the day folders that the delivery is merged into",
    )
    night_parser.add_argument("--quarantine", required=True)
    night_parser.add_argument("--output", required=True, help="the topic table")

    erase_parser = add_command(
        "erase",
        _erase,
        "delete closed accounts from the stored history and the topic table",
    )
    erase_parser.add_argument(
        "accounts", help="Parquet table with the user_id of each closed account"
    )
    erase_parser.add_argument("--history", required=True)
    erase_parser.add_argument("--topics", required=True)

    subparsers.add_parser("reports", help="list the reports").set_defaults(
        command="reports"
    )
    report_parser = add_command(
        "report", _report, "compute a named report", as_of_parser, input_parser
    )
    report_parser.add_argument(
        "name",
        choices=REPORTS,
        metavar="name",
        help="one of those that 'reports' lists",
    )
    report_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, show the first rows",
    )
    report_parser.add_argument(
        "--store", help="where a report that keeps a table or a model puts it"
    )

    stream_parser = add_command(
        "stream",
        _stream,
        "run a streaming job",
        as_of_parser,
        input_parser,
        settings_parser,
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which Parquet files of watch reports appear",
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the job's tables and restart point"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and end"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "reports":
        _list_reports()
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    args.run(build_session(f"topicloom {args.command}"), args)
