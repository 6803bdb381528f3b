"""Predictive maintenance for an aircraft fleet, as Spark jobs.

A SOURCE is the location of a Parquet table, or one of:
  tree:FOLDER   a folder tree of sensor files
  walk:FOLDER   the same, listed in pages; for many millions of files
  csv:LOCATION  a training matrix in CSV
  jdbc:FILE     a database table; FILE is local JSON with the options of Spark's JDBC source

An output written as plain:LOCATION goes to exactly that place, which must be new, for other tools to open.
"""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wearwatch.domain import (
    HORIZON_DAYS,
    MAX_DEPTH,
    SEED,
    TEST_FRACTION,
    UNSCHEDULED_KINDS,
    MONITORED_SUBSYSTEM,
    LabelRule,
)
from wearwatch.errors import UsageError
from wearwatch.jobs import (
    extract,
    full_run,
    incremental,
    matrix,
    merges,
    scoring,
    training,
)
from wearwatch.plans.catalog import named_queries
from wearwatch.session import session_builder
from wearwatch.sources import tables
from wearwatch.sources.commits import CommitLog
from wearwatch.sources.matrix_csv import MatrixCsv
from wearwatch.sources.outputs import read_table, write_table
from wearwatch.sources.store import PERIODS, Store
from wearwatch.sources.tables import Database, FleetSources, Source
from wearwatch.sources.walk import FileTree, PagedFileTree
from wearwatch.streaming import alerts, labels, requests, retraining, sensors
from wearwatch.streaming.runner import TriggerConfig

Args = argparse.Namespace
Handler = Callable[[SparkSession, Args], None]

_STORED_RESULTS: dict[str, Callable[[Store], DataFrame]] = {
    "matrix": lambda store: store.read(matrix.MATRIX),
    "scores": lambda store: store.read(merges.SCORES),
    "withdrawn-files": lambda store: store.read(merges.RETRACTED_FILES),
    "utilization": lambda store: store.read(incremental.LATEST_UTILIZATION),
    "rejected-utilization": lambda store: store.read(incremental.REJECTED_UTILIZATION),
    "daily-means": sensors.daily_means,
    "rejected-files": lambda store: store.read(merges.REJECTED_FILES),
    "flight-means": sensors.flight_means,
    "hourly-stats": sensors.hourly_stats,
    "late-readings": lambda store: store.read(sensors.LATE_READINGS),
    "labels": labels.day_labels,
    "alerts": alerts.standing_alerts,
    "answers": requests.answers,
}


def source(text: str) -> Source:
    """Parse a SOURCE argument into the source object that the jobs accept."""
    scheme, _, location = text.partition(":")
    if scheme == "tree":
        return FileTree(location)
    if scheme == "walk":
        return PagedFileTree(location)
    if scheme == "csv":
        return MatrixCsv(location)
    if scheme == "jdbc":
        if not Path(location).is_file():
            raise argparse.ArgumentTypeError(
                "jdbc: must be followed by the path of a JSON file of options"
            )
        return Database(json.loads(Path(location).read_text()))
    return text


def _input_argument(help_text: str) -> dict[str, Any]:
    return {"type": source, "required": True, "metavar": "SOURCE", "help": help_text}


def _location_argument(help_text: str) -> dict[str, Any]:
    return {"required": True, "metavar": "LOCATION", "help": help_text}


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "--sensor-files": _input_argument("the flight files"),
    "--feed": _input_argument("the row-by-row sensor readings"),
    "--utilization": _input_argument("the warehouse's daily utilization"),
    "--interruptions": _input_argument("the maintenance system's log"),
    "--requests": _input_argument("the prediction requests"),
    "--matrix": _input_argument("the training matrix"),
    "--pairs": _input_argument("the held-out rows of past training runs"),
    "--folder": _location_argument("the root of a tree of flight files"),
    "--data": _location_argument("a folder with the input tables as NAME.parquet"),
    "--model": _location_argument("the saved model"),
    "--score-with": {
        "metavar": "LOCATION",
        "help": "a saved model whose scores the store is to keep too",
    },
    "--paths": _location_argument(
        "a Parquet table whose column path names sensor files"
    ),
    "--report": _location_argument("where the report goes"),
    "--output": _location_argument("where the results go"),
    "--store": _location_argument("the stored tables of this job"),
    "--fleet-store": _location_argument(
        "the store that refresh-matrix or stream-retrain keeps"
    ),
    "--period": {
        "choices": PERIODS,
        "default": "month",
        "help": "the partitions of a new store",
    },
    "--subsystem": {
        "default": MONITORED_SUBSYSTEM,
        "help": "the subsystem whose faults are predicted",
    },
    "--kinds": {
        "nargs": "+",
        "default": UNSCHEDULED_KINDS,
        "help": "the kinds of interruption that count",
    },
    "--horizon-days": {
        "type": int,
        "default": HORIZON_DAYS,
        "help": "the length of the warning window",
    },
    "--keep-tail": {
        "action": "store_true",
        "help": "count each file's final reading too",
    },
    "--distinct": {
        "action": "store_true",
        "help": "give each matrix row once, however many events follow",
    },
    "--max-depth": {
        "type": int,
        "default": MAX_DEPTH,
        "help": "the greatest depth of the tree",
    },
    "--depths": {
        "type": int,
        "nargs": "+",
        "default": training.CANDIDATE_DEPTHS,
        "help": "the depths to try",
    },
    "--test-share": {
        "type": float,
        "default": TEST_FRACTION,
        "help": "the share of rows to hold out",
    },
    "--seed": {
        "type": int,
        "default": SEED,
        "help": "the seed of the split and of training",
    },
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "a day in the first month",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "a day in the last month",
    },
    "--rewrite": {"action": "store_true", "help": "replace finished months too"},
    "--until": {
        "type": datetime.fromisoformat,
        "help": "leave out what arrived from this time on",
    },
    "--test-from": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day of the test",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '1 minute'; else catch up and end",
    },
    "--max-files": {
        "type": int,
        "help": "the most files per source in one micro-batch",
    },
    "aircraft": {"help": "the registration"},
    "day": {"help": "the day, as ddmmyy"},
    "location": {"help": "an output or a store"},
    "result": {
        "choices": _STORED_RESULTS,
        "metavar": "RESULT",
        "help": "one of: %(choices)s",
    },
    "name": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_SCORING_ARGS = ("--sensor-files", "--utilization")
_FLEET_ARGS = (*_SCORING_ARGS, "--interruptions")
_RULE_ARGS = ("--subsystem", "--kinds", "--horizon-days")
_MATRIX_ARGS = (*_RULE_ARGS, "--keep-tail", "--distinct")
_STORE_ARGS = ("--store", "--period")
_STREAM_ARGS = (*_STORE_ARGS, "--every", "--max-files")

_COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand handler. Its docstring is used as the command's help text."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("run", *_FLEET_ARGS, "--requests", "--output", *_MATRIX_ARGS)
def _run(spark: SparkSession, args: Args) -> None:
    """Build the matrix, train the tree and answer the requests; resume after a stop."""
    full_run.run_all(
        spark,
        _build_fleet_sources(args),
        args.requests,
        args.output,
        _build_matrix_options(args),
    )


@_command("build-matrix", *_FLEET_ARGS, "--output", *_MATRIX_ARGS)
def _build_matrix(spark: SparkSession, args: Args) -> None:
    """Write the labelled matrix as Parquet and CSV, and quarantine bad input."""
    matrix.build_matrix(
        spark, _build_fleet_sources(args), args.output, _build_matrix_options(args)
    )


@_command("build-features", *_SCORING_ARGS, "--output")
def _build_features(spark: SparkSession, args: Args) -> None:
    """Write the unlabelled feature table, keyed by aircraft and day."""
    matrix.build_features(spark, _build_fleet_sources(args), args.output)


@_command(
    "train", "--matrix", "--model", "--report", "--max-depth", "--test-share", "--seed"
)
def _train(spark: SparkSession, args: Args) -> None:
    """Train the tree, evaluate it on held-out rows and save it."""
    settings = {
        "max_depth": args.max_depth,
        "test_share": args.test_share,
        "seed": args.seed,
    }
    training.train_and_evaluate(
        spark, args.matrix, args.model, args.report, **settings
    ).show(vertical=True)


@_command("choose-depth", "--matrix", "--model", "--depths")
def _choose_depth(spark: SparkSession, args: Args) -> None:
    """Cross-validate several depths, and save the best tree fitted on all rows."""
    training.choose_depth(spark, args.matrix, args.model, args.depths).show()


@_command("publish-tree", "--matrix", "--model", "--output")
def _publish_tree(spark: SparkSession, args: Args) -> None:
    """Fit the tree on all rows, save it, and write its nodes as a table."""
    training.publish_final_tree(spark, args.matrix, args.model, args.output)


@_command("train-forest", "--matrix", "--model", "--report")
def _train_forest(spark: SparkSession, args: Args) -> None:
    """Train and evaluate a random forest, as a yardstick for the tree."""
    training.train_challenger(spark, args.matrix, args.model, args.report)


@_command("report-runs", "--pairs", "--output")
def _report_runs(spark: SparkSession, args: Args) -> None:
    """Write the metrics of past training runs, as a table and in words."""
    training.report_runs(spark, args.pairs, args.output)


@_command("answer", *_SCORING_ARGS, "--requests", "--model", "--output")
def _score_requests(spark: SparkSession, args: Args) -> None:
    """Answer a table of requests with the saved model."""
    scoring.answer_requests(
        spark, args.requests, _build_fleet_sources(args), args.model, args.output
    )


@_command("score-one", "aircraft", "day", *_SCORING_ARGS, "--model")
def _score_one(spark: SparkSession, args: Args) -> None:
    """Print the prediction for one aircraft and day."""
    prediction_df = scoring.score_one(
        spark, args.aircraft, args.day, _build_fleet_sources(args), args.model
    )
    prediction_df.show(vertical=True, truncate=False)


@_command("score-fleet", *_SCORING_ARGS, "--model", "--output")
def _score_fleet(spark: SparkSession, args: Args) -> None:
    """Score every aircraft-day that has both inputs."""
    scoring.score_fleet(spark, _build_fleet_sources(args), args.model, args.output)


@_command("score-rows", *_SCORING_ARGS, "--model", "--output")
def _score_rows(spark: SparkSession, args: Args) -> None:
    """Write every distinct feature row with its score to a new, plain table."""
    scoring.score_feature_rows(
        spark, _build_fleet_sources(args), args.model, args.output
    )


@_command("extract-utilization", "--utilization", "--output")
def _extract_utilization(spark: SparkSession, args: Args) -> None:
    """Copy the valid warehouse rows into a table."""
    extract.extract_utilization(spark, args.utilization, args.output)


@_command("extract-events", "--interruptions", "--output", *_RULE_ARGS)
def _extract_events(spark: SparkSession, args: Args) -> None:
    """Copy the maintenance events into a table."""
    extract.extract_events(
        spark, args.interruptions, args.output, _build_label_rule(args)
    )


@_command("ingest", "--folder", "--output")
def _ingest(spark: SparkSession, args: Args) -> None:
    """Turn a tree of flight files into one table of readings."""
    extract.ingest_sensor_folder(spark, args.folder, args.output)


@_command("audit", "--sensor-files", "--output")
def _audit(spark: SparkSession, args: Args) -> None:
    """List the flight files that give no mean, or only part of one."""
    extract.audit_sensor_files(spark, args.sensor_files, args.output)


@_command(
    "backfill", *_FLEET_ARGS, "--store", "--first", "--last", "--rewrite", *_MATRIX_ARGS
)
def _backfill(spark: SparkSession, args: Args) -> None:
    """Fill the matrix table month by month, skipping finished months."""
    options = _build_matrix_options(args)
    matrix.backfill_matrix(
        spark,
        _build_fleet_sources(args),
        args.store,
        args.first,
        args.last,
        rewrite=args.rewrite,
        options=options,
    )


@_command(
    "refresh-matrix",
    *_FLEET_ARGS,
    *_STORE_ARGS,
    "--until",
    *_RULE_ARGS,
    "--keep-tail",
    "--score-with",
)
def _refresh_matrix(spark: SparkSession, args: Args) -> None:
    """Apply new arrivals to the stored matrix."""
    store = _open_store(spark, args)
    incremental.refresh_matrix(
        store,
        _build_fleet_sources(args),
        args.until,
        _build_label_rule(args),
        not args.keep_tail,
        args.score_with,
    )


@_command("withdraw", "--paths", "--store")
def _withdraw(spark: SparkSession, args: Args) -> None:
    """Take sensor files back out of the stored means, matrix and scores."""
    incremental.retract_files(Store(spark, args.store), read_table(spark, args.paths))


@_command("upsert-means", "--sensor-files", *_STORE_ARGS, "--keep-tail")
def _upsert_means(spark: SparkSession, args: Args) -> None:
    """Merge a batch of flight files into the stored daily means."""
    files_df = tables.SENSOR_FILES.read(spark, args.sensor_files)
    incremental.upsert_daily_means(
        _open_store(spark, args), files_df, not args.keep_tail
    )


@_command("upsert-utilization", "--utilization", *_STORE_ARGS)
def _upsert_utilization(spark: SparkSession, args: Args) -> None:
    """Merge a batch of warehouse rows into the stored copy."""
    utilization_df = tables.UTILIZATION.read(spark, args.utilization, "loaded_at")
    incremental.upsert_utilization(_open_store(spark, args), utilization_df)


@_command("promote", "--fleet-store", "--test-from", "--model", "--report")
def _promote(spark: SparkSession, args: Args) -> None:
    """Retrain on the stored matrix, and replace the model if the new tree does better."""
    fleet_store = Store(spark, args.fleet_store)
    matrix_df = fleet_store.read(matrix.MATRIX)
    drop_tail = fleet_store.settings.get("drop_tail", True)
    training.retrain_and_promote(
        matrix_df, args.test_from, args.model, args.report, drop_tail
    ).show(vertical=True)


@_command("stream-daily-means", "--sensor-files", *_STREAM_ARGS, "--keep-tail")
def _stream_daily_means(spark: SparkSession, args: Args) -> None:
    """Keep the daily means current as flight files land."""
    store = _open_store(spark, args)
    sensors.start_daily_means(
        store, args.sensor_files, _build_trigger_options(args), not args.keep_tail
    ).awaitTermination()


@_command("stream-flight-means", "--feed", *_STREAM_ARGS)
def _stream_flight_means(spark: SparkSession, args: Args) -> None:
    """Keep a running mean per flight of the feed."""
    sensors.start_flight_means(
        _open_store(spark, args), args.feed, _build_trigger_options(args)
    ).awaitTermination()


@_command("stream-hourly-stats", "--feed", *_STREAM_ARGS)
def _stream_hourly_stats(spark: SparkSession, args: Args) -> None:
    """Keep the hourly sensor level per aircraft."""
    sensors.start_hourly_stats(
        _open_store(spark, args), args.feed, _build_trigger_options(args)
    ).awaitTermination()


@_command(
    "stream-labels", "--utilization", "--interruptions", *_STREAM_ARGS, *_RULE_ARGS
)
def _stream_labels(spark: SparkSession, args: Args) -> None:
    """Keep the label of every aircraft-day current."""
    labels.start_day_labels(
        _open_store(spark, args),
        _build_fleet_sources(args),
        _build_trigger_options(args),
        _build_label_rule(args),
    ).awaitTermination()


@_command("stream-alerts", *_SCORING_ARGS, "--model", *_STREAM_ARGS)
def _stream_alerts(spark: SparkSession, args: Args) -> None:
    """Raise and withdraw maintenance alerts."""
    alerts.start_alerts(
        _open_store(spark, args),
        _build_fleet_sources(args),
        args.model,
        _build_trigger_options(args),
    ).awaitTermination()


@_command("stream-answers", "--requests", *_SCORING_ARGS, "--model", *_STREAM_ARGS)
def _stream_predictions(spark: SparkSession, args: Args) -> None:
    """Answer arriving requests from fixed fleet data."""
    store = _open_store(spark, args)
    requests.start_request_scoring(
        store,
        args.requests,
        _build_fleet_sources(args),
        args.model,
        _build_trigger_options(args),
    ).awaitTermination()


@_command("stream-retrain", *_FLEET_ARGS, "--model", *_STREAM_ARGS, *_RULE_ARGS)
def _stream_retrain(spark: SparkSession, args: Args) -> None:
    """Keep the matrix current and retrain as its labels mature."""
    store = _open_store(spark, args)
    retraining.start_retraining(
        store,
        _build_fleet_sources(args),
        args.model,
        _build_trigger_options(args),
        rule=_build_label_rule(args),
    ).awaitTermination()


@_command(
    "stream-live-answers", "--requests", "--fleet-store", "--model", *_STREAM_ARGS
)
def _stream_live_predictions(spark: SparkSession, args: Args) -> None:
    """Answer arriving requests with the newest model and fleet data."""
    store = _open_store(spark, args)
    fleet_store = Store(spark, args.fleet_store)
    requests.start_live_request_scoring(
        store, args.requests, fleet_store, args.model, _build_trigger_options(args)
    ).awaitTermination()


@_command("query", "name", "--data", "--output")
def _query(spark: SparkSession, args: Args) -> None:
    """Write the result of a named query, and print its first rows."""
    write_table(named_queries()[args.name](spark, args.data), args.output).show()


@_command("export", "result", "--store", "--output")
def _export(spark: SparkSession, args: Args) -> None:
    """Write what a store holds now as one Parquet table."""
    write_table(_STORED_RESULTS[args.result](Store(spark, args.store)), args.output)


@_command("current", "location")
def _print_current_folders(spark: SparkSession, args: Args) -> None:
    """Print the folders that hold a location's data now."""
    sys.stdout.writelines(
        f"{folder}\n" for folder in CommitLog(spark, args.location).current_folders()
    )


@_command("superseded", "location")
def _print_superseded_folders(spark: SparkSession, args: Args) -> None:
    """Print the folders that a location no longer uses."""
    sys.stdout.writelines(
        f"{folder}\n" for folder in CommitLog(spark, args.location).superseded_folders()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, reusing the active Spark session if there is one, and return the exit code."""
    parser = argparse.ArgumentParser(
        "wearwatch",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder().config(map=dict(args.conf)).getOrCreate()
    )
    try:
        args.handler(spark, args)
    except UsageError as error:
        print(f"wearwatch: {error}", file=sys.stderr)
        return 1
    return 0


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_fleet_sources(args: Args) -> FleetSources:
    return FleetSources(
        *(
            getattr(args, name, None)
            for name in ("sensor_files", "utilization", "interruptions")
        )
    )


def _build_label_rule(args: Args) -> LabelRule:
    return LabelRule(args.subsystem, tuple(args.kinds), args.horizon_days)


def _build_matrix_options(args: Args) -> matrix.MatrixOptions:
    return matrix.MatrixOptions(
        _build_label_rule(args), drop_tail=not args.keep_tail, distinct=args.distinct
    )


def _open_store(spark: SparkSession, args: Args) -> Store:
    return Store(spark, args.store, args.period)


def _build_trigger_options(args: Args) -> TriggerConfig:
    return TriggerConfig(args.every, args.max_files)
