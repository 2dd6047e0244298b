"""Validate, explore, model and score card transactions on Apache Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txscore.jobs.experiment import EXPERIMENT_SETTINGS, experiment
from txscore.jobs.explore import explore
from txscore.jobs.predict import predict_deliveries, predict_requests, predict_table
from txscore.jobs.preprocess import preprocess
from txscore.jobs.register import register_newest
from txscore.jobs.retrain import STAGES, RetrainingPipeline
from txscore.jobs.train import train
from txscore.jobs.workspace import Workspace
from txscore.operators.scoring import Scorer
from txscore.plans.catalog import named_queries
from txscore.schema import PRODUCTION
from txscore.session import build_session
from txscore.settings import Settings, load_settings
from txscore.sources.deliveries import CATALOG_SCHEMA
from txscore.sources.tables import SCHEMAS, read_as
from txscore.sources.versioned import VersionedTable
from txscore.streaming.batches import read_inbox
from txscore.streaming.ingest import ingest_lines
from txscore.streaming.monitors import track_class_balance, track_outcomes
from txscore.streaming.retraining import retrain_on_deliveries
from txscore.streaming.scoring import (
    score_with_live_versions,
    score_with_production,
    score_with_stage,
)
from txscore.streaming.upsert import track_current_metrics

OPTIONS = {
    "work": "workspace folder: stage outputs, saved models, run log and registry",
    "settings": "TOML file of settings",
    "output": "folder to write to",
    "tables": "folder of warehouse tables, each named NAME.parquet",
    "inbox": "folder in which Parquet files of new rows appear",
    "deliveries": "CSV file or landing folder",
    "transactions": "Parquet table laid out like card_txns",
    "requests": "Parquet table laid out like score_requests",
    "reports": "Parquet table laid out like tuning_reports",
    "manifests": "Parquet table laid out like train_manifests",
    "versions": "Parquet table laid out like model_versions",
    "models": "Parquet table laid out like saved_models; without it, each model is read from its model_uri",
    "run-metrics": "Parquet table laid out like run_metrics, for versions trained outside the workspace",
    "headers": "Parquet table laid out like csv_files",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the resulting DataFrame or wait for its streaming query to terminate."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name:28}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txscore").setLevel(logging.INFO)
    try:
        result = args.handler(
            SparkSession.getActiveSession() or build_session(f"txscore {args.command}"),
            args,
        )
    except (FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"txscore {args.command}: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(50, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txscore", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            handler=handler, **{option.replace("-", "_"): None for option in OPTIONS}
        )
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), help=OPTIONS[option]
            )
        if "inbox" in required.split():
            subparser.add_argument(
                "--once",
                action="store_true",
                help="stop when the present files are processed",
            )
        return subparser

    add_command("init", _init, "work", "versions")
    retrain_parser = add_command("retrain", _retrain, "work", "settings run-metrics")
    retrain_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=list(STAGES),
        help="default: all five",
    )
    retrain_parser.add_argument(
        "--force", action="store_true", help="also run stages that are up to date"
    )
    add_command("ingest", _ingest, "work settings")
    add_command("preprocess", _preprocess, "work", "settings transactions")
    add_command("tune", _tune, "work", "settings")
    add_command("train", _train, "work", "settings reports")
    add_command("register", _register, "work", "settings manifests models run-metrics")
    add_command("experiment", _experiment, "work transactions", "settings")
    add_command("explore", _explore, "transactions output")
    predict_parser = add_command("predict", _predict, "work output", "settings")
    source_group = predict_parser.add_mutually_exclusive_group(required=True)
    for option in ("requests", "transactions", "deliveries"):
        source_group.add_argument(f"--{option}", help=OPTIONS[option])
    scores_parser = add_command("stream-scores", _stream_scores, "work inbox output")
    scores_parser.add_argument(
        "--refresh", action="store_true", help="follow promotions without a restart"
    )
    for serving_parser in (predict_parser, scores_parser):
        serving_parser.add_argument(
            "--stage",
            default=PRODUCTION,
            help="the stage whose versions serve; default: %(default)s",
        )
    add_command("stream-ingest", _stream_ingest, "headers inbox output")
    add_command("stream-class-balance", _stream_class_balance, "inbox output")
    add_command("stream-outcomes", _stream_outcomes, "inbox output")
    add_command("stream-run-metrics", _stream_run_metrics, "inbox output")
    add_command(
        "stream-retrain", _stream_retrain, "work settings inbox output", "run-metrics"
    )
    add_command("query", _query, "tables", "output").add_argument(
        "name", choices=named_queries(), metavar="NAME"
    )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create a workspace's registry, empty or as a copy of existing versions."""
    Workspace(spark, args.work).registry.initialise(
        _table(spark, args.versions, "model_versions")
    )


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run the training stages in order, skipping those whose input and settings are unchanged."""
    pipeline = _build_retraining_pipeline(spark, args)
    pipeline.run(args.stages, force=args.force)
    return pipeline.outcome() if "register" in args.stages else None


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate CSV deliveries and store the valid ones."""
    _run_stage(spark, args)


def _preprocess(spark: SparkSession, args: Namespace) -> None:
    """Split and scale the ingested snapshot, or a transaction table."""
    if args.transactions is None:
        _run_stage(spark, args)
    else:
        transactions = spark.read.parquet(args.transactions)
        preprocess(
            Workspace(spark, args.work),
            transactions,
            _resolve_settings(args).preprocess,
        )


def _tune(spark: SparkSession, args: Namespace) -> None:
    """Tune each model family's hyperparameters on the stored training set."""
    _run_stage(spark, args)


def _train(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Fit and evaluate candidate models using hyperparameters from the tune stage or a tuning reports table."""
    if args.reports is None:
        return _run_stage(spark, args)
    settings = _resolve_settings(args)
    reports = read_as(spark, args.reports, "tuning_reports")
    return train(
        Workspace(spark, args.work), settings.model_name, settings.train, reports
    )


def _register(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run promotion checks on the train stage's selected candidate, or each model's latest in a manifests table."""
    if args.manifests is None:
        return _run_stage(spark, args)
    workspace = Workspace(spark, args.work)
    manifests = read_as(spark, args.manifests, "train_manifests")
    run_metrics = workspace.logged_metrics(
        _table(spark, args.run_metrics, "run_metrics")
    )
    saved_models = _table(spark, args.models, "saved_models")
    return register_newest(
        manifests, workspace.registry, run_metrics, workspace.root, saved_models
    )


def _experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a quick hyperparameter search, compare model families and register the best without promotion checks."""
    transactions = spark.read.parquet(args.transactions)
    return experiment(
        Workspace(spark, args.work),
        transactions,
        _resolve_settings(args, EXPERIMENT_SETTINGS),
    )


def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write an exploratory data analysis report for a labelled table."""
    return explore(spark.read.parquet(args.transactions), args.output)


def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score logged requests, a transaction table or CSV deliveries with the models in a registry stage."""
    versions = Workspace(spark, args.work).registry.read()
    if args.requests:
        return predict_requests(
            read_as(spark, args.requests, "score_requests"),
            versions,
            args.output,
            args.stage,
        )
    if args.transactions:
        return predict_table(
            read_as(spark, args.transactions, "card_txns"),
            versions,
            args.output,
            args.stage,
        )
    return predict_deliveries(
        spark,
        [args.deliveries],
        versions,
        args.output,
        _resolve_settings(args).model_name,
        args.stage,
    )


def _stream_scores(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score requests as they arrive."""
    requests = _read_inbox_stream(spark, args, "score_requests")
    registry = Workspace(spark, args.work).registry
    if args.refresh and args.stage == PRODUCTION:
        return score_with_live_versions(
            requests, registry, args.output, _get_trigger(args)
        )
    if args.refresh:
        return score_with_stage(
            requests, registry, args.stage, args.output, _get_trigger(args)
        )
    return score_with_production(
        requests,
        Scorer.for_stage(registry.read(), args.stage),
        args.output,
        _get_trigger(args),
    )


def _stream_ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest CSV lines as they arrive and update each delivery's validation result."""
    read_headers = partial(read_as, spark, args.headers, "csv_files")
    return ingest_lines(
        _read_inbox_stream(spark, args, "csv_lines"),
        read_headers,
        args.output,
        _get_trigger(args),
    )


def _stream_class_balance(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update daily class balance and amount statistics."""
    return track_class_balance(
        _read_inbox_stream(spark, args, "card_txns"), args.output, _get_trigger(args)
    )


def _stream_outcomes(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Incrementally update each model family's daily confusion matrix and F1 score."""
    return track_outcomes(
        _read_inbox_stream(spark, args, "holdout_scores"),
        args.output,
        _get_trigger(args),
    )


def _stream_run_metrics(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert logged metrics into a table of each run's latest values."""
    return track_current_metrics(
        _read_inbox_stream(spark, args, "run_metrics"), args.output, _get_trigger(args)
    )


def _stream_retrain(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Retrain and run promotion checks whenever new deliveries appear in the catalog."""
    new_deliveries = read_inbox(spark, args.inbox, CATALOG_SCHEMA)
    return retrain_on_deliveries(
        new_deliveries,
        _build_retraining_pipeline(spark, args),
        args.output,
        _get_trigger(args),
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query, and show its first rows or write all of them to a new Parquet folder."""
    result = named_queries()[args.name](spark, args.tables)
    return result if args.output is None else result.write.parquet(args.output)


def _run_stage(spark: SparkSession, args: Namespace) -> None:
    _build_retraining_pipeline(spark, args).run([args.command], force=True)


def _build_retraining_pipeline(
    spark: SparkSession, args: Namespace
) -> RetrainingPipeline:
    return RetrainingPipeline(
        Workspace(spark, args.work),
        _resolve_settings(args),
        _table(spark, args.run_metrics, "run_metrics"),
    )


def _resolve_settings(args: Namespace, defaults: Settings = Settings()) -> Settings:
    return load_settings(args.settings, defaults) if args.settings else defaults


def _table(spark: SparkSession, path: str | None, schema_name: str) -> DataFrame | None:
    """Read an optional table: plain Parquet, or a versioned table written by a stream or another workspace."""
    if not path:
        return None
    versioned_table = VersionedTable(spark, path, SCHEMAS[schema_name])
    return (
        versioned_table.read()
        if versioned_table.revision()
        else read_as(spark, path, schema_name)
    )


def _read_inbox_stream(
    spark: SparkSession, args: Namespace, schema_name: str
) -> DataFrame:
    return read_inbox(spark, args.inbox, SCHEMAS[schema_name])


def _get_trigger(args: Namespace) -> dict | None:
    return {"availableNow": True} if args.once else None
