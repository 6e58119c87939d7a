"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import datetime
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cargolens import schemas
from cargolens.errors import CargolensError, ConfigurationError
from cargolens.operators import cleaning, quality
from cargolens.operators.reporting import DashboardFilters
from cargolens.operators.validation import QUICK_SEARCH, RandomSearchConfig
from cargolens.plans import (
    audit,
    dashboard,
    incremental,
    masking,
    refresh,
    runs,
    staging,
    training,
    warehouse,
)
from cargolens.plans.workspace import Workspace
from cargolens.session import build_session
from cargolens.sources import exports
from cargolens.sources.database import Database
from cargolens.sources.files import FILE_STREAM_OPTIONS
from cargolens.sources.weather_service import (
    LiveWeather,
    RecordedWeather,
    WeatherService,
    http_fetch,
)
from cargolens.streaming import monitoring, scoring
from cargolens.streaming import staging as streamed
from cargolens.streaming.jobs import StreamJob
from cargolens.streaming.warehouse import load_star

log = logging.getLogger(__name__)

# Read secrets from environment variables to keep them out of the process list.
WEATHER_URL_VARIABLE = "CARGOLENS_WEATHER_URL"
JDBC_PASSWORD_VARIABLE = "CARGOLENS_JDBC_PASSWORD"
MASKING_SECRET_VARIABLE = "CARGOLENS_MASKING_SECRET"

STREAMS = (
    "ingest",
    "export-quality",
    "order-lines",
    "enrich",
    "warehouse",
    "daily-kpis",
    "weather-cache",
    "answers",
    "model-accuracy",
)
# Maximum rows printed to the terminal. `--output` writes the full result.
PREVIEW_ROWS = 500

Arguments = argparse.Namespace
Command = Callable[[Workspace, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(f"cargolens {args.command}")
    backup_root = args.backup_root or f"{args.root}/backup"
    try:
        result = args.run(
            Workspace(spark, args.root, args.catalog_prefix, backup_root), args
        )
    except CargolensError as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(PREVIEW_ROWS, truncate=False)
    return 0


def _run_reset(workspace: Workspace, _: Arguments) -> None:
    """Recreate the raw table and the star schema as empty tables."""
    warehouse.reset(workspace)


def _run_refresh(workspace: Workspace, args: Arguments) -> None:
    """Run a full refresh from the exports, or a single refresh stage."""
    service = (
        _build_weather_service(workspace, args)
        if args.stage in (None, "enrich")
        else None
    )
    if args.stage in (None, "ingest") and not args.exports:
        raise ConfigurationError("name the landing folder with --exports")
    if args.stage:
        refresh.build_stages(
            workspace, args.exports, service, _build_lookup_policy(args)
        )[args.stage].run()
    else:
        refresh.run_refresh(
            workspace, args.exports, service, args.run_id, _build_lookup_policy(args)
        )


def _run_add_exports(workspace: Workspace, args: Arguments) -> None:
    """Incrementally load new exports from the landing folder, preserving existing keys."""
    service = _build_weather_service(workspace, args)
    incremental.load_exports_incrementally(
        workspace, args.exports, service, _build_lookup_policy(args)
    )


def _run_load_streamed(workspace: Workspace, _: Arguments) -> None:
    """Overwrite the enriched layer and star schema with the current `stream enrich` output."""
    enriched_df = workspace.enriched.store(
        "enriched", streamed.read_enriched_rows(workspace)
    )
    warehouse.load(workspace, enriched_df)


def _show_runs(workspace: Workspace, args: Arguments) -> DataFrame:
    """Show the quality check results or the stage log for all refresh runs."""
    return (
        runs.read_check_results if args.record == "verdicts" else runs.read_stage_log
    )(workspace)


def _run_audit(workspace: Workspace, _: Arguments) -> DataFrame:
    """Append the changes from the last load to the audit trail."""
    return audit.audit_last_load(workspace)


def _run_merge_lines(workspace: Workspace, args: Arguments) -> None:
    """Merge an export's corrections into the table of current order lines."""
    if not incremental.get_order_lines_table(workspace).dataset.latest():
        incremental.initialize_order_lines(workspace, workspace.raw.read("raw"))
    incremental.merge_order_lines(workspace, _read_export_rows(workspace, args))


def _run_backfill(workspace: Workspace, args: Arguments) -> DataFrame:
    """Backfill missing outcomes in the cleaned layer from an export."""
    return incremental.backfill_outcomes(workspace, _read_export_rows(workspace, args))


def _run_quarantine(workspace: Workspace, _: Arguments) -> DataFrame:
    """Quarantine the raw rows rejected during cleaning and count them by reason."""
    return (
        staging.quarantine(workspace, workspace.raw.read("raw"))
        .groupBy("reason")
        .count()
    )


def _run_quality_gate(workspace: Workspace, args: Arguments) -> DataFrame:
    """Report on one of the data-quality gates."""
    if args.gate == "consistency":
        star = warehouse.read_star(workspace.warehouse)
        return quality.check_consistency(star, workspace.enriched.read("enriched"))
    check = (
        quality.check_completeness
        if args.gate == "completeness"
        else quality.check_validity
    )
    return check(workspace.raw.read("raw"))


def _run_dashboard(workspace: Workspace, args: Arguments) -> DataFrame:
    """Compute the dashboard metrics."""
    filters = DashboardFilters(args.market, args.mode, args.first_day, args.last_day)
    return dashboard.compute_dashboard_metrics(workspace, filters)


def _run_cube(workspace: Workspace, _: Arguments) -> None:
    """Publish the KPI cube covering every filter combination."""
    dashboard.publish_kpi_cube(workspace, dashboard.read_reporting_table(workspace))


def _run_sql(workspace: Workspace, args: Arguments) -> DataFrame:
    """Query the staging and warehouse tables by name."""
    warehouse.register_tables(workspace)
    return workspace.spark.sql(args.statement)


def _run_train(workspace: Workspace, args: Arguments) -> DataFrame:
    """Tune, fit, evaluate and publish the delay model."""
    config = QUICK_SEARCH if args.quick else RandomSearchConfig()
    search_space = {**config.space, "trees_per_round": (args.trees_per_round,)}
    config = replace(config, space=search_space, max_rows=args.max_rows)
    return training.train(workspace, config).table(workspace.spark)


def _run_score(workspace: Workspace, args: Arguments) -> DataFrame:
    """Score what-if requests, or open shipments by default, and publish the predictions."""
    draft = workspace.predictions.revise()
    if args.requests:
        requests_df = workspace.spark.read.schema(schemas.SCORING_REQUESTS).parquet(
            args.requests
        )
        predictions_df = draft.write(
            "request_answers", training.score_requests(workspace, requests_df)
        )
    else:
        risks_df = training.score_open_shipments(
            workspace, workspace.cleaned.read("cleaned")
        )
        predictions_df = draft.write("shipment_risks", risks_df)
    draft.publish()
    return predictions_df


def _run_publish(workspace: Workspace, args: Arguments) -> None:
    """Overwrite the star schema in a relational database."""
    credentials = {
        "user": args.user,
        "password": os.environ.get(JDBC_PASSWORD_VARIABLE),
    }
    properties = {name: value for name, value in credentials.items() if value}
    warehouse.publish_to_database(
        workspace, Database(workspace.spark, args.url, properties)
    )


def _run_restore(workspace: Workspace, _: Arguments) -> None:
    """Restore the star schema from its latest backup."""
    warehouse.restore_from_backup(workspace, workspace.backup("warehouse"))


def _run_mask(workspace: Workspace, args: Arguments) -> DataFrame:
    """Copy staging and the warehouse to another workspace with customer data masked."""
    target = Workspace(workspace.spark, args.target_root, args.target_prefix)
    masking.publish_masked_copy(
        workspace, target, os.environ.get(MASKING_SECRET_VARIABLE, "")
    )
    return masking.build_masking_report(target)


def _list_obsolete_folders(workspace: Workspace, args: Arguments) -> None:
    """Print the folders not referenced by any recent release. Nothing is deleted."""
    for dataset in workspace.datasets():
        for folder in dataset.obsolete_folders(args.keep):
            print(folder)


def _run_stream(workspace: Workspace, args: Arguments) -> DataFrame | None:
    """Run a streaming job over the files that land in a folder."""
    job = _build_stream_job(workspace, args)
    if args.once:
        return job.catch_up()
    job.start(args.interval).awaitTermination()
    return None


def _build_stream_job(workspace: Workspace, args: Arguments) -> StreamJob:
    spark, source_dir = workspace.spark, args.source

    def read_stream(schema: StructType) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .options(**FILE_STREAM_OPTIONS)
            .parquet(source_dir)
        )

    match args.job:
        case "ingest":
            return streamed.ingest_exports(
                workspace, exports.stream_lines(spark, source_dir)
            )
        case "export-quality":
            return monitoring.monitor_export_quality(
                workspace, exports.stream_lines(spark, source_dir)
            )
        case "order-lines":
            return streamed.first_order_lines(
                workspace, read_stream(schemas.RAW_SHIPMENTS)
            )
        case "enrich" | "warehouse":
            build_job = streamed.clean_and_enrich if args.job == "enrich" else load_star
            profit_bounds = _resolve_profit_bounds(workspace, args)
            service = _build_weather_service(workspace, args)
            return build_job(
                workspace, read_stream(schemas.RAW_SHIPMENTS), profit_bounds, service
            )
        case "daily-kpis":
            return monitoring.monitor_daily_kpis(
                workspace, read_stream(schemas.CLEANED_SHIPMENTS)
            )
        case "weather-cache":
            return streamed.update_weather_cache(
                workspace, read_stream(schemas.WEATHER_RESPONSES)
            )
        case "answers":
            return scoring.answer_requests(
                workspace, read_stream(schemas.SCORING_REQUESTS)
            )
        case _:
            return monitoring.monitor_model_accuracy(
                workspace, read_stream(schemas.PREDICTION_LOG)
            )


def _resolve_profit_bounds(
    workspace: Workspace, args: Arguments
) -> cleaning.ProfitBounds:
    if args.profit_quartiles:
        return cleaning.ProfitBounds(*args.profit_quartiles)
    if cleaned_release := workspace.cleaned.latest():
        return cleaning.ProfitBounds(**cleaned_release.notes["fences"])
    raise ConfigurationError("pass --profit-quartiles, or clean a raw table first")


def _build_lookup_policy(args: Arguments) -> staging.LookupPolicy:
    return staging.LookupPolicy(args.weather_attempts, args.weather_cache)


def _build_weather_service(workspace: Workspace, args: Arguments) -> WeatherService:
    if args.weather_log:
        reader = workspace.spark.read.schema(schemas.WEATHER_RESPONSES)
        return RecordedWeather(reader.parquet(args.weather_log))
    if url := os.environ.get(WEATHER_URL_VARIABLE):
        return LiveWeather(http_fetch(url))
    raise ConfigurationError(f"pass --weather-log, or set {WEATHER_URL_VARIABLE}")


def _read_export_rows(workspace: Workspace, args: Arguments) -> DataFrame:
    parsed_df, _ = exports.parse_export_lines(
        exports.read_lines(workspace.spark, args.exports)
    )
    return parsed_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cargolens", description="Shipment analytics on Spark."
    )
    parser.add_argument(
        "--root", required=True, help="the workspace's folder in shared storage"
    )
    parser.add_argument("--backup-root", help="where backups go (default: ROOT/backup)")
    parser.add_argument(
        "--catalog-prefix", default="", help="put before 'staging' and 'dw'"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh)
    incremental_parser = add_command("add-exports", _run_add_exports)
    refresh_parser.add_argument(
        "--run-id", help="repeat an interrupted run's id to resume it"
    )
    refresh_parser.add_argument("--stage", choices=refresh.STAGE_NAMES)
    for job_parser in (refresh_parser, incremental_parser):
        job_parser.add_argument(
            "--weather-attempts", type=int, default=1, help="tries per coordinate"
        )
        job_parser.add_argument(
            "--weather-cache", action="store_true", help="reuse earlier runs' answers"
        )
    merge_parsers = add_command("merge-lines", _run_merge_lines), add_command(
        "backfill", _run_backfill
    )
    for job_parser in (refresh_parser, incremental_parser, *merge_parsers):
        job_parser.add_argument(
            "--exports",
            required=job_parser is not refresh_parser,
            help="the folder of CSV exports",
        )

    add_command("gate", _run_quality_gate).add_argument(
        "gate", choices=["completeness", "validity", "consistency"]
    )
    add_command("quarantine", _run_quarantine)
    add_command("runs", _show_runs).add_argument(
        "record", choices=["verdicts", "stages"]
    )
    add_command("audit", _run_audit)

    dashboard_parser = add_command("dashboard", _run_dashboard)
    for option in ("--market", "--mode"):
        dashboard_parser.add_argument(
            option, action="append", default=[], help="may be repeated"
        )
    for option in ("--first-day", "--last-day"):
        dashboard_parser.add_argument(
            option, type=datetime.date.fromisoformat, metavar="YYYY-MM-DD"
        )
    add_command("cube", _run_cube)
    add_command("sql", _run_sql).add_argument("statement")

    train_parser = add_command("train", _run_train)
    train_parser.add_argument("--quick", action="store_true", help="a small search")
    train_parser.add_argument(
        "--max-rows", type=int, help="fit on a sample of about this many rows"
    )
    train_parser.add_argument(
        "--trees-per-round", type=int, default=1, help="trees grown side by side"
    )
    add_command("score", _run_score).add_argument(
        "--requests", help="a Parquet table of requests"
    )

    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument("--url", required=True, help="the database's JDBC URL")
    publish_parser.add_argument(
        "--user", help=f"the password is read from {JDBC_PASSWORD_VARIABLE}"
    )
    mask_parser = add_command("mask", _run_mask)
    mask_parser.add_argument("--target-root", required=True)
    mask_parser.add_argument("--target-prefix", default="masked_")
    add_command("restore", _run_restore)
    add_command("reset", _run_reset)
    add_command("obsolete", _list_obsolete_folders).add_argument(
        "--keep", type=int, default=2, metavar="RELEASES"
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--source", required=True, help="CSV for the first two jobs, else Parquet"
    )
    stream_parser.add_argument("--interval", default="1 minute")
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    stream_parser.add_argument(
        "--profit-quartiles", type=float, nargs=2, metavar=("Q1", "Q3")
    )
    add_command("load-streamed", _run_load_streamed)
    for job_parser in (refresh_parser, incremental_parser, stream_parser):
        job_parser.add_argument(
            "--weather-log", help="recorded responses to use instead of the service"
        )
    return parser
