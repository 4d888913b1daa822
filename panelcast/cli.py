"""The command line: ``python -m panelcast <job> ...``, or the same arguments under ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from panelcast.errors import InputError
from panelcast.models.search import SearchBudget
from panelcast.plans.explore import write_exploration
from panelcast.plans.predict import predict_and_explain, write_leads
from panelcast.plans.production import predict_month
from panelcast.plans.stages import STAGE_NAMES, load_month, run_stages
from panelcast.plans.workspace import Workspace
from panelcast.sources.deliveries import read_deliveries
from panelcast.sources.model_store import load_model
from panelcast.sources.store import StoredTable
from panelcast.streaming.ingest import ingest_deliveries


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preprocess, build features, train and predict, keeping the stages that are already finished."""
    workspace = Workspace(args.workspace)
    ran = run_stages(
        spark,
        args.accounts,
        args.applications,
        workspace,
        only=args.only,
        fresh=args.fresh,
        feed_format=(
            "csv-by-header" if args.csv_by_header else "csv" if args.csv else "parquet"
        ),
        strict=args.strict,
        risk_code_to_date=args.risk_code_to_date,
        countdown=args.countdown,
        budget=SearchBudget(args.trials, args.search_seconds),
        max_features=args.max_features,
    )
    print(f"Stages run: {', '.join(ran) or 'none'}")
    if "predict" in ran:
        _print_predictions_path(spark, workspace.predictions)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly delivered CSV files into the workspace's panel, and refresh its features."""
    load_month(
        read_deliveries(spark, args.accounts, args.applications),
        Workspace(args.workspace),
    )


def leads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the clients most likely to apply next month, by the workspace's model."""
    workspace = Workspace(args.workspace)
    write_leads(
        spark, workspace.model, workspace.panel, workspace.leads, args.count
    ).show()


def issue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add every current client's explained prediction for next month to the workspace's history."""
    workspace = Workspace(args.workspace)
    predict_month(
        spark,
        workspace.panel,
        load_model(spark, workspace.model),
        workspace.prediction_history,
    )


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score and explain any stored feature rows with a saved model."""
    predict_and_explain(spark, args.model, args.rows, args.output)
    _print_predictions_path(spark, args.output)


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the tables behind the exploration charts."""
    write_exploration(
        spark,
        args.accounts,
        args.applications,
        args.output,
        from_csv=args.csv,
        with_neighbor_map=args.neighbor_map,
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load arriving CSV files into typed tables, once or continuously."""
    ingest_deliveries(
        spark, args.accounts, args.applications, args.output, every=args.every
    ).awaitTermination()


def _print_predictions_path(spark: SparkSession, path: str) -> None:
    print(f"Predictions: {StoredTable(spark, path).live_folders()[-1]}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable[[SparkSession, argparse.Namespace], None], *paths: str
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        command.add_argument(
            "--spark-ui",
            action="store_true",
            help="serve Spark's web page while the job runs",
        )
        return command

    stages = add(run, "accounts", "applications", "workspace")
    stages.add_argument(
        "--strict", action="store_true", help="fail on unusable or repeated feed rows"
    )
    stages.add_argument(
        "--csv-by-header",
        action="store_true",
        help="the feeds are CSV files with any column order",
    )
    stages.add_argument(
        "--risk-code-to-date",
        action="store_true",
        help="use the risk code known in each month",
    )
    stages.add_argument(
        "--countdown",
        action="store_true",
        help="also store the months to the next application",
    )
    stages.add_argument("--only", choices=STAGE_NAMES, help="run just this stage")
    stages.add_argument(
        "--fresh", action="store_true", help="run finished stages again"
    )
    stages.add_argument(
        "--trials",
        type=int,
        default=SearchBudget.n_trials,
        help="most trials of the search",
    )
    stages.add_argument(
        "--search-seconds",
        type=float,
        default=SearchBudget.seconds,
        help="time for the search",
    )
    stages.add_argument(
        "--max-features", type=int, help="keep only so many of the selected features"
    )
    add(load, "accounts", "applications", "workspace")
    add(leads, "workspace").add_argument(
        "--count", type=int, default=100, help="length of the list"
    )
    add(issue, "workspace")
    add(predict, "model", "rows", "output")
    charts = add(explore, "accounts", "applications", "output")
    charts.add_argument(
        "--neighbor-map",
        action="store_true",
        help="also lay out the non-linear client map",
    )
    for command in (stages, charts):
        command.add_argument(
            "--csv",
            action="store_true",
            help="the feeds are CSV files or folders, not Parquet",
        )
    add(ingest, "accounts", "applications", "output").add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running and look for new files this often, as in "5 minutes"',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"panelcast {args.job.__name__}")
        .config("spark.ui.enabled", args.spark_ui)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
    try:
        args.job(spark, args)
    except InputError as error:
        print(f"panelcast: {error}", file=sys.stderr)
        return 1
    return 0
