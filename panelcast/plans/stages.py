"""End-to-end pipeline: the preprocess, features, train and predict stages, linked by stored outputs.

Each stage keeps a journal in the workspace, with one entry on start and one on completion that records its input
versions and options. A stage is finished only if its last entry matches the current input versions and options,
so it is rerun if it was interrupted or if either has changed.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.errors import MissingOutputError
from panelcast.models.search import SearchBudget
from panelcast.plans import featurize, monthly_load, predict, preprocess, train
from panelcast.plans.workspace import Workspace
from panelcast.sources.files import Location
from panelcast.sources.store import StoredTable

STAGE_NAMES = ("preprocess", "features", "train", "predict")

# Preprocessing function for each feed format: Parquet, or CSV with columns matched by position or by header.
FEED_FORMATS = {
    "parquet": preprocess.prepare_panel,
    "csv": preprocess.prepare_panel_from_csv,
    "csv-by-header": preprocess.prepare_panel_by_headers,
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Stage:
    name: str
    inputs: Sequence[str]
    work: Callable[..., object]
    options: Mapping[str, object]

    def last_entry(self, spark: SparkSession, workspace: Workspace) -> dict:
        journal = self._journal(spark, workspace)
        entries = journal.names("*.json")
        return json.loads((journal / max(entries)).read_text()) if entries else {}

    def is_finished(self, spark: SparkSession, workspace: Workspace) -> bool:
        return self.last_entry(spark, workspace) == json.loads(
            self._finished_entry(spark, workspace)
        )

    def run(self, spark: SparkSession, workspace: Workspace) -> None:
        journal = self._journal(spark, workspace)
        finished_entry = self._finished_entry(spark, workspace)
        n_entries = len(journal.names("*.json"))
        log.info("Starting stage %s", self.name)
        (journal / f"{n_entries:06d}.json").create(self._entry(state="started"))
        self.work(**self.options)
        (journal / f"{n_entries + 1:06d}.json").create(finished_entry)

    def _journal(self, spark: SparkSession, workspace: Workspace) -> Location:
        return Location(spark, f"{workspace.journal}/{self.name}")

    def _finished_entry(self, spark: SparkSession, workspace: Workspace) -> str:
        versions = {
            str(path).removeprefix(f"{workspace.folder}/"): _version(spark, path)
            for path in self.inputs
        }
        return self._entry(state="finished", input_versions=versions)

    def _entry(self, **fields: object) -> str:
        return json.dumps({**fields, "options": self.options}, default=asdict)


def run_stages(
    spark: SparkSession,
    accounts_path: str,
    applications_path: str,
    workspace: Workspace,
    *,
    only: str | None = None,
    fresh: bool = False,
    feed_format: str = "parquet",
    strict: bool = False,
    risk_code_to_date: bool = False,
    countdown: bool = False,
    budget: SearchBudget = SearchBudget(),
    max_features: int | None = None,
) -> list[str]:
    """Run unfinished stages in order and return their names. A failure aborts the run.

    ``fresh`` reruns every stage. ``only`` runs a single named stage, finished or not, provided that its upstream
    stages are finished. Any change to the feed files triggers preprocessing, which rebuilds the panel from the
    feeds alone and discards earlier monthly loads.
    """
    if only not in (None, *STAGE_NAMES):
        raise ValueError(
            f"There is no stage {only}; choose from {', '.join(STAGE_NAMES)}."
        )
    feed_paths = (accounts_path, applications_path)
    artifacts = (workspace.model, workspace.holdout)
    prepare = partial(
        FEED_FORMATS[feed_format],
        spark,
        *feed_paths,
        workspace.panel,
        workspace.quarantine,
    )
    fit = partial(train.train_and_compare, spark, workspace.features, workspace)
    stages = [
        _Stage("preprocess", feed_paths, prepare, {"strict": strict}),
        _feature_stage(spark, workspace, risk_code_to_date, countdown),
        _Stage(
            "train",
            [workspace.features],
            fit,
            {"budget": budget, "max_features": max_features},
        ),
        _Stage(
            "predict",
            artifacts,
            partial(
                predict.predict_and_explain, spark, *artifacts, workspace.predictions
            ),
            {},
        ),
    ]

    executed_stages = []
    for stage in stages[: STAGE_NAMES.index(only) + 1] if only else stages:
        is_finished = stage.is_finished(spark, workspace)
        if stage.name == only or (only is None and (fresh or not is_finished)):
            stage.run(spark, workspace)
            executed_stages.append(stage.name)
        elif not is_finished:
            raise MissingOutputError(
                f"Stage {only} needs stage {stage.name} to be finished first."
            )
    return executed_stages


def load_month(lines: DataFrame, workspace: Workspace) -> None:
    """Merge a delivery into a workspace, leaving the first two stages finished and the model due for retraining.

    Features are recomputed only for clients in the delivery, unless the feature table was already stale.
    The options from the previous feature build are reused.
    """
    spark = lines.sparkSession

    def refresh_incrementally(risk_code_to_date: bool, countdown: bool) -> None:
        monthly_load.refresh_features(
            lines,
            workspace.panel,
            workspace.features,
            risk_code_to_date=risk_code_to_date,
        )

    options = (
        _feature_stage(spark, workspace).last_entry(spark, workspace).get("options", {})
    )
    stage = _feature_stage(spark, workspace, **options)
    if stage.is_finished(spark, workspace):
        stage = replace(stage, work=refresh_incrementally)
    monthly_load.load_delivery(lines, workspace.panel, workspace.load_quarantine)
    stage.run(spark, workspace)


def _feature_stage(
    spark: SparkSession,
    workspace: Workspace,
    risk_code_to_date: bool = False,
    countdown: bool = False,
) -> _Stage:
    build = partial(
        featurize.build_feature_table, spark, workspace.panel, workspace.features
    )
    options = {"risk_code_to_date": risk_code_to_date, "countdown": countdown}
    return _Stage("features", [workspace.panel], build, options)


def _version(spark: SparkSession, path: str) -> int:
    """Return a stored table's version or, for other inputs, a hash of file paths, sizes and modification times."""
    table = StoredTable(spark, path)
    if table.exists() or not table.location.exists():
        return table.version()
    files = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    return (
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
        or 0
    )
