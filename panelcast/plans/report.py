"""Performance report: compare each model's holdout metrics with the baseline and a random ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import MODEL
from panelcast.operators.metrics import METRICS
from panelcast.sources.store import publish


def write_reports(
    holdout_metrics: DataFrame, baseline_name: str, report_path: str
) -> DataFrame:
    """Write one JSON report per non-baseline model, and read the reports back.

    ``holdout_metrics`` has one row of ``classification_metrics`` per model, and is evaluated twice.
    """
    is_baseline = F.col(MODEL) == baseline_name
    baseline_row = holdout_metrics.filter(is_baseline).first() or dict.fromkeys(METRICS)
    reports = holdout_metrics.filter(~is_baseline).select(
        MODEL,
        F.col("prevalence").alias("random_score"),
        F.struct(
            *[F.lit(baseline_row[name]).cast("double").alias(name) for name in METRICS]
        ).alias("baseline_metrics"),
        F.struct(*METRICS).alias("model_metrics"),
    )
    # There is only one row per model, so write a single file.
    return publish(reports.repartition(1), report_path, "json")


def unpivot_reports(reports: DataFrame) -> DataFrame:
    """Unpivot reports to one row per model and metric."""
    stack_args = ", ".join(
        f"'{name}', model_metrics.{name}, baseline_metrics.{name}" for name in METRICS
    )
    return reports.selectExpr(
        MODEL,
        f"stack({len(METRICS)}, {stack_args}) AS (metric, model_value, baseline_value)",
        "random_score",
    )
