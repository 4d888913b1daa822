"""Classification metrics and curves for any number of models, folds or months at once.

The input has a ``score`` and a 0/1 ``label``; ``by`` lists the grouping columns. Rows with a null label
or score are skipped, and scores are clipped to [0, 1]. Rows are pre-aggregated into counts before the
shuffle, and ranking never sorts a whole group in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import LABEL, SCORE, quoted
from panelcast.functions.arrays import (
    compress_columns,
    decompress_columns,
    stack_batches,
)
from panelcast.functions.numeric import round_array, clip, safe_ratio
from panelcast.functions.planning import with_pushdown_barrier
from panelcast.functions.scores import predicted_class
from panelcast.operators.frames import melt, map_indices_to_names
from panelcast.operators.ordered import running_sums, sampled_quantiles
from panelcast.runtime import materialize, task_count

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
METRICS = (
    "accuracy",
    "balanced_accuracy",
    "average_precision",
    "roc_auc",
    "f1",
    "precision",
    "recall",
    "cohen_kappa",
    "matthews_corrcoef",
    "zero_one_loss",
    "brier_score_loss",
    "log_loss",
)
PRIMARY_METRIC = "average_precision"

# Lower bound on the predicted probability of the true label, which keeps log loss finite.
MIN_PROBABILITY = 1e-15

# Approximate ranking bins scores by their log-odds, which preserves resolution near 0 and 1.
_BINS_PER_LOG_ODDS = 512
_MAX_LOG_ODDS = 40.0
_MAX_BROADCAST_GROUPS = 100_000

_BLOCK_ROWS = 1_000_000
_MAX_VALUES_PER_BATCH = 8_000_000


def to_label_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null label or score, and encode the label as 0/1 ``positives`` and ``negatives`` counts."""
    score = with_pushdown_barrier(clip(F.col(SCORE))).alias(SCORE)
    labelled_df = scored_df.filter(F.col(LABEL).isNotNull())
    return labelled_df.select(*by, score, *_label_counts()).filter(
        F.col(SCORE).isNotNull()
    )


def threshold_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts at the decision threshold and the eight metrics derived from them."""
    return (
        to_label_counts(scored_df, by)
        .groupBy(*by)
        .agg(*_confusion_counts())
        .withColumns(_decision_metrics())
    )


def probability_losses(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the Brier score and the log loss, which evaluate the scores as probabilities."""
    return (
        to_label_counts(scored_df, by)
        .groupBy(*by)
        .agg(*_row_count_and_prevalence(), *_loss_metrics())
    )


def additive_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion counts and the ten metrics that need no ranking. Supports streaming DataFrames."""
    aggregated_df = (
        to_label_counts(scored_df, by)
        .groupBy(*by)
        .agg(*_confusion_counts(), *_loss_metrics())
    )
    return aggregated_df.withColumns(_decision_metrics())


def ranking_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact average precision and ROC AUC. Tied scores share a single threshold."""
    return (
        _cumulative_label_counts(to_label_counts(scored_df, by), by)
        .groupBy(*by)
        .agg(*_label_totals(), *_auc_metrics())
    )


def classification_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows``, ``prevalence`` and all twelve metrics, computed in one pass over the scores."""
    cumulative_df = _cumulative_label_counts(to_label_counts(scored_df, by), by)
    aggregated_df = cumulative_df.groupBy(*by).agg(
        *_row_count_and_prevalence(),
        *_confusion_counts(),
        *_loss_metrics(),
        *_auc_metrics(),
    )
    return aggregated_df.withColumns(_decision_metrics()).select(
        *by, "n_rows", "prevalence", *METRICS
    )


def curve_points(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ROC curve points, using each distinct score as an inclusive threshold."""
    counts_df = _cumulative_label_counts(to_label_counts(scored_df, by), by).selectExpr(
        "*", "positives_before + positives AS tp", "negatives_before + negatives AS fp"
    )
    return counts_df.selectExpr(
        *by,
        f"{SCORE} AS threshold",
        "tp",
        "fp",
        "try_divide(tp, positives_total) AS tpr",
        "try_divide(fp, negatives_total) AS fpr",
    )


def precision_recall_points(roc_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert the ROC points from ``curve_points`` to a precision-recall curve."""
    return roc_df.selectExpr(
        *by,
        "threshold",
        "tp + fp AS n_flagged",
        "tp / (tp + fp) AS precision",
        "tpr AS recall",
    )


def approximate_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), tolerance: float = 0.004
) -> DataFrame:
    """Estimate ``ranking_metrics`` within ``tolerance``, shuffling only a histogram per group.

    The order within a bin is unknown, so each metric has a lower and an upper bound, and the estimate
    is their midpoint. In the rare case that a group's scores are concentrated in too few bins to meet
    the tolerance, that group falls back to exact ranking.
    """
    estimates_df = materialize(_estimate_from_bins(to_label_counts(scored_df, by), by))
    exceeds_tolerance = F.col("error") > tolerance
    accepted_df = estimates_df.filter(~exceeds_tolerance).drop("error")
    # A struct join key is null-safe for the grouping columns, and allows an empty ``by``.
    group_key = F.struct(F.lit(0).alias("_all"), *by)
    fallback_keys_df = estimates_df.filter(exceeds_tolerance).select(
        group_key.alias("_unsettled")
    )
    n_fallback_groups = fallback_keys_df.count()
    if not n_fallback_groups:
        return accepted_df
    if n_fallback_groups <= _MAX_BROADCAST_GROUPS:
        fallback_keys_df = F.broadcast(fallback_keys_df)
    fallback_df = scored_df.join(
        fallback_keys_df, group_key == F.col("_unsettled"), "left_semi"
    )
    return accepted_df.unionByName(ranking_metrics(fallback_df, by))


def single_feature_metrics(
    df: DataFrame,
    features: Sequence[str],
    decimals: int = 6,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Compute ranking metrics with each feature as the score, in descending and ascending (``_reversed``) order.

    Values are rounded to ``decimals`` places so that floating-point noise does not break ties. Each feature is
    range-partitioned by its own quantiles into blocks of about ``block_rows`` labelled rows, and its values are
    shuffled as sorted, compressed runs. Each block is ranked independently, given the label counts below and
    above it. The input is scanned several times, so it should be stored or materialized.
    """
    value_cols = [f"value_{feature_index}" for feature_index in range(len(features))]
    cast_exprs = [
        f"double({quoted(feature)}) AS {name}"
        for feature, name in zip(features, value_cols)
    ]
    values_df = df.filter(F.col(LABEL).isNotNull()).selectExpr(
        f"bigint({LABEL}) AS {LABEL}", *cast_exprs
    )
    n_rows = values_df.count()
    quantiles = sampled_quantiles(
        values_df, n_rows, value_cols, n_rows // block_rows + 1
    )
    boundaries = [
        np.unique(round_array(feature_quantiles[1:-1], decimals))
        for feature_quantiles in quantiles
    ]
    schema = "place int, block int, positives long, negatives long, run binary"
    runs_df = materialize(
        values_df.mapInArrow(
            lambda batches: _build_sorted_runs(batches, boundaries, decimals), schema
        )
    )

    block_keys = ["place", "block"]
    count_cols = ["positives", "negatives"]
    feature_window = Window.partitionBy("place")
    preceding_window = feature_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_counts_df = runs_df.groupBy(*block_keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    block_offsets_df = block_counts_df.select(
        *block_keys,
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_below"
            )
            for name in count_cols
        ],
        *[
            F.sum(name).over(feature_window).alias(f"{name}_total")
            for name in count_cols
        ],
    )
    n_tasks = task_count(
        df.sparkSession,
        n_rows * len(features),
        least_rows=100_000,
        most_rows=2 * _MAX_VALUES_PER_BATCH,
    )
    grouped_runs = (
        runs_df.join(F.broadcast(block_offsets_df), block_keys)
        .repartition(n_tasks, *block_keys)
        .groupBy(*block_keys)
    )
    partial_sums_df = grouped_runs.applyInArrow(
        _rank_block,
        "place int, positives double, negatives double, falling double, rising double, pairs double",
    )
    metrics_df = partial_sums_df.groupBy("place").agg(
        F.try_divide(F.sum("falling"), F.sum("positives")).alias("average_precision"),
        F.try_divide(F.sum("rising"), F.sum("positives")).alias(
            "average_precision_reversed"
        ),
        _fraction_of_pairs(F.col("pairs")).alias("roc_auc"),
    )
    return map_indices_to_names(metrics_df, features, "feature")


def fold_means(fold_metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise each metric over the folds where it is defined. Folds are weighted equally."""
    long_df = melt(fold_metrics_df, METRICS, "metric", keep=by)
    return long_df.groupBy(*by, "metric").agg(
        F.count("value").alias("n_folds"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _label_counts() -> list[Column]:
    return [
        F.expr(f"bigint({LABEL}) AS positives"),
        F.expr(f"1 - bigint({LABEL}) AS negatives"),
    ]


def _cumulative_label_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positives and negatives per distinct score, and add their cumulative counts over all higher scores."""
    count_cols = ["positives", "negatives"]
    score_counts_df = counts_df.groupBy(*by, SCORE).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    return running_sums(score_counts_df, by, SCORE, count_cols, descending=True)


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], boundaries: Sequence[np.ndarray], decimals: int
) -> Iterator[pa.RecordBatch]:
    """Count positives and negatives per distinct feature value, and split the counts into one sorted run per block."""
    for labels, *features in stack_batches(batches, _MAX_VALUES_PER_BATCH):
        runs, positive_rows = [], np.flatnonzero(labels)
        for feature_index, values in enumerate(
            round_array(values, decimals) for values in features
        ):
            distinct_values, n_rows = np.unique(
                values[~np.isnan(values)], return_counts=True
            )
            # NaNs sort last, so they fall into an extra bin that is dropped.
            bin_indices = np.searchsorted(distinct_values, values[positive_rows])
            positives = np.bincount(
                bin_indices, labels[positive_rows], len(distinct_values) + 1
            )[:-1]
            counts = np.array([distinct_values, positives, n_rows - positives])
            for block, run in enumerate(
                np.split(
                    counts,
                    np.searchsorted(distinct_values, boundaries[feature_index]),
                    axis=1,
                )
            ):
                if run.size:
                    runs.append(
                        (
                            feature_index,
                            block,
                            int(run[1].sum()),
                            int(run[2].sum()),
                            compress_columns(run),
                        )
                    )
        if runs:
            columns = map(
                pa.array,
                zip(*runs),
                (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary()),
            )
            yield pa.record_batch(
                list(columns), ["place", "block", "positives", "negatives", "run"]
            )


def _rank_block(runs: pa.Table) -> pa.Table:
    """Compute a block's partial sums: precision at each positive in both sort orders, and concordant pairs."""
    values, *counts = np.hstack(
        [decompress_columns(run.as_py()) for run in runs["run"]]
    )
    ranks = np.unique(values, return_inverse=True)[1]
    label_counts = np.array([np.bincount(ranks, count) for count in counts])
    offset, total = (
        np.array(
            [
                [runs[f"{name}_{suffix}"][0].as_py()]
                for name in ("positives", "negatives")
            ]
        )
        for suffix in ("below", "total")
    )
    cumulative_asc = offset + label_counts.cumsum(axis=1)
    cumulative_desc = total - cumulative_asc + label_counts
    terms_by_column = {
        "positives": label_counts[0],
        "negatives": label_counts[1],
        "falling": label_counts[0] * cumulative_desc[0] / cumulative_desc.sum(axis=0),
        "rising": label_counts[0] * cumulative_asc[0] / cumulative_asc.sum(axis=0),
        "pairs": label_counts[0] * (cumulative_asc[1] - label_counts[1] / 2),
    }
    return pa.table(
        {
            "place": runs["place"][:1],
            **{name: [terms.sum()] for name, terms in terms_by_column.items()},
        }
    )


def _label_totals() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def _row_count_and_prevalence() -> list[Column]:
    n_rows = F.expr("sum(positives + negatives)")
    return [
        F.coalesce(n_rows, F.lit(0)).alias("n_rows"),
        (F.sum("positives") / n_rows).alias("prevalence"),
    ]


def _confusion_counts() -> list[Column]:
    prediction = predicted_class(F.col(SCORE))
    cases = [
        (prediction, "positives"),
        (prediction, "negatives"),
        (~prediction, "positives"),
        (~prediction, "negatives"),
    ]
    return [
        F.sum(F.when(condition, F.col(count_col)).otherwise(0)).alias(name)
        for name, (condition, count_col) in zip(CONFUSION_COUNTS, cases)
    ]


def _decision_metrics() -> dict[str, Column]:
    # Cast to double: a product of four counts overflows a 64-bit integer at around 100,000 rows.
    tp, fp, fn, tn = (F.col(name).cast("double") for name in CONFUSION_COUNTS)
    pred_positives = tp + fp
    pred_negatives = tn + fn
    positives = tp + fn
    negatives = tn + fp
    n_rows = positives + negatives
    determinant = tp * tn - fp * fn
    sensitivity = F.try_divide(tp, positives)
    specificity = F.try_divide(tn, negatives)
    return {
        "accuracy": (tp + tn) / n_rows,
        "balanced_accuracy": F.coalesce(
            (sensitivity + specificity) / 2, sensitivity, specificity
        ),
        "f1": safe_ratio(2 * tp, pred_positives + positives),
        "precision": safe_ratio(tp, pred_positives),
        "recall": safe_ratio(tp, positives),
        "cohen_kappa": F.try_divide(
            2 * determinant, pred_positives * negatives + positives * pred_negatives
        ),
        "matthews_corrcoef": safe_ratio(
            determinant, F.sqrt(pred_positives * positives * negatives * pred_negatives)
        ),
        "zero_one_loss": (fp + fn) / n_rows,
    }


def _loss_metrics() -> list[Column]:
    def mean_loss(template: str, name: str) -> Column:
        weighted_loss = f"positives * {template.format(SCORE)} + negatives * {template.format(f'(1 - {SCORE})')}"
        return F.expr(f"sum({weighted_loss}) / sum(positives + negatives) AS {name}")

    # Each loss is a function of the predicted probability of the true label.
    return [
        mean_loss("pow(1 - {}, 2)", "brier_score_loss"),
        mean_loss(f"-ln(greatest({{}}, {MIN_PROBABILITY}))", "log_loss"),
    ]


def _auc_metrics() -> list[Column]:
    tp = F.expr("positives_before + positives")
    precision = tp / (tp + F.expr("negatives_before + negatives"))
    return [
        _mean_over_positives(precision).alias("average_precision"),
        _roc_auc().alias("roc_auc"),
    ]


def _roc_auc() -> Column:
    return _fraction_of_pairs(F.expr("negatives * (positives_before + positives / 2)"))


def _mean_over_positives(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("positives") * value), F.sum("positives"))


def _fraction_of_pairs(n_pairs: Column) -> Column:
    return F.try_divide(
        F.sum(n_pairs), F.expr("double(sum(positives)) * sum(negatives)")
    )


def _estimate_from_bins(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    score = F.col(SCORE)
    log_odds = (
        F.when(score == 0, -math.inf)
        .when(score == 1, math.inf)
        .otherwise(F.log(score / (1 - score)))
    )
    bin_index = F.floor(
        clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) * _BINS_PER_LOG_ODDS
    ).alias("bin")
    histogram_df = counts_df.groupBy(*by, bin_index).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        (F.min(score) == F.max(score)).alias("tied"),
    )
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = histogram_df.withColumns(
        {
            f"{name}_before": F.sum(name).over(cumulative_window) - F.col(name)
            for name in ("positives", "negatives")
        }
    )

    def precision_at(positives_expr: str, negatives_expr: str) -> Column:
        """Return the precision after including the given counts from a bin, or the whole bin if its scores are tied."""
        tp = F.expr(f"positives_before + if(tied, positives, {positives_expr})")
        return F.try_divide(
            tp, tp + F.expr(f"negatives_before + if(tied, negatives, {negatives_expr})")
        )

    upper_bound = _mean_over_positives(precision_at("positives", "0"))
    lower_bound = _mean_over_positives(precision_at("1", "negatives"))
    auc_uncertainty = _fraction_of_pairs(
        F.expr("if(tied, 0, double(positives) * negatives)")
    )
    return cumulative_df.groupBy(*by).agg(
        *_label_totals(),
        ((lower_bound + upper_bound) / 2).alias("average_precision"),
        _roc_auc().alias("roc_auc"),
        (F.greatest(upper_bound - lower_bound, auc_uncertainty, F.lit(0.0)) / 2).alias(
            "error"
        ),
    )
