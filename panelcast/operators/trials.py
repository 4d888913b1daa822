"""Analyse hyperparameter search logs: best trials, search progress and the effect of each parameter.

A trials table has a ``trial_nr`` that is unique within a study, a ``score`` where higher is better,
and one column per parameter. ``study_keys`` lists the columns that identify a study.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import SCORE
from panelcast.operators.frames import melt
from panelcast.operators.ordered import BLOCK, add_running_aggregates

STUDY = ("study_id",)

# The hyperparameters a trial log may contain, and whether each is searched on a logarithmic scale.
LOG_SCALE = {
    "n_estimators": False,
    "max_depth": False,
    "learning_rate": True,
    "reg_alpha": True,
    "reg_lambda": True,
    "scale_pos_weight": True,
    "min_child_weight": True,
    "subsample": True,
}

_TRIALS_PER_BLOCK = 4096


def best_trials(trials: DataFrame, study_keys: Sequence[str] = STUDY) -> DataFrame:
    """Return each study's highest-scoring trial, breaking ties by lowest trial number."""
    is_scored = _is_scored(trials)
    sort_key = F.when(is_scored, F.struct(SCORE, -F.col("trial_nr").cast("long")))
    studies_df = trials.groupBy(*study_keys).agg(
        F.max_by(
            F.struct("trial_nr", SCORE, *_parameter_columns(trials)), sort_key
        ).alias("best"),
        F.count("*").alias("n_trials"),
        F.count_if(is_scored).alias("n_scored"),
    )
    return studies_df.filter("n_scored > 0").select(
        *study_keys, "best.*", "n_trials", "n_scored"
    )


def search_history(trials: DataFrame, study_keys: Sequence[str] = STUDY) -> DataFrame:
    """Return scored trials with the study's running best score (``best_so_far``) and an ``improved`` flag."""
    scored_df = trials.filter(_is_scored(trials)).withColumn(
        BLOCK, F.floor(F.col("trial_nr") / _TRIALS_PER_BLOCK)
    )
    previous_best = F.col(f"{SCORE}_before")
    progress_cols = {
        "best_so_far": F.greatest(SCORE, previous_best),
        "improved": previous_best.isNull() | (F.col(SCORE) > previous_best),
    }
    return (
        add_running_aggregates(scored_df, study_keys, "trial_nr", maxima=[SCORE])
        .withColumns(progress_cols)
        .drop(previous_best)
    )


def search_slices(trials: DataFrame, study_keys: Sequence[str] = STUDY) -> DataFrame:
    """Unpivot scored trials to one row per trial and parameter, with the parameter value and the score."""
    scored_df = trials.filter(_is_scored(trials))
    long_df = melt(
        scored_df,
        _parameter_columns(trials),
        "param_name",
        keep=[*study_keys, "trial_nr", SCORE],
    )
    is_log_scale = F.col("param_name").isin(
        [name for name, logarithmic in LOG_SCALE.items() if logarithmic]
    )
    return long_df.filter("value IS NOT NULL").select(
        *study_keys,
        "trial_nr",
        "param_name",
        F.col("value").alias("param_value"),
        is_log_scale.alias("log_scale"),
        SCORE,
    )


def _parameter_columns(trials: DataFrame) -> list[str]:
    return [name for name in LOG_SCALE if name in trials.columns]


def _is_scored(trials: DataFrame) -> Column:
    """Return a predicate for trials that have a score and, if ``trial_state`` is present, are complete."""
    has_score = F.col(SCORE).isNotNull() & ~F.isnan(SCORE)
    return (
        has_score & (F.col("trial_state") == "complete")
        if "trial_state" in trials.columns
        else has_score
    )
