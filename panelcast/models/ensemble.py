"""Scoring and SHAP explanations for boosted tree models.

Both are map-only: the trees are serialized with the tasks, and only the model's feature columns are
passed to NumPy, one batch at a time. The same calls work on streams. Trees are not converted to ``CASE``
expressions, because a model of a few thousand nodes already exceeds what the JVM will compile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import KEYS, MODEL, MONTH, SCORE, quoted
from panelcast.errors import InputError
from panelcast.functions.arrays import matrix_to_lists, stack_columns
from panelcast.functions.numeric import double_array
from panelcast.functions.scores import sigmoid
from panelcast.models.trees import Tree, add_leaf_values, expected_value, shapley_values
from panelcast.operators.statistics import bin_edges, equal_width_bins
from panelcast.runtime import materialize
from panelcast.sources.schemas import require_columns

ATTRIBUTION_SUFFIX = "_shap"

# Trees are sent to every executor, so their size is checked first. The largest model that the hyperparameter
# search can produce, 100 full trees of depth 12, has about 820,000 nodes.
MAX_NODES = 4_000_000


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees over named features. Leaf values are summed to give the log-odds of an application."""

    name: str
    feature_names: tuple[str, ...]
    base_margin: float
    trees: tuple[Tree, ...]

    @property
    def base_value(self) -> float:
        """The SHAP base value (expected log-odds). Adding a row's attributions to it gives the row's margin."""
        return self.base_margin + sum(map(expected_value, self.trees))

    def margin(self, df: DataFrame) -> Column:
        """Return the log-odds of each row."""
        trees, base_margin = self.trees, self.base_margin

        def tree_margin(*columns: pa.Array) -> pa.Array:
            batch = stack_columns(columns)
            margins = np.full(batch.shape[1], base_margin, dtype=np.float64)
            for tree in trees:
                add_leaf_values(tree, batch, margins)
            return pa.array(margins)

        return F.arrow_udf(tree_margin, "double")(*self._inputs(df))

    def attributions(self, df: DataFrame) -> Column:
        """Return each row's exact Shapley values in log-odds, as an array in feature order."""
        trees = self.trees

        def tree_attributions(*columns: pa.Array) -> pa.Array:
            return matrix_to_lists(shapley_values(trees, stack_columns(columns)).T)

        return F.arrow_udf(tree_attributions, "array<double>")(*self._inputs(df))

    def _inputs(self, df: DataFrame) -> list[str]:
        require_columns(df, self.feature_names, f"Rows for model {self.name}")
        return [quoted(name) for name in self.feature_names]


def validate_model_size(n_nodes: int) -> None:
    """Raise ``InputError`` if a model is too large to send to the executors."""
    if n_nodes > MAX_NODES:
        raise InputError(
            f"The trees have {n_nodes:,} nodes; at most {MAX_NODES:,} are loaded at once."
        )


def score(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add the ``margin`` (log-odds), ``score`` (probability) and ``predicted`` (class) columns."""
    return _score_from_margin(df.withColumn("margin", model.margin(df)))


def score_with_models(
    df: DataFrame, models: Sequence[TreeEnsemble], keep: Sequence[str] = KEYS
) -> DataFrame:
    """Score with several models in one pass, returning one row per input row and model."""
    margins = {model.name: model.margin(df) for model in models}
    return _score_from_margin(stack_model_outputs(df, margins, "margin", keep))


def stack_model_outputs(
    df: DataFrame,
    outputs: Mapping[str, Column],
    output_column: str,
    keep: Sequence[str],
) -> DataFrame:
    """Explode each row into one row per model, with that model's output in ``output_column``."""
    structs = [
        F.struct(F.lit(model).alias(MODEL), output.alias(output_column))
        for model, output in outputs.items()
    ]
    return df.select(*keep, F.inline(F.array(*structs))).select(
        MODEL, *keep, output_column
    )


def explain(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Score the rows and add the SHAP ``base_value`` and ``attributions`` array."""
    return score(df, model).withColumns(
        {"base_value": F.lit(model.base_value), "attributions": model.attributions(df)}
    )


def to_wide_attributions(explained_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Convert attributions to wide format: keys, score, base value and one ``<feature>_shap`` column per feature."""
    shap_exprs = [
        f"attributions[{index}] AS {quoted(name + ATTRIBUTION_SUFFIX)}"
        for index, name in enumerate(model.feature_names)
    ]
    return explained_df.selectExpr(*KEYS, SCORE, "base_value", *shap_exprs)


def to_long_attributions(explained_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Convert attributions to long format: one row per input row and feature, with its value and attribution."""
    zipped = F.arrays_zip(
        F.lit(list(model.feature_names)),
        double_array(model.feature_names),
        "attributions",
    )
    exploded = F.inline(zipped).alias("feature", "feature_value", "attribution")
    return explained_df.select(*KEYS, exploded, "base_value", SCORE)


def add_top_feature(
    df: DataFrame, model: TreeEnsemble, *, by_size: bool = False
) -> DataFrame:
    """Add ``top_feature`` and ``top_attribution`` for the feature with the highest attribution in each row.

    With ``by_size``, features are compared by absolute attribution. Ties resolve to the first
    feature in model order.
    """
    attributions = F.col("attributions")
    ranking_values = (
        F.transform(attributions, lambda value: F.abs(value))
        if by_size
        else attributions
    )
    top_position = F.array_position(ranking_values, F.array_max(ranking_values)).cast(
        "int"
    )
    top_columns = {
        "top_feature": F.element_at(F.lit(list(model.feature_names)), top_position),
        "top_attribution": F.element_at(attributions, top_position),
    }
    return (
        df.withColumn("attributions", model.attributions(df))
        .withColumns(top_columns)
        .drop("attributions")
    )


def rank_top_leads(df: DataFrame, model: TreeEnsemble, n_leads: int = 100) -> DataFrame:
    """Rank the ``n_leads`` highest-scoring rows of a single month, computing the top feature only for those rows."""
    # Round the margins so that differences due to floating-point error count as ties.
    sort_keys = [F.round("margin", 9).desc(), *KEYS]
    leads_df = score(df, model).orderBy(*sort_keys).limit(n_leads)
    ranked_df = leads_df.withColumn(
        "lead_rank", F.row_number().over(Window.partitionBy(MONTH).orderBy(*sort_keys))
    )
    return add_top_feature(ranked_df, model).select(
        "lead_rank", *KEYS, SCORE, "top_feature", "top_attribution"
    )


def attribution_summary(df: DataFrame, models: Sequence[TreeEnsemble]) -> DataFrame:
    """Rank each model's features by mean absolute attribution over the input rows."""
    attribution_maps = {
        model.name: F.map_from_arrays(
            F.lit(list(model.feature_names)), model.attributions(df)
        )
        for model in models
    }
    long_df = stack_model_outputs(df, attribution_maps, "attributions", keep=()).select(
        MODEL, F.explode("attributions").alias("feature", "attribution")
    )
    summary_df = long_df.groupBy(MODEL, "feature").agg(
        F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
        F.min("attribution").alias("min_attribution"),
        F.max("attribution").alias("max_attribution"),
        F.count("*").alias("n_rows"),
    )
    importance_window = Window.partitionBy(MODEL).orderBy(
        F.desc("mean_abs_attribution"), "feature"
    )
    rank = F.row_number().over(importance_window).alias("importance_rank")
    return summary_df.select(*summary_df.columns[:-1], rank, "n_rows")


def attribution_spread(
    df: DataFrame, model: TreeEnsemble, n_bins: int = 20
) -> DataFrame:
    """Aggregate feature values by attribution bin for a SHAP beeswarm plot.

    Each feature's attributions are split into equal-width bins. Each non-empty bin reports its row count
    and the minimum, mean and maximum feature value.
    """
    features_df = df.select(*KEYS, *map(quoted, model.feature_names))
    long_df = to_long_attributions(materialize(explain(features_df, model)), model)
    binned_df = equal_width_bins(long_df, "feature", "attribution", n_bins)
    return binned_df.groupBy("feature", "bin", *bin_edges(n_bins)).agg(
        F.count("*").alias("n_rows"),
        F.min("feature_value").alias("min_value"),
        F.avg("feature_value").alias("mean_value"),
        F.max("feature_value").alias("max_value"),
    )


def _score_from_margin(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {SCORE: sigmoid(F.col("margin")), "predicted": F.col("margin") > 0}
    )
