"""DuckDB SQL equivalents of the scoring queries in ``prediction``."""

from panelcast.queries.evaluation_sql import (
    BASELINE_SCORE,
    IN_TRAINING,
    METRIC_COLUMNS,
    SPLIT_FEATURES,
    classification_metrics_sql,
)
from panelcast.queries.features_sql import unpivot_features_sql


def _scored_sql(models: str = "true", months: str = "true") -> str:
    """Build the CTEs ``scored``, which traverses every tree for each row, and ``compared``, which adds the baseline."""
    return f"""
    RECURSIVE {SPLIT_FEATURES},
    models AS (SELECT * FROM saved_models WHERE feature_set = 'panel' AND {models}),
    nodes AS MATERIALIZED (
        SELECT * EXCLUDE (place, feature_names), feature_names[place + 1] AS feature
        FROM (SELECT model_name, tree_id, feature_names, unnest(range(len(covers)))::INT AS node,
                     unnest(left_children) AS left_child, unnest(right_children) AS right_child,
                     unnest(split_features) AS place, unnest(thresholds) AS threshold,
                     unnest(leaf_values) AS leaf_value
              FROM model_trees JOIN models USING (model_name))),
    cells AS MATERIALIZED (
        SELECT * FROM ({unpivot_features_sql("labelled")}) WHERE {months} AND feature IN (SELECT feature FROM nodes)),
    walk AS (
        SELECT client_nr, month_start, tree_id, node FROM feature_rows, nodes WHERE node = 0 AND {months}
        UNION ALL
        SELECT client_nr, month_start, tree_id, if(value < threshold, left_child, right_child)
        FROM walk JOIN nodes USING (tree_id, node) JOIN cells USING (client_nr, month_start, feature)),
    scored AS (
        SELECT model_name, client_nr, month_start,
               any_value(base_margin) + sum(leaf_value ORDER BY tree_id) AS margin,
               1 / (1 + exp(-margin)) AS score, margin > 0 AS predicted
        FROM walk JOIN nodes USING (tree_id, node) JOIN models USING (model_name)
        WHERE left_child < 0 GROUP BY model_name, client_nr, month_start),
    compared AS (
        SELECT model_name, month_start, score, label FROM scored JOIN feature_rows USING (client_nr, month_start)
        UNION ALL
        SELECT 'baseline', month_start, {BASELINE_SCORE}, label FROM feature_rows WHERE {months})"""


MODEL_SCORES = f"WITH {_scored_sql()} SELECT * FROM scored"

HOLDOUT_EVALUATION = f"""
WITH {_scored_sql(months=f"NOT {IN_TRAINING}")}
SELECT model_name, n_rows, prevalence AS random_score, {METRIC_COLUMNS}
FROM ({classification_metrics_sql("FROM compared", "model_name")})
"""

MONTHLY_BACKTEST = f"""
WITH {_scored_sql(models="model_name = 'champion'")}
SELECT model_name, month_start, n_rows, prevalence, average_precision, roc_auc, brier_score_loss
FROM ({classification_metrics_sql("FROM compared", "model_name, month_start")})
"""
