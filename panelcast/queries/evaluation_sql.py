"""DuckDB reference SQL for the exact queries in ``evaluation``."""

from panelcast.operators.metrics import METRICS
from panelcast.queries.features_sql import FEATURES
from panelcast.queries.preparation_sql import MERGED, format_each

METRIC_COLUMNS = format_each('"{}"', METRICS)
_METRIC_NAMES = format_each("'{}'", METRICS)
_BY_SPLIT = "model_name, split_name"

# Extends the feature table CTEs with ``cutoff``, the last day of the training period.
SPLIT_FEATURES = f"""
    {MERGED}, {FEATURES},
    cutoff AS (
        SELECT min(month_start) + (date_diff('day', min(month_start), max(month_start)) * 4 // 5)::INT AS cutoff_date
        FROM feature_rows)"""
IN_TRAINING = "month_start <= (SELECT cutoff_date FROM cutoff)"

BASELINE_SCORE = "least(greatest(bernoulli_p, 0), 1)"

LOGGED_SCORES = """
    SELECT * REPLACE (least(greatest(score, 0), 1) AS score) FROM scored_rows
    WHERE label IS NOT NULL AND NOT isnan(score)"""


def ranking_metrics_sql(scores_sql: str, group_by: str) -> str:
    """Build SQL for average precision (mean precision over positive rows) and ROC AUC (from their mean rank)."""
    return f"""
        SELECT {group_by}, sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative,
               avg(share_above) FILTER (label = 1) AS average_precision,
               (avg(mid_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS roc_auc
        FROM (SELECT *, avg(label) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS share_above,
                     (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
              FROM ({scores_sql}) WINDOW rising AS (PARTITION BY {group_by} ORDER BY score))
        GROUP BY {group_by}"""


def classification_metrics_sql(scores_sql: str, group_by: str) -> str:
    """Build SQL for the row counts, the confusion matrix and all twelve metrics."""
    return f"""
        WITH judged AS ({scores_sql}),
        counted AS (
            SELECT {group_by}, count(*) AS n_rows, avg(label) AS prevalence,
                   count(*) FILTER (score > 0.5 AND label = 1) AS tp,
                   count(*) FILTER (score > 0.5 AND label = 0) AS fp,
                   count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
                   count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
                   avg((score - label) ** 2) AS brier_score_loss,
                   avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss
            FROM judged GROUP BY {group_by})
        SELECT *, (tp + tn) / n_rows AS accuracy, 1 - accuracy AS zero_one_loss,
               list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) AS balanced_accuracy,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
               coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
               coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / n_rows ** 2 AS chance,
               (accuracy - chance) / nullif(1 - chance, 0) AS cohen_kappa,
               coalesce((tp * tn - fp * fn)
                        / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0)
                   AS matthews_corrcoef
        FROM counted JOIN ({ranking_metrics_sql("FROM judged", group_by)}) USING ({group_by})"""


def _month_blocks_sql(table: str) -> str:
    return f"""
        SELECT least(age // (n // 5), 4)::INT AS block, min(month)::DATE AS first_month,
               max(month)::DATE AS last_month, count(*)::INT AS n_months
        FROM (SELECT *, newest - to_months(age::INT) AS month
              FROM (SELECT *, unnest(range(n)) AS age
                    FROM (SELECT max(month_start) AS newest, date_diff('month', min(month_start), newest) + 1 AS n
                          FROM {table})))
        GROUP BY block"""


def _folds_sql(table: str) -> str:
    return f"""
        SELECT block AS fold, {table}.*, if(month_start < first_month, 'train', 'valid') AS role
        FROM {table} JOIN ({_month_blocks_sql(table)}) ON month_start <= last_month AND block < 4"""


TIME_SPLIT = f"""
WITH {SPLIT_FEATURES}
SELECT if(month_start <= cutoff_date, 'train', 'holdout') AS side, cutoff_date, min(month_start) AS first_month,
       max(month_start) AS last_month, count(*) AS n_rows, count(DISTINCT client_nr) AS n_clients,
       sum(label)::BIGINT AS n_positive, avg(label) AS prevalence
FROM feature_rows, cutoff GROUP BY ALL
"""

FOLD_CALENDAR = f"""
WITH {MERGED}, {FEATURES}
SELECT blocks.*, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_positive
FROM ({_month_blocks_sql("feature_rows")}) blocks LEFT JOIN feature_rows ON month_start BETWEEN first_month AND last_month
GROUP BY ALL
"""

EXPANDING_FOLDS = f"SELECT fold, client_nr, month_start, role, label FROM ({_folds_sql('training_rows')})"

BASELINE_SCORES = f"""
WITH {SPLIT_FEATURES}
SELECT client_nr, month_start, bernoulli_p, {BASELINE_SCORE} AS score, 1 - score AS score_negative,
       bernoulli_p > 0.5 AS predicted, label
FROM feature_rows WHERE NOT {IN_TRAINING}
"""

BASELINE_CROSS_VALIDATION = f"""
WITH {SPLIT_FEATURES},
training AS (SELECT month_start, label, {BASELINE_SCORE} AS score FROM feature_rows WHERE {IN_TRAINING}),
folds AS ({_folds_sql("training")})
SELECT fold, n_train, n_rows AS n_valid, prevalence, {METRIC_COLUMNS},
       avg(average_precision) OVER () AS mean_average_precision
FROM ({classification_metrics_sql("FROM folds WHERE role = 'valid'", "fold")})
JOIN (SELECT fold, count(*) AS n_train FROM folds WHERE role = 'train' GROUP BY fold) USING (fold)
"""

THRESHOLD_METRICS = f"""
SELECT {_BY_SPLIT}, tp, fp, fn, tn, accuracy, balanced_accuracy, f1, "precision", recall, cohen_kappa,
       matthews_corrcoef, zero_one_loss
FROM ({classification_metrics_sql(LOGGED_SCORES, _BY_SPLIT)})
"""

PROBABILITY_LOSSES = f"""
SELECT {_BY_SPLIT}, n_rows, prevalence, brier_score_loss, log_loss FROM ({classification_metrics_sql(LOGGED_SCORES, _BY_SPLIT)})
"""

RANKING_METRICS = ranking_metrics_sql(LOGGED_SCORES, _BY_SPLIT)

ROC_CURVE = f"""
SELECT DISTINCT {_BY_SPLIT}, score AS threshold, (sum(label) OVER at_least)::BIGINT AS tp,
       (sum(1 - label) OVER at_least)::BIGINT AS fp,
       tp / nullif(sum(label) OVER everything, 0) AS tpr, fp / nullif(sum(1 - label) OVER everything, 0) AS fpr
FROM ({LOGGED_SCORES})
WINDOW everything AS (PARTITION BY {_BY_SPLIT}), at_least AS (PARTITION BY {_BY_SPLIT} ORDER BY score DESC)
"""

PRECISION_RECALL_CURVE = f"""
SELECT {_BY_SPLIT}, threshold, tp + fp AS n_flagged, tp / n_flagged AS "precision", tpr AS recall FROM ({ROC_CURVE})
"""

FOLD_MEAN_SCORES = f"""
SELECT model_name, metric, count(value) AS n_folds, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM (SELECT model_name, unnest([{_METRIC_NAMES}]) AS metric, unnest([{METRIC_COLUMNS}]) AS value
      FROM ({classification_metrics_sql(LOGGED_SCORES, _BY_SPLIT)}) WHERE starts_with(split_name, 'fold_'))
GROUP BY ALL
"""

METRICS_REPORT = f"""
WITH holdout AS (
    SELECT model_name, prevalence, unnest([{_METRIC_NAMES}]) AS metric, unnest([{METRIC_COLUMNS}]) AS value
    FROM ({classification_metrics_sql(LOGGED_SCORES, _BY_SPLIT)}) WHERE split_name = 'holdout')
SELECT model.model_name, metric, model.value AS model_value, baseline.value AS baseline_value,
       model.prevalence AS random_score
FROM holdout model LEFT JOIN (FROM holdout WHERE model_name = 'history_rate') baseline USING (metric)
WHERE model.model_name <> 'history_rate'
"""
