"""DuckDB reference SQL for the queries in ``features``."""

from panelcast.columns import MEASURES
from panelcast.queries.preparation_sql import (
    DENSE,
    MERGED,
    PANEL_AFTER_LOAD,
    RISK_CODE_HISTORY,
    month_spine_sql,
    latest_records_sql,
    format_each,
    derived_measures_sql,
)


def temporal_features_sql(series_sql: str) -> str:
    """Build SQL adding the seven temporal features to gap-free rows of client, month, ``measure`` and ``value``."""
    return f"""
        SELECT * EXCLUDE (recent), recent[-2] AS lag_value, value - recent[-2] AS diff_value,
               list_sum(recent) / len(recent) AS mean, list_stddev_samp(recent) AS std,
               (list_sort(recent)[(len(recent) + 1) // 2] + list_sort(recent)[len(recent) // 2 + 1]) / 2 AS median,
               list_max(recent) AS max, list_min(recent) AS min
        FROM (SELECT *, list(value) OVER (PARTITION BY client_nr, measure ORDER BY month_start
                                          ROWS 11 PRECEDING) AS recent
              FROM ({series_sql}))"""


_VALUE_COLUMNS = "measure, value, lag_value, diff_value, mean, std, median, max, min"

# CTEs built on ``panel``: ``feature_rows`` is the feature table without temporal features, ``monthly`` has
# one row per client, month and measure, and ``labelled`` filters ``monthly`` to non-null labels.
FEATURES = f"""
    {DENSE},
    series AS (
        SELECT *, avg(nr_credit_applications) OVER client_months AS bernoulli_p,
               (lead(credit_application) OVER client_months)::INT AS label,
               row_number() OVER client_months > 1 AS has_past
        FROM ({derived_measures_sql("dense")})
        WINDOW client_months AS (PARTITION BY client_nr ORDER BY month_start)),
    feature_rows AS (SELECT * FROM series WHERE has_past AND label IS NOT NULL),
    monthly AS (
        SELECT client_nr, month_start, {_VALUE_COLUMNS}, crg, month, bernoulli_p, label
        FROM ({temporal_features_sql(f"UNPIVOT series ON {format_each('{}', MEASURES)} INTO NAME measure VALUE value")})
        WHERE has_past),
    labelled AS (SELECT * FROM monthly WHERE label IS NOT NULL)"""


def unpivot_features_sql(measures_table: str) -> str:
    """Build SQL to unpivot per-measure rows to one row per ``feature``, named as in the stored feature table."""
    statistics = ("mean", "std", "median", "max", "min")
    return f"""
        SELECT client_nr, month_start, label,
               unnest([measure, 'lag_' || measure, 'diff_' || measure, {format_each("measure || '_{}'", statistics)}])
                   AS feature,
               unnest([value, lag_value, diff_value, {format_each("{}", statistics)}]) AS value
        FROM {measures_table}
        UNION ALL
        SELECT client_nr, month_start, label, unnest(['crg', 'month', 'bernoulli_p']),
               unnest([crg, month, bernoulli_p])
        FROM {measures_table} WHERE measure = '{MEASURES[0]}'"""


FEATURE_TABLE = f"WITH {MERGED}, {FEATURES} SELECT * FROM labelled"

LEAK_FREE_FEATURE_TABLE = f"""
SELECT features.* REPLACE (crg_to_date AS crg)
FROM ({FEATURE_TABLE}) features JOIN ({RISK_CODE_HISTORY}) USING (client_nr, month_start)
"""

FEATURES_AFTER_LOAD = f"""
WITH loaded AS ({PANEL_AFTER_LOAD}), panel AS (SELECT * FROM loaded), {FEATURES} SELECT * FROM labelled
"""

SCORING_FEATURES = f"""
WITH {MERGED}, {FEATURES}
SELECT * EXCLUDE (label) FROM monthly WHERE month_start = (SELECT max(month_start) FROM panel)
"""

INDICATOR_FEATURES = f"""
WITH filled AS (
    SELECT client_nr, month_start, coalesce(COLUMNS(* EXCLUDE (client_nr, month_start, label)), 0)
    FROM (SELECT * FROM ({month_spine_sql("training_rows")}) LEFT JOIN training_rows USING (client_nr, month_start)))
{temporal_features_sql("UNPIVOT filled ON COLUMNS(* EXCLUDE (client_nr, month_start)) INTO NAME measure VALUE value")}
"""

TIME_TILL_APPLICATION = f"""
WITH {MERGED}, {DENSE},
runs AS (SELECT *, sum(credit_application) OVER (PARTITION BY client_nr ORDER BY month_start) AS run FROM dense)
SELECT client_nr, month_start, credit_application::INT AS credit_application,
       date_diff('month', month_start, max(month_start) OVER (PARTITION BY client_nr, run))::INT
           AS time_till_application,
       run = max(run) OVER (PARTITION BY client_nr) AS censored
FROM runs
"""

APPLICATION_GAPS = f"""
WITH applied AS (SELECT * FROM ({latest_records_sql("application_months")}) WHERE credit_application > 0)
SELECT later.client_nr, later.month_start, max(earlier.month_start) AS previous_month,
       date_diff('month', previous_month, later.month_start)::INT AS gap_months
FROM applied later
JOIN applied earlier ON earlier.client_nr = later.client_nr AND earlier.month_start < later.month_start
GROUP BY later.client_nr, later.month_start
"""
