"""DuckDB SQL equivalents of the ``training`` queries over hyperparameter search logs."""

from panelcast.operators.trials import LOG_SCALE
from panelcast.queries.preparation_sql import format_each

_SCORED = "scored AS (SELECT * FROM search_trials WHERE trial_state = 'complete' AND NOT isnan(score))"

BEST_TRIALS = f"""
WITH {_SCORED}
SELECT study_id, trial_nr, score, {format_each("{}", LOG_SCALE)},
       (SELECT count(*) FROM search_trials WHERE study_id = scored.study_id) AS n_trials,
       count(*) OVER (PARTITION BY study_id) AS n_scored
FROM scored QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY score DESC, trial_nr) = 1
"""

SEARCH_HISTORY = f"""
WITH {_SCORED}
SELECT trial.study_id, trial.trial_nr, trial.score, max(earlier.score) AS best_so_far,
       count(*) FILTER (earlier.score >= trial.score) = 1 AS improved
FROM scored trial JOIN scored earlier ON earlier.study_id = trial.study_id AND earlier.trial_nr <= trial.trial_nr
GROUP BY trial.study_id, trial.trial_nr, trial.score
"""

SEARCH_SLICES = f"WITH {_SCORED} " + format_each(
    """
    SELECT study_id, trial_nr, '{0}' AS param_name, {0}::DOUBLE AS param_value,
           param_name NOT IN ('n_estimators', 'max_depth') AS log_scale, score
    FROM scored WHERE {0} IS NOT NULL""",
    LOG_SCALE,
    " UNION ALL ",
)
