"""DuckDB SQL equivalents of the exact queries in ``selection``."""

from panelcast.columns import MEASURES
from panelcast.queries.evaluation_sql import (
    IN_TRAINING,
    SPLIT_FEATURES,
    ranking_metrics_sql,
)
from panelcast.queries.features_sql import FEATURES, unpivot_features_sql
from panelcast.queries.preparation_sql import MERGED, format_each


def _kendall_tau_sql(wide_query: str, pair_condition: str) -> str:
    """Build SQL for Kendall's tau-b of the column pairs (``a.name``, ``b.name``) matching ``pair_condition``.

    Two distinct ranks in a column have exactly one most significant differing bit. Among the rows that share
    the prefix above that bit, each row with the bit set is compared on the other column to all rows with it unset.
    """
    return f"""
    ranked AS (
        SELECT *, dense_rank() OVER (PARTITION BY name ORDER BY value)::INT - 1 AS place
        FROM (UNPIVOT ({wide_query}) ON COLUMNS(* EXCLUDE (client_nr, month_start)))),
    sizes AS (
        SELECT name, (sum(n) ** 2 - sum(n * n)) / 2 AS n_untied, length(bin(count(*))) AS n_bits
        FROM (SELECT name, place, count(*) AS n FROM ranked GROUP BY ALL) GROUP BY name),
    pairs AS (
        SELECT row_number() OVER (ORDER BY a.name, b.name)::SMALLINT AS pair, a.name AS feature_a,
               b.name AS feature_b, a.n_untied * b.n_untied AS n_untied, least(a.n_bits, b.n_bits) AS n_bits,
               if(a.n_bits < b.n_bits, a.name, b.name) AS coarser, if(a.n_bits < b.n_bits, b.name, a.name) AS finer
        FROM sizes a JOIN sizes b ON {pair_condition}),
    points AS (
        SELECT pair, x, y, n, unnest(range(n_bits))::TINYINT AS bit
        FROM (SELECT pair, n_bits, x.place AS x, y.place AS y, count(*)::INT AS n
              FROM ranked x JOIN ranked y USING (client_nr, month_start)
              JOIN pairs ON coarser = x.name AND finer = y.name GROUP BY ALL)),
    halves AS (
        SELECT pair, bit, x >> (bit + 1) AS prefix, y, sum(n * ((x >> bit) & 1))::INT AS n_upper,
               sum(n)::INT - n_upper AS n_lower
        FROM points GROUP BY pair, bit, prefix, y),
    compared AS (
        SELECT pair,
               n_upper * (2 * sum(n_lower) OVER (siblings ORDER BY y) - n_lower - sum(n_lower) OVER siblings) AS net
        FROM halves WINDOW siblings AS (PARTITION BY pair, bit, prefix))
    SELECT feature_a, feature_b, net / nullif(sqrt(n_untied), 0) AS tau_b, coalesce(abs(tau_b), 0) AS redundancy
    FROM (SELECT pair, sum(net) AS net FROM compared GROUP BY pair) JOIN pairs USING (pair)"""


KENDALL_REDUNDANCY = f"""
SELECT feature_b AS feature, tau_b, redundancy
FROM (WITH {_kendall_tau_sql("SELECT * EXCLUDE (label) FROM training_rows", "a.name = 'limit_use' AND b.name <> a.name")})
"""

_MONTHLY_MEASURES = format_each("{0}::DOUBLE AS {0}", (*MEASURES, "crg", "bernoulli_p"))

KENDALL_MATRIX = f"""
WITH {MERGED}, {FEATURES},
{_kendall_tau_sql(f"SELECT client_nr, month_start, {_MONTHLY_MEASURES} FROM feature_rows", "a.name < b.name")}
"""

SINGLE_FEATURE_RANKING = f"""
WITH {SPLIT_FEATURES},
cells AS (SELECT feature, label, round(value, 6) AS score FROM ({unpivot_features_sql("labelled")}) WHERE {IN_TRAINING})
SELECT feature, highest_first.average_precision, lowest_first.average_precision AS average_precision_reversed,
       highest_first.roc_auc
FROM ({ranking_metrics_sql("FROM cells", "feature")}) highest_first
JOIN ({ranking_metrics_sql("SELECT * REPLACE (-score AS score) FROM cells", "feature")}) lowest_first USING (feature)
"""
