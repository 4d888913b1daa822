"""DuckDB reference SQL for the exact queries in ``exploration``."""

from panelcast.columns import BEHAVIOUR_MEASURES, FEED_MEASURES, MEASURES
from panelcast.queries.features_sql import APPLICATION_GAPS
from panelcast.queries.preparation_sql import MERGED, format_each, derived_measures_sql


def _non_null_values_sql(columns) -> str:
    """Build the ``known`` CTE: one row per client, month and ``measure`` with a non-null ``value``."""
    return f"""
    {MERGED},
    known AS (
        UNPIVOT (SELECT client_nr, month_start, {format_each("{0}::DOUBLE AS {0}", columns)}
                 FROM ({derived_measures_sql("panel")}))
        ON {format_each("{}", columns)} INTO NAME measure VALUE value)"""


def _histograms_sql(value_expr: str) -> str:
    return f"""
    WITH {_non_null_values_sql(BEHAVIOUR_MEASURES)},
    scaled AS (SELECT measure, {value_expr} AS v FROM known),
    ranges AS (
        SELECT measure, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM scaled GROUP BY measure),
    binned AS (
        SELECT measure, least(floor(100 * (v - lo) / (hi - lo)), 99)::INT AS bin, v
        FROM scaled JOIN ranges USING (measure))
    SELECT measure, bin, lo + bin * (hi - lo) / 100 AS lower_edge, (hi - lo) / 100 AS bin_width, count(v) AS n_rows
    FROM (SELECT *, unnest(range(100))::INT AS bin FROM ranges) LEFT JOIN binned USING (measure, bin)
    GROUP BY ALL"""


COLUMN_PROFILE = f"WITH {MERGED} " + format_each(
    """
    SELECT '{0}' AS column_name, count(*) AS n_rows, count(*) - count(v) AS n_missing,
           count(*) FILTER (v = 0) AS n_zero, count(DISTINCT v) AS n_distinct, avg(v) AS mean,
           stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3, max(v) AS max
    FROM (SELECT {0}::DOUBLE AS v FROM merged)""",
    ("crg", *FEED_MEASURES),
    " UNION ALL ",
)

_CORRELATION_COLUMNS = (*MEASURES, "crg", "month")

PEARSON_MATRIX = f"""
WITH {_non_null_values_sql(_CORRELATION_COLUMNS)},
names AS (SELECT unnest([{format_each("'{}'", _CORRELATION_COLUMNS)}]) AS name),
found AS (
    SELECT a.measure AS column_a, b.measure AS column_b, count(*) AS n_rows,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL)
               AS correlation
    FROM known a JOIN known b USING (client_nr, month_start) GROUP BY a.measure, b.measure)
SELECT column_a, column_b, coalesce(n_rows, 0) AS n_rows, correlation
FROM (SELECT a.name AS column_a, b.name AS column_b FROM names a, names b) LEFT JOIN found USING (column_a, column_b)
"""

MEASURE_HISTOGRAMS = _histograms_sql("value")

SIGNED_LOG_HISTOGRAMS = _histograms_sql("asinh(value)")

SEASONAL_RATE = f"""
WITH {MERGED}
SELECT month(month_start)::INT AS month, count(*) AS n_rows, count(credit_application) AS n_known,
       avg(credit_application) AS application_rate
FROM panel GROUP BY ALL
"""

CLIENT_TOTALS = f"""
WITH {MERGED}
SELECT client_nr, count(*) AS n_months, sum(coalesce(nr_credit_applications, 0))::BIGINT AS total_applications
FROM panel GROUP BY client_nr
"""

TOTALS_HISTOGRAM = f"""
WITH totals AS ({CLIENT_TOTALS})
SELECT bin::INT AS bin, count(client_nr) AS n_clients,
       (SELECT count(*) FROM totals WHERE total_applications NOT BETWEEN 0 AND 31) AS n_outside
FROM range(31) bins(bin) LEFT JOIN totals ON bin = if(total_applications = 31, 30, total_applications)
GROUP BY bin
"""

GAP_DENSITY = f"""
WITH gaps AS ({APPLICATION_GAPS})
SELECT bin::INT AS bin, count(gap_months) AS n_gaps,
       n_gaps / (SELECT nullif(count(*), 0) FROM gaps WHERE gap_months <= 31) AS density
FROM range(31) bins(bin) LEFT JOIN gaps ON bin = if(gap_months = 31, 30, gap_months)
GROUP BY bin
"""

CLIENT_PROFILE = f"""
WITH {_non_null_values_sql(BEHAVIOUR_MEASURES)},
clients AS (
    SELECT client_nr, max(crg) AS crg, unnest([{format_each("'{}'", BEHAVIOUR_MEASURES)}]) AS measure
    FROM panel GROUP BY client_nr)
SELECT client_nr, measure, coalesce(avg(value), 0) AS mean,
       if(min(value) < max(value), stddev_samp(value), 0) AS std, coalesce(median(value), 0) AS median,
       coalesce(max(value), 0) AS max, coalesce(min(value), 0) AS min, crg
FROM clients LEFT JOIN known USING (client_nr, measure)
GROUP BY client_nr, measure, crg
"""

CHART_VALUES = " UNION ALL ".join(
    f"SELECT '{chart}' AS chart, {series} AS series, {item}::VARCHAR AS item, {value}::DOUBLE AS value FROM ({query})"
    for chart, query, series, item, value in (
        ("pearson_matrix", PEARSON_MATRIX, "column_a", "column_b", "correlation"),
        ("measure_histograms", MEASURE_HISTOGRAMS, "measure", "bin", "n_rows"),
        ("signed_log_histograms", SIGNED_LOG_HISTOGRAMS, "measure", "bin", "n_rows"),
        ("seasonal_rate", SEASONAL_RATE, "'all'", "month", "application_rate"),
        ("totals_histogram", TOTALS_HISTOGRAM, "'all'", "bin", "n_clients"),
        ("gap_density", GAP_DENSITY, "'all'", "bin", "density"),
    )
)
