"""DuckDB SQL equivalents of the queries in ``preparation``."""

from panelcast.columns import ACCOUNT_MEASURES, APPLICATION_MEASURES, FEED_MEASURES
from panelcast.sources.schemas import ACCOUNTS, APPLICATIONS, FEEDS, Feed

_IS_VALID_MONTH = (
    "(yearmonth // 100 BETWEEN 1900 AND 2099 AND yearmonth % 100 BETWEEN 1 AND 12)"
)
_AMOUNT_COLUMNS = (
    "volume_debit_trx",
    "volume_credit_trx",
    "min_balance",
    "max_balance",
)


def format_each(template: str, names, separator: str = ", ") -> str:
    """Format a SQL template with each name and join the results."""
    return separator.join(template.format(name) for name in names)


def latest_records_sql(feed: str) -> str:
    return f"""
        SELECT DISTINCT ON (client_nr, yearmonth) *, make_date(yearmonth // 100, yearmonth % 100, 1) AS month_start
        FROM {feed} WHERE client_nr IS NOT NULL AND {_IS_VALID_MONTH} ORDER BY row_nr DESC"""


def panel_sql(accounts: str, applications: str) -> str:
    """Build the ``merged`` and ``panel`` CTEs from the two feeds."""
    return f"""
    merged AS (
        SELECT * REPLACE ({format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", _AMOUNT_COLUMNS)}) FROM (
            SELECT client_nr, month_start, {format_each("{}", ACCOUNT_MEASURES)}, crg, {format_each("{}", APPLICATION_MEASURES)},
                   a.row_nr IS NOT NULL AS in_accounts, b.row_nr IS NOT NULL AS in_applications
            FROM ({latest_records_sql(accounts)}) a
            FULL JOIN ({latest_records_sql(applications)}) b USING (client_nr, month_start))),
    panel AS (SELECT * EXCLUDE (in_accounts, in_applications) REPLACE (coalesce(crg, 3) AS crg) FROM merged)"""


def month_spine_sql(table: str) -> str:
    """Build a date spine from each client's first month to its last."""
    return f"""
        SELECT client_nr, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
        FROM {table} GROUP BY client_nr"""


def _parse_feed_sql(feed: Feed) -> str:
    """Build the CTEs ``lines_<feed>``, which classifies each line, and ``delivered_<feed>``, the typed records."""
    values = []
    checks = [f"len(cells) = {len(feed.schema)}", "row_nr IS NOT NULL"]
    for position, field in enumerate(feed.schema, start=1):
        cell = f"cells[{position}]"
        dtype = field.dataType.simpleString()
        pattern = (
            r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
            if dtype == "double"
            else r"-?[0-9]+(\.0)?"
        )
        values.append(
            f"if(regexp_full_match({cell}, '{pattern}'), try_cast({cell} AS {dtype}), NULL) AS {field.name}"
        )
        checks.append(f"({cell} IN ('', 'NA') OR isfinite({field.name}::DOUBLE))")
    return f"""
    lines_{feed.feed} AS (
        SELECT *, CASE WHEN trim(line_text, ' ' || chr(13)) = '' THEN 'blank'
                       WHEN cells[2] = 'client_nr' THEN 'header'
                       WHEN {" AND ".join(checks)} THEN 'record' ELSE 'malformed' END AS kind
        FROM (SELECT *, {", ".join(values)} FROM split_lines WHERE feed = '{feed.feed}')),
    delivered_{feed.feed} AS (SELECT {format_each("{}", feed.schema.names)} FROM lines_{feed.feed} WHERE kind = 'record')"""


def derived_measures_sql(table: str) -> str:
    return f"""
        SELECT *, month(month_start)::INT AS month,
               volume_credit_trx + volume_debit_trx AS total_volume_trx,
               volume_credit_trx - volume_debit_trx AS balance_change,
               max_balance - min_balance AS balance_range,
               coalesce(volume_credit_trx / nullif(nr_credit_trx, 0), 0) AS average_credit_trx,
               coalesce(volume_debit_trx / nullif(nr_debit_trx, 0), 0) AS average_debit_trx
        FROM {table}"""


# Common table expressions shared by the queries in this and other modules.
MERGED = panel_sql(ACCOUNTS.name, APPLICATIONS.name)

DENSE = f"""
    dense AS (
        SELECT client_nr, month_start, {format_each("coalesce({0}, 0)::DOUBLE AS {0}", FEED_MEASURES)},
               max(panel.crg) OVER (PARTITION BY client_nr) AS crg, panel.crg IS NULL AS inserted
        FROM ({month_spine_sql("panel")}) LEFT JOIN panel USING (client_nr, month_start))"""

DELIVERED = f"""
    split_lines AS (
        SELECT *, [regexp_replace(trim(cell, ' ' || chr(13)), '(?s)^"(.*)"$', '\\1')
                   FOR cell IN string_split(line_text, ',')] AS cells
        FROM export_lines),
    {_parse_feed_sql(ACCOUNTS)}, {_parse_feed_sql(APPLICATIONS)}"""

PANEL = f"WITH {MERGED} SELECT * FROM panel"

NUMBERED_PANEL = f"""
WITH {MERGED} SELECT row_number() OVER (ORDER BY month_start, client_nr) AS row_index, * FROM panel
"""

DENSE_PANEL = f"WITH {MERGED}, {DENSE} SELECT * FROM dense"

DERIVED_MEASURES = f"WITH {MERGED} {derived_measures_sql('panel')}"

PANEL_AFTER_LOAD = f"""
WITH {MERGED}, {DELIVERED}
SELECT client_nr, month_start,
       {format_each("if(a.row_nr IS NULL, panel.{0}, a.{0}) AS {0}", ACCOUNT_MEASURES)},
       coalesce(if(a.row_nr IS NULL, panel.crg, a.crg), 3) AS crg,
       {format_each("if(b.row_nr IS NULL, panel.{0}, b.{0}) AS {0}", APPLICATION_MEASURES)},
       CASE WHEN panel.crg IS NULL THEN 'inserted'
            WHEN coalesce(a.row_nr, b.row_nr) IS NULL THEN 'kept' ELSE 'updated' END AS change
FROM panel
FULL JOIN ({latest_records_sql("delivered_accounts")}) a USING (client_nr, month_start)
FULL JOIN ({latest_records_sql("delivered_applications")}) b USING (client_nr, month_start)
"""

LINES_PER_FILE = f"""
WITH {DELIVERED}
SELECT file_name, feed, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'header') AS n_headers,
       count(*) FILTER (kind = 'record') AS n_records, count(*) FILTER (kind = 'malformed') AS n_malformed
FROM (FROM lines_accounts UNION ALL BY NAME FROM lines_applications)
GROUP BY ALL
"""

REJECTED_ROWS = " UNION ALL ".join(f"""
    SELECT '{feed.feed}' AS feed, row_nr, client_nr, yearmonth, reason, count(*) AS n_copies,
           if(reason = 'superseded', newest, NULL) AS current_row_nr
    FROM (SELECT *, max(row_nr) OVER (PARTITION BY client_nr, yearmonth) AS newest,
                 CASE WHEN client_nr IS NULL THEN 'no_client' WHEN {_IS_VALID_MONTH} IS NOT TRUE THEN 'bad_month'
                      WHEN row_nr < newest THEN 'superseded' END AS reason
          FROM {feed.name})
    WHERE reason IS NOT NULL GROUP BY ALL""" for feed in FEEDS)

DUPLICATE_KEYS = " UNION ALL ".join(f"""
    SELECT '{feed.feed}' AS feed, client_nr, yearmonth, count(*) AS n_rows, count(DISTINCT row_nr) AS n_deliveries,
           count(DISTINCT row({format_each("if(isnan({0}::DOUBLE), NULL, {0})", feed.schema.names[3:])})) AS n_versions,
           min(row_nr) AS first_row_nr, max(row_nr) AS last_row_nr
    FROM {feed.name} WHERE client_nr IS NOT NULL AND yearmonth IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1""" for feed in FEEDS)

RAW_FEEDS_JOIN = f"""
SELECT client_nr, yearmonth, a.row_nr AS account_row_nr, b.row_nr AS application_row_nr,
       {format_each("if(isnan({0}::DOUBLE), NULL, {0}) AS {0}", ACCOUNT_MEASURES)}, crg, {format_each("{}", APPLICATION_MEASURES)}
FROM account_months a FULL JOIN application_months b USING (client_nr, yearmonth)
"""

MERGE_COVERAGE = f"""
WITH {MERGED}
SELECT month_start,
       count(*) FILTER (in_accounts AND in_applications) AS n_both,
       count(*) FILTER (NOT in_applications) AS n_accounts_only,
       count(*) FILTER (NOT in_accounts) AS n_applications_only,
       count(*) FILTER (in_accounts IS NULL) AS n_gaps,
       count(*) FILTER (in_accounts IS NOT NULL AND crg IS NULL) AS n_crg_filled
FROM ({month_spine_sql("merged")}) LEFT JOIN merged USING (client_nr, month_start)
GROUP BY month_start
"""

RISK_CODE_HISTORY = f"""
WITH {MERGED}
SELECT client_nr, calendar.month_start, max(crg) AS crg_all_time,
       max(crg) FILTER (panel.month_start <= calendar.month_start) AS crg_to_date,
       crg_all_time <> crg_to_date AS sees_future
FROM ({month_spine_sql("panel")}) calendar JOIN panel USING (client_nr)
GROUP BY client_nr, calendar.month_start
"""
