"""Timing and frequency metrics for credit applications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.columns import (
    APPLICATION_COUNT,
    APPLICATION_RATE,
    APPLIED,
    CALENDAR_MONTH,
    CLIENT,
    TIME_TO_APPLICATION,
    KEYS,
    MONTH,
)
from panelcast.functions.months import months_diff
from panelcast.operators.statistics import integer_histogram
from panelcast.operators.temporal import fill_missing_months, history_window

TOTAL_APPLICATIONS = "total_applications"

# Histograms of totals and gaps use the bin edges 0, 1, ..., 31.
N_COUNT_BINS = 31


def add_time_to_application(panel: DataFrame) -> DataFrame:
    """Compute the months until each client's next application. This is a target, never a feature.

    The value is 0 in the month before an application. After a client's last application it is measured to
    the end of the client's data instead, and the row is marked ``censored``.
    """
    return fill_missing_months(panel, [APPLIED]).select(
        *KEYS, F.col(APPLIED).cast("int"), *time_to_application_columns()
    )


def time_to_application_columns() -> tuple[Column, Column]:
    """Return the target and censoring flag used by ``add_time_to_application``. Assumes no missing months."""
    # Sorting descending puts future months in a growing frame, which Spark aggregates without rescanning.
    descending_window = Window.partitionBy(CLIENT).orderBy(F.desc(MONTH))
    future_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_application = F.min(F.when(F.col(APPLIED) > 0, F.col(MONTH))).over(
        future_window
    )
    time_to_event = (
        F.coalesce(
            months_diff(F.col(MONTH), next_application),
            F.row_number().over(descending_window),
        )
        - 1
    )
    return time_to_event.alias(TIME_TO_APPLICATION), next_application.isNull().alias(
        "censored"
    )


def application_gaps(months: DataFrame) -> DataFrame:
    """Return the number of months between each client's consecutive application months."""
    applications_df = months.filter(F.col(APPLIED) > 0)
    lagged_df = applications_df.select(
        *KEYS, F.lag(MONTH).over(history_window()).alias("previous_month")
    )
    prev_month = F.col("previous_month")
    return lagged_df.filter(prev_month.isNotNull()).withColumn(
        "gap_months", months_diff(prev_month, F.col(MONTH))
    )


def gap_density(months: DataFrame) -> DataFrame:
    """Return the distribution of gaps between applications, normalized over the gaps within the histogram range."""
    histogram_df = integer_histogram(
        application_gaps(months), "gap_months", N_COUNT_BINS
    )
    return histogram_df.selectExpr(
        "bin", "n_rows AS n_gaps", "try_divide(n_rows, n_inside) AS density"
    )


def client_totals(panel: DataFrame) -> DataFrame:
    """Count each client's observed months and applications."""
    return panel.groupBy(CLIENT).agg(
        F.count("*").alias("n_months"), _total_applications()
    )


def totals_histogram(panel: DataFrame) -> DataFrame:
    """Return a histogram of total applications per client."""
    histogram_df = integer_histogram(
        client_totals(panel), TOTAL_APPLICATIONS, N_COUNT_BINS
    )
    return histogram_df.selectExpr("bin", "n_rows AS n_clients", "n_outside")


def application_rates(months: DataFrame) -> DataFrame:
    """Return each client's average applications per calendar month, from its first month through its last."""
    totals_df = months.groupBy(CLIENT).agg(
        F.max(MONTH).alias("last_month"),
        (months_diff(F.min(MONTH), F.max(MONTH)) + 1).cast("long").alias("n_months"),
        _total_applications(),
    )
    return totals_df.withColumn(
        APPLICATION_RATE, F.col(TOTAL_APPLICATIONS) / F.col("n_months")
    )


def seasonal_rate(panel: DataFrame) -> DataFrame:
    """Return the application rate by calendar month, ignoring null application flags."""
    return panel.groupBy(F.month(MONTH).alias(CALENDAR_MONTH)).agg(
        F.count("*").alias("n_rows"),
        F.count(APPLIED).alias("n_known"),
        F.avg(APPLIED).alias("application_rate"),
    )


def _total_applications() -> Column:
    return F.coalesce(F.sum(APPLICATION_COUNT), F.lit(0)).alias(TOTAL_APPLICATIONS)
