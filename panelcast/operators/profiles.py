"""Build fixed-length numeric profiles for comparing clients."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.columns import BEHAVIOUR_MEASURES, CLIENT, RISK_CODE, quoted
from panelcast.functions.numeric import double_array
from panelcast.functions.planning import with_pushdown_barrier
from panelcast.operators.frames import melt_groups
from panelcast.operators.panel import add_derived_measures
from panelcast.operators.temporal import ROLLING_STATISTICS, order_statistics
from panelcast.runtime import materialize_and_release


def client_profiles(
    panel: DataFrame, measures: Sequence[str] = BEHAVIOUR_MEASURES
) -> DataFrame:
    """Return each client's maximum risk code and five statistics per measure over its observed months.

    Nulls are ignored, and undefined statistics default to 0. A client has at most one row per month, so
    its values are safe to collect into an array. Sorting them makes the result independent of row order.
    """
    array_aggs = [
        F.expr(f"sort_array(collect_list(double({name}))) AS {name}")
        for name in map(quoted, measures)
    ]
    # Repartition first, since partial aggregation of collect_list does not reduce the shuffle size.
    by_client = add_derived_measures(panel.repartition(CLIENT)).groupBy(CLIENT)
    mean_exprs, stat_exprs = [], []
    for measure in measures:
        array_col = quoted(measure)
        mean_col = quoted(f"_{measure}_mean")
        median_sql, max_sql, min_sql = order_statistics(array_col, f"size({array_col})")
        mean_sql = f"try_divide(aggregate({array_col}, 0D, (total, x) -> total + x), size({array_col}))"
        mean_exprs.append(
            f"if({min_sql} = {max_sql}, {min_sql}, {mean_sql}) AS {mean_col}"
        )
        sum_squares_sql = f"aggregate({array_col}, 0D, (total, x) -> total + (x - {mean_col}) * (x - {mean_col}))"
        std_sql = f"sqrt({sum_squares_sql} / greatest(size({array_col}) - 1, 1))"
        for name, sql in zip(
            ROLLING_STATISTICS, (mean_col, std_sql, median_sql, max_sql, min_sql)
        ):
            stat_exprs.append(f"coalesce({sql}, 0D) AS {quoted(f'{measure}_{name}')}")
    aggregated_df = by_client.agg(*array_aggs, F.max(RISK_CODE).alias(RISK_CODE))
    return aggregated_df.selectExpr("*", *mean_exprs).selectExpr(
        CLIENT, *stat_exprs, RISK_CODE
    )


def unpivot_profiles(
    profiles: DataFrame, measures: Sequence[str] = BEHAVIOUR_MEASURES
) -> DataFrame:
    """Unpivot profiles to one row per client and measure."""
    column_groups = {
        measure: [f"{measure}_{name}" for name in ROLLING_STATISTICS]
        for measure in measures
    }
    long_df = melt_groups(
        profiles, column_groups, "measure", ROLLING_STATISTICS, keep=[CLIENT, RISK_CODE]
    )
    return long_df.select(CLIENT, "measure", *ROLLING_STATISTICS, RISK_CODE)


def unit_vectors(profiles: DataFrame) -> DataFrame:
    """Return each client's profile as an L2-normalized ``vector``. All-zero profiles are dropped.

    The result is materialized because neighbour searches and embeddings read it several times.
    """
    raw_df = profiles.select(
        CLIENT,
        with_pushdown_barrier(double_array(profiles.drop(CLIENT).columns)).alias("raw"),
    )
    sum_squares_args = "raw, 0D, (total, x) -> total + x * x"
    normalized_df = raw_df.filter(f"aggregate({sum_squares_args}) > 0").selectExpr(
        CLIENT,
        f"aggregate({sum_squares_args}, total -> transform(raw, x -> x / sqrt(total))) AS vector",
    )
    return materialize_and_release(normalized_df)
