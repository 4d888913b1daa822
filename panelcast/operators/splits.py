"""Time-based splits of labelled data, so a model is always evaluated on months after its training period.

Splits filter on date literals, which enables predicate pushdown and partition pruning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.columns import CLIENT, LABEL, MONTH
from panelcast.errors import NotEnoughDataError
from panelcast.runtime import materialize, create_small_dataframe

TRAIN_FRACTION = 0.8
N_BLOCKS = 5


@dataclass(frozen=True)
class TimeSplit:
    """A training set up to and including the cutoff date, and a holdout set after it."""

    cutoff: date | None
    train: DataFrame
    holdout: DataFrame


@dataclass(frozen=True)
class MonthBlock:
    """An inclusive range of months, with both bounds given as month-start dates. Block 0 is the most recent."""

    nr: int
    first: date
    last: date

    @property
    def n_months(self) -> int:
        return _month_number(self.last) - _month_number(self.first) + 1

    def holds(self, month_col: str = MONTH) -> Column:
        return F.col(month_col).between(self.first, self.last)

    def follows(self, month_col: str = MONTH) -> Column:
        return F.col(month_col) < self.first


def time_split(
    df: DataFrame,
    train_share: float = TRAIN_FRACTION,
    *,
    gap_days: int = 0,
    month_col: str = MONTH,
) -> TimeSplit:
    """Split into training and holdout sets at a fraction of the date range, regardless of row counts.

    With ``gap_days``, the holdout starts that many days after the unrounded cutoff. Months that begin
    within the gap are excluded from both sets.
    """
    if not 0 < train_share < 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}.")
    first_month, last_month = _month_range(df, month_col)
    if first_month is None:
        return TimeSplit(None, df, df)
    train_days = Fraction(str(train_share)) * (last_month - first_month).days
    cutoff = first_month + timedelta(math.floor(train_days))
    holdout_start = max(
        cutoff + timedelta(1), first_month + timedelta(math.ceil(train_days + gap_days))
    )
    return TimeSplit(
        cutoff,
        df.filter(F.col(month_col) <= cutoff),
        df.filter(F.col(month_col) >= holdout_start),
    )


def describe_split(split: TimeSplit) -> DataFrame:
    """Report each set's month range, size and ``prevalence``, which is the baseline score of a random ranking."""
    combined_df = split.train.withColumn("side", F.lit("train")).unionByName(
        split.holdout.withColumn("side", F.lit("holdout"))
    )
    return combined_df.groupBy("side").agg(
        F.lit(split.cutoff).cast("date").alias("cutoff_date"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        F.count("*").alias("n_rows"),
        F.count_distinct(CLIENT).alias("n_clients"),
        F.count_if(F.col(LABEL) == 1).alias("n_positive"),
        F.avg(LABEL).alias("prevalence"),
    )


def month_blocks(
    df: DataFrame, n_blocks: int = N_BLOCKS, month_col: str = MONTH
) -> list[MonthBlock]:
    """Split the month range into equal-sized blocks, most recent first. The oldest block includes the remainder."""
    first_month, last_month = _month_range(df, month_col)
    n_months = MonthBlock(0, first_month, last_month).n_months if first_month else 0
    if n_months < n_blocks:
        raise NotEnoughDataError(
            f"The rows span {n_months} month(s), too few for {n_blocks} blocks."
        )
    block_size = n_months // n_blocks
    ends = [_month_number(last_month) - i * block_size for i in range(n_blocks)]
    starts = [end + 1 for end in ends[1:]] + [_month_number(first_month)]
    return [
        MonthBlock(i, _first_day(starts[i]), _first_day(ends[i]))
        for i in range(n_blocks)
    ]


def validation_blocks(
    df: DataFrame, n_blocks: int = N_BLOCKS, month_col: str = MONTH
) -> list[MonthBlock]:
    """Return one validation block per fold. The oldest block has no earlier data, so it is used only for training."""
    return month_blocks(df, n_blocks, month_col)[:-1]


def fold_calendar(df: DataFrame, n_blocks: int = N_BLOCKS) -> DataFrame:
    """Return the month blocks with their row counts and positive label counts."""
    monthly_counts_df = materialize(
        df.groupBy(MONTH).agg(
            F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("positives")
        )
    )
    calendar_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                block.nr,
                block.first,
                block.last,
                block.n_months,
                _first_day(_month_number(block.first) + offset),
            )
            for block in month_blocks(monthly_counts_df, n_blocks)
            for offset in range(block.n_months)
        ],
        f"block int, first_month date, last_month date, n_months int, {MONTH} date",
    )
    by_block = calendar_df.join(monthly_counts_df, MONTH, "left").groupBy(
        "block", "first_month", "last_month", "n_months"
    )
    return by_block.agg(
        F.expr("coalesce(sum(n), 0) AS n_rows"),
        F.expr("coalesce(sum(positives), 0) AS n_positive"),
    )


def assign_folds(
    df: DataFrame, n_blocks: int = N_BLOCKS, month_col: str = MONTH
) -> DataFrame:
    """Explode each row into one row per ``fold`` that uses it, with its ``role``: ``train`` or ``valid``."""
    fold_roles = [
        F.struct(
            F.lit(block.nr).alias("fold"),
            F.when(block.follows(month_col), "train")
            .when(block.holds(month_col), "valid")
            .alias("role"),
        )
        for block in validation_blocks(df, n_blocks, month_col)
    ]
    return df.select(F.inline(F.array(*fold_roles)), "*").filter("role IS NOT NULL")


def _month_range(df: DataFrame, month_col: str) -> tuple[date | None, date | None]:
    return tuple(df.agg(F.min(month_col), F.max(month_col)).first())


def _month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def _first_day(month_number: int) -> date:
    return date(month_number // 12, month_number % 12 + 1, 1)
