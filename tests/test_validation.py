import numpy as np
import pytest

from panelcast.errors import NotEnoughDataError
from panelcast.operators import splits
from panelcast.runtime import create_small_dataframe
from tests.support import month, collect_sorted_rows


def make_monthly_df(spark, start_year, start_month, n_months, skipped=()):
    month_offsets = [start_month - 1 + i for i in range(n_months) if i not in skipped]
    rows = [
        (1, month(start_year + offset // 12, offset % 12 + 1), 0.5, 1)
        for offset in month_offsets
    ]
    return create_small_dataframe(
        spark, rows, "client_nr bigint, month_start date, bernoulli_p double, label int"
    )


def test_time_split_keeps_all_months_unless_gap_is_set(spark):
    df = make_monthly_df(spark, 2014, 2, 31)
    split = splits.time_split(df)
    assert split.cutoff.isoformat() == "2016-01-31"
    assert (split.train.count(), split.holdout.count()) == (24, 7)
    assert collect_sorted_rows(
        splits.time_split(df, gap_days=1).holdout, "month_start"
    )[0] == (
        month(2016, 3),
    )


def test_split_summary_is_train_only_for_single_month_and_empty_for_empty_input(spark):
    assert collect_sorted_rows(
        splits.describe_split(splits.time_split(make_monthly_df(spark, 2020, 1, 1))),
        "side",
    ) == [("train",)]
    assert (
        splits.describe_split(
            splits.time_split(make_monthly_df(spark, 2020, 1, 0))
        ).count()
        == 0
    )


def test_fold_calendar_assigns_remainder_to_oldest_fold_and_keeps_empty_folds(spark):
    assert collect_sorted_rows(
        splits.fold_calendar(make_monthly_df(spark, 2014, 1, 12, skipped=(6, 7)))
    ) == [
        (0, month(2014, 11), month(2014, 12), 2, 2, 2),
        (1, month(2014, 9), month(2014, 10), 2, 2, 2),
        (2, month(2014, 7), month(2014, 8), 2, 0, 0),
        (3, month(2014, 5), month(2014, 6), 2, 2, 2),
        (4, month(2014, 1), month(2014, 4), 4, 4, 4),
    ]


@pytest.mark.parametrize("n_months", [0, 4])
def test_assign_folds_raises_with_too_few_months(spark, n_months):
    with pytest.raises(NotEnoughDataError):
        splits.assign_folds(make_monthly_df(spark, 2014, 1, n_months))
