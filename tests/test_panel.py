import pytest
from pyspark.sql import functions as F

from panelcast.operators import feeds
from panelcast.operators.frames import affix_columns, join_on_keys, union_all
from panelcast.operators.joins import skewed_full_outer_join
from panelcast.operators.panel import build_panel, dense_panel
from panelcast.runtime import create_small_dataframe
from tests import samples
from tests.samples import NAN
from tests.support import (
    assert_same_rows,
    month,
    get_physical_plan,
    collect_sorted_rows,
)


def test_deduplication_keeps_latest_row_including_nulls(spark):
    applications_df = samples.applications(
        spark, [(1, 5, 202301, 1, 2), (3, 5, 202301, None, 0), (2, 5, 202301, 1, 9)]
    )
    assert collect_sorted_rows(feeds.get_latest_rows(applications_df)) == [
        (5, month(2023, 1), 3, None, 0)
    ]


def test_deduplication_does_not_mix_columns_on_row_number_ties(spark):
    versions = [(1, 5, 202301, i, i) for i in range(200)]
    latest_row = feeds.get_latest_rows(
        samples.applications(spark, versions).repartition(7)
    ).first()
    assert latest_row.credit_application == latest_row.nr_credit_applications


def test_panel_keeps_months_present_in_only_one_feed(spark):
    panel_df = samples.panel(spark)
    assert panel_df.count() == 9
    assert collect_sorted_rows(
        panel_df.filter("client_nr = 1"),
        "month_start",
        "total_nr_trx",
        "crg",
        "credit_application",
    ) == [
        (month(2014, 1), 5, 2, 1),
        (month(2014, 2), 4, 3, 0),
        (month(2014, 4), 3, 1, 1),
        (month(2014, 5), None, 3, 0),
    ]


def test_panel_uses_single_shuffle_after_partial_aggregation(spark):
    plan = get_physical_plan(samples.panel(spark))
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan and "SortAggregate" not in plan


def test_empty_feeds_produce_empty_panel(spark):
    assert (
        dense_panel(
            build_panel(samples.accounts(spark, []), samples.applications(spark, []))
        ).count()
        == 0
    )


def test_gap_filled_month_has_client_attributes_and_zero_balance(spark):
    dense_df = dense_panel(samples.panel(spark))
    assert dense_df.count() == 10
    inserted_rows = collect_sorted_rows(
        dense_df.filter("inserted"), "client_nr", "month_start", "max_balance", "crg"
    )
    assert inserted_rows == [(1, month(2014, 3), 0.0, 3)]


def test_risk_code_to_date_prevents_lookahead(spark):
    dense_df = dense_panel(samples.panel(spark), risk_code_to_date=True).filter(
        "client_nr = 1"
    )
    assert [
        code for _, code in collect_sorted_rows(dense_df, "month_start", "crg")
    ] == [2, 3, 3, 3, 3]


def test_rejected_rows_report_first_matching_reason(spark):
    rows = [
        (1, None, 0, 0, 0),
        (2, 5, None, 0, 0),
        *[(3, 5, 202301, 1, 1)] * 2,
        *[(4, 5, 202301, 1, 1)] * 3,
    ]
    rejected_df = feeds.find_rejected_rows(samples.applications(spark, rows))
    assert collect_sorted_rows(
        rejected_df, "row_nr", "reason", "n_copies", "current_row_nr"
    ) == [
        (1, "no_client", 1, None),
        (2, "bad_month", 1, None),
        (3, "superseded", 2, 4),
    ]


def test_find_duplicate_keys_distinguishes_exact_duplicates_resends_and_corrections(
    spark,
):
    def make_row(row_nr, amount):
        return (row_nr, 5, 202313, 1, 1, amount, 0, 0.0, 0.0, 0.0, None)

    accounts_df = samples.accounts(
        spark, [make_row(1, NAN), make_row(1, NAN), make_row(2, None), make_row(7, 3.0)]
    )
    assert collect_sorted_rows(feeds.find_duplicate_keys(accounts_df)) == [
        (5, 202313, 4, 3, 2, 1, 7)
    ]
    assert feeds.find_duplicate_keys(samples.accounts(spark)).count() == 0


@pytest.mark.parametrize("rows_per_piece", [1, 25, 10_000])
def test_skewed_join_matches_standard_full_outer_join(spark, rows_per_piece):
    def make_join_input(value_col, key_counts):
        rows = [
            (*key, i % 7) for key, n_rows in key_counts.items() for i in range(n_rows)
        ]
        return create_small_dataframe(spark, rows, f"a bigint, b int, {value_col} int")

    left_df = make_join_input(
        "x",
        {
            (1, 1): 300,
            (2, 1): 3,
            (3, 1): 90,
            (4, 1): 40,
            (5, 1): 1,
            (None, 1): 80,
            (7, None): 2,
        },
    )
    right_df = make_join_input(
        "y",
        {
            (1, 1): 2,
            (2, 1): 200,
            (4, 1): 40,
            (6, 1): 70,
            (5, 2): 1,
            (None, 1): 60,
            (7, None): 1,
        },
    )
    assert_same_rows(
        skewed_full_outer_join(left_df, right_df, ["a", "b"], rows_per_piece),
        left_df.join(right_df, ["a", "b"], "full"),
    )


def test_skewed_join_distributes_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=40).selectExpr(
        "1 AS key", "0 AS x"
    )
    joined_df = skewed_full_outer_join(
        duplicates_df,
        create_small_dataframe(spark, [(1, 5)], "key int, y int"),
        ["key"],
        rows_per_piece=1_000,
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 15_000


def test_dataframe_helpers_rename_join_and_union(spark):
    left_df = create_small_dataframe(spark, [(1, 10), (2, 20)], "id int, v int")
    right_df = affix_columns(
        create_small_dataframe(spark, [(2, 21), (3, 31)], "id int, v int"),
        ["v"],
        "lag_",
        "_max",
    )
    joined_df = join_on_keys([left_df, right_df], ["id"])
    assert joined_df.columns == ["id", "v", "lag_v_max"]
    assert collect_sorted_rows(joined_df) == [(1, 10, None), (2, 20, 21), (3, None, 31)]
    assert collect_sorted_rows(union_all([left_df, right_df]), "id", "v") == [
        (1, 10),
        (2, None),
        (2, 20),
        (3, None),
    ]
