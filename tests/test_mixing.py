from panelcast.operators import mixing
from tests.support import collect_sorted_rows


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(mixing, "parallelism", lambda _: 2)
    monkeypatch.setattr(mixing, "_MOST_TASK_ROWS", 4_000)
    input_df = spark.range(20_000)
    result_df = mixing.apply_to_random_groups(
        input_df, 20_000, ["id"], 1, lambda _, group: group, "id bigint"
    )
    assert result_df.rdd.getNumPartitions() == 5
    assert collect_sorted_rows(result_df) == collect_sorted_rows(input_df)
