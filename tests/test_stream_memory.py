"""Tests that streaming task size stays bounded regardless of input file size or the number of stored versions."""

import pytest

from panelcast.sources.store import StoredTable, read_table
from panelcast.streaming import runner
from panelcast.streaming.panel import maintain_baseline_scores
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(runner, "_MOST_TASK_ROWS", 100)


def test_oversized_batch_is_split_into_bounded_partitions(spark, small_tasks):
    batch_df = spark.newSession().range(2_000, numPartitions=1)
    partition_sizes = (
        runner.repartition_if_oversized(batch_df, "id").rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 150


def test_micro_batch_joins_stored_history_once_without_sorting(
    spark, tmp_path, monkeypatch, small_tasks
):
    plans, original_upsert = [], StoredTable.upsert

    def spy_upsert(table, df, keys):
        plans.append(get_physical_plan(df))
        return original_upsert(table, df, keys)

    monkeypatch.setattr(StoredTable, "upsert", spy_upsert)
    input_df = spark.range(450, numPartitions=3).selectExpr(
        "id AS row_nr",
        "id % 150 AS client_nr",
        "int(202001 + id DIV 150) AS yearmonth",
        "1 AS nr_credit_applications",
    )
    input_df.write.parquet(f"{tmp_path}/arrivals")
    stream_df = runner.read_parquet_stream(
        spark, f"{tmp_path}/arrivals", input_df.schema, files_per_batch=1
    )
    maintain_baseline_scores(stream_df, f"{tmp_path}/output").awaitTermination()
    assert [(plan.count("Join "), plan.count("Sort ")) for plan in plans] == [
        (1, 0)
    ] * 3
    clients_df = read_table(spark, f"{tmp_path}/output/clients")
    assert collect_sorted_rows(
        clients_df, "client_nr", "n_months", "total_applications"
    ) == [(i, 3, 3) for i in range(150)]
