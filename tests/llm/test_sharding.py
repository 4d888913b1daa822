import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm.sharding import assign_shards, write_shards
from panelcast.runtime import create_small_dataframe
from tests.llm.support import TEXT_SCHEMA
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = ["one text for a third of all rows"] * 10_000 + [
        f"{n}é" * rng.randint(1, 9) for n in range(20_000)
    ]
    return create_small_dataframe(spark, enumerate(texts), TEXT_SCHEMA)


def assert_contiguous_slots(pdf):
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_balances_skewed_input_within_tolerance_in_one_shuffle(docs):
    sharded_df = assign_shards(docs, 7)
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    pdf = sharded_df.toPandas()
    sizes = pdf.groupby("shard")["size"].sum()
    assert sorted(pdf.doc_id) == list(range(30_000)) and list(sizes.index) == list(
        range(7)
    )
    assert (abs(sizes / sizes.mean() - 1) <= 2 * 0.002).all()
    assert_contiguous_slots(pdf)


def test_layout_is_independent_of_partitioning_and_task_size(docs):
    small_tasks_df = assign_shards(docs.repartition(5), 3, bytes_per_task=30_000)
    assert collect_sorted_rows(small_tasks_df) == collect_sorted_rows(
        assign_shards(docs, 3)
    )


def test_writes_shard_rows_in_slot_order(spark, docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1 and slots == list(range(len(slots)))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
    ) == collect_sorted_rows(docs)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 1_000_000),
        (None, "a"),
        (None, "a"),
        (4, "b"),
        (4, "b"),
    ]
    df = create_small_dataframe(spark, rows, TEXT_SCHEMA).withColumns(
        {name: F.lit("old") for name in ("key", "range", "shard")}
    )
    pdf = assign_shards(df, 40).toPandas()
    assert sorted(pdf["size"]) == [16, 16, 17, 17, 17, 17, 2_000_016]
    assert set(pdf.key) == {"old"} and pdf.shard.between(0, 39).all()
    assert_contiguous_slots(pdf)
