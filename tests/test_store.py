import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelcast.errors import MissingOutputError, SchemaError
from panelcast.runtime import create_small_dataframe
from panelcast.sources import store
from panelcast.sources.schemas import APPLICATIONS
from panelcast.sources.store import StoredTable, publish, read_table
from tests import samples
from tests.support import assert_same_rows, collect_sorted_rows


def make_id_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "id bigint, value string")


def make_failing_df(spark):
    return spark.range(4).select(
        "id",
        F.when(F.col("id") < 3, "x").otherwise(F.raise_error("stop")).alias("value"),
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_values_round_trip_in_every_format(spark, tmp_path, file_format):
    panel_df = samples.panel(spark).withColumn(
        "min_balance", F.col("min_balance") / 3e17
    )
    assert_same_rows(publish(panel_df, tmp_path, file_format), panel_df, tolerance=0)


def test_publish_replaces_rows_and_keeps_previous_snapshot_readable(spark, tmp_path):
    previous_df = publish(make_id_value_df(spark, (1, "old"), (2, "old")), tmp_path)
    publish(make_id_value_df(spark, (3, "new")), tmp_path)
    assert collect_sorted_rows(read_table(spark, tmp_path)) == [(3, "new")]
    assert previous_df.count() == 2


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(make_id_value_df(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.upsert(make_failing_df(spark), ["id"])
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    assert collect_sorted_rows(
        table.upsert(make_id_value_df(spark, (1, "new")), ["id"]).read()
    ) == [(1, "new")]


def test_version_lookup_handles_corrupt_pointer_and_resolves_stale_pointer_without_listing(
    spark, tmp_path, monkeypatch
):
    table = (
        StoredTable(spark, tmp_path / "table")
        .replace(spark.range(1))
        .replace(spark.range(2))
    )
    (tmp_path / "table" / "_latest").write_text("damaged!")
    assert table.version() == 2
    (table.location / "_latest").write_text("v000001")
    monkeypatch.delattr("panelcast.sources.files.Location.names")
    assert table.version() == 2 and table.replace(spark.range(3)).read().count() == 3
    assert (tmp_path / "table" / "_latest").read_text() == "v000003\n"


def test_files_without_manifest_are_ignored(spark, tmp_path):
    make_id_value_df(spark, (1, "half")).write.parquet(str(tmp_path / "v000001"))
    assert not StoredTable(spark, tmp_path).exists()
    with pytest.raises(MissingOutputError):
        read_table(spark, tmp_path)


def test_read_returns_latest_upsert_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTIAL_VERSIONS", 3)
    table, expected = StoredTable(spark, tmp_path), {}
    for i in range(6):
        changes = {0: f"write {i}", i + 1: "new", i: "changed"}
        expected |= changes
        assert collect_sorted_rows(
            table.upsert(make_id_value_df(spark, *changes.items()), ["id"]).read()
        ) == sorted(expected.items())
        assert len(table.live_folders()) <= 3


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(
        make_id_value_df(spark, (1, "a"), (2, "b"))
    )
    table.upsert(make_id_value_df(spark, (2, "c")), ["id"])
    assert collect_sorted_rows(spark.read.parquet(table.live_folders()[-1])) == [
        (2, "c")
    ]


def test_compaction_rewrites_large_table_only_for_large_changes(spark, tmp_path):
    def make_df(n_rows, seed):
        return spark.range(n_rows, numPartitions=1).selectExpr(
            "id", f"string(xxhash64(id, {seed})) AS value"
        )

    table = StoredTable(spark, tmp_path).replace(make_df(20_000, 0))
    [base_dir] = table.live_folders()
    table.upsert(make_df(5, 1), ["id"]).upsert(make_df(3, 2), ["id"])
    uncompacted_df = table.read()
    assert_same_rows(table.compact().read(), uncompacted_df)
    assert table.live_folders()[:-1] == [base_dir]
    assert_same_rows(
        table.upsert(make_df(20_000, 3), ["id"]).compact().read(), make_df(20_000, 3)
    )
    assert len(table.live_folders()) == 1


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(make_id_value_df(spark, (1, "a")))
    with pytest.raises(SchemaError, match="extra"):
        table.append(make_id_value_df(spark, (2, "b")).withColumn("extra", F.lit(0)))


def test_append_is_idempotent_for_replayed_batches(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for batch_id in (0, 0, 1, 1):
        table.append(make_id_value_df(spark, (batch_id, "same")), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, "same"), (1, "same")]


def test_appends_and_upserts_cannot_be_mixed(spark, tmp_path):
    table = (
        StoredTable(spark, tmp_path)
        .append(make_id_value_df(spark, (1, "a")))
        .append(make_id_value_df(spark, (1, "b")))
    )
    with pytest.raises(ValueError, match="keys"):
        table.upsert(make_id_value_df(spark, (1, "c")), ["id"])


def test_partitioned_table_preserves_schema_even_when_empty(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by=["id"])
    assert_same_rows(
        table.replace(make_id_value_df(spark)).read(), make_id_value_df(spark)
    )
    assert_same_rows(
        table.replace(make_id_value_df(spark, (1, "a"))).read(),
        make_id_value_df(spark, (1, "a")),
    )
    reopened_table = StoredTable(spark, tmp_path).upsert(
        make_id_value_df(spark, (1, "b"), (2, "c")), ["id"]
    )
    assert_same_rows(
        reopened_table.compact().read(), make_id_value_df(spark, (1, "b"), (2, "c"))
    )


def test_read_validates_input_against_declared_schema(spark, tmp_path):
    applications_df = samples.applications(spark)
    publish(applications_df.drop("yearmonth"), tmp_path)
    with pytest.raises(SchemaError, match="missing column.*yearmonth"):
        APPLICATIONS.read(spark, tmp_path)
    publish(
        applications_df.withColumn("client_nr", F.col("client_nr").cast("double")),
        tmp_path,
    )
    with pytest.raises(SchemaError, match="client_nr is double, not bigint"):
        APPLICATIONS.read(spark, tmp_path)
