import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from panelcast.models.trees import shapley_values
from panelcast.runtime import (
    checkpoint_folder,
    map_concurrently,
    materialize,
    materialize_wide,
    create_scratch_folder,
    task_count,
)
from tests.samples import make_count_features_df
from tests.support import assert_same_rows, get_scratch_bytes


def make_fake_cluster_session(n_cores=4_000):
    """Return a mock cluster SparkSession with no checkpoint directory configured."""
    spark_context = Mock(
        master="yarn", defaultParallelism=n_cores, getCheckpointDir=lambda: None
    )
    return Mock(sparkContext=spark_context, conf={})


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in checkpoint_folder(spark)
    assert checkpoint_dir in create_scratch_folder(spark, "test")
    n_checkpoints_before = len(list(Path(checkpoint_dir).glob("*/rdd-*")))
    materialize(spark.range(3))
    assert len(list(Path(checkpoint_dir).glob("*/rdd-*"))) == n_checkpoints_before + 1


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(make_fake_cluster_session())


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(0, 1), (3_500, 3), (10**8, 4_000), (10**10, 10_000)]
)
def test_task_count_targets_cluster_parallelism_within_row_limits(n_rows, n_tasks):
    assert (
        task_count(
            make_fake_cluster_session(), n_rows, least_rows=1_000, most_rows=1_000_000
        )
        == n_tasks
    )


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['panelcast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(shapley_values),
        cwd=tmp_path,
        check=True,
    )


def test_materialize_wide_compresses_losslessly(spark):
    df = make_count_features_df(spark).withColumnRenamed("count_1", "net.flow (eur)")
    bytes_before = get_scratch_bytes(spark)
    assert_same_rows(materialize_wide(df), df, tolerance=0)
    assert (
        get_scratch_bytes(spark) - bytes_before < 0.3 * 8 * len(df.columns) * df.count()
    )
    assert materialize_wide(df.limit(0)).count() == 0
