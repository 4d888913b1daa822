"""Sample test data. All clients, values and file contents are synthetic."""

import math
import shutil
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.panel import build_panel
from panelcast.runtime import materialize, create_small_dataframe
from panelcast.sources.schemas import ACCOUNTS, APPLICATIONS, EXPORT_LINES

NAN, INF = math.nan, math.inf

# Client 1 has no March row and only an application row in May. Client 2 has two months. Client 0 spans
# a year boundary and has a credit volume without credit transactions.
ACCOUNT_ROWS = [
    (1, 1, 201401, 5, 2, 100.0, 3, 300.0, -50.0, 250.0, 2),
    (2, 1, 201402, 4, 4, 200.0, 0, 0.0, -80.0, 120.0, None),
    (3, 1, 201404, 3, 1, 60.0, 2, 90.0, 10.0, 70.0, 1),
    (4, 2, 201401, 1, 1, 10.0, 0, 0.0, 0.0, 10.0, 7),
    (5, 2, 201402, 1, 1, 20.0, 0, 0.0, 0.0, 20.0, 7),
    (6, 0, 201412, 1, 1, 10.0, 0, 0.0, 0.0, 10.0, 1),
    (7, 0, 201501, 1, 1, 10.0, 0, 40.0, 0.0, 40.0, 1),
    (8, 0, 201502, 1, 1, 10.0, 0, 0.0, 0.0, 10.0, 1),
]
APPLICATION_ROWS = [
    (1, 1, 201401, 1, 3),
    (2, 1, 201402, 0, 0),
    (3, 1, 201404, 1, 1),
    (4, 1, 201405, 0, 0),
    (5, 2, 201401, 0, 0),
]

SIGNAL_FEATURES = [
    "strong",
    "weak",
    "echo",
    "noise_1",
    "noise_2",
    "noise_3",
    "constant",
]


def accounts(spark: SparkSession, rows=ACCOUNT_ROWS) -> DataFrame:
    return create_small_dataframe(spark, rows, ACCOUNTS.schema)


def applications(spark: SparkSession, rows=APPLICATION_ROWS) -> DataFrame:
    return create_small_dataframe(spark, rows, APPLICATIONS.schema)


def panel(spark: SparkSession) -> DataFrame:
    return build_panel(accounts(spark), applications(spark))


def make_export_lines(spark: SparkSession, **lines_by_feed: list[str]) -> DataFrame:
    rows = [
        (feed, f"{feed}.csv", line)
        for feed, lines in lines_by_feed.items()
        for line in lines
    ]
    return create_small_dataframe(spark, rows, EXPORT_LINES.schema)


def make_signal_df(
    spark: SparkSession, n_clients: int = 250, n_months: int = 30
) -> DataFrame:
    """Build labelled rows where ``strong`` and ``weak`` predict the label and ``echo`` is nearly equal to ``strong``."""
    rng = np.random.default_rng(7)
    n_rows = n_clients * n_months
    pdf = pd.DataFrame({"client_nr": np.arange(n_rows) // n_months})
    pdf["month_start"] = [
        date(2020 + i // 12, i % 12 + 1, 1) for i in range(n_months)
    ] * n_clients
    for name in SIGNAL_FEATURES:
        pdf[name] = rng.random(n_rows)
    pdf["echo"] = pdf["strong"] + 0.01 * pdf["echo"]
    pdf["constant"] = 1.0
    probability = 1 / (1 + np.exp(6.5 - 6 * pdf["strong"] - 3 * pdf["weak"]))
    pdf["label"] = (rng.random(n_rows) < probability).astype("int32")
    return materialize(spark.createDataFrame(pa.Table.from_pandas(pdf)))


COUNT_FEATURES = [f"count_{i}" for i in range(12)]


def make_count_features_df(spark: SparkSession, n_rows: int = 6_000) -> DataFrame:
    """Build labelled rows of count features below 100, where ``count_0`` determines the label."""
    count_exprs = [
        f"double(pmod(xxhash64(id, {i}), 100)) AS {name}"
        for i, name in enumerate(COUNT_FEATURES)
    ]
    key_exprs = [
        "id DIV 20 AS client_nr",
        "add_months(DATE'2020-01-01', int(id % 20)) AS month_start",
    ]
    return spark.range(n_rows, numPartitions=2).selectExpr(
        *key_exprs, *count_exprs, "int(count_0 > 70) AS label"
    )


_MAX_BIGINT = 2**63 - 1

_EDGE_CASE_ROWS = {
    "account_months": [
        (9_000_001, _MAX_BIGINT, 202410, 1, 1, INF, 0, -INF, NAN, None, None),
        (9_000_002, _MAX_BIGINT, 202412, 0, 0, 5.0, 0, 0.0, -0.0, -1e9, 7),
        (9_000_003, _MAX_BIGINT, 202412, None, None, None, None, None, None, None, 1),
        (9_000_004, -5, 202111, 3, 1, 0.1, 2, 0.1, 0.1, 0.1, 6),
        (9_000_005, -5, 202112, 3, 1, 0.1, 2, 0.1, 0.1, 0.1, 2),
        (9_000_006, -5, 202201, 3, 1, 0.1, 2, 0.1, 0.1, 0.1, 2),
        (9_000_007, -6, 202305, 0, 0, 0.0, 0, 0.0, -1e9, 0.0, 4),
        *[(9_000_008, -6, 189912, 1, 1, 1.0, 1, 1.0, 1.0, 1.0, 1)] * 3,
        (9_000_009, -6, 210001, 1, 1, NAN, 1, 1.0, 1.0, 1.0, 1),
        (9_000_010, -6, 210001, 1, 1, None, 1, 1.0, 1.0, 1.0, 1),
        (9_000_011, -6, -202301, 1, 1, 1.0, 1, 1.0, 1.0, 1.0, 1),
        (9_000_012, None, None, None, None, None, None, None, None, None, None),
        *[
            (9_100_000 + i, -7, 202306, i, i, 1.0, 0, 0.0, 1.0, 2.0, 1)
            for i in range(1200)
        ],
    ],
    "application_months": [
        (9_000_001, -5, 202112, 1, 30),
        (9_000_002, -6, 202305, None, 31),
        (9_000_003, -7, 202306, 0, 32),
        (9_000_004, -7, 202306, 1, 32),
        (9_000_005, -8, 202110, 1, -1),
        (9_000_006, -8, 202405, 1, None),
        (9_000_007, -9, 202110, 1, 5),
        (9_000_008, -9, 202406, 1, 0),
        (9_000_009, -6, 210001, 1, 1),
        (9_000_010, None, 202306, 1, 1),
    ],
    "export_lines": [
        (9_000_000 + i, feed, f"late {feed}.csv", datetime(2025, 5, 1), line)
        for i, (feed, line) in enumerate(
            [
                ("applications", "1,-5,202503,1,2"),
                ("applications", ' "2" , "77.0" ,202504,"NA",""\r'),
                ("applications", "3,77,202504,2147483648,1"),
                ("applications", "9223372036854775808,77,202504,1,1"),
                ("applications", "4,77,\r202501,0,0"),
                ("applications", "5,7\r7,202501,0,0"),
                ("applications", "NA,77,202501,0,0"),
                ("applications", "x,client_nr"),
                ("applications", " \r "),
                ("accounts", "6,-5,202111,1,1,1e2,0,-2.5E-1,0.0,0,1.0"),
                ("accounts", "7,-5,202110,1,1,1e999,0,0,0,0,1"),
                ("accounts", "8,-5,202109,,,,,,,,"),
                ("accounts", "9,-5,202108,1,1,.5,0,0,0,0,1"),
            ]
        )
    ],
    "scored_rows": [
        (9_000_000 + i, model, split, 1, date(2021, 1, 1), score, label)
        for i, (model, split, score, label) in enumerate(
            [
                ("extreme", "holdout", INF, 0),
                ("extreme", "holdout", -INF, 1),
                ("extreme", "holdout", -0.0, 0),
                ("extreme", "holdout", 0.5, 1),
                ("extreme", "fold_0", 0.9, 1),
                ("extreme", "Fold_1", 0.9, 0),
                ("unjudged", "holdout", NAN, 1),
                ("unjudged", "holdout", 0.3, None),
            ]
        )
    ],
    "search_trials": [
        (
            9_000_000 + i,
            study,
            trial_nr,
            state,
            datetime(2025, 1, 1),
            None,
            3,
            *[0.5] * 5,
            None,
            score,
        )
        for i, (study, trial_nr, state, score) in enumerate(
            [
                (-1, 0, "Complete", 0.9),
                (-1, 1, "complete", NAN),
                (-2, 5, "complete", -0.5),
                (-2, 5_000, "complete", 0.25),
                (-2, 50_000, "complete", 0.25),
                (-2, 60_000, "failed", 0.99),
            ]
        )
    ],
}


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``data_dir``, adding extreme keys, edge-case values and one heavily duplicated client-month."""
    for name in ("training_rows", "saved_models", "model_trees"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    for name, rows in _EDGE_CASE_ROWS.items():
        source = pq.read_table(f"{data_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(source.column_names, row, strict=True)) for row in rows],
            source.schema,
        )
        pq.write_table(
            pa.concat_tables([source, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
