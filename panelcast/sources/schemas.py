"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from panelcast.errors import SchemaError
from panelcast.sources.store import read_table

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()


@dataclass(frozen=True)
class InputTable:
    """An input table and its required schema. Extra columns are allowed."""

    name: str
    schema: StructType

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``, which holds one Parquet table per input."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table, raising ``SchemaError`` if it does not match its declared schema."""
        return require_schema(read_table(spark, path), self.schema, self.name)

    def read_from(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path_in(data_dir))


@dataclass(frozen=True)
class Feed(InputTable):
    """A monthly feed. ``feed`` is its name in deliveries; ``row_nr`` names its row index column after merging."""

    feed: str
    row_nr: str


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ACCOUNTS = Feed(
    name="account_months",
    feed="accounts",
    row_nr="account_row_nr",
    schema=_schema(
        row_nr=BIGINT,
        client_nr=BIGINT,
        yearmonth=INT,
        total_nr_trx=BIGINT,
        nr_debit_trx=BIGINT,
        volume_debit_trx=DOUBLE,
        nr_credit_trx=BIGINT,
        volume_credit_trx=DOUBLE,
        min_balance=DOUBLE,
        max_balance=DOUBLE,
        crg=INT,
    ),
)

APPLICATIONS = Feed(
    name="application_months",
    feed="applications",
    row_nr="application_row_nr",
    schema=_schema(
        row_nr=BIGINT,
        client_nr=BIGINT,
        yearmonth=INT,
        credit_application=INT,
        nr_credit_applications=BIGINT,
    ),
)

FEEDS = (ACCOUNTS, APPLICATIONS)

# Delivered CSV files, archived with one row per unparsed line.
EXPORT_LINES = InputTable(
    "export_lines", _schema(feed=STRING, file_name=STRING, line_text=STRING)
)

# A labelled table; all its other numeric columns are candidate features.
TRAINING_ROWS = InputTable(
    "training_rows", _schema(client_nr=BIGINT, month_start=DATE, label=INT)
)

SCORED_ROWS = InputTable(
    "scored_rows",
    _schema(
        model_name=STRING, split_name=STRING, month_start=DATE, score=DOUBLE, label=INT
    ),
)

SEARCH_TRIALS = InputTable(
    "search_trials",
    _schema(
        study_id=BIGINT,
        trial_nr=INT,
        trial_state=STRING,
        n_estimators=INT,
        max_depth=INT,
        learning_rate=DOUBLE,
        reg_alpha=DOUBLE,
        reg_lambda=DOUBLE,
        scale_pos_weight=DOUBLE,
        min_child_weight=DOUBLE,
        subsample=DOUBLE,
        score=DOUBLE,
    ),
)

SAVED_MODELS = InputTable(
    "saved_models",
    _schema(
        model_name=STRING,
        feature_set=STRING,
        base_margin=DOUBLE,
        feature_names=ArrayType(STRING),
    ),
)

MODEL_TREES = InputTable(
    "model_trees",
    _schema(
        model_name=STRING,
        tree_nr=INT,
        left_children=ArrayType(INT),
        right_children=ArrayType(INT),
        split_features=ArrayType(INT),
        thresholds=ArrayType(DOUBLE),
        leaf_values=ArrayType(DOUBLE),
        covers=ArrayType(DOUBLE),
    ),
)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` listing all missing columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"{table_name}: missing column(s) {', '.join(missing)}.")
    return df


def require_absent(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` if any of the columns to be added already exist in ``df``."""
    if conflicts := sorted(set(columns) & set(df.columns)):
        raise SchemaError(
            f"The rows already have the column(s) {', '.join(conflicts)}."
        )


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` if a declared column is missing or has the wrong type."""
    actual_types = dict(require_columns(df, schema.names, table_name).dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}.")
    return df


def numeric_columns(df: DataFrame, besides: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding those in ``besides``."""
    excluded = set(besides)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]
