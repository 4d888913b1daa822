"""Join and row key utilities that handle data skew, duplicate ids and column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, NumericType

from panelcast.runtime import materialize

MAX_BROADCAST_BYTES = 16 << 20
ROWS_PER_SALT = 100_000

# A key outside the 100,000 most frequent accounts for at most 1 / 100,000 of the rows.
_MAX_HOT_KEYS = 100_000
_SAMPLE_ONE_IN = 32


def named(name: str) -> Column:
    """Reference a column by name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key from the id and a content hash. Ids may be null or duplicated; equal rows get equal keys."""
    return F.struct(
        named(id_column).alias("id"),
        F.xxhash64(*map(named, content_columns)).alias("content"),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df`` (inner, left, semi or anti) to a materialized lookup table with one row per join key.

    The lookup table is broadcast if its estimated size is small enough. Otherwise both sides are shuffled. If the
    keys may be skewed, set ``spread_by`` to a column that varies within a key; it is used to salt the hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    row_bytes = sum(
        (
            _estimate_bytes(named(field.name), field.dataType)
            for field in lookup_df.schema
        ),
        F.lit(24),
    )
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), keys, how)
    if spread_by is None:
        return df.join(lookup_df, keys, how)
    return salted_join(df, lookup_df, keys, how, spread_by)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, NumericType):
        return F.lit(8)
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        length = F.array_size(value).cast("long") * 8
    else:
        length = F.octet_length(
            value if isinstance(kind, BinaryType) else value.cast("string")
        )
    return F.coalesce(length.cast("long"), F.lit(0)) + 16


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, spread_by: str
) -> DataFrame:
    """Run a shuffle join with salted hot keys. Like ``lookup_join``, but skips the broadcast size check."""
    hash_col, n_salts_col, salt_col = (
        unique_column_name(name, df, lookup_df)
        for name in ("key_digest", "salts", "salt")
    )
    hot_keys = materialize(
        df.groupBy(F.xxhash64(*keys).alias(hash_col))
        .agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias(n_salts_col))
        .filter(F.col(n_salts_col) > 1)
        .orderBy(F.desc(n_salts_col), hash_col)
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side_df.withColumn(hash_col, F.xxhash64(*keys)).join(
            F.broadcast(hot_keys), hash_col, "left"
        )
        return with_salt_counts.withColumn(salt_col, salt).drop(hash_col, n_salts_col)

    n_salts = F.coalesce(n_salts_col, F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def keep_multivalued_keys(
    df: DataFrame, key: str, value: str, *, spread_by: str
) -> DataFrame:
    """Keep rows whose key has more than one distinct value, shuffling the rows once. Both columns must be longs.

    Hot keys are detected by sampling, which affects partitioning but not the result. They are resolved up front,
    from the sample and all rows outside its value range, and their rows are salted. A window resolves the other keys.
    """
    sample = df.filter(F.pmod(F.xxhash64(spread_by), _SAMPLE_ONE_IN) == 0)
    key_stats = sample.groupBy(key).agg(
        F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    hot_keys = materialize(
        key_stats.filter("n > 2").orderBy(F.desc("n"), key).limit(_MAX_HOT_KEYS)
    )
    key_flags = hot_keys.selectExpr(key, "low != high AS known")
    if (
        value != spread_by
    ):  # otherwise any two rows with the same key already have different values
        out_of_range = df.join(F.broadcast(hot_keys), key).filter(
            ~F.col(value).between(F.col("low"), F.col("high"))
        )
        key_flags = (
            key_flags.union(out_of_range.select(key, F.lit(True)))
            .groupBy(key)
            .agg(F.max("known").alias("known"))
        )

    window = Window.partitionBy(
        key, F.when(F.col("known").isNotNull(), F.col(spread_by))
    )
    is_multivalued = F.coalesce(
        "known", F.min(value).over(window) != F.max(value).over(window)
    )
    flagged_df = df.join(F.broadcast(key_flags), key, "left").withColumn(
        "known", is_multivalued
    )
    return flagged_df.filter("known").drop("known")


def exclude_keys(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose key appears in the single-column ``excluded_df``. Rows with a null key are kept."""
    name = unique_column_name("key", df)
    return lookup_join(
        df.withColumn(name, key),
        materialize(excluded_df.toDF(name).distinct()),
        name,
        "anti",
    ).drop(name)


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Deduplicate by id, keeping the row with the highest content hash. All rows with a null id are kept.

    Only the ids and the duplicate rows are shuffled.
    """
    counts = (
        df.filter(named(id_column).isNotNull())
        .groupBy(named(id_column).alias("id"))
        .count()
    )
    duplicate_ids = materialize(
        counts.filter("count > 1").select(F.col("id").alias(id_column))
    )
    if duplicate_ids.isEmpty():
        return df
    row_col = unique_column_name("row", df)
    top_row = F.max_by(
        F.struct(*map(named, df.columns)), F.xxhash64(named(content_column))
    ).alias(row_col)
    deduped_df = (
        lookup_join(df, duplicate_ids, id_column, "semi")
        .groupBy(named(id_column))
        .agg(top_row)
        .select(f"{row_col}.*")
    )
    return deduped_df.unionByName(lookup_join(df, duplicate_ids, id_column, "anti"))
