"""Integrity checks run before publishing: column rules, uniqueness, references.

Parquet enforces no constraint, so the load computes violations as
DataFrames and refuses to publish when any exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.schemas import COLUMN_RULES, warehouse_schema


def check_columns(df: DataFrame, table: str, rules=None) -> DataFrame:
    """Violations of ``table``'s not-null, length and decimal-range rules in ``df``.

    Lengths count characters, spaces included. One row per (table_name,
    column_name, rule) with a positive count, from one aggregate pass.
    """
    rules = COLUMN_RULES.get(table, ()) if rules is None else rules
    checks = []
    for column, limit, required in rules:
        if required:
            checks.append((column, "null", F.count_if(F.col(column).isNull())))
        if limit is not None:
            checks.append((column, "too_long", F.count_if(F.char_length(F.col(column)) > limit)))
    for field in warehouse_schema(table).fields:
        if isinstance(field.dataType, DecimalType) and field.name in df.columns:
            value = F.col(field.name)
            checks.append((
                field.name, "out_of_range",
                F.count_if(value.isNotNull() & value.try_cast(field.dataType).isNull()),
            ))
    if not checks:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, violations bigint")
    counted = df.agg(*[expr.alias(f"_c{i}") for i, (_c, _r, expr) in enumerate(checks)])
    entries = F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"_c{i}").cast("bigint").alias("violations"))
        for i, (column, rule, _e) in enumerate(checks)
    ])
    return (
        counted.select(F.explode(entries).alias("v"))
        .select(F.lit(table).alias("table_name"), "v.column_name", "v.rule", "v.violations")
        .where(F.col("violations") > 0)
    )


def check_unique(df: DataFrame, keys: list[str], label: str, key_alias: str | None = None) -> DataFrame:
    """Keys of ``df`` held by two or more rows, with their row and distinct-row counts.

    Rows are first grouped on all columns, which collapses exact repeats on
    the map side, then regrouped on the key.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).where(F.col("rows") > 1)
    key_cols = [F.col(k) for k in keys]
    if key_alias is not None and len(keys) == 1:
        key_cols = [F.col(keys[0]).cast("bigint").alias(key_alias)]
    return per_key.select(F.lit(label).alias("table_name"), *key_cols, "rows", "distinct_rows")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur on more than one row of ``df``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      label: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row: one summary row, zero included."""
    parent_keys = parent.select(F.col(parent_col).alias("_ref")).distinct()
    refs = child.select(F.col(child_col).alias("_ref")).where(F.col("_ref").isNotNull())
    orphans = refs.join(parent_keys, "_ref", "left_anti")
    return orphans.agg(
        F.count(F.lit(1)).cast("bigint").alias("orphan_rows"),
        F.count_distinct("_ref").cast("bigint").alias("orphan_values"),
    ).select(F.lit(label).alias("child"), "orphan_rows", "orphan_values")


class QualityError(RuntimeError):
    """Rows about to be published break a warehouse rule."""
