"""Typed reads of the operational source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import SOURCE_TABLES, source_schema


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` reduced to the declared columns of ``table``, or raise SchemaMismatch."""
    declared = source_schema(table)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"source table {table}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one source table from ``source_dir/<table>.parquet`` and check its layout."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
    return check_schema(df, table)


def read_sources(spark: SparkSession, source_dir: str,
                 tables: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """All source tables of the load, keyed by name."""
    return {t: read_source(spark, source_dir, t) for t in tables}


def sources_as_of(sources: Mapping[str, DataFrame], cut: datetime) -> dict[str, DataFrame]:
    """The sources as they stood at ``cut``: rows stamped at or before it.

    Every source is a change log, so keeping the rows stamped up to a moment
    rebuilds that moment's extract; rows without a stamp are left out. This is
    how a warehouse is back-filled in steps.
    """
    bound = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    return {name: df.where(F.col("modified_at") <= bound) for name, df in sources.items()}


def scan_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source table: rows read, distinct whole rows and distinct keys.

    The key is the table's first column. Rows are grouped once on all
    columns (partial aggregation collapses repeats before the shuffle), and
    the three figures come from that grouped result.
    """
    parts = []
    for name, df in sources.items():
        first = df.columns[0]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                F.count_distinct(first).cast("bigint").alias("keys"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "keys")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
