"""Surrogate keys: assigning them to new rows and resolving natural keys to them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.config import work_root


def assign_keys(df: DataFrame, sk: str, order: list[str], start_after: int = 0, folder: str | None = None) -> DataFrame:
    """Number the rows of ``df`` as ``start_after`` + 1, + 2, ... in ``order``, into column ``sk``.

    The numbering is dense and depends only on the data, never on how it is partitioned. Rows are sorted
    into ranges of similar size, one task each, however sparse the keys are and however many rows one key
    has, and written to ``folder``, whose files are then numbered one after the other. Writing first fixes
    the ranges, so a repeated task cannot number rows differently.
    The result reads ``folder``, by default a new one in the session's shared folder.
    """
    spark = df.sparkSession
    folder = folder or f"{work_root(spark)}/starmart/numbered/{uuid.uuid4().hex}"
    df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return number_stored(spark.read.schema(df.schema).parquet(folder), sk, start_after)


def number_stored(rows: DataFrame, sk: str, start_after: int = 0) -> DataFrame:
    """Number ``rows``, as read from Parquet files, by their place there: ``start_after`` + 1, + 2, ... into column ``sk``.

    Each file starts after the rows of those before it by name. No row is moved or copied, and reading
    the files again gives the same numbers, however Spark splits them.
    """
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    offsets, total = [], start_after
    for row in sorted(placed.groupBy("_file").count().collect()):
        offsets.append((row["_file"], total))
        total += row["count"]
    starts = F.broadcast(rows.sparkSession.createDataFrame(offsets, "_file string, _start bigint"))
    return placed.join(starts, "_file").withColumn(sk, F.col("_start") + F.col("_row") + 1).drop("_file", "_start", "_row")


def resolve_keys(facts: DataFrame, lookups: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Add surrogate keys to ``facts`` by left joins on natural keys.

    ``lookups`` lists (dimension, natural key column in facts, natural key
    column in the dimension, surrogate key column). Each dimension must hold
    one row per natural key (for type 2 dimensions, pass the current rows).
    A null natural key or a key the dimension lacks gives a null surrogate.
    """
    out = facts
    for dim, fact_key, dim_key, sk in lookups:
        right = dim.select(F.col(dim_key).alias(f"_nk_{sk}"), F.col(sk))
        out = out.join(right, out[fact_key] == right[f"_nk_{sk}"], "left").drop(f"_nk_{sk}")
    return out


def reject_reason(required: list[tuple[str, str]]) -> Column:
    """The reason of the first required key that is null, or null when all are present."""
    reason = F.lit(None).cast("string")
    for column, label in reversed(required):
        reason = F.when(F.col(column).isNull(), F.lit(label)).otherwise(reason)
    return reason


def split_unresolved(df: DataFrame, required: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) on required surrogate keys.

    ``required`` lists (column, reason) in check order; a rejected row gets
    the reason of the first required key that is null.
    """
    tagged = df.withColumn("reason", reject_reason(required))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected
