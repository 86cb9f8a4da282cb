"""Change scans over stamped change logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.stamps import ntz


def changed_since(df: DataFrame, stamp: Column | str, mark: datetime) -> DataFrame:
    """Rows whose change stamp is strictly later than ``mark``; a null stamp never is.

    The bound is a ``timestamp_ntz`` literal, so the comparison is the same in
    every session time zone and is pushed to the Parquet scan.
    """
    stamp_col = F.col(stamp) if isinstance(stamp, str) else stamp
    return df.where(stamp_col > ntz(mark))


def latest_per_key(df: DataFrame, keys: list[str] | str, order: list[str] | str = "modified_at",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order``, where a null ranks lowest.

    Implemented as ``max(struct(order..., rest...))`` per key, an aggregate
    Spark combines on the map side, so a key holding a large share of the
    rows is reduced before the shuffle instead of landing whole in one task.
    Rows tied on ``order`` are broken by the remaining columns, which makes
    the choice deterministic. With ``columns`` only those are returned, and
    the table's columns after the last of them are not read: they could break
    ties only between rows that agree in all columns returned.
    """
    wanted = df.columns if columns is None else columns
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    while rest and rest[-1] not in wanted:
        rest.pop()
    packed = F.struct(*[F.col(c) for c in order + rest])
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return reduced.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest]).select(*wanted)


def changed_keys(parts: list[tuple[DataFrame, str, str]], mark: datetime) -> DataFrame | None:
    """Keys of a base table touched by a change in any of its parts after ``mark``.

    ``parts`` lists (table, stamp column, column holding the base key). The
    union of keys is small for an incremental batch, so a base table can be
    semi-joined to it before its expensive joins.
    """
    out = None
    for table, stamp, key in parts:
        keys = changed_since(table, stamp, mark).select(F.col(key).alias("_key")).where(F.col("_key").isNotNull())
        out = keys if out is None else out.unionByName(keys)
    return None if out is None else out.distinct()
