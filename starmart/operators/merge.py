"""Set-based merges: insert-if-absent, type 1 upsert and type 2 history.

Parquet tables take no MERGE or UPDATE, so each merge is a pure function
(target, batch) -> new target. The result carries a ``_change`` column
('kept', 'updated', 'closed' or 'new') from which the writer counts inserted
and updated rows while it writes; the column is dropped before storage.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys


def insert_missing(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Add the batch rows whose key the target lacks; existing rows stay as they are."""
    new = batch.join(target.select(key), key, "left_anti").withColumn("_change", F.lit("new"))
    return target.withColumn("_change", F.lit("kept")).unionByName(new)


def upsert(target: DataFrame, batch: DataFrame, key: str, sk: str, update_cols: list[str],
           start_after: int, touched: dict[str, Column] | None = None, folder: str | None = None,
           complete: Callable[[DataFrame], DataFrame] | None = None, known: Column | None = None) -> DataFrame:
    """Type 1 merge of ``batch`` (one row per key) into ``target``.

    A key already in the target takes the batch's value for each of
    ``update_cols`` (a null overwrites too: the choice follows presence in the
    batch, not ``coalesce``), keeps every other column and its surrogate key.
    A new key is inserted whole with a fresh surrogate key after
    ``start_after``. ``touched`` gives extra column values for updated rows,
    such as an update time. New rows are numbered in ``folder`` in the order of their key (see
    ``assign_keys``), unless the batch brings surrogate keys for them. ``complete`` adds the columns that
    follow from others of a row; it is applied last, so that there is less to shuffle before.
    ``known`` tells the batch rows whose key the target has, if the caller has looked them up already.
    """
    touched = touched or {}
    complete = complete or (lambda rows: rows)
    incoming = complete(batch if known is None else batch.where(known)).select(
        F.col(key),
        *[F.col(c).alias(f"_new_{c}") for c in update_cols],
        F.lit(True).alias("_in_batch"),
    )
    hit = F.coalesce(F.col("_in_batch"), F.lit(False))
    existing = target.join(incoming, key, "left")
    out_cols = []
    for c in target.columns:
        if c in update_cols:
            out_cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c in touched:
            out_cols.append(F.when(hit, touched[c]).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    kept = existing.select(*out_cols, F.when(hit, F.lit("updated")).otherwise(F.lit("kept")).alias("_change"))
    fresh = batch.join(target.select(key), key, "left_anti") if known is None else batch.where(~known)
    fresh = complete(fresh if sk in batch.columns else assign_keys(fresh, sk, [key], start_after, folder))
    fresh = fresh.select(*[F.col(c) if c in fresh.columns else F.lit(None).alias(c) for c in target.columns])
    fresh = fresh.select(*[fresh[c].cast(target.schema[c].dataType).alias(c) for c in target.columns],
                         F.lit("new").alias("_change"))
    return kept.unionByName(fresh)


def scd2_merge(target: DataFrame, batch: DataFrame, key: str, sk: str, order: list[str],
               load_date: date, valid_from: Column, start_after: int, folder: str | None = None) -> DataFrame:
    """Type 2 merge: close the current versions of the batch's keys and add every batch row.

    ``batch`` holds one row per new version, with the dimension's attributes
    and its change stamp ``changed_at``; ``order`` ranks the versions of a key
    (stamp first, then attributes and tie-breakers). The current version of
    each touched key is closed at ``load_date``. Among a key's batch rows the
    greatest in ``order`` becomes current with a null end date; the others
    are closed at ``load_date``. Nothing compares attributes with the old
    version: every extracted row opens a version.

    The batch is numbered in ``folder`` first, by key and ``order`` (see ``assign_keys``), and all steps
    read it from there. So a key's latest row is the one with its greatest number, an aggregate that
    Spark combines on the map side: a key with many versions is not ranked inside one task.
    """
    batch = assign_keys(batch, sk, [key] + order, start_after, folder)
    load_day = F.lit(load_date.isoformat()).cast("date")
    last = batch.groupBy(key).agg(F.max(sk).alias("_last"))
    versions = batch.join(last, key).withColumn("_top", F.col(sk) == F.col("_last"))
    versions = versions.withColumn("valid_from", valid_from) \
        .withColumn("valid_to", F.when(F.col("_top"), F.lit(None).cast("date")).otherwise(load_day)) \
        .withColumn("is_current", F.col("_top"))
    versions = versions.select(
        *[versions[c].cast(target.schema[c].dataType).alias(c) if c in versions.columns
          else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns],
        F.lit("new").alias("_change"),
    )
    touched_keys = batch.select(key).distinct().withColumn("_touched", F.lit(True))
    hit = F.coalesce(F.col("_touched"), F.lit(False)) & F.col("is_current")
    old = target.join(touched_keys, key, "left")
    old = old.select(
        *[
            F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.when(hit, load_day).otherwise(F.col(c)).alias(c) if c == "valid_to"
            else F.col(c)
            for c in target.columns
        ],
        F.when(hit, F.lit("closed")).otherwise(F.lit("kept")).alias("_change"),
    )
    return old.unionByName(versions)


def change_counts(merged: DataFrame) -> list[Column]:
    """Aggregates giving (inserted, updated) of a merge result.

    Inserted rows are new rows; updated rows are rows changed in place,
    closed versions and new versions that arrived already superseded.
    """
    is_current = F.col("is_current") if "is_current" in merged.columns else F.lit(True)
    return [
        F.count_if(F.col("_change") == "new").alias("inserted"),
        F.count_if(
            F.col("_change").isin("updated", "closed") | ((F.col("_change") == "new") & ~is_current)
        ).alias("updated"),
    ]
