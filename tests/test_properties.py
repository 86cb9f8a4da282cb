"""Property tests: the set-based merges agree with simple row-by-row models."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.merge import change_counts, insert_missing, scd2_merge
from starmart.schemas import empty
from starmart.sources.warehouse import Warehouse

BASE = datetime(2013, 1, 1)

batches = st.lists(
    st.lists(st.tuples(st.integers(1, 4), st.integers(0, 50), st.sampled_from(["a", "b", None])),
             min_size=0, max_size=6, unique_by=lambda r: (r[0], r[1])),
    min_size=1, max_size=3)


def _row_by_row(batches_in):
    """Apply each batch one row at a time in stamp order: close the current version, open a new one."""
    versions = []
    for n, batch in enumerate(batches_in):
        load_day = date(2014, 1, 1) + timedelta(days=n)
        for key, minute, name in sorted(batch, key=lambda r: (r[0], r[1], (r[2] is not None, r[2] or ""))):
            for v in versions:
                if v["key"] == key and v["is_current"]:
                    v["is_current"], v["valid_to"] = False, load_day
            versions.append({"key": key, "stamp": BASE + timedelta(minutes=minute), "name": name,
                             "valid_from": load_day, "valid_to": None, "is_current": True})
    return sorted((v["key"], v["stamp"], v["name"], v["valid_to"], v["is_current"]) for v in versions)


@settings(max_examples=8, deadline=None)
@given(batches)
def test_scd2_equals_row_by_row_model(spark, batches_in):
    # Batches are ordered in time: later batches carry later stamps.
    shifted = [[(k, m + 100 * i, name) for k, m, name in b] for i, b in enumerate(batches_in)]
    target = empty(spark, "dim_salesperson")
    max_sk = 0
    for n, batch in enumerate(shifted):
        load_day = date(2014, 1, 1) + timedelta(days=n)
        rows = [(k, BASE + timedelta(minutes=m), name) for k, m, name in batch]
        df = spark.createDataFrame(rows, "salesperson_id bigint, changed_at timestamp_ntz, full_name string")
        merged = scd2_merge(target, df, "salesperson_id", "salesperson_sk", ["changed_at", "full_name"],
                            load_day, F.lit(load_day.isoformat()).cast("date"), max_sk)
        target = spark.createDataFrame(merged.drop("_change").collect(), empty(spark, "dim_salesperson").schema)
        max_sk = target.agg(F.max("salesperson_sk")).first()[0] or 0
    got = sorted((r["salesperson_id"], r["changed_at"], r["full_name"], r["valid_to"], r["is_current"])
                 for r in target.collect())
    assert got == _row_by_row(shifted)
    sks = [r["salesperson_sk"] for r in target.collect()]
    assert len(set(sks)) == len(sks) and all(s > 0 for s in sks)


def test_insert_missing_leaves_existing_rows(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    batch = spark.createDataFrame([(1, "new"), (2, "two")], "k int, v string")
    merged = insert_missing(target, batch, "k")
    assert sorted((r["k"], r["v"], r["_change"]) for r in merged.collect()) == [(1, "old", "kept"), (2, "two", "new")]
    counts = merged.agg(*change_counts(merged)).first()
    assert (counts["inserted"], counts["updated"]) == (1, 0)


def test_reset_points_every_process_at_empty_tables(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.create()
    wh.append_control("dim_produto", last_run_at=datetime(2017, 1, 1), mark=datetime(2016, 1, 1), rows_inserted=5,
                      rows_updated=1, status="OK", message=None, run_id="r", table_run="created", max_sk=5)
    wh.reset()
    state = wh.state()
    assert {s["mark"] for s in state.values()} == {datetime(1900, 1, 1)}
    assert all(s["rows_inserted"] == 0 for s in state.values())
    assert wh.read("dim_product").count() == 0 and wh.fact().count() == 0
