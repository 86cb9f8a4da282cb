from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.keys import assign_keys, number_stored, split_unresolved
from starmart.operators.merge import change_counts, scd2_merge, upsert
from starmart.schemas import empty
from starmart.session import setting


def _ts(df, *cols):
    for c in cols:
        df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return df


def test_scd2_closes_current_and_opens_every_batch_row(spark):
    target = spark.createDataFrame(
        [(1, 7, "A", date(2010, 1, 1), None, True, "2010-01-01 00:00:00")],
        "salesperson_sk bigint, salesperson_id bigint, full_name string, valid_from date, valid_to date, "
        "is_current boolean, changed_at string")
    target = _ts(target, "changed_at")
    target = empty(spark, "dim_salesperson").unionByName(target, allowMissingColumns=True)
    batch = _ts(spark.createDataFrame(
        [(7, "B", "2013-01-01 00:00:00"), (7, "C", "2013-02-01 00:00:00"), (8, "X", "2013-01-01 00:00:00")],
        "salesperson_id bigint, full_name string, changed_at string"), "changed_at")
    load_day = date(2013, 3, 1)
    merged = scd2_merge(target, batch, "salesperson_id", "salesperson_sk", ["changed_at", "full_name"],
                        load_day, F.lit(load_day.isoformat()).cast("date"), start_after=1)
    rows = {r["full_name"]: r for r in merged.collect()}
    assert not rows["A"]["is_current"] and rows["A"]["valid_to"] == load_day
    assert not rows["B"]["is_current"] and rows["B"]["valid_to"] == load_day
    assert rows["C"]["is_current"] and rows["C"]["valid_to"] is None
    assert rows["X"]["is_current"]
    counts = merged.agg(*change_counts(merged)).first()
    assert (counts["inserted"], counts["updated"]) == (3, 2)
    assert sorted(r["salesperson_sk"] for r in merged.collect()) == [1, 2, 3, 4]


def test_upsert_updates_only_named_columns_and_a_null_overwrites(spark):
    target = spark.createDataFrame(
        [(1, 10, "old", "type-a"), (2, 20, "keep", "type-b")],
        "promotion_sk bigint, promotion_id bigint, description string, discount_type string")
    batch = spark.createDataFrame(
        [(10, None, "type-z"), (30, "new", "type-c")], "promotion_id bigint, description string, discount_type string")
    merged = upsert(target, batch, "promotion_id", "promotion_sk", ["description"], start_after=2)
    rows = {r["promotion_id"]: r for r in merged.collect()}
    assert rows[10]["description"] is None and rows[10]["discount_type"] == "type-a" and rows[10]["promotion_sk"] == 1
    assert rows[20]["description"] == "keep"
    assert rows[30]["promotion_sk"] == 3 and rows[30]["discount_type"] == "type-c"


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 37 % 200003).alias("nk"), (F.col("id") % 3).alias("v"))
    one = assign_keys(base.repartition(1), "sk", ["nk", "v"], start_after=100)
    many = assign_keys(base.repartition(17, "v"), "sk", ["nk", "v"], start_after=100)
    a = {(r["nk"], r["v"]): r["sk"] for r in one.collect()}
    b = {(r["nk"], r["v"]): r["sk"] for r in many.collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 5101))


def test_rejects_take_the_first_missing_key(spark):
    df = spark.createDataFrame([(1, None, None, 1), (2, 1, None, 1), (3, 1, 1, None), (4, 1, 1, 1)],
                               "line_id int, date_sk int, product_sk int, customer_sk int")
    accepted, rejected = split_unresolved(df, [("date_sk", "date"), ("product_sk", "product"),
                                               ("customer_sk", "customer")])
    assert [r["line_id"] for r in accepted.collect()] == [4]
    assert {r["line_id"]: r["reason"] for r in rejected.collect()} == {1: "date", 2: "product", 3: "customer"}


def test_stored_rows_are_numbered_where_they_lie(spark, scratch):
    spark.range(0, 90, 1, 3).toDF("line_id").write.parquet(f"{scratch}/lines")
    lines = number_stored(spark.read.parquet(f"{scratch}/lines"), "sale_sk", 10)
    found = {r["line_id"]: r["sale_sk"] for r in lines.collect()}
    assert sorted(found.values()) == list(range(11, 101))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 100):
        assert {r["line_id"]: r["sale_sk"] for r in lines.where("line_id > 50").collect()} == {k: v for k, v in found.items() if k > 50}
    target = spark.createDataFrame([(1, 5, 7)], "sale_sk long, line_id long, quantity int")
    merged = upsert(target, lines.withColumn("quantity", F.lit(1)), "line_id", "sale_sk", ["quantity"], start_after=10)
    assert {r["line_id"]: r["sale_sk"] for r in merged.collect()} == found | {5: 1}
    assert "rangepartitioning" not in merged._jdf.queryExecution().executedPlan().toString()


def test_a_setting_is_put_back(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), setting(spark, name, 100):
        assert spark.conf.get(name).startswith("100")
        raise ValueError
    assert spark.conf.get(name) == before


def test_rows_known_to_be_stored_are_not_looked_up_again(spark):
    target = spark.createDataFrame([(1, 5, 7), (2, 6, 8)], "sale_sk long, line_id long, quantity int")
    batch = spark.createDataFrame([(9, 5, 1, True), (10, 7, 2, False)], "sale_sk long, line_id long, quantity int, held boolean")
    merged = upsert(target, batch, "line_id", "sale_sk", ["quantity"], start_after=8, known=F.col("held"))
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 5, 1, "updated"), (2, 6, 8, "kept"), (10, 7, 2, "new")]
    assert "LeftAnti" not in merged._jdf.queryExecution().optimizedPlan().toString()
