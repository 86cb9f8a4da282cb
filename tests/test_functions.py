from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_days
from starmart.functions.decimals import ratio
from starmart.operators.incremental import changed_since, latest_per_key
from starmart.plans.measures import allocate_header_amounts, line_measures
from starmart.schemas import conform


def test_calendar_attributes(spark):
    rows = {r["full_date"]: r for r in calendar_days(spark, date(2011, 1, 1), date(2012, 12, 31)).collect()}
    assert len(rows) == 731
    first, last = rows[date(2011, 1, 1)], rows[date(2012, 12, 31)]
    assert (first["quarter"], first["iso_week"], first["day_name"], first["is_weekend"]) == (1, 52, "Sábado", True)
    assert (last["quarter"], last["iso_week"], last["day_name"], last["is_weekend"]) == (4, 1, "Segunda", False)
    assert first["month_name"] == "Janeiro" and rows[date(2011, 3, 1)]["month_name"] == "Março"
    assert first["date_sk"] == 20110101


def test_calendar_reversed_range_is_empty(spark):
    assert calendar_days(spark, date(2012, 1, 2), date(2012, 1, 1)).count() == 0


def test_mark_is_strict_and_zone_free(spark):
    df = spark.createDataFrame(
        [(1, "2013-01-01 23:59:59"), (2, "2013-01-02 00:00:00"), (3, "2013-01-02 00:00:01"), (4, None)],
        "id int, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r["id"] for r in changed_since(df, "ts", datetime(2013, 1, 2)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    assert got == [3]


def test_latest_per_key_ranks_null_lowest_and_collapses_repeats(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, "2013-01-01 00:00:00", "b"), (1, "2013-01-01 00:00:00", "b"),
         (2, None, "c"), (2, None, "c")], "k int, modified_at string, v string",
    ).withColumn("modified_at", F.col("modified_at").cast("timestamp_ntz"))
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k").collect()}
    assert got == {1: "b", 2: "c"}


def test_line_measures_and_allocation_hand_case(spark):
    df = spark.createDataFrame(
        [(2, Decimal("100.0000"), Decimal("180.000000"), Decimal("60.0000"), Decimal("900.0000"),
          Decimal("45.0000"), Decimal("72.0000")),
         (1, Decimal("0.0000"), Decimal("0.000000"), Decimal("5.0000"), Decimal("0.0000"),
          Decimal("3.0000"), Decimal("1.0000"))],
        "quantity int, unit_price decimal(19,4), line_total decimal(19,6), standard_cost decimal(19,4), "
        "subtotal decimal(19,4), freight decimal(19,4), tax decimal(19,4)")
    rows = allocate_header_amounts(line_measures(df)).collect()
    a, zero = rows
    assert (a["gross_revenue"], a["total_cost"], a["gross_profit"], a["margin"]) == (
        Decimal("200.0000"), Decimal("120.0000"), Decimal("60.0000"), Decimal("0.3333"))
    assert (a["freight"], a["tax"]) == (Decimal("9.0000"), Decimal("14.4000"))
    assert zero["margin"] == Decimal("0.0000") and zero["freight"] is None and zero["tax"] is None
    assert zero["gross_profit"] == Decimal("-5.0000")


def test_ratio_rounds_half_away_from_zero_and_guards_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.0000"), Decimal("8.0000")), (Decimal("-1.0000"), Decimal("8.0000")),
         (Decimal("5.0000"), Decimal("0.0000")), (Decimal("1.0000"), None)],
        "n decimal(29,4), d decimal(29,4)")
    got = [r[0] for r in df.select(ratio("n", "d", 2, factor=100)).collect()]
    assert got == [Decimal("12.50"), Decimal("-12.50"), None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_a_value_that_does_not_fit_its_type_fails_the_job(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        good = spark.sql("select 1L as promotion_sk, '0.25' as discount_rate")
        assert str(conform(good, "dim_promotion").first()["discount_rate"]).startswith("0.25")
        with pytest.raises(Exception, match="cannot hold"):
            conform(spark.sql("select 1L as promotion_sk, '123456789' as discount_rate"), "dim_promotion").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
