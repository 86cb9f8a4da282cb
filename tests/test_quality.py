"""Column rules on rows made up for the test, each of which breaks some."""

from starmart.operators.quality import check_columns


def test_every_broken_rule_is_counted(spark):
    territories = spark.createDataFrame(
        [(1, None, "BR", "x"), (2, None, "a country too long", "é" * 101), (3, "é" * 100, "BR", None), (4, "é" * 101, "0123456789 ", "x")],
        "territory_id bigint, territory string, country string, region_group string")
    found = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in check_columns(territories, "dim_territory").collect()}
    assert found == {("dim_territory", "territory", "null"): 2, ("dim_territory", "territory", "too_long"): 1,
                     ("dim_territory", "country", "too_long"): 2, ("dim_territory", "region_group", "too_long"): 1}
    offers = spark.createDataFrame([("x", "9.9999"), ("y", "10"), (None, None)], "description string, rate string") \
        .selectExpr("description", "null as discount_type", "null as category", "cast(rate as decimal(10,4)) as discount_rate")
    assert [(r["column_name"], r["rule"], r["violations"]) for r in check_columns(offers, "dim_promotion").collect()] == \
        [("discount_rate", "out_of_range", 1)]


def test_sound_rows_break_none(spark):
    rows = spark.createDataFrame([("a", "b", "c")], "territory string, country string, region_group string")
    assert check_columns(rows, "dim_territory").count() == 0
