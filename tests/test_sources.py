import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.schemas import conform
from starmart.sources.tables import SchemaMismatch, read_source, read_sources, scan_summary


def test_declared_layout_is_enforced(spark, scratch):
    # A made-up order_line extract whose quantity is stored as bigint instead of int.
    rows = spark.range(3).select(
        F.col("id").alias("line_id"), F.col("id").alias("order_id"), F.col("id").alias("product_id"),
        F.col("id").alias("offer_id"), F.col("id").alias("quantity"),
        F.lit(Decimal("1.0000")).cast("decimal(19,4)").alias("unit_price"),
        F.lit(Decimal("0.0000")).cast("decimal(19,4)").alias("unit_price_discount"),
        F.lit(Decimal("1.000000")).cast("decimal(19,6)").alias("line_total"),
        F.lit(None).cast("string").alias("carrier_tracking"),
        F.lit("2013-01-01 00:00:00").cast("timestamp_ntz").alias("modified_at"))
    rows.write.parquet(os.path.join(scratch, "order_line.parquet"))
    with pytest.raises(SchemaMismatch, match="quantity is bigint"):
        read_source(spark, scratch, "order_line")


def test_scan_summary_counts_repeats(spark, data_dir):
    sources = read_sources(spark, os.path.join(data_dir, "sf0.001"), ("order_line", "territory"))
    got = {r["table_name"]: r for r in scan_summary(sources).collect()}
    lines = sources["order_line"]
    assert got["order_line"]["rows"] == lines.count()
    assert got["order_line"]["distinct_rows"] == lines.distinct().count()
    assert got["order_line"]["keys"] == lines.select("line_id").distinct().count()


def test_conform_refuses_a_value_that_does_not_fit(spark):
    wide = spark.createDataFrame([(1, Decimal("12.3456"))], "promotion_id bigint, discount_rate decimal(7,4)")
    with pytest.raises(Exception):
        conform(wide, "dim_promotion").collect()
    fits = spark.createDataFrame([(1, Decimal("0.1500"))], "promotion_id bigint, discount_rate decimal(7,4)")
    row = conform(fits, "dim_promotion", {"min_qty": 0}).first()
    assert row["discount_rate"] == Decimal("0.1500") and row["min_qty"] == 0 and row["promotion_sk"] is None
