"""Physical plan shape: filters reach the scan, scans read only needed columns, hot keys are combined early."""

import os
import re
from datetime import datetime

from starmart import jobs
from starmart.config import FLOOR_MARK
from starmart.operators.incremental import changed_since, latest_per_key
from starmart.plans import kpis
from starmart.plans.extract import changed_line_pairs, latest_of_lines, latest_of_orders
from starmart.plans.load import warehouse_tables
from starmart.sources.tables import read_sources


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_filter_is_pushed_to_the_scan(spark, data_dir):
    lines = read_sources(spark, os.path.join(data_dir, "sf0.001"), ("order_line",))["order_line"]
    plan = _plan(changed_since(lines, "modified_at", datetime(2013, 6, 30)))
    assert re.search(r"PushedFilters: \[IsNotNull\(modified_at\), GreaterThan\(modified_at", plan)


def test_latest_row_is_a_partial_aggregate_not_a_window(spark, data_dir):
    lines = read_sources(spark, os.path.join(data_dir, "sf0.001"), ("order_line",))["order_line"]
    plan = _plan(latest_per_key(lines, "line_id"))
    assert "partial_max" in plan and "Window" not in plan


def test_reports_read_only_the_fact_columns_they_use(spark, data_dir):
    star = warehouse_tables(jobs.standard_warehouse(spark, os.path.join(data_dir, "sf0.001")))
    plan = _plan(kpis.report(star, "kpi_monthly_revenue"))
    fact_scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "net_revenue" in line]
    assert fact_scans
    for scan in fact_scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert "freight" not in schema and "customer_sk" not in schema


def test_latest_row_reads_no_column_after_the_last_one_needed(spark, data_dir):
    plan = _plan(jobs.line_measures(spark, os.path.join(data_dir, "sf0.001")))
    assert "unit_price_discount" in plan and "carrier_tracking" not in plan


def test_product_reports_sum_before_they_join(spark, data_dir):
    star = warehouse_tables(jobs.standard_warehouse(spark, os.path.join(data_dir, "sf0.001")))
    for name in ("kpi_category_margin", "kpi_top_products"):
        plan = _plan(kpis.report(star, name))
        join = next(line for line in plan.split("\n") if "Join" in line)
        assert "partial_sum" in plan[plan.index(join):]


def test_order_lines_are_shuffled_once_to_find_repeats_and_headers(spark, data_dir):
    pairs = changed_line_pairs(read_sources(spark, os.path.join(data_dir, "sf0.001")), FLOOR_MARK)
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(pairs))
    assert dealt and all("," not in keys for keys in dealt)


def test_latest_lines_are_found_where_their_headers_were_joined(spark, data_dir):
    pairs = changed_line_pairs(read_sources(spark, os.path.join(data_dir, "sf0.001")), FLOOR_MARK)
    plan = _plan(latest_of_orders(pairs))
    assert not re.search(r"hashpartitioning\(line_id|hashpartitioning\(order_id#\d+L, line_id", plan)


def test_a_line_that_moved_to_another_order_counts_once(spark):
    day = [datetime(2013, 1, x) for x in range(1, 5)]
    pairs = spark.createDataFrame(
        [(1, 10, day[0], day[0], 5), (1, 10, day[1], day[0], 6), (1, 11, day[2], day[0], 7), (2, 10, None, day[3], 8), (2, 10, day[0], day[0], 9)],
        "line_id long, order_id long, line_modified_at timestamp_ntz, header_modified_at timestamp_ntz, quantity int")
    found = latest_of_orders(pairs)
    assert {(x.line_id, x.order_id, x.quantity, x.extracted_rows) for x in found.collect()} == {(1, 10, 6, 2), (1, 11, 7, 1), (2, 10, 9, 2)}
    assert {(x.line_id, x.order_id, x.quantity) for x in latest_of_lines(found).collect()} == {(1, 11, 7), (2, 10, 9)}
