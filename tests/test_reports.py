"""Jobs without reference SQL, checked against exact computations and round trips."""

import os

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import kpis
from starmart.plans.load import warehouse_tables
from starmart.plans.suite import sales_rollup


def test_approximate_counts_stay_within_five_percent(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    approx = {(r["year"], r["month"]): r for r in jobs.approx_monthly_order_counts(spark, sf).collect()}
    star = warehouse_tables(jobs.standard_warehouse(spark, sf))
    exact = (kpis.sales_view(star).join(star["dim_customer"].select("customer_sk", "customer_id"), "customer_sk")
             .groupBy("year", "month").agg(F.count_distinct("order_id").alias("orders"),
                                           F.count_distinct("customer_id").alias("customers"),
                                           F.sum("net_revenue").alias("revenue")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        a = approx[(r["year"], r["month"])]
        assert a["revenue"] == r["revenue"]
        assert abs(a["orders_estimate"] - r["orders"]) <= 0.05 * r["orders"]
        assert abs(a["customers_estimate"] - r["customers"]) <= 0.05 * r["customers"]


def test_report_suite_stores_each_report_unchanged(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    summary = {r["report"]: r for r in jobs.kpi_report_suite(spark, sf).collect()}
    star = warehouse_tables(jobs.standard_warehouse(spark, sf))
    assert set(summary) == set(kpis.report_views(star))
    for name, row in summary.items():
        stored = spark.read.parquet(row["path"])
        direct = kpis.report(star, name)
        assert stored.count() == row["rows"] == direct.count()
        assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_version_history_covers_every_day(spark, data_dir):
    rows = jobs.dimension_version_history(spark, os.path.join(data_dir, "sf0.001")).collect()
    keys = {}
    for row in rows:
        keys.setdefault((row.dimension, row.natural_key), []).append(row)
    assert {key[0] for key in keys} == {"dim_product", "dim_customer", "dim_salesperson"}
    assert any(len(versions) > 1 for versions in keys.values())
    for versions in keys.values():
        versions.sort(key=lambda row: row.version)
        assert [row.version for row in versions] == list(range(1, versions[0].versions + 1))
        assert [row.closed_on is None for row in versions] == [False] * (len(versions) - 1) + [True]
        assert sum(row.days_current for row in versions) == (jobs.HISTORY_AS_OF - versions[0].opened_on).days


def test_the_suite_scans_the_fact_once(spark, data_dir):
    star = warehouse_tables(jobs.standard_warehouse(spark, os.path.join(data_dir, "sf0.001")))
    plan = sales_rollup(star["fact_sales"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
