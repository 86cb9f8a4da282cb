import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.config import HISTORY_CUT, HISTORY_FIRST_LOAD_TS, PROCESS_FACT, STANDARD_CALENDAR, STANDARD_LOAD_TS
from starmart.plans import kpis
from starmart.plans.extract import latest_sales_lines
from starmart.plans.load import LoadStopped, incremental_warehouse_load, warehouse_tables
from starmart.sources.tables import read_sources, sources_as_of
from starmart.sources.warehouse import Warehouse


def _files(folder):
    out = {}
    for root, _dirs, files in os.walk(folder):
        for name in files:
            if name.endswith(".parquet"):
                out.setdefault(os.path.basename(root), set()).add(name)
    return out


def test_two_step_history_load(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.001")
    sources = read_sources(spark, sf)
    incremental_warehouse_load(spark, sources_as_of(sources, HISTORY_CUT), scratch, HISTORY_FIRST_LOAD_TS,
                               STANDARD_CALENDAR)
    wh = Warehouse(spark, scratch)
    first = warehouse_tables(wh)
    fact_dir = wh.table_path("fact_sales", wh.state()["fato_vendas"]["table_run"])
    files_before = _files(fact_dir)
    keys_before = {(r["product_id"], r["changed_at"]): r["product_sk"] for r in first["dim_product"].collect()}
    kept_cols = ["customer_sk", "product_sk", "date_sk", "discount", "standard_cost", "freight", "tax", "loaded_at"]
    first_loaded = {r["line_id"]: tuple(r[c] for c in kept_cols) for r in first["fact_sales"].collect()}
    incremental_warehouse_load(spark, sources, scratch, STANDARD_LOAD_TS, STANDARD_CALENDAR)
    star = warehouse_tables(wh)

    for table, nk in [("dim_product", "product_id"), ("dim_customer", "customer_id"),
                      ("dim_salesperson", "salesperson_id")]:
        dim = star[table]
        assert dim.where("is_current").groupBy(nk).count().where("count > 1").count() == 0
        assert dim.select(nk).distinct().count() == dim.where("is_current").count()

    products = {(r["product_id"], r["changed_at"]): r["product_sk"] for r in star["dim_product"].collect()}
    assert all(products[k] == v for k, v in keys_before.items())
    new_keys = [v for k, v in products.items() if k not in keys_before]
    assert new_keys and min(new_keys) > max(keys_before.values())

    fact = star["fact_sales"]
    assert fact.groupBy("line_id").count().where("count > 1").count() == 0
    rewritten = {r["order_month"].strftime("order_month=%Y-%m-%d")
                 for r in fact.where(F.col("updated_at") >= F.lit("2017-01-01").cast("timestamp_ntz"))
                 .select("order_month").distinct().collect()}
    files_after = {}
    for name in fact.inputFiles():
        folder, file = name.split("/")[-2:]
        files_after.setdefault(folder, set()).add(file)
    for month, names in files_before.items():
        if month not in rewritten:
            assert files_after[month] == names

    # Updated lines keep their first-loaded keys, discount and cost.
    updated = fact.where(F.col("updated_at") > F.col("loaded_at")).collect()
    assert updated
    for r in updated:
        assert tuple(r[c] for c in kept_cols) == first_loaded[r["line_id"]]


def test_stop_before_the_control_row_changes_nothing(spark, data_dir, scratch):
    sources = read_sources(spark, os.path.join(data_dir, "sf0.001"))
    incremental_warehouse_load(spark, sources_as_of(sources, HISTORY_CUT), scratch, HISTORY_FIRST_LOAD_TS,
                               STANDARD_CALENDAR)
    wh = Warehouse(spark, scratch)
    before, rows = wh.state()[PROCESS_FACT], sorted(wh.fact().collect(), key=str)

    def stop(process):
        if process == PROCESS_FACT:
            raise LoadStopped(process)

    with pytest.raises(LoadStopped):
        incremental_warehouse_load(spark, sources, scratch, STANDARD_LOAD_TS, STANDARD_CALENDAR, on_publish=stop)
    assert wh.state()[PROCESS_FACT] == before and sorted(wh.fact().collect(), key=str) == rows
    assert os.listdir(f"{scratch}/_staging/fact_sales") == []  # a stopped load leaves no staged copies
    incremental_warehouse_load(spark, sources, scratch, STANDARD_LOAD_TS, STANDARD_CALENDAR)
    after, lines = wh.state()[PROCESS_FACT], wh.fact().count()
    assert after["rows_inserted"] == lines > len(rows)


def test_calendar_spans_the_orders_and_keeps_its_days(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    days = {r["date"]: r["date_sk"] for r in jobs.calendar_dimension(spark, sf).collect()}
    again = jobs.calendar_dimension(spark, sf)
    assert {r["date"]: r["date_sk"] for r in again.collect()} == days and again.count() == len(days)
    ends = read_sources(spark, sf)["order_header"].agg(F.to_date(F.min("order_date")), F.to_date(F.max("order_date")))
    assert (min(days), max(days)) == tuple(ends.first()) and len(days) == (max(days) - min(days)).days + 1


def test_a_wider_span_extends_the_stored_calendar(spark, data_dir, scratch):
    headers = read_sources(spark, os.path.join(data_dir, "sf0.001"), ("order_header",))["order_header"]
    found = []
    for last in ("2012-03-10", "2013-01-20"):
        headers.where(F.col("order_date") < last).write.mode("overwrite").parquet(f"{scratch}/order_header.parquet")
        found.append({r["date"]: r for r in jobs.calendar_dimension(spark, scratch).collect()})
    narrow, wide = found
    assert len(narrow) < len(wide) == (max(wide) - min(wide)).days + 1
    assert all(wide[day] == row for day, row in narrow.items())


def test_accepted_plus_rejected_equals_extracted(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    extracted = latest_sales_lines(read_sources(spark, sf), datetime(1900, 1, 1)).count()
    wh = jobs.standard_warehouse(spark, sf)
    assert wh.fact().count() + wh.rejects().count() == extracted


def test_rerun_after_stop_equals_a_clean_load(spark, data_dir):
    rows = jobs.rerun_after_stop(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert len(rows) == 7 and all(r["same_as_clean"] for r in rows)


def test_report_totals_agree(spark, data_dir):
    row = jobs.revenue_total_consistency(spark, os.path.join(data_dir, "sf0.001")).first()
    assert row["consistent"]


def test_new_tables_are_empty_by_plan(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create()
    stored = wh.fact().select("line_id", "sale_sk")
    plan = spark.range(5).toDF("line_id").join(stored, "line_id", "left")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_kpi_plans_stay_in_the_jvm(spark, data_dir):
    star = warehouse_tables(jobs.standard_warehouse(spark, os.path.join(data_dir, "sf0.001")))
    for name in kpis.report_views(star):
        plan = kpis.report(star, name)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
