"""Repairs of the stored fact, and the reports on what a load read and refused."""

import os
from datetime import date

from pyspark.sql import functions as F

from starmart import jobs
from starmart.config import PROCESS_FACT, STANDARD_LOAD_TS
from starmart.plans.extract import extract_customer, extract_sales_lines
from starmart.plans.load import incremental_warehouse_load
from starmart.sources.tables import read_sources


def _rows(df):
    return sorted(df.collect(), key=str)


def test_the_log_holds_what_the_second_load_extracted(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    rows = jobs.incremental_load_delta(spark, sf).collect()
    assert {r["process"] for r in rows} == {"dim_territory", "dim_promotion", "dim_product", "dim_customer", "dim_salesperson", "fact_sales"}
    assert all(r["changed_at"] > r["mark"] for r in rows)
    sources = read_sources(spark, sf)
    for process, extract, key in (("dim_customer", extract_customer, "customer_id"), ("fact_sales", extract_sales_lines, "line_id")):
        found = {r["natural_key"]: (r["extracted_rows"], r["changed_at"]) for r in rows if r["process"] == process}
        mark = next(r["mark"] for r in rows if r["process"] == process)
        wanted = extract(sources, mark).groupBy(key).agg(F.count("*"), F.max("changed_at")).collect()
        assert found == {r[0]: (r[1], r[2]) for r in wanted}


def test_rejects_and_accepted_lines_are_all_that_was_extracted(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    rejects = jobs.fact_rejects_report(spark, sf).collect()
    wh = jobs.history_warehouse(spark, sf)
    extracted = {r["natural_key"] for r in jobs.incremental_load_delta(spark, sf).collect() if r["process"] == "fact_sales"}
    loaded = {r["line_id"] for r in wh.fact().where(F.col("updated_at") >= F.lit(STANDARD_LOAD_TS)).collect()}
    refused = {r["line_id"] for r in rejects}
    assert len(refused) == len(rejects) > 0 and not refused & loaded and refused | loaded == extracted
    assert {r["retry_after"] for r in rejects} == {wh.state()[PROCESS_FACT]["mark"]}
