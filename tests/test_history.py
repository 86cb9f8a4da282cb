"""Changes to the stored history, dimensions in buckets, and revenue restated by later loads."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from starmart import jobs
from starmart.config import HISTORY_CUT, HISTORY_FIRST_LOAD_TS, PROCESS_CUSTOMER, STANDARD_CALENDAR, STANDARD_LOAD_TS
from starmart.plans import load
from starmart.sources.tables import read_sources, sources_as_of
from starmart.sources.warehouse import Warehouse


def test_restated_months_add_up(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    wh = jobs.history_warehouse(spark, sf)
    before, after = ({r["line_id"]: r for r in wh.fact(s).collect()} for s in (wh.state(until=HISTORY_FIRST_LOAD_TS), wh.state()))
    rows = jobs.revenue_restatement(spark, sf).collect()
    assert {r["order_month"] for r in rows} == {r["order_month"] for r in before.values()}
    for row in rows:
        now = {k: r["net_revenue"] for k, r in after.items() if r["order_month"] == row["order_month"]}
        was = {k: r["net_revenue"] for k, r in before.items() if r["order_month"] == row["order_month"]}
        late, changed = now.keys() - was.keys(), {k for k in was if now[k] != was[k]}
        assert tuple(row)[1:] == (sum(was.values()), len(late), sum(now[k] for k in late), len(changed),
                                  sum(now[k] - was[k] for k in changed), sum(now.values()))
    assert any(r["late_lines"] for r in rows) and any(r["corrected_lines"] for r in rows)


def test_a_small_batch_writes_only_the_buckets_of_its_keys(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(load, "ROWS_PER_BUCKET", 20)
    sources = sources_as_of(read_sources(spark, os.path.join(data_dir, "sf0.001")), HISTORY_CUT)

    def run(sources, at):
        load.incremental_warehouse_load(spark, sources, scratch, at, STANDARD_CALENDAR, processes=(PROCESS_CUSTOMER,))
        wh = Warehouse(spark, scratch)
        return wh.read("dim_customer").collect(), {r["bucket"]: r["written"] for r in wh.buckets("dim_customer", wh.state()[PROCESS_CUSTOMER]["table_run"])}

    first, buckets = run(sources, HISTORY_FIRST_LOAD_TS)
    assert len(buckets) > 8 and len(set(buckets.values())) == 1
    customer = first[0]["customer_id"]
    touched = F.when(F.col("customer_id") == customer, F.lit(datetime(2016, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("modified_at"))
    second, later = run(dict(sources) | {"sales_customer": sources["sales_customer"].withColumn("modified_at", touched)}, STANDARD_LOAD_TS)
    assert later.keys() == buckets.keys() and sum(later[b] != buckets[b] for b in buckets) == 1
    assert set(r for r in first if r["customer_id"] != customer) == set(r for r in second if r["customer_id"] != customer)
    assert sum(r["is_current"] for r in second if r["customer_id"] == customer) == 1 and len(second) > len(first)
    # Growing past the limit deals all rows anew.
    monkeypatch.setattr(load, "ROWS_PER_BUCKET", 5)
    touched = F.when(F.col("customer_id") == customer, F.lit(datetime(2016, 2, 1)).cast("timestamp_ntz")).otherwise(F.col("modified_at"))
    third, dealt = run(dict(sources) | {"sales_customer": sources["sales_customer"].withColumn("modified_at", touched)}, datetime(2017, 1, 2))
    assert len(dealt) > len(later) and not set(later.values()) & set(dealt.values()) and len(third) > len(second)
