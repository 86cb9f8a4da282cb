"""All ten KPI reports, stored side by side, as a job scheduled after each load.

The fact is read once, into a rollup that keeps what the reports tell apart: sums per order with its
day, customer, salesperson, territory and promotion, and sums per product version. As the order ids
stay, distinct orders come out exact. Reports are computed from the stored rollup, a few at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import kpis

ORDER_KEYS = ["order_id", "date_sk", "customer_sk", "salesperson_sk", "territory_sk", "promotion_sk"]
MEASURES = ["quantity", "gross_revenue", "net_revenue", "total_cost", "gross_profit"]

# Reports that read the sums per product version; the others read those per order.
PRODUCT_REPORTS = ("kpi_category_margin", "kpi_top_products")

# Reports computed at the same time.
AT_ONCE = 5


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Sums of the measures and the number of ``lines``, ``per`` order and per product version."""
    sums = [F.sum(c).alias(c) for c in MEASURES]
    return fact.groupingSets([ORDER_KEYS, ["product_sk"]], *ORDER_KEYS, "product_sk").agg(
        *sums, F.count(F.lit(1)).alias("lines"),
        F.when(F.grouping("product_sk") == 0, "product").otherwise("order").alias("per"))


def run_report_suite(spark: SparkSession, star: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write the rollup and the ten reports under ``out_root/run=<id>/``; returns (report, path, rows) per report."""
    run = f"{out_root.rstrip('/')}/run={uuid.uuid4().hex[:12]}"
    rollup = sales_rollup(star["fact_sales"])
    rollup.write.mode("errorifexists").partitionBy("per").parquet(f"{run}/rollup")
    rollup = spark.read.schema(rollup.schema).parquet(f"{run}/rollup")
    of_orders, of_products = (kpis.report_views(dict(star) | {"fact_sales": rollup.where(F.col("per") == x)}) for x in ("order", "product"))
    reports = {name: of_products[name] if name in PRODUCT_REPORTS else build for name, build in of_orders.items()}

    def write(name: str) -> DataFrame:
        report = reports[name]()
        report.write.mode("errorifexists").parquet(f"{run}/{name}")
        return spark.read.schema(report.schema).parquet(f"{run}/{name}")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        stored = dict(zip(reports, pool.map(inheritable_thread_target(spark)(write), reports)))
    parts = [report.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(name).alias("report"), F.lit(f"{run}/{name}").alias("path"), "rows") for name, report in stored.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
