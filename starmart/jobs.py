"""Runnable jobs: each takes a Spark session and the folder of source tables.

A job reads the twelve source tables from ``source_dir`` and returns a
DataFrame. Jobs over a loaded warehouse first bring a warehouse in the
session's shared work folder (``spark.checkpoint.dir``) up to date with an
incremental load; a warehouse already loaded from the same sources at the
same load time is reused as it stands, because the load skips processes
already recorded. Two kinds of warehouse are used:

- the standard load: one run at 2017-01-01 over a 2011-2014 calendar;
- the history load: the sources as they stood at 2013-01-01 loaded on
  2013-01-02, then everything changed since loaded on 2017-01-01, which
  exercises version closing, fact updates and rejects.
"""

from __future__ import annotations

import threading
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import (
    FLOOR_MARK, HISTORY_CUT, HISTORY_FIRST_LOAD_TS, PROCESS_FACT, PROCESSES, STANDARD_CALENDAR,
    STANDARD_LOAD_TS, lasting_location, warehouse_location,
)
from starmart.functions.calendar import calendar_days
from starmart.functions.decimals import SUM
from starmart.functions.stamps import ntz
from starmart.operators.incremental import changed_since, latest_per_key
from starmart.operators.quality import check_columns as column_violations
from starmart.plans import analysis, extract, history, kpis, reports
from starmart.plans.load import (
    LoadStopped, incremental_warehouse_load as run_load, resolved_sales_lines, warehouse_tables,
)
from starmart.plans.measures import allocated, line_measures as add_line_measures
from starmart.plans.upkeep import backfill
from starmart.schemas import conform, DIMENSION_KEYS
from starmart.sources.tables import read_sources, scan_summary, sources_as_of
from starmart.sources.warehouse import path_exists, Warehouse

# Mark used by the change-scan jobs.
SCAN_MARK = datetime(2013, 1, 1)
LINE_SCAN_MARK = datetime(2013, 6, 30)

# Versions that are still current count their days up to this date.
HISTORY_AS_OF = date(2018, 1, 1)

# Order days that the backfill job reloads, and when it does.
BACKFILL_DAYS = (date(2012, 1, 1), date(2012, 12, 31))
BACKFILL_TS = datetime(2017, 1, 2)

# When the jobs that change the stored history run.
UPKEEP_TS = datetime(2017, 1, 2)

# Full years of sales behind the demand forecast.
FORECAST_FROM, FORECAST_YEARS = STANDARD_CALENDAR[0].year, STANDARD_CALENDAR[1].year - STANDARD_CALENDAR[0].year + 1

CALENDAR_COLUMNS = ("date_sk", "full_date", "year", "quarter", "month", "month_name", "iso_week", "day", "day_name",
                    "is_weekend")

_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


def _lock(root: str) -> threading.Lock:
    with _locks_guard:
        return _locks.setdefault(root, threading.Lock())


def standard_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of the standard load of ``source_dir``, loaded if needed."""
    root = warehouse_location(spark, source_dir, "standard")
    with _lock(root):
        run_load(spark, read_sources(spark, source_dir), root, STANDARD_LOAD_TS, STANDARD_CALENDAR)
    return Warehouse(spark, root)


def history_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse of the two-step history load of ``source_dir``, loaded if needed."""
    root = warehouse_location(spark, source_dir, "history")
    with _lock(root):
        _load_history(spark, source_dir, root)
    return Warehouse(spark, root)


def _load_history(spark: SparkSession, source_dir: str, root: str) -> None:
    sources = read_sources(spark, source_dir)
    run_load(spark, sources_as_of(sources, HISTORY_CUT), root, HISTORY_FIRST_LOAD_TS, STANDARD_CALENDAR)
    run_load(spark, sources, root, STANDARD_LOAD_TS, STANDARD_CALENDAR)


def _star(wh: Warehouse) -> dict[str, DataFrame]:
    return warehouse_tables(wh)


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored calendar of the days that the orders span; days it lacks are added."""
    headers = read_sources(spark, source_dir, ("order_header",))["order_header"]
    span = headers.agg(F.to_date(F.min("order_date")), F.to_date(F.max("order_date"))).first()
    days = calendar_days(spark, span[0] or date(2000, 1, 2), span[1] or date(2000, 1, 1))
    path = f"{lasting_location(spark, source_dir, 'calendar')}/dim_date"
    with _lock(path):
        if path_exists(spark, path):
            days = days.join(spark.read.parquet(path).select("full_date"), "full_date", "left_anti")
        days.select(*CALENDAR_COLUMNS).write.mode("append").parquet(path)
    stored = spark.read.schema(days.select(*CALENDAR_COLUMNS).schema).parquet(path)
    return stored.where(F.col("full_date").between(*[F.lit(x) for x in span])).select(
        "date_sk", F.col("full_date").alias("date"), "year", "quarter", "month", "month_name", "iso_week", "day",
        F.col("day_name").alias("weekday_name"), "is_weekend")


# ---------------------------------------------------------------- sources
def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct keys of every source table, read with its declared schema."""
    return scan_summary(read_sources(spark, source_dir))


def incremental_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines changed strictly after 2013-06-30, repeats kept."""
    return changed_since(read_sources(spark, source_dir, ("order_line",))["order_line"], "modified_at", LINE_SCAN_MARK)


def multi_table_change_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows changed after 2013-01-01 by themselves, their person or their store."""
    sources = read_sources(spark, source_dir, ("sales_customer", "person", "store"))
    return extract.stamped_customers(sources, SCAN_MARK).select("customer_id", "modified_at", "changed_at")


def latest_row_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current state of every order line."""
    return latest_per_key(read_sources(spark, source_dir, ("order_line",))["order_line"], "line_id")


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest special offers coerced to the promotion dimension's layout."""
    offers = read_sources(spark, source_dir, ("special_offer",))
    latest = latest_per_key(extract.extract_promotion(offers, FLOOR_MARK), "promotion_id")
    return conform(latest, "dim_promotion").select(
        "promotion_id", "description", "discount_type", "category", "discount_rate", "min_qty", "max_qty",
        "starts_at", "ends_at", "promotion_sk")


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-rule violations of the dimension rows a full load would publish."""
    sources = read_sources(spark, source_dir)
    rows = {
        "dim_product": extract.extract_product(sources, FLOOR_MARK),
        "dim_customer": extract.extract_customer(sources, FLOOR_MARK),
        "dim_salesperson": extract.extract_salesperson(sources, FLOOR_MARK),
        "dim_territory": latest_per_key(extract.extract_territory(sources, FLOOR_MARK), "territory_id"),
        "dim_promotion": latest_per_key(extract.extract_promotion(sources, FLOOR_MARK), "promotion_id"),
    }
    out = None
    for table, df in rows.items():
        part = column_violations(df, table)
        out = part if out is None else out.unionByName(part)
    return out


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source keys held by two or more rows, with row and distinct-row counts."""
    return reports.source_key_repeats(read_sources(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and values of every source reference."""
    return reports.source_orphans(read_sources(spark, source_dir))


# ---------------------------------------------------------------- extracts
def extract_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products changed after 2013-01-01 with subcategory and category names."""
    return extract.extract_product(read_sources(spark, source_dir), SCAN_MARK)


def extract_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers changed after 2013-01-01, flattened."""
    return extract.extract_customer(read_sources(spark, source_dir), SCAN_MARK)


def extract_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salespeople changed after 2013-01-01."""
    return extract.extract_salesperson(read_sources(spark, source_dir), SCAN_MARK)


def extract_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territories changed after 2013-01-01."""
    return extract.extract_territory(read_sources(spark, source_dir), SCAN_MARK)


def extract_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Special offers changed after 2013-01-01."""
    return extract.extract_promotion(read_sources(spark, source_dir), SCAN_MARK)


def extract_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line and header pairs changed after 2013-01-01, with product cost."""
    return extract.extract_sales_lines(read_sources(spark, source_dir), SCAN_MARK)


def line_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line measures of every line's current state with its product's current cost."""
    s = read_sources(spark, source_dir, ("order_line", "product"))
    lines = latest_per_key(s["order_line"], "line_id", columns=[
        "line_id", "product_id", "quantity", "unit_price", "unit_price_discount", "line_total"])
    costs = latest_per_key(s["product"], "product_id", columns=["product_id", "standard_cost"])
    return add_line_measures(lines.join(costs, "product_id", "inner")).select(
        "line_id", "gross_revenue", "net_revenue", "total_cost", "gross_profit", "margin")


def allocate_header_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current line's share of its current order header's freight and tax."""
    s = read_sources(spark, source_dir, ("order_line", "order_header"))
    lines = latest_per_key(s["order_line"], "line_id", columns=["line_id", "order_id", "line_total"])
    headers = latest_per_key(s["order_header"], "order_id", columns=["order_id", "subtotal", "freight", "tax"])
    j = lines.join(headers, "order_id", "inner")
    return j.select("line_id", "order_id", allocated("freight", "subtotal", "line_total").alias("freight"),
                    allocated("tax", "subtotal", "line_total").alias("tax"))


# ---------------------------------------------------------------- dimensions
def _scd2_out(dim: DataFrame, table: str, stamp_alias: str | None) -> DataFrame:
    cols = [c for c in dim.columns if c not in ("changed_at", "row_modified_at")]
    nk, sk = DIMENSION_KEYS[table]
    head = [nk] + ([F.col("changed_at").alias(stamp_alias)] if stamp_alias else [])
    rest = [c for c in cols if c not in (nk, sk)]
    return dim.select(*head, *rest, sk)


def scd2_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension's type 2 history after the standard load."""
    return _scd2_out(_star(standard_warehouse(spark, source_dir))["dim_product"], "dim_product", "modified_at")


def scd2_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension's type 2 history after the standard load."""
    return _scd2_out(_star(standard_warehouse(spark, source_dir))["dim_customer"], "dim_customer", None)


def scd2_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """The salesperson dimension's type 2 history after the standard load."""
    return _scd2_out(_star(standard_warehouse(spark, source_dir))["dim_salesperson"], "dim_salesperson", None)


def scd1_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The territory dimension after the standard load."""
    d = _star(standard_warehouse(spark, source_dir))["dim_territory"]
    return d.select("territory_id", "territory", "country", "region_group", "territory_sk")


def scd1_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """The promotion dimension after the history load: later changes touch only description and rate."""
    d = _star(history_warehouse(spark, source_dir))["dim_promotion"]
    return d.select("promotion_id", "description", "discount_type", "category", "discount_rate", "min_qty",
                    "max_qty", "starts_at", "ends_at", "promotion_sk")


def scd2_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salesperson versions after the history load, with their validity."""
    d = _star(history_warehouse(spark, source_dir))["dim_salesperson"]
    return d.select("salesperson_id", "changed_at", "valid_from", "valid_to", "is_current")


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version keys after the history load, with the batch that added each version."""
    d = _star(history_warehouse(spark, source_dir))["dim_product"]
    batch = F.when(F.col("changed_at") <= ntz(HISTORY_CUT), F.lit(1)).otherwise(F.lit(2))
    return d.select("product_id", F.col("changed_at").alias("modified_at"), "product_sk", batch.alias("batch"))


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every customer after the history load."""
    d = _star(history_warehouse(spark, source_dir))["dim_customer"]
    return d.where("is_current").select("customer_id", "full_name", "customer_type", "country", "valid_from")


def dimension_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions per product, customer and salesperson after the history load, with the days each was current."""
    first, second = (F.lit(x.date().isoformat()).cast("date") for x in (HISTORY_FIRST_LOAD_TS, STANDARD_LOAD_TS))
    return reports.version_history(_star(history_warehouse(spark, source_dir)), {
        # Products are valid from their sell start, so their change stamp tells the batch.
        "dim_product": F.when(F.col("changed_at") > ntz(HISTORY_CUT), second).otherwise(first),
        "dim_customer": F.col("valid_from"), "dim_salesperson": F.col("valid_from"),
    }, HISTORY_AS_OF)


# ---------------------------------------------------------------- fact
def resolve_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's natural keys that resolve against the standard load's dimensions; null otherwise."""
    wh = standard_warehouse(spark, source_dir)
    star = _star(wh)
    batch = extract.latest_sales_lines(read_sources(spark, source_dir), FLOOR_MARK)
    r = resolved_sales_lines(batch, star)

    def kept(nk: str, sk: str):
        return F.when(F.col(sk).isNotNull(), F.col(nk)).alias(nk)

    return r.select("line_id", kept("order_date", "date_sk"), kept("product_id", "product_sk"),
                    kept("customer_id", "customer_sk"), kept("salesperson_id", "salesperson_sk"),
                    kept("territory_id", "territory_sk"), kept("offer_id", "promotion_sk"))


def reject_unresolved_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the standard load rejected, with the first missing key as reason."""
    return standard_warehouse(spark, source_dir).rejects().select("line_id", "order_id", "reason")


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard load's fact with natural keys in place of surrogate keys."""
    f = reports.with_natural_keys(_star(standard_warehouse(spark, source_dir)))
    return f.select("line_id", "order_id", "order_date", "product_id", "customer_id", "salesperson_id",
                    "territory_id", "offer_id", "quantity", "unit_price", "discount", "standard_cost",
                    "gross_revenue", "net_revenue", "total_cost", "gross_profit", "margin", "freight", "tax")


def fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines after the history load, flagged when the second load updated them."""
    f = reports.with_natural_keys(_star(history_warehouse(spark, source_dir)))
    return f.select("line_id", "quantity", "net_revenue", "freight", "customer_id",
                    (F.col("updated_at") > F.col("loaded_at")).alias("updated"))


def two_batch_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after the history load, with the natural keys of the versions it points at."""
    f = reports.with_natural_keys(_star(history_warehouse(spark, source_dir)))
    return f.select("line_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
                    "net_revenue", "standard_cost", "discount")


def fact_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history load's fact after the order lines of 2012 are reloaded whole, a day after the last load."""
    root = warehouse_location(spark, source_dir, "backfill")
    with _lock(root):
        _load_history(spark, source_dir, root)
        backfill(Warehouse(spark, root), read_sources(spark, source_dir), *BACKFILL_DAYS, BACKFILL_TS)
    f = reports.with_natural_keys(_star(Warehouse(spark, root)))
    return f.select("line_id", "order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price", "discount",
                    "standard_cost", "net_revenue", "freight", "tax", (F.col("loaded_at") == ntz(BACKFILL_TS)).alias("backfilled"))


def fact_rejects_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that the second history load rejected, with reason, stamp and the stamp a retry needs to pass."""
    return reports.fact_rejects(history_warehouse(spark, source_dir))


def incremental_load_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and rows that each process of the second history load extracted: only what changed since the first."""
    return reports.extracted_rows(history_warehouse(spark, source_dir), HISTORY_FIRST_LOAD_TS)


def table_write_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders and revenue per order month of the stored, month-partitioned fact."""
    fact = _star(standard_warehouse(spark, source_dir))["fact_sales"]
    return fact.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("net_revenue").cast(SUM).alias("net_revenue"))


def fact_month_partition_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month of the history load's fact: lines, revenue, and whether the second load rewrote it."""
    fact = _star(history_warehouse(spark, source_dir))["fact_sales"]
    return fact.groupBy("order_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("net_revenue").cast(SUM).alias("net_revenue"),
        F.max(F.col("updated_at") >= ntz(STANDARD_LOAD_TS)).alias("rewritten"))


def unloaded_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source lines whose latest state the history load's fact lacks."""
    wh = history_warehouse(spark, source_dir)
    lines = read_sources(spark, source_dir, ("order_line",))["order_line"]
    return reports.unloaded_lines(lines, wh.fact())


# ---------------------------------------------------------------- control
def _control_out(state: DataFrame) -> DataFrame:
    return state.select("process", "mark", "rows_inserted", "rows_updated", "status", "last_run_at")


def incremental_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load control table after the standard load."""
    return _control_out(standard_warehouse(spark, source_dir).control_state())


def read_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each process's mark after the first history step, with 1900-01-01 when absent."""
    wh = history_warehouse(spark, source_dir)
    first = latest_per_key(wh.control().where(F.col("last_run_at") <= ntz(HISTORY_FIRST_LOAD_TS)), "process", "seq")
    wanted = spark.createDataFrame([(p,) for p in PROCESSES + ("dim_extra",)], "process string")
    return wanted.join(first.select("process", "mark"), "process", "left") \
        .select("process", F.coalesce("mark", ntz(FLOOR_MARK)).alias("mark"))


def advance_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each process's control state after the history load."""
    return history_warehouse(spark, source_dir).control_state().select(
        "process", "mark", "last_run_at", "rows_inserted", "rows_updated", "status")


def rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a load before the fact's control write, restart it, rerun a day later; compare with a clean load."""
    clean = _star(standard_warehouse(spark, source_dir))
    root = warehouse_location(spark, source_dir, "rerun")
    sources = read_sources(spark, source_dir)

    def stop_before_fact_control(process: str) -> None:
        if process == PROCESS_FACT:
            raise LoadStopped("stopped before the fact's control row")

    with _lock(root):
        wh = Warehouse(spark, root)
        fact_recorded = wh.exists() and wh.state()[PROCESS_FACT]["last_run_at"] != FLOOR_MARK
        if not fact_recorded:
            try:
                run_load(spark, sources, root, STANDARD_LOAD_TS, STANDARD_CALENDAR, on_publish=stop_before_fact_control)
            except LoadStopped:
                pass
        run_load(spark, sources, root, STANDARD_LOAD_TS, STANDARD_CALENDAR)
        run_load(spark, sources, root, datetime(2017, 1, 2), STANDARD_CALENDAR)
    rerun = _star(Warehouse(spark, root))
    out = None
    for table in ("dim_date", "dim_territory", "dim_promotion", "dim_product", "dim_customer",
                  "dim_salesperson", "fact_sales"):
        ignored = {c for c in rerun[table].columns if c.endswith("_sk") or c in ("loaded_at", "updated_at")}
        cols = [c for c in rerun[table].columns if c not in ignored]
        part = reports.same_rows(rerun[table].select(*cols), clean[table].select(*cols)) \
            .select(F.lit(table).alias("table_name"), "rows", F.col("same").alias("same_as_clean"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reports
def _kpi(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return kpis.report(_star(standard_warehouse(spark, source_dir)), name)


def kpi_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with the change from the previous month with sales."""
    return _kpi(spark, source_dir, "kpi_monthly_revenue")


def kpi_average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average ticket per month."""
    return _kpi(spark, source_dir, "kpi_average_ticket")


def kpi_category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin per category and subcategory over current product versions."""
    return _kpi(spark, source_dir, "kpi_category_margin")


def kpi_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten product groups with the highest revenue."""
    return _kpi(spark, source_dir, "kpi_top_products")


def kpi_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per salesperson against quota."""
    return _kpi(spark, source_dir, "kpi_quota_attainment")


def kpi_territory_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per territory and year with the share of the year."""
    return _kpi(spark, source_dir, "kpi_territory_share")


def kpi_promotion_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount given per promotion."""
    return _kpi(spark, source_dir, "kpi_promotion_impact")


def kpi_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue growth."""
    return _kpi(spark, source_dir, "kpi_yoy_growth")


def kpi_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and value per current customer version."""
    return _kpi(spark, source_dir, "kpi_customer_rfm")


def kpi_quarterly_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly revenue with share of year and seasonality index."""
    return _kpi(spark, source_dir, "kpi_quarterly_seasonality")


def kpi_category_margin_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category margin after the history load over every product version."""
    star = _star(history_warehouse(spark, source_dir))
    return kpis.category_margin(kpis.product_sales(star), current_only=False)


def kpi_category_margin_current_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category margin after the history load over current product versions only."""
    star = _star(history_warehouse(spark, source_dir))
    return kpis.category_margin(kpis.product_sales(star), current_only=True)


def kpi_top_products_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten product groups after the history load over every product version."""
    star = _star(history_warehouse(spark, source_dir))
    return kpis.top_products(kpis.product_sales(star), current_only=False)


def kpi_quota_attainment_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quota attainment after the history load per salesperson id over every version."""
    star = _star(history_warehouse(spark, source_dir))
    return kpis.quota_attainment_all_versions(kpis.sales_view(star, salesperson=True), star["dim_salesperson"])


def kpi_customer_rfm_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer recency, frequency and value after the history load over every version."""
    star = _star(history_warehouse(spark, source_dir))
    return kpis.customer_rfm_all_versions(kpis.sales_view(star), star["dim_customer"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the month of their first order: how many order again in each later month, and their revenue."""
    return analysis.cohort_retention(_star(standard_warehouse(spark, source_dir)))


def price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    """What customers paid against the list prices in force when they ordered, per year and category."""
    products = read_sources(spark, source_dir, ("product",))["product"]
    return analysis.price_realization(_star(standard_warehouse(spark, source_dir)), products)


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together in one order, and how much more often than by chance."""
    return analysis.product_affinity(_star(standard_warehouse(spark, source_dir)))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and revenue with all subtotals over time, category and territory, stored beside the warehouse."""
    wh = standard_warehouse(spark, source_dir)
    cube, path = analysis.sales_cube(_star(wh)), f"{wh.root}/sales_cube/run={uuid.uuid4().hex[:12]}"
    cube.write.mode("errorifexists").partitionBy(*analysis.CUBE_LEVELS).parquet(path)
    return spark.read.schema(cube.schema).parquet(path).select(*cube.columns)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of every product for each month of the coming year, for purchasing."""
    return analysis.demand_forecast(_star(standard_warehouse(spark, source_dir)), FORECAST_FROM, FORECAST_YEARS)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the second history load changed in the revenue of months that the first had loaded."""
    return analysis.revenue_restatement(history_warehouse(spark, source_dir), HISTORY_FIRST_LOAD_TS)


def rebind_facts_to_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard load's fact, bound to the dimension versions in force when its lines were ordered."""
    root = warehouse_location(spark, source_dir, "rebound")
    with _lock(root):
        run_load(spark, read_sources(spark, source_dir), root, STANDARD_LOAD_TS, STANDARD_CALENDAR)
        history.rebind_facts(Warehouse(spark, root), UPKEEP_TS)
    star = _star(Warehouse(spark, root))
    products = star["dim_product"].select("product_sk", F.col("changed_at").alias("product_row_at"), "list_price")
    customers = star["dim_customer"].select("customer_sk", F.col("row_modified_at").alias("customer_row_at"),
                                            F.col("territory").alias("customer_territory"))
    sellers = star["dim_salesperson"].select("salesperson_sk", F.col("row_modified_at").alias("salesperson_row_at"), "quota")
    return star["fact_sales"].join(star["dim_date"].select("date_sk", F.col("full_date").alias("order_date")), "date_sk") \
        .join(products, "product_sk").join(customers, "customer_sk").join(sellers, "salesperson_sk", "left") \
        .select("line_id", "order_date", "product_row_at", "list_price", "customer_row_at", "customer_territory",
                "salesperson_row_at", "quota")


def compact_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions that remain when the history load's equal successive versions are merged, with their fact lines."""
    root = warehouse_location(spark, source_dir, "compacted")
    with _lock(root):
        _load_history(spark, source_dir, root)
        history.compact_history(Warehouse(spark, root), UPKEEP_TS)
    return history.version_usage(Warehouse(spark, root))


def allocation_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header freight and tax against their allocation to fact lines, per order."""
    wh = standard_warehouse(spark, source_dir)
    headers = read_sources(spark, source_dir, ("order_header",))["order_header"]
    return reports.allocation_reconciliation(wh.fact(), headers)


def subtotal_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose subtotal differs from the sum of their current line totals."""
    s = read_sources(spark, source_dir, ("order_header", "order_line"))
    return reports.subtotal_reconciliation(s["order_header"], s["order_line"])


def revenue_total_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the monthly, yearly and quarterly reports add up to the fact's revenue."""
    star = _star(standard_warehouse(spark, source_dir))
    sales = kpis.sales_view(star)

    def total(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.sum("revenue").cast(SUM).alias(name)).withColumn("_k", F.lit(1))

    fact = star["fact_sales"].agg(
        F.sum("net_revenue").cast(SUM).alias("fact_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("fact_lines"),
        F.count_distinct("order_id").cast("bigint").alias("fact_orders")).withColumn("_k", F.lit(1))
    j = fact.join(total(kpis.monthly_revenue(sales), "monthly"), "_k") \
        .join(total(kpis.yoy_growth(sales), "yearly"), "_k") \
        .join(total(kpis.quarterly_seasonality(sales), "quarterly"), "_k")
    same = (F.col("fact_revenue") == F.col("monthly")) & (F.col("monthly") == F.col("yearly")) \
        & (F.col("yearly") == F.col("quarterly"))
    return j.select("fact_revenue", "monthly", "yearly", "quarterly", "fact_lines", "fact_orders",
                    F.coalesce(same, F.lit(False)).alias("consistent"))


def approx_monthly_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact revenue and HyperLogLog estimates of distinct orders and customers per month."""
    star = _star(standard_warehouse(spark, source_dir))
    sales = kpis.sales_view(star).join(star["dim_customer"].select("customer_sk", "customer_id"), "customer_sk", "left")
    return sales.groupBy("year", "month").agg(
        F.sum("net_revenue").cast(SUM).alias("revenue"),
        F.approx_count_distinct("order_id", 0.01).cast("double").alias("orders_estimate"),
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_estimate"))


__all__ = [name for name in dir() if not name.startswith("_")]


# ---------------------------------------------------------------- streaming
def _stream_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse with the standard dimensions whose fact is fed by the order-line stream."""
    from starmart.streaming.ingest import ingest_sales_lines, line_table_stream

    root = warehouse_location(spark, source_dir, "stream")
    with _lock(root):
        sources = read_sources(spark, source_dir)
        dims = tuple(p for p in PROCESSES if p != PROCESS_FACT)
        run_load(spark, sources, root, STANDARD_LOAD_TS, STANDARD_CALENDAR, processes=dims)
        wh = Warehouse(spark, root)
        stream = line_table_stream(spark, source_dir)
        query = ingest_sales_lines(spark, stream, sources, wh, f"{root}/_checkpoints/order_line", STANDARD_LOAD_TS)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return wh


def streaming_sales_line_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact built by streaming the order lines through micro-batch upserts."""
    wh = _stream_warehouse(spark, source_dir)
    return wh.fact().select("line_id", "order_id", "quantity", "unit_price", "net_revenue", "margin")


def streaming_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and distinct orders maintained as order lines stream in."""
    from starmart.streaming.ingest import read_monthly

    return read_monthly(_stream_warehouse(spark, source_dir))


def kpi_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ten KPI reports from one scan of the standard warehouse's fact, stored; one summary row per report."""
    from starmart.plans.suite import run_report_suite

    wh = standard_warehouse(spark, source_dir)
    return run_report_suite(spark, _star(wh), f"{wh.root}/reports")
