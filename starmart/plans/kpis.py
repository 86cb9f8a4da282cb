"""The ten KPI reports over the sales star schema.

Revenue is the sum of net revenue and orders the distinct count of order
ids. Ratios are computed from unrounded sums and rounded half away from zero
to two places. Every report groups first, so its windows and sorts run over
aggregated rows only: months, years, quarters or report groups.

Reports read a *sales view*: fact rows with the dimension attributes they
need, joined by surrogate key (``sales_view``), or, for reports by product
alone, sums per product version (``product_sales``). Type 2 reports keep only
facts whose dimension version is current unless ``current_only=False``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import RFM_AS_OF
from starmart.functions.decimals import PCT, SUM, ratio

# Quota status labels: met, within 80 % of quota, below.
QUOTA_MET, QUOTA_NEAR, QUOTA_BELOW = "Atingiu", "Próximo", "Abaixo"
QUOTA_NEAR_SHARE = "0.8"

# Customer segments and their thresholds: recency in days, orders, revenue.
SEGMENT_TOP, SEGMENT_REPEAT, SEGMENT_OCCASIONAL = "Premium", "Recorrente", "Ocasional"
TOP_MAX_DAYS, TOP_MIN_ORDERS, TOP_MIN_REVENUE = 365, 5, 10000
REPEAT_MAX_DAYS, REPEAT_MIN_ORDERS = 730, 2

FACT_COLS = ["order_id", "line_id", "date_sk", "product_sk", "customer_sk", "salesperson_sk", "territory_sk",
             "promotion_sk", "quantity", "gross_revenue", "net_revenue", "total_cost", "gross_profit", "lines"]


def sales_view(star: Mapping[str, DataFrame], salesperson: bool = False, territory: bool = False,
               promotion: bool = False) -> DataFrame:
    """Fact rows with calendar attributes and, on request, other dimension attributes.

    Left joins by surrogate key keep every fact; a report that needs a
    dimension drops facts whose key is null, which equals an inner join
    because the load takes keys from the dimensions. The planner broadcasts
    the dimensions that are small. The facts may be summed up per order; each row
    then holds its number of ``lines``.
    """
    facts = star["fact_sales"]
    facts = facts.select(*[c for c in facts.columns if c in FACT_COLS])
    dates = star["dim_date"].select("date_sk", "full_date", "year", "quarter", "month", "month_name")
    view = facts.join(dates, "date_sk", "left")
    if salesperson:
        view = view.join(star["dim_salesperson"].select(
            "salesperson_sk", "salesperson_id", F.col("full_name").alias("salesperson"),
            F.col("territory").alias("salesperson_territory"), "quota",
            F.col("is_current").alias("salesperson_current")), "salesperson_sk", "left")
    if territory:
        view = view.join(star["dim_territory"].select(
            "territory_sk", "region_group", "country", "territory"), "territory_sk", "left")
    if promotion:
        view = view.join(star["dim_promotion"].select(
            "promotion_sk", F.col("description").alias("promotion"), "discount_type",
            F.col("category").alias("promotion_category"), "discount_rate"), "promotion_sk", "left")
    return view


def product_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sales summed per product version, with the product's attributes.

    Summing first leaves one row per version to join, so a product that is on
    many lines is combined before the shuffle however large the dimension is.
    """
    measures = ("quantity", "net_revenue", "total_cost", "gross_profit")
    totals = star["fact_sales"].groupBy("product_sk").agg(*[F.sum(c).alias(c) for c in measures])
    return totals.join(star["dim_product"].select(
        "product_sk", "product_id", "product_name", "category", "subcategory",
        F.col("is_current").alias("product_current")), "product_sk", "left")


def _revenue():
    return F.sum("net_revenue").cast(SUM).alias("revenue")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month with the change from the previous month that had sales."""
    months = sales.groupBy("year", "month", "month_name").agg(_revenue())
    previous = F.lag("revenue").over(Window.orderBy("year", "month"))
    out = months.withColumn("_prev", previous)
    out = out.withColumn("change", (F.col("revenue") - F.col("_prev")).cast("decimal(30,4)"))
    out = out.withColumn("change_pct", ratio("change", "_prev", 2, factor=100))
    return out.select("year", "month", "month_name", "revenue", "change", "change_pct").orderBy("year", "month")


def average_ticket(sales: DataFrame) -> DataFrame:
    """Orders, revenue and revenue per order per calendar month."""
    months = sales.groupBy("year", "month", "month_name").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"), _revenue())
    return months.withColumn("avg_ticket", ratio("revenue", "orders", 2)) \
        .select("year", "month", "month_name", "orders", "revenue", "avg_ticket").orderBy("year", "month")


def category_margin(sales: DataFrame, current_only: bool = True) -> DataFrame:
    """Revenue, cost, profit and margin percentage per product category and subcategory."""
    rows = sales.where(F.col("product_sk").isNotNull())
    if current_only:
        rows = rows.where(F.col("product_current"))
    groups = rows.groupBy("category", "subcategory").agg(
        _revenue(), F.sum("total_cost").cast(SUM).alias("cost"), F.sum("gross_profit").cast(SUM).alias("profit"))
    return groups.withColumn("margin_pct", ratio("profit", "revenue", 2, factor=100)) \
        .select("category", "subcategory", "revenue", "cost", "profit", "margin_pct") \
        .orderBy(F.col("margin_pct").desc_nulls_last(), "category", "subcategory")


def top_products(sales: DataFrame, current_only: bool = True, n: int = 10) -> DataFrame:
    """The ``n`` product groups (name, category, subcategory) with the highest revenue.

    rank = 1 + the number of groups with strictly greater revenue. The cut
    is taken first (a top-k, not a full sort) with ties broken by the group
    columns; ranking those rows gives the same ranks as ranking all groups,
    because every group above a kept one is kept too.
    """
    rows = sales.where(F.col("product_sk").isNotNull())
    if current_only:
        rows = rows.where(F.col("product_current"))
    groups = rows.groupBy("product_name", "category", "subcategory").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), _revenue(),
        F.sum("gross_profit").cast(SUM).alias("profit"))
    top = groups.orderBy(F.col("revenue").desc(), "product_name", "category", "subcategory").limit(n)
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc())).cast("int"))
    return ranked.select("rank", "product_name", "category", "subcategory", "quantity", "revenue", "profit") \
        .orderBy(F.col("revenue").desc(), "product_name", "category", "subcategory")


def _quota_status(revenue: str = "revenue", quota: str = "quota"):
    r, q = F.col(revenue), F.col(quota)
    return (
        F.when(q.isNull(), F.lit(QUOTA_BELOW))
        .when(r >= q, F.lit(QUOTA_MET))
        .when(r >= q * F.lit(QUOTA_NEAR_SHARE).cast("decimal(2,1)"), F.lit(QUOTA_NEAR))
        .otherwise(F.lit(QUOTA_BELOW))
    )


def quota_attainment(sales: DataFrame) -> DataFrame:
    """Yearly revenue per current salesperson version against its annual quota.

    Groups are (name, territory, year); the quota is the group's greatest.
    Status compares unrounded values; a null quota is below, a zero quota met.
    """
    rows = sales.where(F.col("salesperson_sk").isNotNull() & F.col("salesperson_current"))
    groups = rows.groupBy(F.col("salesperson"), F.col("salesperson_territory").alias("territory"), "year") \
        .agg(_revenue(), F.max("quota").cast("decimal(19,4)").alias("quota"))
    return groups.withColumn("attainment_pct", ratio("revenue", "quota", 2, factor=100)) \
        .withColumn("status", _quota_status()) \
        .select("salesperson", "territory", "year", "revenue", "quota", "attainment_pct", "status") \
        .orderBy("year", F.col("attainment_pct").desc_nulls_last(), "salesperson", "territory")


def quota_attainment_all_versions(sales: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Quota attainment per salesperson id and year, counting facts on every version.

    Name and quota come from the salesperson's current version.
    """
    rows = sales.where(F.col("salesperson_sk").isNotNull())
    groups = rows.groupBy("salesperson_id", "year").agg(_revenue())
    current = salespeople.where(F.col("is_current")).select(
        "salesperson_id", F.col("full_name").alias("salesperson"), "quota")
    return groups.join(current, "salesperson_id", "left") \
        .withColumn("attainment_pct", ratio("revenue", "quota", 2, factor=100)) \
        .withColumn("status", _quota_status()) \
        .select("salesperson_id", "salesperson", "year", "revenue", "quota", "attainment_pct", "status") \
        .orderBy("year", F.col("attainment_pct").desc_nulls_last(), "salesperson_id")


def territory_share(sales: DataFrame) -> DataFrame:
    """Orders, items and revenue per territory and year, with the share of the year's revenue."""
    rows = sales.where(F.col("territory_sk").isNotNull())
    groups = rows.groupBy("region_group", "country", "territory", "year").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"), _revenue())
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return groups.withColumn("year_share_pct", ratio(F.col("revenue"), year_total, 2, factor=100)) \
        .select("region_group", "country", "territory", "year", "orders", "quantity", "revenue", "year_share_pct") \
        .orderBy("year", F.col("revenue").desc(), "region_group", "country", "territory")


def promotion_impact(sales: DataFrame) -> DataFrame:
    """Orders, quantity, gross and net revenue and the discount given per promotion."""
    rows = sales.where(F.col("promotion_sk").isNotNull())
    groups = rows.groupBy("promotion", "discount_type", "promotion_category", "discount_rate").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("gross_revenue").cast(SUM).alias("gross_revenue"),
        F.sum("net_revenue").cast(SUM).alias("net_revenue"),
        F.sum(F.col("gross_revenue") - F.col("net_revenue")).cast("decimal(30,4)").alias("discount_given"))
    return groups.select(
        "promotion", "discount_type", F.col("promotion_category").alias("category"),
        F.round(F.col("discount_rate") * F.lit(100), 2).cast(PCT).alias("discount_pct"),
        "orders", "quantity", "gross_revenue", "net_revenue", "discount_given",
    ).orderBy(F.col("discount_given").desc(), "promotion", "discount_type", "category")


def yoy_growth(sales: DataFrame) -> DataFrame:
    """Revenue per year with the previous year that had sales, the change and the growth."""
    years = sales.groupBy("year").agg(_revenue())
    out = years.withColumn("previous_revenue", F.lag("revenue").over(Window.orderBy("year")).cast(SUM))
    out = out.withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(30,4)"))
    return out.withColumn("growth_pct", ratio("change", "previous_revenue", 2, factor=100)) \
        .select("year", "revenue", "previous_revenue", "change", "growth_pct").orderBy("year")


def _segment(days: str, orders: str, revenue: str):
    d, o, r = F.col(days), F.col(orders), F.col(revenue)
    return (
        F.when((d <= TOP_MAX_DAYS) & (o >= TOP_MIN_ORDERS) & (r >= TOP_MIN_REVENUE), F.lit(SEGMENT_TOP))
        .when((d <= REPEAT_MAX_DAYS) & (o >= REPEAT_MIN_ORDERS), F.lit(SEGMENT_REPEAT))
        .otherwise(F.lit(SEGMENT_OCCASIONAL))
    )


def _rfm_columns(df: DataFrame, as_of: date) -> DataFrame:
    as_of_day = F.lit(as_of.isoformat()).cast("date")
    return df.withColumn("recency_days", F.datediff(as_of_day, "last_purchase").cast("int")) \
        .withColumn("monetary_value", F.round("revenue", 2).cast(PCT)) \
        .withColumn("avg_ticket", ratio("revenue", "orders", 2)) \
        .withColumn("segment", _segment("recency_days", "orders", "revenue"))


def customer_rfm(sales: DataFrame, customers: DataFrame, as_of: date = RFM_AS_OF,
                 current_only: bool = True) -> DataFrame:
    """Recency, frequency and monetary value per customer version, with a segment.

    Facts are aggregated per customer surrogate key before the customer
    dimension is joined, so the join runs over one row per customer.
    """
    rfm = sales.groupBy("customer_sk").agg(
        F.max("full_date").alias("last_purchase"),
        F.count_distinct("order_id").cast("bigint").alias("orders"), _revenue())
    dim = customers.select("customer_sk", "full_name", "customer_type", "country", "is_current")
    if current_only:
        dim = dim.where(F.col("is_current"))
    out = _rfm_columns(rfm.join(dim, "customer_sk", "inner"), as_of)
    return out.select("full_name", "customer_type", "country", "last_purchase", "recency_days", "orders",
                      "monetary_value", "avg_ticket", "segment", "revenue") \
        .orderBy(F.col("revenue").desc(), "full_name").drop("revenue")


def customer_rfm_all_versions(sales: DataFrame, customers: DataFrame, as_of: date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and value per customer id over all of its versions.

    Facts are first reduced to one row per (version, order), mapped to the
    customer id through the version table, then grouped by customer id;
    attributes come from the current version.
    """
    per_order = sales.groupBy("customer_sk", "order_id").agg(
        F.max("full_date").alias("_last"), F.sum("net_revenue").alias("_rev"))
    versions = customers.select("customer_sk", "customer_id")
    per_customer = per_order.join(versions, "customer_sk", "inner").groupBy("customer_id").agg(
        F.max("_last").alias("last_purchase"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("_rev").cast(SUM).alias("revenue"))
    current = customers.where(F.col("is_current")).select("customer_id", "full_name", "customer_type", "country")
    out = _rfm_columns(per_customer.join(current, "customer_id", "left"), as_of)
    return out.select("customer_id", "full_name", "customer_type", "country", "last_purchase", "recency_days",
                      "orders", "monetary_value", "avg_ticket", "segment", "revenue") \
        .orderBy(F.col("revenue").desc(), "customer_id").drop("revenue")


def quarterly_seasonality(sales: DataFrame) -> DataFrame:
    """Quarterly orders, items and revenue with share of the year and a seasonality index.

    The index is 100 × revenue / mean revenue of the same quarter over all
    years, computed as 100 × revenue × (number of years) / (quarter total)
    so no rounded mean enters the ratio.
    """
    groups = sales.groupBy("year", "quarter").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"), _revenue(),
        (F.sum("lines") if "lines" in sales.columns else F.count(F.lit(1))).alias("_lines"))
    by_year = Window.partitionBy("year")
    by_quarter = Window.partitionBy("quarter")
    out = groups.withColumn("period", F.concat(F.lit("Q"), F.col("quarter").cast("string"), F.lit("/"),
                                               F.col("year").cast("string")))
    out = out.withColumn("avg_line_revenue", ratio("revenue", "_lines", 2))
    out = out.withColumn("year_share_pct", ratio(F.col("revenue"), F.sum("revenue").over(by_year), 2, factor=100))
    scaled = (F.col("revenue") * F.count(F.lit(1)).over(by_quarter)).cast("decimal(38,4)")
    out = out.withColumn("seasonality_index", ratio(scaled, F.sum("revenue").over(by_quarter), 2, factor=100))
    return out.select("year", "quarter", "period", "orders", "quantity", "revenue", "avg_line_revenue",
                      "year_share_pct", "seasonality_index").orderBy("year", "quarter")


def report_views(star: Mapping[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """A function per report that builds it, joining only the dimensions it needs."""
    return {
        "kpi_monthly_revenue": lambda: monthly_revenue(sales_view(star)),
        "kpi_average_ticket": lambda: average_ticket(sales_view(star)),
        "kpi_category_margin": lambda: category_margin(product_sales(star)),
        "kpi_top_products": lambda: top_products(product_sales(star)),
        "kpi_quota_attainment": lambda: quota_attainment(sales_view(star, salesperson=True)),
        "kpi_territory_share": lambda: territory_share(sales_view(star, territory=True)),
        "kpi_promotion_impact": lambda: promotion_impact(sales_view(star, promotion=True)),
        "kpi_yoy_growth": lambda: yoy_growth(sales_view(star)),
        "kpi_customer_rfm": lambda: customer_rfm(sales_view(star), star["dim_customer"]),
        "kpi_quarterly_seasonality": lambda: quarterly_seasonality(sales_view(star)),
    }


def report(star: Mapping[str, DataFrame], name: str) -> DataFrame:
    """One named report over the star."""
    return report_views(star)[name]()
