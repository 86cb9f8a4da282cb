"""Declared layouts of the source tables and of the warehouse tables.

One set of definitions drives reading (a source whose columns or types
differ is refused), creating empty warehouse tables, coercing extracted rows
and the column checks run before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The twelve operational tables the load reads, with their declared types.
SOURCE_SCHEMAS: dict[str, str] = {
    "product_category": "category_id bigint, parent_id bigint, name string, modified_at timestamp_ntz",
    "product": (
        "product_id bigint, name string, product_number string, color string, size string, "
        "weight decimal(10,4), list_price decimal(19,4), standard_cost decimal(19,4), class string, "
        "product_line string, subcategory_id bigint, sell_start timestamp_ntz, sell_end timestamp_ntz, "
        "modified_at timestamp_ntz"
    ),
    "territory": (
        "territory_id bigint, name string, country_code string, region_group string, modified_at timestamp_ntz"
    ),
    "special_offer": (
        "offer_id bigint, description string, discount_pct decimal(5,4), offer_type string, category string, "
        "min_qty int, max_qty int, start_date timestamp_ntz, end_date timestamp_ntz, modified_at timestamp_ntz"
    ),
    "person": (
        "entity_id bigint, person_type string, title string, first_name string, middle_name string, "
        "last_name string, modified_at timestamp_ntz"
    ),
    "person_contact": "entity_id bigint, contact_type string, value string, modified_at timestamp_ntz",
    "address": (
        "address_id bigint, entity_id bigint, address_type string, address_line string, city string, "
        "state_code string, state_name string, postal_code string, country_code string, modified_at timestamp_ntz"
    ),
    "store": "entity_id bigint, name string, salesperson_id bigint, modified_at timestamp_ntz",
    "sales_person": (
        "salesperson_id bigint, territory_id bigint, job_title string, sales_quota decimal(19,4), "
        "bonus decimal(19,4), commission_pct decimal(5,4), modified_at timestamp_ntz"
    ),
    "sales_customer": (
        "customer_id bigint, person_id bigint, store_id bigint, territory_id bigint, account_number string, "
        "modified_at timestamp_ntz"
    ),
    "order_header": (
        "order_id bigint, revision int, order_date timestamp_ntz, due_date timestamp_ntz, ship_date timestamp_ntz, "
        "status int, online boolean, customer_id bigint, salesperson_id bigint, territory_id bigint, "
        "subtotal decimal(19,4), tax decimal(19,4), freight decimal(19,4), total_due decimal(19,4), "
        "modified_at timestamp_ntz"
    ),
    "order_line": (
        "line_id bigint, order_id bigint, product_id bigint, offer_id bigint, quantity int, "
        "unit_price decimal(19,4), unit_price_discount decimal(19,4), line_total decimal(19,6), "
        "carrier_tracking string, modified_at timestamp_ntz"
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

_SCD2_TAIL = "valid_from date, valid_to date, is_current boolean, changed_at timestamp_ntz"

# Warehouse tables. Type 2 dimensions keep each version's change stamp so
# that later batches order their versions after it. Where that stamp also counts
# changes of joined rows, ``row_modified_at`` is the stamp of the key's own row.
WAREHOUSE_SCHEMAS: dict[str, str] = {
    "dim_date": (
        "date_sk bigint, full_date date, year int, quarter int, month int, month_name string, "
        "iso_week int, day int, day_name string, is_weekend boolean"
    ),
    "dim_territory": "territory_sk bigint, territory_id bigint, territory string, country string, region_group string",
    "dim_promotion": (
        "promotion_sk bigint, promotion_id bigint, description string, discount_type string, category string, "
        "discount_rate decimal(5,4), min_qty int, max_qty int, starts_at timestamp_ntz, ends_at timestamp_ntz"
    ),
    "dim_product": (
        "product_sk bigint, product_id bigint, product_name string, product_number string, color string, "
        "size string, weight decimal(10,4), list_price decimal(19,4), standard_cost decimal(19,4), "
        "subcategory string, category string, class string, product_line string, " + _SCD2_TAIL
    ),
    "dim_customer": (
        "customer_sk bigint, customer_id bigint, full_name string, customer_type string, store_name string, "
        "email string, phone string, territory string, region_group string, country string, state string, "
        "city string, postal_code string, " + _SCD2_TAIL + ", row_modified_at timestamp_ntz"
    ),
    "dim_salesperson": (
        "salesperson_sk bigint, salesperson_id bigint, full_name string, job_title string, territory string, "
        "region_group string, country string, quota decimal(19,4), bonus decimal(19,4), "
        "commission decimal(5,4), " + _SCD2_TAIL + ", row_modified_at timestamp_ntz"
    ),
    "fact_sales": (
        "sale_sk bigint, order_id bigint, line_id bigint, date_sk bigint, product_sk bigint, customer_sk bigint, "
        "salesperson_sk bigint, territory_sk bigint, promotion_sk bigint, quantity int, "
        "unit_price decimal(19,4), discount decimal(19,4), standard_cost decimal(19,4), "
        "gross_revenue decimal(19,4), net_revenue decimal(19,4), total_cost decimal(19,4), "
        "gross_profit decimal(19,4), margin decimal(10,4), freight decimal(19,4), tax decimal(19,4), "
        "loaded_at timestamp_ntz, updated_at timestamp_ntz, changed_at timestamp_ntz, "
        "line_modified_at timestamp_ntz, order_month date"
    ),
    "load_control": (
        "process string, last_run_at timestamp_ntz, mark timestamp_ntz, rows_inserted bigint, "
        "rows_updated bigint, status string, message string, run_id string, seq bigint, "
        "table_run string, max_sk bigint"
    ),
}

# Natural and surrogate key of each dimension.
DIMENSION_KEYS: dict[str, tuple[str, str]] = {
    "dim_date": ("full_date", "date_sk"),
    "dim_territory": ("territory_id", "territory_sk"),
    "dim_promotion": ("promotion_id", "promotion_sk"),
    "dim_product": ("product_id", "product_sk"),
    "dim_customer": ("customer_id", "customer_sk"),
    "dim_salesperson": ("salesperson_id", "salesperson_sk"),
}

# Column rules checked before publishing: (column, maximum length or None, required).
COLUMN_RULES: dict[str, tuple[tuple[str, int | None, bool], ...]] = {
    "dim_product": (
        ("product_name", 100, True), ("product_number", 50, False), ("color", 30, False),
        ("size", 10, False), ("subcategory", 100, False), ("category", 100, False),
        ("class", 10, False), ("product_line", 10, False),
    ),
    "dim_customer": (
        ("full_name", 200, False), ("customer_type", 20, False), ("store_name", 100, False),
        ("email", 100, False), ("phone", 25, False), ("territory", 100, False),
        ("region_group", 100, False), ("country", 10, False), ("state", 100, False),
        ("city", 100, False), ("postal_code", 20, False),
    ),
    "dim_salesperson": (
        ("full_name", 200, False), ("job_title", 100, False), ("territory", 100, False),
        ("region_group", 100, False), ("country", 10, False),
    ),
    "dim_territory": (("territory", 100, True), ("country", 10, False), ("region_group", 100, False)),
    "dim_promotion": (("description", 255, False), ("discount_type", 100, False), ("category", 100, False)),
}


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def source_schema(table: str) -> StructType:
    return struct_of(SOURCE_SCHEMAS[table])


def warehouse_schema(table: str) -> StructType:
    return struct_of(WAREHOUSE_SCHEMAS[table])


def conform(df: DataFrame, table: str, defaults: dict[str, object] | None = None) -> DataFrame:
    """Coerce ``df`` to a warehouse table's layout.

    Columns are cast to their declared types; a column the frame lacks takes
    its default, or null. A value that does not fit its type fails the job
    instead of being cut or lost, whatever the session's ANSI setting.
    """
    defaults = defaults or {}
    cols = []
    for field in warehouse_schema(table).fields:
        if field.name in df.columns:
            value = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                fitted = value.try_cast(field.dataType)
                told = F.concat(F.lit(f"{table}.{field.name} cannot hold "), value.cast("string"))
                value = F.when(value.isNotNull() & fitted.isNull(), F.raise_error(told)).otherwise(fitted)
        elif field.name in defaults:
            value = F.lit(defaults[field.name])
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def empty(spark, table: str) -> DataFrame:
    return spark.createDataFrame([], warehouse_schema(table))
