"""Extracts of changed source rows, flattened into dimension and fact layouts.

Every extract takes the source tables and a mark and returns the rows
changed strictly after it, each with its change stamp ``changed_at``. Exact
repeated rows count once. Labels for missing values follow the warehouse's
Portuguese conventions and can be overridden.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import FLOOR_MARK
from starmart.functions.stamps import latest_stamp
from starmart.operators.incremental import changed_keys, changed_since, latest_per_key
from starmart.operators.keys import resolve_keys

# Labels for a product's missing attribute, subcategory and category.
NOT_AVAILABLE = "N/A"
NO_SUBCATEGORY = "Sem Subcategoria"
NO_CATEGORY = "Sem Categoria"

# Customer type of a customer with a person, and of one without.
INDIVIDUAL = "Individual"
STORE = "Loja"
# Name of a customer with neither a person nor a store.
UNKNOWN_NAME = "Desconhecido"


def _latest_territory(sources: Mapping[str, DataFrame]) -> DataFrame:
    return latest_per_key(sources["territory"], "territory_id")


def extract_territory(sources: Mapping[str, DataFrame], mark: datetime) -> DataFrame:
    """Changed territory rows: id, stamp, name, country code and group, text as stored."""
    t = changed_since(sources["territory"].dropDuplicates(), "modified_at", mark)
    return t.select(
        "territory_id", "modified_at",
        F.col("name").alias("territory"),
        F.col("country_code").alias("country"),
        "region_group",
    )


def extract_promotion(sources: Mapping[str, DataFrame], mark: datetime) -> DataFrame:
    """Changed special offers with rate, type, category, quantity bounds and validity."""
    o = changed_since(sources["special_offer"].dropDuplicates(), "modified_at", mark)
    return o.select(
        F.col("offer_id").alias("promotion_id"), "modified_at", "description",
        F.col("discount_pct").alias("discount_rate"),
        F.col("offer_type").alias("discount_type"),
        "category", "min_qty", "max_qty",
        F.col("start_date").alias("starts_at"),
        F.col("end_date").alias("ends_at"),
    )


def extract_product(sources: Mapping[str, DataFrame], mark: datetime,
                    not_available: str = NOT_AVAILABLE, no_subcategory: str = NO_SUBCATEGORY,
                    no_category: str = NO_CATEGORY) -> DataFrame:
    """Changed product rows flattened with subcategory and category names.

    Only the product's own stamp counts, so renaming a category does not
    re-extract its products. The category table is a small catalogue joined
    twice (subcategory, then its parent).
    """
    p = changed_since(sources["product"].dropDuplicates(), "modified_at", mark)
    cats = sources["product_category"]
    sub = cats.select(F.col("category_id").alias("_sub_id"), F.col("parent_id").alias("_parent_id"),
                      F.col("name").alias("_sub_name"))
    top = cats.select(F.col("category_id").alias("_top_id"), F.col("name").alias("_top_name"))
    j = p.join(sub, p["subcategory_id"] == sub["_sub_id"], "left") \
        .join(top, F.col("_parent_id") == top["_top_id"], "left")
    na = F.lit(not_available)
    return j.select(
        "product_id", "modified_at",
        F.col("name").alias("product_name"), "product_number",
        F.coalesce("color", na).alias("color"),
        F.coalesce("size", na).alias("size"),
        F.coalesce("class", na).alias("class"),
        F.coalesce("product_line", na).alias("product_line"),
        "weight", "list_price", "standard_cost",
        F.coalesce("_sub_name", F.lit(no_subcategory)).alias("subcategory"),
        F.coalesce("_top_name", F.lit(no_category)).alias("category"),
        "sell_start", "sell_end",
    )


def stamped_customers(sources: Mapping[str, DataFrame], mark: datetime) -> DataFrame:
    """Distinct customer rows changed after ``mark``, with person and store columns.

    A row's stamp is the latest of its own, its person's and its store's
    modified_at. For an incremental mark, customers are first narrowed to
    those touched by any of the three changes, so the person and store joins
    run over the delta only.
    """
    c = sources["sales_customer"].dropDuplicates()
    person = sources["person"].select(
        F.col("entity_id").alias("_p_id"), F.col("first_name"), F.col("last_name"),
        F.col("modified_at").alias("_p_mod"))
    store = sources["store"].select(
        F.col("entity_id").alias("_s_id"), F.col("name").alias("_store_name"),
        F.col("modified_at").alias("_s_mod"))
    if mark > FLOOR_MARK:
        touched_people = changed_since(person, "_p_mod", mark).select(F.col("_p_id").alias("person_id"))
        touched_stores = changed_since(store, "_s_mod", mark).select(F.col("_s_id").alias("store_id"))
        by_person = c.join(touched_people, "person_id", "left_semi").select("customer_id")
        by_store = c.join(touched_stores, "store_id", "left_semi").select("customer_id")
        keys = changed_keys([(c, "modified_at", "customer_id")], mark)
        keys = keys.unionByName(by_person.withColumnRenamed("customer_id", "_key")) \
            .unionByName(by_store.withColumnRenamed("customer_id", "_key")).distinct()
        c = c.join(keys, c["customer_id"] == keys["_key"], "left_semi")
    j = c.join(person, c["person_id"] == person["_p_id"], "left") \
        .join(store, c["store_id"] == store["_s_id"], "left")
    j = j.withColumn("changed_at", latest_stamp("modified_at", "_p_mod", "_s_mod"))
    return changed_since(j, "changed_at", mark)


def extract_customer(sources: Mapping[str, DataFrame], mark: datetime,
                     individual: str = INDIVIDUAL, store_label: str = STORE,
                     unknown: str = UNKNOWN_NAME, with_tiebreak: bool = False) -> DataFrame:
    """Changed customers flattened across person, store, contacts, address and territory.

    Each changed customer row yields one row per combination of its person's
    distinct emails, distinct phones and the addresses whose entity id equals
    the customer id, or one row when it has none. Contact, address and
    territory edits do not mark a customer as changed.
    """
    c = stamped_customers(sources, mark)
    contacts = sources["person_contact"]
    emails = contacts.where(F.col("contact_type") == "email") \
        .select(F.col("entity_id").alias("_e_id"), F.col("value").alias("email")).distinct()
    phones = contacts.where(F.col("contact_type") == "phone") \
        .select(F.col("entity_id").alias("_ph_id"), F.col("value").alias("phone")).distinct()
    addresses = sources["address"].select(
        F.col("entity_id").alias("_a_id"), "address_id", "city", "postal_code",
        F.col("state_name").alias("_state"))
    territory = _latest_territory(sources).select(
        F.col("territory_id").alias("_t_id"), F.col("name").alias("territory"),
        F.col("country_code").alias("country"), "region_group")
    j = (
        c.join(emails, c["person_id"] == emails["_e_id"], "left")
        .join(phones, c["person_id"] == phones["_ph_id"], "left")
        .join(addresses, c["customer_id"] == addresses["_a_id"], "left")
        .join(territory, c["territory_id"] == territory["_t_id"], "left")
    )
    full_name = F.coalesce(F.concat("first_name", F.lit(" "), "last_name"), "_store_name", F.lit(unknown))
    cols = [
        "customer_id", "changed_at",
        full_name.alias("full_name"),
        F.when(F.col("person_id").isNotNull(), F.lit(individual)).otherwise(F.lit(store_label)).alias("customer_type"),
        F.coalesce("_store_name", F.lit("")).alias("store_name"),
        "email", "phone", "territory", "region_group", "country",
        F.coalesce("_state", F.lit("")).alias("state"),
        "city", "postal_code",
    ]
    if with_tiebreak:
        cols += [F.col("modified_at").alias("row_modified_at"), F.col("account_number").alias("_account"),
                 F.col("address_id").alias("_address_id")]
    return j.select(*cols)


def extract_salesperson(sources: Mapping[str, DataFrame], mark: datetime,
                        with_tiebreak: bool = False) -> DataFrame:
    """Changed salespeople with name, job, quota, bonus, commission and territory.

    A row needs its person (inner join) and is stamped with the later of the
    two modified_at; the territory is optional and taken from its latest row.
    """
    sp = sources["sales_person"].dropDuplicates()
    person = sources["person"].select(
        F.col("entity_id").alias("_p_id"), "first_name", "last_name", F.col("modified_at").alias("_p_mod"))
    territory = _latest_territory(sources).select(
        F.col("territory_id").alias("_t_id"), F.col("name").alias("territory"),
        F.col("country_code").alias("country"), "region_group")
    j = sp.join(person, sp["salesperson_id"] == person["_p_id"], "inner") \
        .withColumn("changed_at", latest_stamp("modified_at", "_p_mod"))
    j = changed_since(j, "changed_at", mark).join(territory, F.col("territory_id") == territory["_t_id"], "left")
    cols = [
        "salesperson_id", "changed_at",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "job_title", "territory", "region_group", "country",
        F.col("sales_quota").alias("quota"), "bonus",
        F.col("commission_pct").alias("commission"),
    ]
    if with_tiebreak:
        cols += [F.col("modified_at").alias("row_modified_at"), F.col("territory_id").alias("_territory_id")]
    return j.select(*cols)


_LINE_COLS = ["line_id", "order_id", "order_date", "customer_id", "salesperson_id", "territory_id",
              "product_id", "offer_id", "quantity", "unit_price", "discount", "line_total",
              "standard_cost", "subtotal", "freight", "tax", "changed_at"]


def _pair_columns(joined: DataFrame) -> DataFrame:
    return joined.select(
        "line_id", "order_id", F.to_date("order_date").alias("order_date"), "customer_id",
        "salesperson_id", "territory_id", "product_id", "offer_id", "quantity", "unit_price",
        F.col("unit_price_discount").alias("discount"), "line_total", "standard_cost", "subtotal",
        "freight", "tax", "changed_at", "line_modified_at", "header_modified_at",
        *[c for c in joined.columns if c == "customer_sk"],
    )


_PAIR_LINE_COLS = ["line_id", "order_id", "product_id", "offer_id", "quantity", "unit_price", "unit_price_discount",
                   "line_total", "modified_at"]
_HEADER_COLS = ["order_id", "order_date", "customer_id", "salesperson_id", "territory_id",
                "subtotal", "freight", "tax", "modified_at"]


def _header_cols(h: DataFrame) -> DataFrame:
    return h.select(*_HEADER_COLS, *[c for c in h.columns if c == "customer_sk"]) \
        .withColumnRenamed("modified_at", "header_modified_at")


def _product_costs(sources: Mapping[str, DataFrame]) -> DataFrame:
    return latest_per_key(sources["product"], "product_id", columns=["product_id", "standard_cost"])


def changed_line_pairs(sources: Mapping[str, DataFrame], mark: datetime, customers: DataFrame | None = None) -> DataFrame:
    """Changed order lines paired with their order header and product, with the stamps of both rows.

    Every distinct line row is paired with every distinct header row of its
    order; a pair is stamped with the later of the two stamps (a null
    ignored) and kept when that is after the mark, so a changed header
    re-emits all of its lines. Lines without a header or product drop out.
    For an incremental mark only orders touched by a change are read. Rows are dealt
    out by order first, so that one shuffle serves both the search for repeated rows
    and the join. With ``customers`` (one row per ``customer_id``) each pair gets its
    ``customer_sk``: headers are far fewer than lines, so the many customers are joined to them.
    """
    lines, headers = _of_changed_orders(sources, mark)
    if customers is not None:
        headers = resolve_keys(headers, [(customers, "customer_id", "customer_id", "customer_sk")])
    # Rows with equal keys and stamps are copies, so the columns used here tell all distinct rows apart.
    lines, headers = lines.select(*_PAIR_LINE_COLS).repartition("order_id"), _header_cols(headers).repartition("order_id")
    lines = lines.dropDuplicates().withColumnRenamed("modified_at", "line_modified_at")
    headers = headers.dropDuplicates()
    pairs = lines.join(headers, "order_id", "inner").join(_product_costs(sources), "product_id", "inner")
    pairs = pairs.withColumn("changed_at", latest_stamp("line_modified_at", "header_modified_at"))
    return _pair_columns(changed_since(pairs, "changed_at", mark))


def extract_sales_lines(sources: Mapping[str, DataFrame], mark: datetime) -> DataFrame:
    """Changed order lines with the amounts and keys of their header and product (see ``changed_line_pairs``)."""
    return changed_line_pairs(sources, mark).select(*_LINE_COLS)


_PAIR_ORDER = ["line_modified_at", "header_modified_at"]


def latest_of_orders(pairs: DataFrame) -> DataFrame:
    """Each order's latest pair of every line, and the number of its pairs as ``extracted_rows``.

    Pairs lie together by order since their join, so this needs no shuffle. The pair of the latest line and
    the latest header is always among the changed ones, and none has a later stamp.
    """
    rest = [c for c in pairs.columns if c not in ("order_id", "line_id", *_PAIR_ORDER)]
    latest = pairs.groupBy("order_id", "line_id").agg(
        F.max(F.struct(*_PAIR_ORDER, *rest)).alias("_latest"), F.count(F.lit(1)).alias("extracted_rows"))
    return latest.select("order_id", "line_id", "_latest.*", "extracted_rows")


def latest_of_lines(found: DataFrame) -> DataFrame:
    """Each line's latest row among those that ``latest_of_orders`` gives, which should be stored.

    Only lines that have moved from one order to another have several; the others are not shuffled but for their keys.
    """
    moved = found.groupBy("line_id").agg(F.count(F.lit(1)).alias("_orders")).where("_orders > 1").select("line_id")
    if moved.isEmpty():
        return found
    return found.join(moved, "line_id", "left_anti") \
        .unionByName(latest_per_key(found.join(moved, "line_id", "left_semi"), "line_id", _PAIR_ORDER))


def _of_changed_orders(sources: Mapping[str, DataFrame], mark: datetime) -> tuple[DataFrame, DataFrame]:
    """Line and header rows of the orders in which either changed after ``mark``."""
    lines, headers = sources["order_line"], sources["order_header"]
    if mark == FLOOR_MARK:
        return lines, headers
    orders = changed_keys([(lines, "modified_at", "order_id"), (headers, "modified_at", "order_id")], mark)
    return (lines.join(orders, lines["order_id"] == orders["_key"], "left_semi"),
            headers.join(orders, headers["order_id"] == orders["_key"], "left_semi"))


def pair_latest_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Each line's latest row with its order's latest header and its product's latest cost.

    Both change logs are reduced to their latest rows first (a map-side
    combined aggregate), so only one pair per line is formed. The pair is
    stamped with the later of the line and header stamps.
    """
    lines = latest_per_key(lines, "line_id").withColumnRenamed("modified_at", "line_modified_at")
    heads = _header_cols(latest_per_key(headers, "order_id", columns=_HEADER_COLS))
    costs = latest_per_key(products, "product_id", columns=["product_id", "standard_cost"])
    pairs = lines.join(heads, "order_id", "inner").join(costs, "product_id", "inner")
    pairs = pairs.withColumn("changed_at", latest_stamp("line_modified_at", "header_modified_at"))
    return _pair_columns(pairs)


def latest_sales_lines(sources: Mapping[str, DataFrame], mark: datetime) -> DataFrame:
    """Each changed line's latest row with its order's latest header: the fact load's batch.

    Of all pairs of a line stamped after the mark, the one made of the latest
    line row and the latest header row is always among them, so the batch
    pairs latest rows only (``pair_latest_lines``). For an incremental mark
    the reduction runs only over orders touched by a line or header change.
    """
    lines, headers = _of_changed_orders(sources, mark)
    return changed_since(pair_latest_lines(lines, headers, sources["product"]), "changed_at", mark)
