from datetime import date
from decimal import Decimal

from starmart.plans import kpis

D = Decimal


def test_monthly_revenue_skips_gaps_and_guards_zero(spark):
    sales = spark.createDataFrame(
        [(2013, 1, "Janeiro", 1, D("100")), (2013, 3, "Março", 2, D("150")), (2013, 4, "Abril", 3, D("0")),
         (2013, 5, "Maio", 4, D("50"))],
        "year int, month int, month_name string, order_id bigint, net_revenue decimal(19,4)")
    rows = kpis.monthly_revenue(sales).collect()
    assert [r["change"] for r in rows] == [None, D("50.0000"), D("-150.0000"), D("50.0000")]
    assert [r["change_pct"] for r in rows] == [None, D("50.00"), D("-100.00"), None]


def test_top_products_rank_with_gaps(spark):
    sales = spark.createDataFrame(
        [("a", "c", "s", 1, D("100"), D("1"), 1, True), ("b", "c", "s", 1, D("100"), D("1"), 2, True),
         ("d", "c", "s", 1, D("90"), D("1"), 3, True)],
        "product_name string, category string, subcategory string, quantity int, net_revenue decimal(19,4), "
        "gross_profit decimal(19,4), product_sk bigint, product_current boolean")
    rows = kpis.top_products(sales).collect()
    assert [(r["product_name"], r["rank"]) for r in rows] == [("a", 1), ("b", 1), ("d", 3)]
    assert [r["product_name"] for r in kpis.top_products(sales, n=1).collect()] == ["a"]


def test_category_margin_current_only_drops_closed_versions(spark):
    sales = spark.createDataFrame(
        [("c", "s", D("100"), D("0"), D("10"), 1, False), ("c", "s", D("40"), D("0"), D("4"), 2, True)],
        "category string, subcategory string, net_revenue decimal(19,4), total_cost decimal(19,4), "
        "gross_profit decimal(19,4), product_sk bigint, product_current boolean")
    assert kpis.category_margin(sales).first()["revenue"] == D("40.0000")
    assert kpis.category_margin(sales, current_only=False).first()["revenue"] == D("140.0000")


def test_quota_status_thresholds(spark):
    rows = [("s1", "t", 2013, D("1000"), D("1000")), ("s2", "t", 2013, D("800"), D("1000")),
            ("s3", "t", 2013, D("799.99"), D("1000")), ("s4", "t", 2013, D("10"), None),
            ("s5", "t", 2013, D("10"), D("0"))]
    sales = spark.createDataFrame(
        [(n, t, y, r, q, 1, True) for n, t, y, r, q in rows],
        "salesperson string, salesperson_territory string, year int, net_revenue decimal(19,4), "
        "quota decimal(19,4), salesperson_sk bigint, salesperson_current boolean")
    got = {r["salesperson"]: (r["status"], r["attainment_pct"]) for r in kpis.quota_attainment(sales).collect()}
    assert got["s1"] == ("Atingiu", D("100.00"))
    assert got["s2"] == ("Próximo", D("80.00"))
    assert got["s3"] == ("Abaixo", D("80.00"))
    assert got["s4"] == ("Abaixo", None)
    assert got["s5"] == ("Atingiu", None)


def test_rfm_segments(spark):
    as_of = date(2015, 1, 1)
    cases = [(1, 365, 5, D("10000")), (2, 366, 5, D("10000")), (3, 730, 2, D("1")), (4, 731, 2, D("1")),
             (5, 1, 1, D("99999"))]
    rows = []
    for sk, days, orders, value in cases:
        day = date.fromordinal(as_of.toordinal() - days)
        for o in range(orders):
            rows.append((sk, sk * 100 + o, day, value / orders))
    sales = spark.createDataFrame(rows, "customer_sk bigint, order_id bigint, full_date date, net_revenue decimal(19,4)")
    customers = spark.createDataFrame([(sk, f"c{sk}", "Loja", "BR", True) for sk, *_ in cases],
                                      "customer_sk bigint, full_name string, customer_type string, country string, "
                                      "is_current boolean")
    got = {r["full_name"]: r["segment"] for r in kpis.customer_rfm(sales, customers, as_of).collect()}
    assert got == {"c1": "Premium", "c2": "Recorrente", "c3": "Recorrente", "c4": "Ocasional", "c5": "Ocasional"}


def test_quarterly_share_and_index(spark):
    sales = spark.createDataFrame(
        [(2013, 1, 1, 1, D("100")), (2013, 2, 2, 1, D("300")), (2014, 1, 3, 1, D("300")), (2014, 2, 4, 1, D("300"))],
        "year int, quarter int, order_id bigint, quantity int, net_revenue decimal(19,4)")
    rows = kpis.quarterly_seasonality(sales).collect()
    assert [r["year_share_pct"] for r in rows] == [D("25.00"), D("75.00"), D("50.00"), D("50.00")]
    assert [r["seasonality_index"] for r in rows] == [D("50.00"), D("100.00"), D("150.00"), D("100.00")]
    assert rows[0]["period"] == "Q1/2013"
