"""Reference SQL (DuckDB) stating what jobs return, one file per result, named for what it computes.

Each statement reads the source tables registered as views under their own
names. ``JOB_SQL`` maps a job in ``starmart.jobs`` to its file. A file may read
``{standard_fact}``, the statement of the file of that name.
"""

from __future__ import annotations

import os

JOB_SQL = {
    "incremental_scan": "order_lines_changed_after_mark",
    "latest_row_per_key": "latest_order_lines",
    "source_scan": "source_table_summary",
    "check_unique": "repeated_source_keys",
    "check_foreign_keys": "orphan_references",
    "multi_table_change_scan": "customers_changed_after_mark",
    "conform_schema": "promotions_in_dimension_layout",
    "extract_territory": "territories_changed_after_mark",
    "extract_promotion": "promotions_changed_after_mark",
    "extract_product": "products_changed_after_mark",
    "extract_salesperson": "salespeople_changed_after_mark",
    "extract_customer": "customers_flattened_after_mark",
    "extract_sales_lines": "sales_line_pairs_after_mark",
    "line_measures": "line_measures",
    "allocate_header_amounts": "header_amount_allocation",
    "subtotal_reconciliation": "subtotal_gaps",
    "load_fact_sales": "standard_fact",
    "reject_unresolved_facts": "standard_rejects",
    "table_write_read": "stored_fact_by_month",
    "allocation_reconciliation": "allocation_gaps",
    "kpi_monthly_revenue": "monthly_revenue",
    "kpi_average_ticket": "average_ticket",
    "kpi_yoy_growth": "yearly_growth",
    "kpi_quarterly_seasonality": "quarterly_seasonality",
    "kpi_territory_share": "territory_share",
    "kpi_promotion_impact": "promotion_impact",
    "kpi_category_margin": "category_margin",
    "kpi_top_products": "top_products",
    "kpi_quota_attainment": "quota_attainment",
    "kpi_customer_rfm": "customer_rfm",
    "scd2_product": "product_history",
    "scd2_salesperson": "salesperson_history",
    "scd2_customer": "customer_history",
    "scd1_territory": "territory_dimension",
    "incremental_warehouse_load": "load_control_state",
    "two_batch_load": "history_fact",
    "fact_upsert": "history_fact_updates",
    "unloaded_lines_report": "lines_missing_from_history_fact",
    "resolve_surrogate_keys": "resolved_natural_keys",
    "streaming_sales_line_ingest": "streamed_fact",
    "streaming_monthly_revenue": "streamed_monthly_revenue",
    "revenue_total_consistency": "report_totals",
    "scd2_merge": "salesperson_versions_after_history",
    "assign_surrogate_keys": "product_keys_after_history",
    "current_versions": "current_customers_after_history",
    "scd1_promotion": "promotions_after_history",
    "kpi_category_margin_all_versions": "category_margin_all_versions",
    "kpi_category_margin_current_only": "category_margin_current_versions",
    "kpi_top_products_all_versions": "top_products_all_versions",
    "kpi_quota_attainment_all_versions": "quota_attainment_all_versions",
    "kpi_customer_rfm_all_versions": "customer_rfm_all_versions",
    "fact_month_partition_publish": "fact_months_after_history",
    "read_watermark": "marks_after_first_step",
    "advance_watermark": "control_after_history",
    "check_columns": "column_rule_violations",
    "customer_cohort_retention": "cohort_retention",
    "price_realization": "price_realization",
    "product_affinity": "product_affinity",
    "sales_cube": "sales_cube",
    "demand_forecast": "demand_forecast",
    "rebind_facts_to_history": "fact_bound_to_order_day",
}


def _text(name: str) -> str:
    with open(os.path.join(os.path.dirname(os.path.abspath(__file__)), name + ".sql"), encoding="utf-8") as f:
        return f.read()


def statement(job: str) -> str:
    """The reference SQL of ``job``."""
    text = _text(JOB_SQL[job])
    return text.replace("{standard_fact}", f"({_text('standard_fact')})") if "{standard_fact}" in text else text
