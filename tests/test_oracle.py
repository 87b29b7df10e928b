"""Every job with oracle SQL returns exactly what DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans.oracle_sql import ORACLE_SQL
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root

JOBS = {
    "stage_customers": jobs.stage_customers,
    "stage_orders": jobs.stage_orders,
    "stage_order_items": jobs.stage_order_items,
    "stage_products": jobs.stage_products,
    "stage_inventory": jobs.stage_inventory,
    "staging_quarantine": jobs.staging_quarantine,
    "quarantine_trend": jobs.quarantine_trend,
    "batch_key_check": jobs.batch_key_check,
    "feed_quality_profile": jobs.feed_quality_profile,
    "flatten_newlines": jobs.flatten_customer_newlines,
    "normalize_missing": jobs.normalize_order_missing,
    "typed_csv_load": jobs.typed_order_load,
    "parse_date_safe": jobs.order_date_parsing,
    "parse_date_strict": jobs.strict_date_rejects,
    "customer_dim_load": jobs.customer_dim_load,
    "current_rows": jobs.current_customer_rows,
    "customer_dim_every_batch": jobs.customer_dim_every_batch,
    "customer_dim_overwrite_closed": jobs.customer_dim_overwrite_closed,
    "scd2_close": jobs.scd2_close_customers,
    "scd2_open": jobs.scd2_open_customers,
    "payment_method_dim": jobs.payment_method_dim,
    "shipping_method_dim": jobs.shipping_method_dim,
    "order_status_dim": jobs.order_status_dim,
    "shipping_status_dim": jobs.shipping_status_dim,
    "product_dim_load": jobs.product_dim,
    "order_items_load": jobs.order_items_fact,
    "inventory_load": jobs.inventory_fact,
    "anti_join_new_keys": jobs.order_line_first_batches,
    "conform_orders": jobs.conformed_orders,
    "order_fact_load": jobs.order_fact,
    "order_fact_strict_dates": jobs.order_fact_strict_dates,
    "order_fact_strict": jobs.order_fact_strict,
    "revenue_per_customer": jobs.revenue_per_customer,
    "average_order_value": jobs.average_order_value,
    "customer_order_totals": jobs.customer_order_totals,
    "inventory_position_value": jobs.inventory_position_value,
    "inventory_value_by_location": jobs.inventory_value_by_location,
    "inventory_value_history": jobs.inventory_value_history,
    "customer_retention": jobs.customer_retention,
    "late_customer_repair": jobs.late_customer_repair,
    "monthly_order_report": jobs.monthly_order_report,
    "product_sales_by_month": jobs.product_sales_by_month,
    "order_customer_version": jobs.order_customer_version,
    "missing_references": jobs.missing_references,
    "order_fact_history": jobs.order_fact_history,
    "revenue_change_log": jobs.revenue_change_log,
    "load_timestamp": jobs.load_timestamp,
    "pipe_csv_sink": jobs.pipe_csv_round_trip,
    "staging_replace": jobs.staging_replace,
    "partitioned_fact_write": jobs.partitioned_fact_write,
    "order_fact_update": jobs.order_fact_update,
    "order_fact_insert": jobs.order_fact_insert,
    "affected_order_days": jobs.affected_order_days,
}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_oracle(spark, name, size):
    root = f"{data_root()}/{size}"
    expected = duckdb_result(root, ORACLE_SQL[name])
    assert_same(JOBS[name](spark, root), expected)
