"""Physical plans stay in the JVM: no Python UDFs, no cartesian products."""

from __future__ import annotations

import re

import pytest

from starloom import jobs
from tests.conftest import data_root

BATCH_JOBS = [
    jobs.stage_orders, jobs.staging_quarantine, jobs.batch_key_check, jobs.feed_quality_profile,
    jobs.customer_dim_load, jobs.scd2_open_customers, jobs.payment_method_dim, jobs.product_dim,
    jobs.conformed_orders, jobs.order_fact, jobs.order_items_fact, jobs.inventory_fact,
    jobs.revenue_per_customer, jobs.average_order_value, jobs.customer_order_totals,
    jobs.inventory_value_by_location, jobs.raw_csv_scan, jobs.malformed_records,
    jobs.affected_order_days, jobs.monthly_order_report, jobs.product_sales_by_month,
    jobs.order_customer_version, jobs.missing_references, jobs.order_fact_history,
    # What the jobs that write a table compute for it.
    jobs.customer_dim, jobs.product_prices, jobs.order_values, jobs.order_lines, jobs.stock_counts,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def assert_plan(df, name):
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian_step(spark, job):
    assert_plan(job(spark, f"{data_root()}/sf0.001"), job.__name__)


def test_written_tables_are_computed_without_python_or_cartesian_steps(spark):
    root = f"{data_root()}/sf0.001"
    assert_plan(jobs.staged(spark, root, "order"), "staged orders")
    assert_plan(jobs.lookup_dim(spark, root, "payment_method_dim"), "payment methods")


def test_hot_customer_is_split(spark):
    """With 9 in 10 orders on one customer, several tasks share that customer's join."""
    from pyspark.sql import functions as F

    from starloom.operators.skew import split_left_join
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        orders = spark.range(0, 100_000, numPartitions=8).select(
            F.sha2(F.col("id").cast("string"), 256).alias("order_id"),
            F.when(F.col("id") % 10 > 0, "guest").otherwise(F.col("id").cast("string")).alias("customer"))
        known = orders.groupBy(F.col("customer").alias("known")).agg(F.min("order_id").alias("first"))
        joined = split_left_join(orders, known, "customer", "known")
        rows = joined.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in rows) == 100_000
        assert max(r["count"] for r in rows) < 45_000
        assert joined.where("first is null").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_staging_shuffles_whole_rows_once(spark):
    """Repeats and conflicts are found in one pass over rows dealt by key."""
    plan = jobs.staged(spark, f"{data_root()}/sf0.001", "order")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def exchanges(df, column):
    """The shuffles by some columns, ``column`` among them."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [x for x in re.findall(r"Exchange hashpartitioning\((.*)", plan) if f"{column}#" in x]


@pytest.mark.parametrize("job", [jobs.order_values, jobs.average_order_value, jobs.product_sales_by_month], ids=lambda j: j.__name__)
def test_orders_are_dealt_by_id_once(spark, job):
    """Staging, the latest row of each order and its lines share one shuffle of each feed."""
    feeds = 2 if job is jobs.product_sales_by_month else 1
    assert len(exchanges(job(spark, f"{data_root()}/sf0.001"), "order_id")) == feeds


def test_strict_dates_leave_orders_where_they_are(spark):
    from starloom.plans import facts
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders = facts.loadable_under_strict_dates(jobs.staged(spark, f"{data_root()}/sf0.001", "order"))
        plan = orders._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_order_updates_conform_the_orders_once(spark):
    """The batch and the fact before it both come from the stored conformed orders."""
    files = jobs.order_fact_update(spark, f"{data_root()}/sf0.001").inputFiles()
    assert files and not [f for f in files if "feed.parquet" in f]


def test_order_history_numbers_orders_without_their_values(spark, monkeypatch):
    from starloom.plans import facts
    numbered = []

    def sequence_ids(rows, *args, keep=facts.sequence_ids, **more):
        numbered.append(set(rows.columns))
        return keep(rows, *args, **more)

    monkeypatch.setattr(facts, "sequence_ids", sequence_ids)
    assert jobs.order_fact_history(spark, f"{data_root()}/sf0.001").where("order_fact_id is null").isEmpty()
    assert numbered == [{"order_id", "_first"}]
