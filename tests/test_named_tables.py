"""Warehouse tables by name: created once, described, and used by the SQL reports."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans.oracle_sql import ORACLE_SQL
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="module")
def described(spark, root):
    return jobs.warehouse_tables(spark, root, database="shop").toPandas()


def test_tables_have_their_columns(described, root):
    assert_same(described, duckdb_result(root, ORACLE_SQL["warehouse_tables"]))


def test_a_day_is_read_from_its_own_folder(spark, described):
    day = spark.sql("select order_day from shop.order_fact where order_day is not null limit 1").first()[0]
    rows = spark.sql(f"select * from shop.order_fact where order_day = '{day}'")
    assert rows.count() > 0 and {str(r["order_date"].date()) for r in rows.collect()} == {str(day)}
    assert all(f"order_day={day}" in f for f in rows.inputFiles())
    assert spark.sql("select * from shop.order_fact where order_day is null and order_date is not null").count() == 0
