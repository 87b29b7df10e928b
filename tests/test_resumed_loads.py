"""CSV rules, number patterns, and loads that are repeated, late or continued."""

from __future__ import annotations

import datetime as dt

from starloom.functions.numbers import matches_integer, money_sum


def test_amounts_too_large_for_a_decimal_are_summed(spark):
    rows = spark.createDataFrame([(0.1,), (0.2,), (None,)], "x double")
    assert rows.select(money_sum("x")).first()[0] == 0.3
    large = rows.unionByName(spark.createDataFrame([(1e30,)], "x double"))
    assert large.select(money_sum("x")).first()[0] == 1e30
    assert rows.where("x is null").select(money_sum("x")).first()[0] is None


def test_number_with_a_carriage_return_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "x string")
    assert [r[0] for r in rows.select(matches_integer("x")).collect()] == [True, False, False]
