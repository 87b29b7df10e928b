"""Golden cases on small hand-made tables, one per load rule.

All names, e-mails and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.cleaning import clean_text
from starloom.functions.dates import parse_date_safe, parse_date_strict
from starloom.operators.scd2 import scd2_merge
from starloom.operators.sequence import sequence_ids
from starloom.plans import dimensions as dims
from starloom.plans import facts
from starloom.plans.staging import stage_feed
from starloom.schemas import CUSTOMER, ORDER

D1 = dt.datetime(2024, 1, 1, 2, 0)
D2 = dt.datetime(2024, 2, 1, 2, 0)
D3 = dt.datetime(2024, 3, 1, 2, 0)


def srt(rows):
    """Rows as tuples in a fixed order; NULLs sort by their text form."""
    return sorted((tuple(r) for r in rows), key=repr)


def ts(y, m, d):
    return dt.datetime(y, m, d)


def feed(spark, spec, rows):
    """Raw feed rows (text cells) with an extract time and a made-up file name."""
    data = [tuple(r[:-1]) + (r[-1], "test.csv") for r in rows]
    return spark.createDataFrame(data, spec.raw_schema())


def customers(spark):
    rows = [
        ("C1", "Ana", "ana@example.com", None, D1),
        ("C2", "Ben", "ben@example.com", None, D1),
        ("C3", "Cy", "cy@example.com", None, D1),
        ("C1", "Ana", "ana@example.com", None, D2),
        ("C2", "Ben", "ben@example.org", None, D2),
        ("C4", "Di", "di@example.com", None, D2),
    ]
    return stage_feed(feed(spark, CUSTOMER, rows), CUSTOMER).staged


def orders(spark):
    rest = ("ground", "open", "pending")
    rows = [
        ("O1", "C1", "100.00", "01/05/2023", "nan", "nan", "nan", "card", *rest, D1),
        ("O2", "C1", "50.00", "1/6/2023", "nan", "nan", "nan", "wallet", *rest, D1),
        ("O3", "C2", "30.00", "02/30/2023", "nan", "nan", "nan", "card", *rest, D1),
        ("O4", "C9", "20.00", "01/07/2023", "nan", "nan", "nan", None, *rest, D1),
        ("O2", "C1", "60.00", "01/08/2023", "nan", "nan", "nan", None, *rest, D2),
        ("O5", "C2", None, "01/09/2023", "nan", "nan", "nan", "voucher", *rest, D2),
    ]
    return stage_feed(feed(spark, ORDER, rows), ORDER).staged


def test_cleaning_tokens_and_line_feeds(spark):
    df = spark.createDataFrame([("a\nb",), ("nan",), (" nan",), ("Nan",), ("",), ("NULL",),
                                ("007",), (None,), ("x\r\ny",)], "v string")
    got = [r[0] for r in df.select(clean_text("v")).collect()]
    assert got == ["a b", None, " nan", "Nan", None, None, "007", None, "x\r y"]


def test_parse_date_safe_and_strict(spark):
    texts = ["03/07/2023", "3/7/2023", " 3/7/2023 ", "02/30/2023", "13/01/2023", "2023-03-07",
             "3/7/23", "3/7/2023 10:00", "nan", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_safe("t")).collect()]
    day = ts(2023, 3, 7)
    assert got == [day, day, day] + [None] * 8
    with pytest.raises(Exception):
        spark.createDataFrame([("nan",)], "t string").select(parse_date_strict("t")).collect()


def test_staging_sets_aside_null_bad_and_conflicting_rows(spark):
    rows = [
        ("O1", "C1", "10.00", None, None, None, None, None, None, None, None, D1),
        ("O1", "C1", "10.00", None, None, None, None, None, None, None, None, D1),  # repeat
        ("O2", "C1", "$4.00", None, None, None, None, None, None, None, None, D1),
        ("O3", "C1", "1.00", None, None, None, None, None, None, None, None, D1),
        ("O3", "C2", "1.00", None, None, None, None, None, None, None, None, D1),
        ("nan", "C1", "1.00", None, None, None, None, None, None, None, None, D1),
        ("O3", "C2", "1.00", None, None, None, None, None, None, None, None, D2),
    ]
    st = stage_feed(feed(spark, ORDER, rows), ORDER)
    kept = srt((r.order_id, r.extracted_at) for r in st.staged.collect())
    assert kept == [("O1", D1), ("O3", D2)]
    reasons = srt((r.key, r.reason) for r in st.quarantine.collect())
    assert reasons == srt([(None, "null_key"), ("O2", "bad_number"), ("O3", "conflict"),
                           ("O3", "conflict")])


def test_customer_history_rules(spark):
    dim = dims.customer_dim_load(customers(spark))
    got = srt((r.customer_id, r.customer_email, r.start_date, r.end_date, r.current_flag)
                 for r in dim.collect())
    assert got == [
        ("C1", "ana@example.com", ts(2024, 1, 1), None, True),
        ("C2", "ben@example.com", ts(2024, 1, 1), ts(2024, 2, 1), False),
        ("C2", "ben@example.org", ts(2024, 2, 1), None, True),
        ("C3", "cy@example.com", ts(2024, 1, 1), None, True),
        ("C4", "di@example.com", ts(2024, 2, 1), None, True),
    ]
    assert dims.customer_dim_load(customers(spark), detect_changes=False).count() == 6
    over = dims.customer_dim_load(customers(spark), overwrite_closed=True)
    closed = over.where(~F.col("current_flag")).first()
    assert closed.customer_email == "ben@example.org"


def test_customer_replay_changes_nothing_and_old_as_of_fails(spark):
    staged = customers(spark)
    dim = dims.customer_dim_load(staged)
    batch2 = staged.where(F.to_date("extracted_at") == dt.date(2024, 2, 1))
    changes = dims.customer_changes(batch2).withColumn("as_of", F.lit(ts(2024, 3, 1)))
    again = scd2_merge(dim, changes, "customer_id", list(dims.CUSTOMER_ATTRS))
    assert srt(again.collect()) == srt(dim.collect())
    early = dims.customer_changes(batch2).withColumn("as_of", F.lit(ts(2023, 1, 1)))
    changed = early.withColumn("customer_name", F.lit("Other"))
    with pytest.raises(Exception):
        scd2_merge(dim, changed, "customer_id", list(dims.CUSTOMER_ATTRS)).collect()


def test_new_fact_from_latest_rows_equals_merged_batches(spark):
    """Also for the state before a batch, whose resent orders keep their earlier row."""
    known = facts.known_customers_from_staging(customers(spark))
    conformed = facts.conform_orders(orders(spark), known)
    latest = facts.latest_versions(orders(spark))
    assert latest.count() == 5
    assert srt(facts.order_fact_load(latest, known).collect()) == srt(facts.order_fact_merge(None, conformed).collect())
    day = dt.date(2024, 2, 1)
    both = facts.latest_versions(orders(spark), day)
    before, batch = both.where(F.to_date("extracted_at") < day), both.where(F.to_date("extracted_at") == day)
    first = conformed.where(F.to_date("extracted_at") < day)
    assert srt(facts.order_fact_load(before, known).collect()) == srt(facts.order_fact_merge(None, first).collect())
    assert sorted(r.order_id for r in batch.collect()) == ["O2", "O5"]


def test_incremental_order_load_keeps_ids(spark):
    known = facts.known_customers_from_staging(customers(spark))
    conformed = facts.conform_orders(orders(spark), known)
    first = conformed.where(F.to_date("extracted_at") == dt.date(2024, 1, 1))
    second = conformed.where(F.to_date("extracted_at") == dt.date(2024, 2, 1))
    one = facts.order_fact_merge(None, first)
    two = facts.order_fact_merge(one, second)
    bulk = facts.order_fact_merge(None, conformed)
    assert srt(two.collect()) == srt(bulk.collect())
    inserted = facts.order_fact_inserts(one, second).collect()
    assert [(r.order_fact_id, r.order_id) for r in inserted] == [("5", "O5")]
    updated = facts.order_fact_updates(one, second).collect()
    assert [(r.order_fact_id, r.total_price) for r in updated] == [("3", 60.0)]


def test_sequence_ids_match_a_global_row_number(spark):
    from pyspark.sql import Window
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    df = df.withColumn("d", F.when(F.col("k") % 17 == 0, None).otherwise(F.col("g")))
    order = [F.col("d").asc_nulls_first(), F.col("k").asc()]
    got = sequence_ids(df.repartition(7), order, "seq", start=100)
    expected = df.withColumn("seq", F.row_number().over(Window.orderBy(*order)) + 100)
    assert srt(got.select("k", "seq").collect()) == srt(expected.select("k", "seq").collect())
    # The fixed order is kept as a compressed table.
    assert [f for f in got.inputFiles() if f.endswith(".zstd.parquet")]


def test_rerun_of_last_batch_is_idempotent(spark):
    staged = customers(spark)
    batch2 = staged.where(F.to_date("extracted_at") == dt.date(2024, 2, 1))
    dim = dims.customer_dim_load(staged)
    again = dims.customer_dim_load(batch2, dim)
    assert srt(again.collect()) == srt(dim.collect())


def test_strict_dates_fail_a_batch_as_a_whole(spark):
    rest = ("card", "ground", "open", "pending")
    rows = [
        ("O1", "C1", "1.00", "01/05/2023", None, "01/06/2023", None, *rest, D1),
        ("O1", "C1", "2.00", "01/05/2023", None, "1/6/23", None, *rest, D2),
        ("O2", "C1", "3.00", "01/05/2023", None, None, None, *rest, D2),
        ("O3", "C1", "4.00", "01/05/2023", None, None, "01/09/2023", *rest, D3),
    ]
    staged = stage_feed(feed(spark, ORDER, rows), ORDER).staged
    status = srt(facts.strict_date_failures(staged).collect())
    assert status == srt([(dt.date(2024, 1, 1), "loaded", 1), (dt.date(2024, 2, 1), "failed", 2),
                          (dt.date(2024, 3, 1), "loaded", 1)])
    ok = facts.loadable_under_strict_dates(staged)
    known = facts.known_customers_from_staging(customers(spark))
    fact = facts.order_fact_merge(None, facts.conform_orders(ok, known, strict_dates=True))
    assert srt((r.order_id, r.total_price) for r in fact.collect()) == [("O1", 1.0), ("O3", 4.0)]
