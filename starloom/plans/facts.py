"""Fact loads: conformed orders, the order fact with stable ids, order lines and stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import parse_date_safe, parse_date_strict, strict_date_error
from starloom.functions.keys import surrogate_key
from starloom.operators.merge import first_seen, latest_per_key, update_from, upsert_latest
from starloom.operators.sequence import sequence_ids
from starloom.operators.skew import split_left_join
from starloom.schemas import (
    BATCH_DATE, EXTRACTED_AT, LOOKUPS, ORDER_FACT_COLUMNS, ORDER_FACT_UPDATE_COLUMNS,
    ORDER_STATUS, PAYMENT_METHOD, SHIPPING_METHOD, SHIPPING_STATUS, WAREHOUSE,
)
from starloom.sources.feeds import batch_date

CONFORMED_COLUMNS = (
    "order_id", "customer_id", "total_price", "order_date", "delivery_date",
    "payment_method_id", "payment_date", "shipping_method_id", "shipping_status_id",
    "shipping_date", EXTRACTED_AT,
)
# Feed date column -> fact date column.
DATE_COLUMNS = {
    "order_date": "order_date",
    "order_delivery_date": "delivery_date",
    "order_payment_date": "payment_date",
    "order_shipping_date": "shipping_date",
}
STRICT_DATE_COLUMNS = ("order_payment_date", "order_shipping_date")
# Lookups an order row refers to (the order status is not stored in the fact).
FACT_LOOKUPS = (PAYMENT_METHOD, SHIPPING_METHOD, SHIPPING_STATUS)


def known_customers_from_staging(staged_customers: DataFrame) -> DataFrame:
    """Each staged customer with the first batch date from which the dimension holds it."""
    rows = staged_customers.withColumn(BATCH_DATE, batch_date())
    return first_seen(rows, ["customer_id"], BATCH_DATE, "known_from")


def conform_orders(staged_orders: DataFrame, known_customers: DataFrame,
                   lookup_dims: dict[str, DataFrame] | None = None,
                   strict_dates: bool = False, with_status: bool = False, more: Sequence[str] = ()) -> DataFrame:
    """Shape staged orders as fact rows: parse the dates and resolve dimension ids.

    ``customer_id`` is the order's customer when the customer dimension holds that
    exact id by the order's batch (``known_from`` on or before its batch date), else
    NULL.  Lookup ids are joined from ``lookup_dims`` when given; otherwise they are
    computed from the value, which yields the same ids as hash-keyed lookups.
    ``strict_dates`` fails on payment or shipping date text that does not parse.
    ``with_status`` adds the order's status id, which the fact itself does not store, and
    ``more`` names further columns of the orders to keep.
    """
    return _resolve_ids(_parse_dates(staged_orders, strict_dates), known_customers, lookup_dims,
                        [*[s.id_column for s in [ORDER_STATUS] if with_status], *more])


def _parse_dates(staged_orders: DataFrame, strict: bool) -> DataFrame:
    """Staged orders with dates for their date texts, which also makes the rows to shuffle shorter."""
    dates = [(parse_date_strict if strict and src in STRICT_DATE_COLUMNS else parse_date_safe)(src).alias(dst)
             for src, dst in DATE_COLUMNS.items()]
    return staged_orders.select(*[c for c in staged_orders.columns if c not in DATE_COLUMNS], *dates)


def _resolve_ids(orders: DataFrame, known_customers: DataFrame, lookup_dims: dict[str, DataFrame] | None = None,
                 more: Sequence[str] = ()) -> DataFrame:
    """Conformed rows, with ``more`` columns, of orders whose dates are parsed."""
    known = known_customers.select(F.col("customer_id").alias("_known_id"), "known_from")
    # The guest account holds a large share of the orders.
    rows = split_left_join(orders.withColumn(BATCH_DATE, batch_date()), known, "order_customer_id", "_known_id")
    customer = F.when(F.col("known_from") <= F.col(BATCH_DATE), F.col("order_customer_id"))
    ids = {"customer_id": customer, "total_price": F.col("order_total_price"),
           ORDER_STATUS.id_column: surrogate_key(ORDER_STATUS.source_column, ORDER_STATUS.separator)}
    for spec in FACT_LOOKUPS:
        if lookup_dims is None:
            ids[spec.id_column] = surrogate_key(F.col(spec.source_column), spec.separator)
        else:
            dim = lookup_dims[spec.table].select(
                F.col(spec.value_column).alias(spec.source_column),
                F.col(spec.id_column))
            rows = rows.join(dim, spec.source_column, "left")
    return rows.select(*[ids.get(c, F.col(c)).alias(c) for c in (*CONFORMED_COLUMNS, *more)])


def strict_date_failures(staged_orders: DataFrame) -> DataFrame:
    """Per batch date: whether strict payment/shipping dates fail it, and its orders."""
    bad = F.lit(False)
    for c in STRICT_DATE_COLUMNS:
        bad = bad | strict_date_error(c)
    return (staged_orders.groupBy(batch_date().alias(BATCH_DATE))
            .agg(F.max(bad).alias("_failed"),
                 F.count_distinct("order_id").alias("orders"))
            .select(BATCH_DATE,
                    F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("loaded"))
                    .alias("status"), "orders"))


def loadable_under_strict_dates(staged_orders: DataFrame) -> DataFrame:
    """Staged orders of the batches a strict-date load accepts; failed batches drop whole.

    A batch holding any payment or shipping date text that does not parse fails as a
    unit, so none of its orders is updated or inserted and the fact stays as it was.
    """
    failed = (strict_date_failures(staged_orders).where(F.col("status") == "failed")
              .select(BATCH_DATE))
    rows = staged_orders.withColumn(BATCH_DATE, batch_date())
    # One row per failed day; broadcast, so that the orders stay where they are.
    return rows.join(F.broadcast(failed), BATCH_DATE, "left_anti").drop(BATCH_DATE)


def _max_fact_id(fact: DataFrame | None) -> int:
    """Largest stored ``order_fact_id`` compared as a number; 0 for an empty fact."""
    if fact is None:
        return 0
    value = fact.agg(F.max(F.col("order_fact_id").cast("long"))).first()[0]
    return int(value or 0)


def _new_fact_rows(rows: DataFrame, start: int, order_cols) -> DataFrame:
    numbered = sequence_ids(rows, order_cols, "_seq", start=start)
    return numbered.withColumn("order_fact_id", F.col("_seq").cast("string")).drop("_seq")


def _fact_shape(df: DataFrame) -> DataFrame:
    schema = WAREHOUSE["order_fact"]
    return df.select(*[F.col(c).cast(schema[c].dataType).alias(c) if c in df.columns
                       else F.lit(None).cast(schema[c].dataType).alias(c)
                       for c in ORDER_FACT_COLUMNS])


def latest_versions(staged_orders: DataFrame, day=None) -> DataFrame:
    """The latest staged row of every order, and in ``_first`` when the order first came.

    With ``day``, later batches are left out, and an order that the batch of that day sends
    again also keeps its row from before.  An order has at most one row per batch, which
    bounds the window.  Everything after this step handles one row per order instead of one
    per order and batch.
    """
    rows = staged_orders.withColumn(BATCH_DATE, batch_date())
    by_batch = Window.partitionBy("order_id").orderBy(BATCH_DATE)
    came = F.struct(F.col(BATCH_DATE).alias("first_batch"), parse_date_safe("order_date").alias("first_order_date"))
    last = F.col("_next").isNull()
    if day is not None:
        d = F.lit(day).cast("date")
        rows, last = rows.where(F.col(BATCH_DATE) <= d), last | (F.col("_next") == d)
    return (rows.withColumn("_first", F.first(came).over(by_batch)).withColumn("_next", F.lead(BATCH_DATE).over(by_batch))
            .where(last).drop("_next", BATCH_DATE))


def order_fact_load(latest: DataFrame, known_customers: DataFrame, strict_dates: bool = False) -> DataFrame:
    """A new order fact from the rows of :func:`latest_versions`, as :func:`order_fact_merge` gives it.

    Orders are numbered before their ids are resolved, which keeps the rows to sort short.
    """
    rows = _parse_dates(latest.drop(ORDER_STATUS.source_column), strict_dates)
    return _fact_shape(_resolve_ids(_new_fact_rows(rows, 0, _fact_order()), known_customers, more=["order_fact_id"]))


def late_customers(fact: DataFrame, staged_orders: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Fact rows without a customer whose latest staged order names one that is known by now.

    Returns each order with its customer, the day since when that is known, and its order day.
    """
    rows = staged_orders.withColumn(BATCH_DATE, batch_date())
    named = latest_per_key(rows, ["order_id"], BATCH_DATE, ["order_customer_id"])
    unknown = fact.where("customer_id is null").select("order_id", "order_fact_id", F.to_date("order_date").alias("order_day"))
    known = known_customers.select("customer_id", F.col("known_from").alias("known_since"))
    # Many orders may name one customer, such as the guest account.
    found = split_left_join(unknown.join(named, "order_id"), known, "order_customer_id", "customer_id")
    return found.where("known_since is not null").select(
        "order_id", "order_fact_id", F.col("order_customer_id").alias("customer_id"), "known_since", "order_day")


def _first_row():
    """When an order first came, by which orders are numbered."""
    return F.min_by(F.struct(F.col(BATCH_DATE).alias("first_batch"), F.col("order_date").alias("first_order_date")),
                    F.col(BATCH_DATE)).alias("_first")


def _fact_order():
    return [F.col("_first.first_batch").asc(), F.col("_first.first_order_date").asc_nulls_first(), F.col("order_id").asc()]


def order_fact_merge(fact: DataFrame | None, conformed: DataFrame, last_id: int | None = None) -> DataFrame:
    """Apply conformed order batches, in batch-date order, as upserts on ``order_id``.

    Known orders take the values of their latest batch, NULLs included, and keep
    their id, addresses and payment status.  New orders are numbered after the
    largest stored id, by first batch date, then that first row's order date (NULLs
    first), then ``order_id``; so ids stay unique, dense and stable.  ``fact`` may be a part
    of the stored fact that holds all known orders of the batches; ``last_id`` is then the
    largest id of the whole.  ``conformed`` may also have been made from :func:`latest_versions`,
    with its column ``_first``.
    """
    upd = list(ORDER_FACT_UPDATE_COLUMNS)
    if "_first" in conformed.columns:
        agg = conformed.select("order_id", F.struct(*upd).alias("_latest"), "_first")
    else:
        agg = conformed.withColumn(BATCH_DATE, batch_date()).groupBy("order_id").agg(
            F.max_by(F.struct(*upd), F.col(BATCH_DATE)).alias("_latest"), _first_row())
    latest_cols = [F.col(f"_latest.{c}").alias(c) for c in upd]
    order_cols = _fact_order()
    if fact is None:
        new = agg.select("order_id", *latest_cols, "_first")
        return _fact_shape(_new_fact_rows(new, 0, order_cols))
    stored = fact.select(*ORDER_FACT_COLUMNS)
    joined = stored.join(agg.select("order_id", "_latest"), "order_id", "left")
    kept = joined.select(*[
        F.when(F.col("_latest").isNotNull(), F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c)
        if c in upd else F.col(c) for c in ORDER_FACT_COLUMNS])
    new = agg.join(stored.select("order_id"), "order_id", "left_anti").select("order_id", *latest_cols, "_first")
    start = _max_fact_id(fact) if last_id is None else last_id
    return _fact_shape(kept).unionByName(_fact_shape(_new_fact_rows(new, start, order_cols)))


def order_fact_history(conformed: DataFrame) -> DataFrame:
    """Every state of every order: one row per stretch of batches without a change.

    ``valid_from`` is the batch date that brought the values and ``valid_to`` the one that
    changed them, NULL for the latest.  All rows of an order carry its one fact id.  An
    order has at most one row per batch, which bounds the window.
    """
    values = [c for c in conformed.columns if c not in ("order_id", EXTRACTED_AT)]
    by_order = Window.partitionBy("order_id").orderBy("valid_from")
    states = conformed.select("order_id", F.struct(*values).alias("_now"),
                              batch_date().alias("valid_from"))
    changes = (states.withColumn("_same", F.col("_now").eqNullSafe(F.lag("_now").over(by_order)))
               .where(~F.col("_same"))
               .select("order_id", "_now.*", "valid_from",
                       F.lead("valid_from").over(by_order).alias("valid_to")))
    fixed = [c for c in ORDER_FACT_COLUMNS if c not in values]
    # Only the ids are needed here, so no values are carried through the numbering.
    orders = conformed.withColumn(BATCH_DATE, batch_date()).groupBy("order_id").agg(_first_row())
    ids = _fact_shape(_new_fact_rows(orders, 0, _fact_order())).select(*fixed)
    return changes.join(ids, "order_id").select(
        *ORDER_FACT_COLUMNS, *[c for c in values if c not in ORDER_FACT_COLUMNS],
        "valid_from", "valid_to")


def fact_as_of(history: DataFrame, day) -> DataFrame:
    """The rows of an order history that were in force after the batch of ``day``."""
    d = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= d)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))


def unknown_order_customers(staged_orders: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Customers that orders name but the fact could not resolve: (customer_id, rows).

    The latest batch of an order decides, as in the fact, so a customer that only a later
    batch brought counts as unknown.  Orders are counted per customer and batch before the
    join, which leaves a hot customer at most one row per batch.
    """
    rows = staged_orders.withColumn(BATCH_DATE, batch_date())
    latest = upsert_latest(None, rows, ["order_id"], ["order_customer_id", BATCH_DATE])
    counts = (latest.where(F.col("order_customer_id").isNotNull())
              .groupBy(F.col("order_customer_id").alias("customer_id"), BATCH_DATE)
              .agg(F.count(F.lit(1)).alias("_orders")))
    return (counts.join(known_customers, "customer_id", "left")
            .where(F.col("known_from").isNull() | (F.col("known_from") > F.col(BATCH_DATE)))
            .groupBy("customer_id").agg(F.sum("_orders").alias("rows")))


def order_fact_updates(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows of the orders one conformed batch resends, after the update."""
    resent = fact.join(batch.select("order_id"), "order_id", "left_semi")
    updated = update_from(resent, batch, ["order_id"], list(ORDER_FACT_UPDATE_COLUMNS))
    return updated.select(*ORDER_FACT_COLUMNS)


def order_fact_inserts(fact: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Orders of one conformed batch that the fact lacks, numbered after its largest id."""
    new = batch if fact is None else batch.join(fact.select("order_id"), "order_id",
                                                "left_anti")
    order_cols = [F.col("order_date").asc_nulls_first(), F.col("order_id").asc()]
    return _fact_shape(_new_fact_rows(new.drop(EXTRACTED_AT), _max_fact_id(fact), order_cols))


def order_items_load(staged_items: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Upsert order lines on (order_id, product_id): latest quantity and price win."""
    rows = staged_items.withColumn(BATCH_DATE, batch_date())
    return upsert_latest(fact, rows, ["order_id", "product_id"],
                         ["order_quantity", "order_item_price"])


def inventory_load(staged_stock: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Upsert stock counts on (inventory_id, product_id); quantities are replaced."""
    rows = staged_stock.withColumn(BATCH_DATE, batch_date())
    return upsert_latest(fact, rows, ["inventory_id", "product_id"],
                         ["inventory_quantity", "inventory_location_id"])


def first_batch_of_pairs(staged_items: DataFrame) -> DataFrame:
    """For each order line pair, the batch date that first brings it."""
    rows = staged_items.withColumn(BATCH_DATE, batch_date())
    return first_seen(rows, ["order_id", "product_id"], BATCH_DATE, "first_batch_date")
