"""Ready-made jobs: each reads the feed tables under a data folder and returns a result.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the feed
tables (``customer_feed.parquet`` and so on), plus optional parameters.  Jobs that
must write (staging, warehouse, CSV output, streams) write below a fresh folder of
the shared checkpoint root unless a target is given.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.cleaning import clean_text, flatten_newlines, normalize_missing
from starloom.functions.dates import parse_date_safe, strict_date_error
from starloom.plans import dimensions as dims
from starloom.plans import facts, reports
from starloom.plans.staging import batch_key_check as key_check
from starloom.plans.staging import Staged, quarantine_summary, stage_feed
from starloom.schemas import (
    BATCH_DATE, CUSTOMER, EXTRACTED_AT, FEEDS, LOOKUPS, ORDER, ORDER_FACT_COLUMNS, PAYMENT_METHOD, SOURCE_FILE,
)
from starloom.sources.feeds import batch_date, feed_path, read_feed


def staged(spark: SparkSession, root: str, feed: str, together: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows of one feed over all batches, those of a key (or of ``together``) in one task."""
    return stage_feed(read_feed(spark, root, feed), feed, together=together or FEEDS[feed].key).staged


def latest_batch_date(rows: DataFrame):
    """The greatest batch date among rows that carry ``extracted_at``."""
    return rows.agg(F.max(batch_date())).first()[0]


# ---------------------------------------------------------------- cleaning and staging

def flatten_customer_newlines(spark: SparkSession, root: str) -> DataFrame:
    """Customer feed rows with every line feed in the text columns replaced by a space."""
    raw = read_feed(spark, root, CUSTOMER)
    return flatten_newlines(raw, list(CUSTOMER.columns) + [SOURCE_FILE])


def normalize_order_missing(spark: SparkSession, root: str) -> DataFrame:
    """Order feed rows with missing-value markers in the order columns turned into NULL."""
    return normalize_missing(read_feed(spark, root, ORDER), ORDER.columns)


def _staged_and_written(spark: SparkSession, root: str, feed: str, out: str | None) -> DataFrame:
    """Write one feed's staging table and its quarantine; the staging table as stored."""
    target = _work(spark, "staging", out)
    result = stage_feed(read_feed(spark, root, feed), feed)
    result.flagged.persist(StorageLevel.DISK_ONLY)  # both tables come from one pass
    try:
        _written(spark, result.quarantine, f"{target}/quarantine")
        return _written(spark, result.staged, f"{target}/{FEEDS[feed].staging_table}")
    finally:
        result.flagged.unpersist()


def stage_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated customer staging rows of every batch."""
    return _staged_and_written(spark, root, "customer", out)


def stage_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, validated order staging rows of every batch (prices as double)."""
    return _staged_and_written(spark, root, "order", out)


def stage_order_items(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, validated order line staging rows of every batch."""
    return _staged_and_written(spark, root, "order_item", out)


def stage_products(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, validated catalogue staging rows of every batch."""
    return _staged_and_written(spark, root, "product", out)


def stage_inventory(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed, validated stock-count staging rows of every batch."""
    return _staged_and_written(spark, root, "inventory", out)


def staging_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the set-aside rows of all five feeds; their number per table, batch, key and reason."""
    parts = [stage_feed(read_feed(spark, root, f), f).quarantine for f in FEEDS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return quarantine_summary(_written(spark, union, _work(spark, "quarantine", out)))


def quarantine_trend(spark: SparkSession, root: str) -> DataFrame:
    """Set-aside rows per feed table, reason and extract month, to watch feed quality."""
    parts = [stage_feed(read_feed(spark, root, f), f).quarantine for f in FEEDS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.groupBy("table_name", "reason",
                          F.date_trunc("month", BATCH_DATE).cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows")))


def batch_key_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL and conflicting keys per batch over all five feeds."""
    parts = [key_check(read_feed(spark, root, f), f) for f in FEEDS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def feed_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL cells, missing markers and blank-edged cells per feed column.

    One pass per table: every count is a conditional sum in a single global
    aggregation, which is partial, so only one row per map task is shuffled.
    """
    from starloom.functions.cleaning import is_missing_token
    out = None
    for spec in FEEDS.values():
        raw = read_feed(spark, root, spec)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for c in spec.columns:
            col = F.col(c)
            aggs += [
                F.count(F.when(col.isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(is_missing_token(col), 1)).alias(f"{c}__token"),
                F.count(F.when(col.startswith(" ") | col.endswith(" "), 1)).alias(f"{c}__blank"),
            ]
        one = raw.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                     F.col(f"{c}__token").alias("token_count"),
                     F.col(f"{c}__blank").alias("blank_count"))
            for c in spec.columns]))
        part = one.select(F.lit(spec.table).alias("table_name"), "row_count",
                          rows.alias("r")).select(
            "table_name", "r.column_name", "row_count", "r.null_count", "r.token_count",
            "r.blank_count")
        out = part if out is None else out.unionByName(part)
    return out


def typed_order_load(spark: SparkSession, root: str) -> DataFrame:
    """Per order batch: loaded with its row count, or failed when a price does not fit."""
    from starloom.functions.numbers import matches_decimal
    raw = read_feed(spark, root, ORDER)
    price = clean_text("order_total_price")
    bad = price.isNotNull() & ~matches_decimal(price)
    per_batch = raw.groupBy(batch_date().alias(BATCH_DATE)).agg(
        F.max(bad).alias("_failed"), F.count(F.lit(1)).alias("_rows"))
    return per_batch.select(
        BATCH_DATE,
        F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
        F.when(~F.col("_failed"), F.col("_rows")).alias("row_count"))


def order_date_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw date text of the order feed with its safe parse."""
    raw = read_feed(spark, root, ORDER)
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in facts.DATE_COLUMNS])).alias("raw"))
    distinct = texts.where(F.col("raw").isNotNull()).distinct()
    return distinct.select("raw", parse_date_safe("raw").alias("parsed"))


def strict_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Payment and shipping date texts that strict parsing rejects, with their row counts."""
    raw = read_feed(spark, root, ORDER)
    cells = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), clean_text(c).alias("raw"))
        for c in facts.STRICT_DATE_COLUMNS])).alias("cell")).select("cell.*")
    return (cells.where(strict_date_error("raw")).groupBy("column_name", "raw")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- dimensions

def customer_dim(spark: SparkSession, root: str, detect_changes: bool = True,
                 overwrite_closed: bool = False) -> DataFrame:
    """Customer history over every batch, with the chosen versioning rules."""
    return dims.customer_dim_load(staged(spark, root, "customer"),
                                  detect_changes=detect_changes,
                                  overwrite_closed=overwrite_closed)


def customer_dim_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the type 2 customer history: one version per stretch of unchanged attributes."""
    return _written(spark, customer_dim(spark, root), _work(spark, "customer-dim", out))


def customer_dim_every_batch(spark: SparkSession, root: str) -> DataFrame:
    """Customer history in which every batch carrying a customer starts a version."""
    return customer_dim(spark, root, detect_changes=False)


def customer_dim_overwrite_closed(spark: SparkSession, root: str) -> DataFrame:
    """Customer history in which a closed version takes its successor's attributes."""
    return customer_dim(spark, root, overwrite_closed=True)


def current_customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every customer after all batches."""
    return dims.current_customers(customer_dim(spark, root)).select(
        "customer_id", "customer_name", "customer_email", "customer_phone", "start_date")


def _customer_step(spark: SparkSession, root: str, day=None):
    rows = staged(spark, root, "customer")
    day = day or latest_batch_date(rows)
    before = dims.customer_dim_load(dims.customers_before(rows, day))
    return before, dims.customer_batch(rows, day), day


def scd2_close_customers(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Versions open before ``day`` that its batch changes (default: the last batch)."""
    before, batch, day = _customer_step(spark, root, day)
    return dims.close_changed_customers(before, batch, day)


def scd2_open_customers(spark: SparkSession, root: str, day=None) -> DataFrame:
    """New open versions the batch of ``day`` creates (default: the last batch)."""
    before, batch, day = _customer_step(spark, root, day)
    return dims.open_customer_versions(before, batch, day)


def lookup_dim(spark: SparkSession, root: str, table: str, mode: str = "hash") -> DataFrame:
    """One lookup dimension grown from every order batch."""
    return dims.lookup_dim_load(staged(spark, root, "order"), LOOKUPS[table], mode=mode)


def payment_method_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Payment methods seen in the orders, with SHA-256-based ids."""
    return _written(spark, lookup_dim(spark, root, "payment_method_dim"), _work(spark, "payment-method-dim", out))


def shipping_method_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shipping methods seen in the orders, with SHA-256-based ids."""
    return _written(spark, lookup_dim(spark, root, "shipping_method_dim"), _work(spark, "shipping-method-dim", out))


def order_status_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order statuses seen in the orders, with SHA-256-based ids."""
    return _written(spark, lookup_dim(spark, root, "order_status_dim"), _work(spark, "order-status-dim", out))


def shipping_status_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shipping statuses seen in the orders, with SHA-256-based ids."""
    return _written(spark, lookup_dim(spark, root, "shipping_status_dim"), _work(spark, "shipping-status-dim", out))


def payment_method_uuid_ids(spark: SparkSession, root: str) -> DataFrame:
    """Payment methods with random UUID-based ids instead of hash-based ones."""
    return lookup_dim(spark, root, PAYMENT_METHOD.table, mode="uuid").select(
        "payment_method_id", "payment_method")


def product_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest staged price of every product."""
    return dims.product_dim_load(staged(spark, root, "product"))


def product_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the product dimension: the latest price of every product."""
    return _written(spark, product_prices(spark, root), _work(spark, "product-dim", out))


# ---------------------------------------------------------------- facts

def known_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every staged customer with the date of the batch that first brought it."""
    return facts.known_customers_from_staging(staged(spark, root, "customer"))


def conformed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders shaped as fact rows: parsed dates, resolved customer and lookup ids."""
    return facts.conform_orders(staged(spark, root, "order"), known_customers(spark, root))


def _conformed_once(spark: SparkSession, conformed: DataFrame) -> DataFrame:
    """Conformed orders as a stored table, for jobs that go over them several times."""
    return _written(spark, conformed, _work(spark, "conformed-orders", None))


def order_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the order fact from every batch: one row per order with a stable sequential id."""
    return _fact_by_day(spark, root, out).select(*ORDER_FACT_COLUMNS)


def _fact_by_day(spark: SparkSession, root: str, out: str | None) -> DataFrame:
    """Write the order fact in one folder per order day and return it as stored."""
    from starloom.plans.order_days import write_by_day
    from starloom.sources.tables import new_run_id
    target = f"{_work(spark, 'order-fact', out)}/order_fact-{new_run_id()}"
    fact = facts.order_fact_load(facts.latest_versions(staged(spark, root, "order")), known_customers(spark, root))
    write_by_day(fact, target)
    stored = T.StructType([*fact.schema.fields, T.StructField("order_day", T.DateType())])
    return spark.read.schema(stored).parquet(target)


def order_fact_history(spark: SparkSession, root: str, as_of=None,
                       out: str | None = None) -> DataFrame:
    """Store every past state of the order fact; all of them, or those in force on ``as_of``."""
    known = known_customers(spark, root)
    conformed = _conformed_once(spark, facts.conform_orders(staged(spark, root, "order"), known, with_status=True))
    history = _written(spark, facts.order_fact_history(conformed),
                       _work(spark, "order-fact-history", out))
    return history if as_of is None else facts.fact_as_of(history, as_of)


def last_staged_day(spark: SparkSession, root: str, feed: str):
    """The date of the last batch of which any row is kept; whole batches may be set aside."""
    raw = read_feed(spark, root, feed)
    days = raw.select(batch_date().alias(BATCH_DATE)).distinct().orderBy(F.desc(BATCH_DATE)).collect()
    return next((d for d, in days if not stage_feed(raw.where(batch_date() == F.lit(d)), feed).staged.isEmpty()), None)


def _order_step(spark: SparkSession, root: str, day=None):
    """The order fact before the batch of ``day``, by default the last, and that batch conformed."""
    d = F.lit(day or last_staged_day(spark, root, "order")).cast("date")
    # Both the fact and the batch read these two tables: the known customers, and the orders'
    # rows before the batch and in it.
    known = _written(spark, known_customers(spark, root), _work(spark, "known-customers", None))
    rows = _written(spark, facts.latest_versions(staged(spark, root, "order"), d), _work(spark, "order-versions", None))
    before = facts.order_fact_load(rows.where(batch_date() < d), known)
    return before, facts.conform_orders(rows.where(batch_date() == d), known)


def order_fact_update(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Stored order rows that the batch of ``day`` resends, after the update."""
    before, batch = _order_step(spark, root, day)
    return facts.order_fact_updates(before, batch)


def order_fact_insert(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Orders new in the batch of ``day``, numbered after the largest stored id."""
    before, batch = _order_step(spark, root, day)
    return facts.order_fact_inserts(before, batch)


def order_fact_strict_dates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the order fact with strict dates; per batch, whether it failed, and its orders.

    A failed batch leaves the stored fact as it was.
    """
    _written(spark, order_fact_strict(spark, root), _work(spark, "order-fact-strict", out))
    return facts.strict_date_failures(staged(spark, root, "order"))


def order_fact_strict(spark: SparkSession, root: str) -> DataFrame:
    """The order fact loaded with strict payment and shipping dates."""
    orders = facts.loadable_under_strict_dates(staged(spark, root, "order"))
    return facts.order_fact_load(facts.latest_versions(orders), known_customers(spark, root), strict_dates=True)


def order_lines(spark: SparkSession, root: str, together: tuple[str, ...] = ()) -> DataFrame:
    """Order lines upserted on (order_id, product_id) over every batch."""
    return facts.order_items_load(staged(spark, root, "order_item", together))


def order_items_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the order items fact from every batch."""
    return _written(spark, order_lines(spark, root), _work(spark, "order-items-fact", out))


def stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stock counts upserted on (inventory_id, product_id); quantities replaced."""
    return facts.inventory_load(staged(spark, root, "inventory"))


def inventory_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the inventory fact from every batch."""
    return _written(spark, stock_counts(spark, root), _work(spark, "inventory-fact", out))


def order_line_first_batches(spark: SparkSession, root: str) -> DataFrame:
    """For each order line pair, the first batch date that brings it."""
    return facts.first_batch_of_pairs(staged(spark, root, "order_item"))


# ---------------------------------------------------------------- reports

def order_values(spark: SparkSession, root: str) -> DataFrame:
    """The order fact's rows and values after all batches, without the fact ids."""
    latest = facts.latest_versions(staged(spark, root, "order"))
    return facts.conform_orders(latest, known_customers(spark, root)).drop(EXTRACTED_AT)


def revenue_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer, largest first."""
    return reports.revenue_per_customer(order_values(spark, root))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Average order value per customer, unpriced orders counted, largest first."""
    return reports.average_order_value(order_values(spark, root))


def revenue_change_log(spark: SparkSession, root: str) -> DataFrame:
    """How each batch changed every customer's revenue and order count."""
    from starloom.plans.revenue import change_log, revenue_changes
    return change_log(revenue_changes(conformed_orders(spark, root)))


def customer_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every current customer with name and order total, ordered by id."""
    current = dims.current_customers(customer_dim(spark, root))
    return reports.customer_order_totals(current, order_values(spark, root))


def inventory_position_value(spark: SparkSession, root: str) -> DataFrame:
    """Each priced stock row with its value."""
    return reports.inventory_position_value(stock_counts(spark, root),
                                            product_prices(spark, root))


def inventory_value_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Stock value per location, largest first."""
    return reports.inventory_value_by_location(inventory_position_value(spark, root))


def monthly_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and delivery time per order month, payment and shipping method."""
    return reports.monthly_order_report(order_values(spark, root),
                                        lookup_dim(spark, root, "payment_method_dim"),
                                        lookup_dim(spark, root, "shipping_method_dim"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each month's new customers order again in later months, and for how much."""
    return reports.customer_retention(order_values(spark, root))


def inventory_value_history(spark: SparkSession, root: str) -> DataFrame:
    """The stock value of every location after each batch of stock counts or prices."""
    from starloom.plans import stock_history
    dates = (read_feed(spark, root, "inventory").select(batch_date().alias(BATCH_DATE))
             .unionByName(read_feed(spark, root, "product").select(batch_date().alias(BATCH_DATE))).distinct())
    return stock_history.inventory_value_history(
        staged(spark, root, "inventory"), staged(spark, root, "product"), sorted(r[0] for r in dates.collect()))


def late_customer_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fill in the customers of orders that came before their customer's first extract.

    Loads the order fact, then writes again only the order days that hold such orders.
    Returns the repaired orders.
    """
    from starloom.plans import order_days
    from starloom.sources.tables import new_run_id
    target = f"{_work(spark, 'customer-repair', out)}/{new_run_id()}"
    known = _written(spark, known_customers(spark, root), f"{target}/known")
    orders = _written(spark, facts.latest_versions(staged(spark, root, "order")), f"{target}/latest")
    days = order_days.store_orders(facts.order_fact_load(orders, known), f"{target}/before")
    days, repairs = order_days.repair_customers(spark, days, orders, known, f"{target}/after")
    order_days.write_list(spark, days, f"{target}/order_days")
    return repairs


def product_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and revenue per product and order month."""
    # An order's lines are kept together, so they meet its date without another shuffle.
    return reports.product_sales_by_month(order_lines(spark, root, ("order_id",)), order_values(spark, root))


def order_customer_version(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the customer's name, e-mail and phone as of the order date."""
    return reports.order_customer_version(order_values(spark, root), customer_dim(spark, root))


def missing_references(spark: SparkSession, root: str) -> DataFrame:
    """Orders, products and customers that facts refer to but the warehouse lacks."""
    orders, lines = staged(spark, root, "order"), order_lines(spark, root, ("order_id",))
    products = product_prices(spark, root)
    known = known_customers(spark, root)
    find = reports.missing_references
    return (find(lines, "order_items_fact", "order_id", orders)
            .unionByName(find(lines, "order_items_fact", "product_id", products))
            .unionByName(find(stock_counts(spark, root), "inventory_fact", "product_id", products))
            .unionByName(reports.reference_rows(facts.unknown_order_customers(orders, known),
                                                "order_fact", "customer_id")))


# ---------------------------------------------------------------- raw files and CSV

def _work(spark: SparkSession, purpose: str, out: str | None) -> str:
    from starloom.session import new_work_dir
    return out or new_work_dir(spark, purpose)


def _written(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Publish a table as the latest run under ``target`` and return it as stored."""
    from starloom.sources.tables import parquet_writer, publish
    return spark.read.schema(df.schema).parquet(publish(df, target, parquet_writer()))


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """The raw extract files table."""
    from starloom.schemas import FEED_FILES_SCHEMA
    return (spark.read.schema(FEED_FILES_SCHEMA).parquet(
        f"{root.rstrip('/')}/feed_files.parquet"))


def raw_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every field of every raw extract file, exactly as written."""
    from starloom.plans.ingest import raw_fields
    return raw_fields(read_feed_files(spark, root))


def malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw file records whose field count differs from the header's."""
    from starloom.plans.ingest import malformed_records as find
    return find(read_feed_files(spark, root))


def load_timestamp(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    """The load-time text stamped on every record of each raw file."""
    from starloom.plans.ingest import file_stamps
    return file_stamps(read_feed_files(spark, root), loaded_at)


def feed_ingest(spark: SparkSession, root: str, out: str | None = None,
                loaded_at=None) -> DataFrame:
    """Clean every raw file, write pipe CSV per feed under ``out``, return the cleaned cells."""
    from starloom.plans.ingest import cleaned_fields, write_feed_csv
    files = read_feed_files(spark, root)
    write_feed_csv(files, _work(spark, "feed-ingest", out), loaded_at)
    return cleaned_fields(files, loaded_at)


def pipe_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the customer feed as pipe CSV and return what reading it back gives."""
    from starloom.sources.tables import latest_run, pipe_csv_writer, publish, read_pipe_csv
    target = _work(spark, "pipe-csv", out)
    raw = read_feed(spark, root, CUSTOMER)
    publish(raw, target, pipe_csv_writer)
    return read_pipe_csv(spark, latest_run(spark, target), CUSTOMER.raw_schema())


def staging_replace(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the latest order batch into the order staging table, replacing its contents."""
    from starloom.sources.tables import parquet_writer, publish, read_latest_parquet
    target = _work(spark, "stg-order-data", out)
    rows = staged(spark, root, "order")
    # From the feed, not the staged rows: a batch may be set aside as a whole.
    last = latest_batch_date(read_feed(spark, root, ORDER))
    publish(rows.where(batch_date() == F.lit(last)), target, parquet_writer(),
            note=str(last))
    return read_latest_parquet(spark, target, ORDER.staged_schema())


def raw_files_to_staging(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse, clean and stage every raw file as one batch; report what each file gave."""
    from starloom.plans.ingest import file_staging_report, stage_file_records, write_feed_csv
    from starloom.sources.tables import parquet_writer, publish
    target = _work(spark, "raw-to-staging", out)
    files = read_feed_files(spark, root)
    write_feed_csv(files, f"{target}/cleaned")
    feeds = [r[0] for r in files.select("feed").distinct().collect()]
    result = {f: stage_file_records(files, f) for f in feeds if f in FEEDS}
    quarantine = None
    for f, st in result.items():
        publish(st.staged, f"{target}/staging/{FEEDS[f].staging_table}", parquet_writer())
        quarantine = st.quarantine if quarantine is None else quarantine.unionByName(st.quarantine)
    if quarantine is not None:
        publish(quarantine, f"{target}/quarantine", parquet_writer())
    return file_staging_report(files, result)


def history_export_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a shop's whole history, one CSV file ``<feed table>.csv`` per feed, into staging tables.

    A file may be of any size: its records are read by many tasks.  Writes the records, the
    typed staging tables and the quarantine below ``out``.  Returns, per feed table and batch
    date, how many records came, how many rows were staged and how many distinct ones set aside.
    """
    from starloom.session import side_by_side
    from starloom.sources.large_csv import read_large_csv
    target = _work(spark, "history-export", out)
    reports = {}

    def load(spec) -> None:
        source = f"{folder.rstrip('/')}/{spec.table}.csv"
        records = read_large_csv(spark, source, [f.name for f in spec.raw_schema()])
        typed = records.withColumn(EXTRACTED_AT, F.col(EXTRACTED_AT).try_cast("timestamp_ntz"))
        raw = _written(spark, typed, feed_path(f"{target}/records", spec.table))
        flagged = _written(spark, stage_feed(raw, spec).flagged, f"{target}/checked/{spec.table}")
        result = Staged(spec, flagged)
        parts = {"records": raw.select(batch_date().alias(BATCH_DATE)),
                 "staged": _written(spark, result.staged, f"{target}/{spec.staging_table}").select(batch_date().alias(BATCH_DATE)),
                 "set_aside": _written(spark, result.quarantine, f"{target}/quarantine/{spec.table}").select(BATCH_DATE)}
        counts = [p.groupBy(BATCH_DATE).agg(*[F.count(F.lit(1) if c == name else F.lit(None)).alias(c) for c in parts])
                  for name, p in parts.items()]
        reports[spec.table] = (counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy(BATCH_DATE)
                               .agg(*[F.sum(c).alias(c) for c in parts])
                               .select(F.lit(spec.table).alias("table_name"), BATCH_DATE, *parts))

    side_by_side([partial(load, spec) for spec in FEEDS.values()], at_once=2)
    return reduce(DataFrame.unionByName, reports.values())


# ---------------------------------------------------------------- warehouse

def warehouse_load(spark: SparkSession, root: str, day=None, out: str | None = None) -> DataFrame:
    """Build the warehouse up to the day before ``day``, then load ``day`` as one run.

    Returns the row count of every table after the run.
    """
    from starloom.plans import warehouse as wh
    target = _work(spark, "warehouse", out)
    dates = wh.batch_dates(spark, root)
    day = day or dates[-1]
    # The start state only: its staging tables are not part of this run.
    wh.warehouse_history_load(spark, root, target, before=day, keep_staging=False)
    version = wh.warehouse_load(spark, root, target, day)
    return wh.table_counts(spark, version)


def warehouse_history_load(spark: SparkSession, root: str, out: str | None = None,
                           batches_per_run: int = 366) -> DataFrame:
    """Load every batch in date order in resumable runs; row counts of the final tables."""
    from starloom.plans import warehouse as wh
    target = _work(spark, "warehouse-history", out)
    version = wh.warehouse_history_load(spark, root, target, batches_per_run=batches_per_run)
    return wh.table_counts(spark, version)


def batch_withdrawal(spark: SparkSession, root: str, day=None, out: str | None = None) -> DataFrame:
    """Take a faulty extract day, by default the middle one, back out of the loaded warehouse.

    Returns every warehouse row that this removed, added or changed.
    """
    from starloom.plans import warehouse as wh
    from starloom.plans.differences import changed_rows
    target = _work(spark, "warehouse-withdrawal", out)
    dates = wh.batch_dates(spark, root)
    day = day or dates[(len(dates) - 1) // 2]
    wh.warehouse_history_load(spark, root, target, before=day)
    before = wh.warehouse_history_load(spark, root, target)
    after = wh.withdraw_batch(spark, root, target, day)
    return changed_rows(wh.read_version(spark, before), wh.read_version(spark, after))


def warehouse_tables(spark: SparkSession, root: str, out: str | None = None, database: str | None = None) -> DataFrame:
    """Give the loaded warehouse table names, and describe every column of its tables.

    Tables that the database has already stay as they are; if none is missing, nothing is
    loaded.  By default each data folder has a database of its own.
    """
    from hashlib import sha256

    from starloom.plans import named_tables
    from starloom.plans import warehouse as wh
    database = database or f"warehouse_{sha256(root.encode()).hexdigest()[:12]}"
    if named_tables.missing_tables(spark, database):
        version = wh.warehouse_history_load(spark, root, _work(spark, "named-warehouse", out))
        named_tables.create_missing_tables(spark, database, version)
    return named_tables.describe_tables(spark, database)


def partitioned_fact_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the order fact partitioned by order day; rows per partition found on disk."""
    return _fact_by_day(spark, root, out).groupBy("order_day").agg(F.count(F.lit(1)).alias("rows"))


def landing_folder_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load a folder of CSV files, ``feed/yyyy-mm-dd/name.csv``, into the warehouse.

    Writes the cleaned files as pipe CSV, the staging and quarantine tables and all
    warehouse tables below ``out``.  Run again with the same ``out``, it loads the days that
    have landed since, and again the days that have got further files.  Returns the row count
    of every table.
    """
    from starloom.plans import warehouse as wh
    from starloom.plans.ingest import write_feed_csv, write_feed_tables
    from starloom.sources.landing import read_landing_folder
    from starloom.sources.tables import new_run_id, parquet_writer, publish
    target = _work(spark, "landing-load", out)
    landed = read_landing_folder(spark, folder).where(F.col("feed").isin(*FEEDS))
    # One copy by feed: the folder is read once, and files that land meanwhile wait.
    copy = publish(landed, f"{target}/landed", parquet_writer(["feed"]))
    files = spark.read.schema(landed.schema).parquet(copy)
    write_feed_csv(files, f"{target}/cleaned")
    feeds = f"{target}/feeds/{new_run_id()}"
    write_feed_tables(files, feeds)
    return wh.table_counts(spark, wh.warehouse_history_load(
        spark, feeds, f"{target}/warehouse", batches_per_run=366, stamps=wh.batch_stamps(spark, feeds)))


def affected_order_days(spark: SparkSession, root: str, day=None, out: str | None = None) -> DataFrame:
    """Load the batch of ``day`` into the order fact, writing only the order days it touches.

    Returns those days, the old days of updated orders included, with their rows after the
    load; a day with 0 rows has become empty and is no longer part of the fact.
    """
    from starloom.plans import order_days
    target = _work(spark, "order-days", out)
    before, batch = _order_step(spark, root, day)
    days = order_days.store_orders(before, f"{target}/before")
    days, touched = order_days.upsert_orders(spark, days, _conformed_once(spark, batch), f"{target}/after")
    rows = [(x, days[x].rows if x in days else 0) for x in touched]
    return spark.createDataFrame(rows, "order_day date, rows_after long").coalesce(1)


# ---------------------------------------------------------------- streams

def _feed_sources(root: str, feeds) -> dict:
    # By path, not by file name: a table may be one file or a folder of files.
    return {f: (feed_path(root, FEEDS[f].table), None) for f in feeds}


def customer_dim_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Customer history maintained from the customer feed read as a stream."""
    from starloom.streaming.feeds import CUSTOMER_STREAM, run_stream
    tables = run_stream(spark, CUSTOMER_STREAM, _feed_sources(root, CUSTOMER_STREAM.inputs),
                        _work(spark, "customer-stream", out))
    return tables["customer_dim"]


def inventory_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest stock count per bin and product from the stock feed read as a stream."""
    from starloom.streaming.feeds import INVENTORY_STREAM, run_stream
    tables = run_stream(spark, INVENTORY_STREAM, _feed_sources(root, INVENTORY_STREAM.inputs),
                        _work(spark, "inventory-stream", out))
    return tables["inventory_fact"]


def order_items_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order items fact kept current from the order line feed read as a stream."""
    from starloom.streaming.feeds import ORDER_ITEMS_STREAM, run_stream
    tables = run_stream(spark, ORDER_ITEMS_STREAM, _feed_sources(root, ORDER_ITEMS_STREAM.inputs),
                        _work(spark, "order-items-stream", out))
    return tables["order_items_fact"]


def order_fact_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Order fact kept current from the order and customer feeds read as streams."""
    from starloom.streaming.feeds import ORDER_FACT_STREAM, run_stream
    tables = run_stream(spark, ORDER_FACT_STREAM, _feed_sources(root, ORDER_FACT_STREAM.inputs),
                        _work(spark, "order-fact-stream", out))
    return tables["order_fact"]


def feed_files_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw extract files cleaned as they land; all cleaned cells once every file is in."""
    from starloom.streaming.files import ingest_files_stream
    return ingest_files_stream(spark, feed_path(root, "feed_files"), _work(spark, "feed-files-stream", out))


def landing_stream_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every customer's name and order total, kept current while raw extract files land.

    The total is in ``average_order_value``, as in :func:`customer_order_totals`.
    """
    from starloom.streaming.landing import load_landing_stream
    return load_landing_stream(spark, feed_path(root, "landing_files"), _work(spark, "landing-stream", out))
