"""Dimension loads: customer history, the four order lookups and the product prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.lookups import extend_lookup
from starloom.operators.merge import upsert_latest
from starloom.operators.scd2 import current_rows, scd2_close, scd2_merge, scd2_open
from starloom.schemas import BATCH_DATE, CUSTOMER_ATTRS, LOOKUPS, LookupSpec
from starloom.sources.feeds import as_of, batch_date

CUSTOMER_KEY = "customer_id"


def customer_changes(staged_customers: DataFrame) -> DataFrame:
    """Staged customer rows with the ``as_of`` of their batch (batch date at 00:00)."""
    return staged_customers.select(CUSTOMER_KEY, *CUSTOMER_ATTRS,
                                   as_of(batch_date()).alias("as_of"))


def customer_dim_load(staged_customers: DataFrame, dim: DataFrame | None = None,
                      detect_changes: bool = True,
                      overwrite_closed: bool = False) -> DataFrame:
    """Type 2 customer history after applying the staged batches to ``dim``.

    One version per stretch of unchanged name, e-mail and phone (compared null-safely
    and exactly); exactly one open version per customer.  ``detect_changes=False``
    starts a version on every batch that carries a customer; ``overwrite_closed=True``
    gives each closed version the attributes of its successor.
    """
    return scd2_merge(dim, customer_changes(staged_customers), CUSTOMER_KEY,
                      CUSTOMER_ATTRS, detect_changes=detect_changes,
                      overwrite_closed=overwrite_closed)


def customer_batch(staged_customers: DataFrame, day) -> DataFrame:
    """Staged customers of one batch date."""
    return staged_customers.where(batch_date() == F.lit(day).cast("date"))


def customers_before(staged_customers: DataFrame, day) -> DataFrame:
    """Staged customers of the batches before one batch date."""
    return staged_customers.where(batch_date() < F.lit(day).cast("date"))


def close_changed_customers(dim: DataFrame, batch: DataFrame, day) -> DataFrame:
    """Open versions that the batch of ``day`` changes, as they look once closed."""
    return scd2_close(dim, batch, CUSTOMER_KEY, CUSTOMER_ATTRS,
                      F.lit(day).cast("date").cast("timestamp_ntz"))


def open_customer_versions(dim: DataFrame, batch: DataFrame, day) -> DataFrame:
    """New open versions for the new and changed customers of the batch of ``day``."""
    return scd2_open(dim, batch, CUSTOMER_KEY, CUSTOMER_ATTRS,
                     F.lit(day).cast("date").cast("timestamp_ntz"))


def current_customers(dim: DataFrame) -> DataFrame:
    """The open version of every customer."""
    return current_rows(dim)


def lookup_dim_load(staged_orders: DataFrame, spec: LookupSpec | str,
                    dim: DataFrame | None = None, mode: str = "hash") -> DataFrame:
    """Grow one lookup dimension with the new values of the staged orders."""
    spec = LOOKUPS[spec] if isinstance(spec, str) else spec
    rows = staged_orders.withColumn(BATCH_DATE, batch_date())
    return extend_lookup(dim, rows, spec.source_column, spec.value_column, spec.id_column,
                         spec.separator, mode=mode)


def product_dim_load(staged_products: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Latest staged price per product, a NULL price included; no history is kept."""
    rows = staged_products.withColumn(BATCH_DATE, batch_date())
    return upsert_latest(dim, rows, ["product_id"], ["product_price"])
