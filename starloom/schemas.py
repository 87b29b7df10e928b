"""Feed, staging and warehouse schemas, keys and lookup definitions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Whole-cell markers that mean "missing" in the raw feeds (the pandas defaults),
# compared case-sensitively and without trimming.
MISSING_TOKENS = (
    "", "nan", "NaN", "-nan", "-NaN", "NA", "<NA>", "N/A", "n/a", "#N/A", "#N/A N/A",
    "#NA", "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Text patterns a numeric feed field must match exactly to be typed.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Column of every feed row holding the landing time of its extract file.
EXTRACTED_AT = "extracted_at"
SOURCE_FILE = "source_file"
BATCH_DATE = "batch_date"


@dataclass(frozen=True)
class FeedSpec:
    """One raw extract feed and the staging rules that apply to it."""

    name: str
    table: str
    staging_table: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    integers: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def numeric(self) -> tuple[str, ...]:
        return self.integers + self.decimals

    def staged_type(self, column: str) -> T.DataType:
        if column in self.integers:
            return T.LongType()
        if column in self.decimals:
            return T.DoubleType()
        return T.StringType()

    def raw_schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in self.columns]
        fields += [T.StructField(EXTRACTED_AT, T.TimestampNTZType()),
                   T.StructField(SOURCE_FILE, T.StringType())]
        return T.StructType(fields)

    def staged_schema(self) -> T.StructType:
        fields = [T.StructField(c, self.staged_type(c)) for c in self.columns]
        fields.append(T.StructField(EXTRACTED_AT, T.TimestampNTZType()))
        return T.StructType(fields)


CUSTOMER = FeedSpec(
    name="customer", table="customer_feed", staging_table="stg_customer_data",
    columns=("customer_id", "customer_name", "customer_email", "customer_phone"),
    key=("customer_id",),
)
ORDER = FeedSpec(
    name="order", table="order_feed", staging_table="stg_order_data",
    columns=("order_id", "order_customer_id", "order_total_price", "order_date",
             "order_delivery_date", "order_payment_date", "order_shipping_date",
             "order_payment_method", "order_shipping_method", "order_status",
             "order_shipping_status"),
    key=("order_id",), decimals=("order_total_price",),
)
ORDER_ITEM = FeedSpec(
    name="order_item", table="order_item_feed", staging_table="stg_order_item_data",
    columns=("order_id", "product_id", "order_quantity", "order_item_price"),
    key=("order_id", "product_id"), integers=("order_quantity",),
    decimals=("order_item_price",),
)
PRODUCT = FeedSpec(
    name="product", table="product_feed", staging_table="stg_product_data",
    columns=("product_id", "product_name", "product_category", "product_price"),
    key=("product_id",), decimals=("product_price",),
)
INVENTORY = FeedSpec(
    name="inventory", table="inventory_feed", staging_table="stg_inventory_data",
    columns=("inventory_id", "product_id", "inventory_quantity", "inventory_location_id"),
    key=("inventory_id", "product_id"), integers=("inventory_quantity",),
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (CUSTOMER, ORDER, ORDER_ITEM, PRODUCT, INVENTORY)}

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


@dataclass(frozen=True)
class LookupSpec:
    """A lookup dimension grown from one column of the staged orders."""

    table: str
    source_column: str
    value_column: str
    id_column: str
    separator: str


PAYMENT_METHOD = LookupSpec("payment_method_dim", "order_payment_method", "payment_method",
                            "payment_method_id", "-")
SHIPPING_METHOD = LookupSpec("shipping_method_dim", "order_shipping_method", "shipping_method",
                             "shipping_method_id", "_")
ORDER_STATUS = LookupSpec("order_status_dim", "order_status", "status", "order_status_id", "_")
SHIPPING_STATUS = LookupSpec("shipping_status_dim", "order_shipping_status", "status",
                             "shipping_status_id", "_")
LOOKUPS: dict[str, LookupSpec] = {
    s.table: s for s in (PAYMENT_METHOD, SHIPPING_METHOD, ORDER_STATUS, SHIPPING_STATUS)
}


_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(),
          "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(),
          "date": T.DateType(), "int": T.IntegerType()}


def _struct(spec: str) -> T.StructType:
    """A flat ``StructType`` from ``"name type, name type"`` text (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ]))
    return T.StructType(fields)


VALIDITY = "start_date timestamp_ntz, end_date timestamp_ntz, current_flag boolean"
CUSTOMER_ATTRS = ("customer_name", "customer_email", "customer_phone")

WAREHOUSE: dict[str, T.StructType] = {
    "customer_dim": _struct(
        "customer_id string, customer_name string, customer_email string, "
        f"customer_phone string, {VALIDITY}"),
    "payment_method_dim": _struct(f"payment_method_id string, payment_method string, {VALIDITY}"),
    "shipping_method_dim": _struct(f"shipping_method_id string, shipping_method string, {VALIDITY}"),
    "order_status_dim": _struct(f"order_status_id string, status string, {VALIDITY}"),
    "shipping_status_dim": _struct(f"shipping_status_id string, status string, {VALIDITY}"),
    "product_dim": _struct("product_id string, product_price double"),
    "order_fact": _struct(
        "order_fact_id string, order_id string, customer_id string, total_price double, "
        "order_date timestamp_ntz, delivery_date timestamp_ntz, payment_method_id string, "
        "payment_date timestamp_ntz, shipping_method_id string, shipping_status_id string, "
        "shipping_date timestamp_ntz, shipping_address string, billing_address string, "
        "payment_status string"),
    "order_items_fact": _struct(
        "order_id string, product_id string, order_quantity bigint, order_item_price double"),
    "inventory_fact": _struct(
        "inventory_id string, product_id string, inventory_quantity bigint, "
        "inventory_location_id string"),
}

WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "customer_dim": ("customer_id", "start_date"), **{t: (s.value_column,) for t, s in LOOKUPS.items()},
    "product_dim": PRODUCT.key, "order_fact": ORDER.key, "order_items_fact": ORDER_ITEM.key,
    "inventory_fact": INVENTORY.key,
}

# Load order of one warehouse run: dimensions first, then facts.
WAREHOUSE_TABLES = tuple(WAREHOUSE)

ORDER_FACT_COLUMNS = tuple(WAREHOUSE["order_fact"].fieldNames())
# Columns a resent order overwrites; the others keep their stored values.
ORDER_FACT_UPDATE_COLUMNS = (
    "customer_id", "total_price", "order_date", "delivery_date", "payment_date",
    "shipping_date", "payment_method_id", "shipping_method_id", "shipping_status_id",
)
