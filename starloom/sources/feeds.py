"""Reading the raw extract feed tables and splitting them into batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import BATCH_DATE, EXTRACTED_AT, FEEDS, FeedSpec


def feed_path(root: str, table: str) -> str:
    """Location of one feed table under a data folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, root: str, feed: str | FeedSpec) -> DataFrame:
    """Read one feed table (all columns as delivered) from a data folder."""
    spec = FEEDS[feed] if isinstance(feed, str) else feed
    return spark.read.schema(spec.raw_schema()).parquet(feed_path(root, spec.table))


def batch_date(ts: str | Column = EXTRACTED_AT) -> Column:
    """The batch a feed row belongs to: the calendar date of its extract time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def as_of(date_col: str | Column = BATCH_DATE) -> Column:
    """A batch's load time: its batch date at 00:00, without a time zone."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c.cast("timestamp_ntz")
