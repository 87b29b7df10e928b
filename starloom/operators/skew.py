"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_left_join(rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                    condition: Column | None = None) -> DataFrame:
    """Left join of rows with a hot key to a table that was grouped by that key.

    Adaptive execution splits a hot partition only if both sides are shuffled for the
    join itself, which a side that is already grouped by the key is not.  Comparing a
    hash of the key as well calls for that shuffle, of the smaller side, and changes no
    match.
    """
    on = (F.col(key) == F.col(lookup_key)) & (F.xxhash64(key) == F.xxhash64(lookup_key))
    return rows.join(lookup, on if condition is None else on & condition, "left")
