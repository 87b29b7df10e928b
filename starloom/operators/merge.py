"""Upserts and anti joins over whole tables, without row-level updates.

Parquet tables cannot be updated in place, so every load is a pure function
``(target, batch) -> new target``; writing the result is a separate step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _target_order():
    """Sort position given to rows already in the target, older than any batch row."""
    return F.lit("0001-01-01").cast("date")


def latest_per_key(rows: DataFrame, keys: Sequence[str], order_col: str,
                   value_cols: Sequence[str]) -> DataFrame:
    """One row per key holding the values of the row with the greatest ``order_col``.

    Built on ``max_by`` so that the aggregation is partial: each map task keeps one
    row per key before the shuffle, which also absorbs a key that holds many rows.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order_col))
    return (rows.groupBy(*keys).agg(latest.alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_cols]))


def upsert_latest(target: DataFrame | None, batches: DataFrame, keys: Sequence[str],
                  value_cols: Sequence[str], order_col: str = "batch_date") -> DataFrame:
    """Apply batches in ``order_col`` order as upserts on ``keys``.

    A key's values come from its latest batch, NULLs included; keys absent from the
    batches keep their target values; nothing is deleted.  Replaying a batch that
    is already applied changes nothing.  Each key may occur once per batch.
    """
    cols = list(keys) + list(value_cols)
    rows = batches.select(*cols, F.col(order_col).cast("date").alias("_ord"))
    if target is not None:
        rows = target.select(*cols, _target_order().alias("_ord")).unionByName(rows)
    return latest_per_key(rows, keys, "_ord", value_cols)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                update_cols: Sequence[str]) -> DataFrame:
    """Overwrite ``update_cols`` of target rows whose keys the source has, NULLs included.

    Target rows without a match, and all other columns, stay as they are.
    """
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in update_cols],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, list(keys), "left")
    out = []
    for c in target.columns:
        if c in update_cols:
            out.append(F.when(F.col("_matched"), F.col(f"_src_{c}"))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def new_keys(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key the target does not hold yet (a left anti join)."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert rows into a target by column name; columns the rows lack become NULL."""
    aligned = rows.select(*[F.col(c) if c in rows.columns
                            else F.lit(None).cast(target.schema[c].dataType).alias(c)
                            for c in target.columns])
    return target.unionByName(aligned)


def first_seen(rows: DataFrame, keys: Sequence[str], order_col: str,
               alias: str = "first_seen") -> DataFrame:
    """Earliest ``order_col`` per key: the batch in which each key first arrives."""
    return rows.groupBy(*keys).agg(F.min(order_col).alias(alias))


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, two NULLs counting as equal."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
