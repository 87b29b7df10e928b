"""Type 2 slowly changing dimension loads.

Validity is half-open, ``[start_date, end_date)``: a batch closes a version and opens
its successor on the same date.  Closed versions pass through untouched; only the
open versions and the incoming rows are shuffled, on the dimension key.  Each key
holds at most one incoming row per batch, so a key's group is bounded by the
number of batches, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.merge import null_safe_equal


def current_rows(dim: DataFrame) -> DataFrame:
    """Open versions: flag true and no end date."""
    return dim.where(F.col("current_flag") & F.col("end_date").isNull())


def _validity(start, end) -> list:
    return [start.cast("timestamp_ntz").alias("start_date"),
            end.cast("timestamp_ntz").alias("end_date"),
            end.isNull().alias("current_flag")]


def scd2_merge(dim: DataFrame | None, changes: DataFrame, key: str, attrs: Sequence[str],
               detect_changes: bool = True, overwrite_closed: bool = False) -> DataFrame:
    """Apply staged rows, in ``as_of`` order, to a type 2 dimension.

    ``changes`` holds ``key``, ``attrs`` and ``as_of`` (a timestamp): any number of
    batches, one row per key and batch.  For each key, a row whose attributes differ
    null-safely from the version open before it closes that version at its ``as_of``
    and opens a new one; equal rows change nothing; absence is not deletion.

    ``detect_changes=False`` versions every incoming row.  ``overwrite_closed=True``
    copies the successor's attributes into each version it closes.  An ``as_of``
    earlier than the start of a key's open version is rejected.
    """
    attrs = list(attrs)
    cols = [key] + attrs
    incoming = changes.select(*cols, F.col("as_of").cast("timestamp_ntz").alias("start_date"),
                              F.lit(False).alias("_seed"))
    if dim is None:
        closed = None
        rows = incoming
    else:
        closed = dim.where(~(F.col("current_flag") & F.col("end_date").isNull()))
        seeds = current_rows(dim).select(*cols, "start_date", F.lit(True).alias("_seed"))
        rows = seeds.unionByName(incoming)

    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy(F.col("start_date"), F.col("_seed").desc())
    seed_start = F.max(F.when(F.col("_seed"), F.col("start_date"))).over(by_key)
    rows = rows.withColumn(
        "start_date",
        F.when(~F.col("_seed") & (F.col("start_date") < seed_start),
               F.raise_error(F.concat(F.lit("as_of earlier than the open version's start for "),
                                      F.lit(key), F.lit(" "), F.col(key).cast("string"))))
        .otherwise(F.col("start_date")))
    prev = [F.lag(c).over(ordered) for c in attrs]
    first = F.lag("start_date").over(ordered).isNull()
    if detect_changes:
        starts = F.col("_seed") | first | ~null_safe_equal([F.col(c) for c in attrs], prev)
    else:
        starts = F.lit(True)
    versions = rows.withColumn("_starts", starts).where(F.col("_starts"))
    nxt = F.lead("start_date").over(ordered)
    if overwrite_closed:
        attr_cols = [F.when(nxt.isNull(), F.col(c)).otherwise(F.lead(c).over(ordered)).alias(c)
                     for c in attrs]
    else:
        attr_cols = [F.col(c) for c in attrs]
    out = versions.select(F.col(key), *attr_cols, *_validity(F.col("start_date"), nxt))
    if closed is not None:
        out = closed.select(*out.columns).unionByName(out)
    return out


def scd2_close(dim: DataFrame, batch: DataFrame, key: str, attrs: Sequence[str],
               as_of) -> DataFrame:
    """Open versions that one batch changes, closed at ``as_of`` with their own attributes."""
    attrs = list(attrs)
    new = batch.select(key, *[F.col(c).alias(f"_new_{c}") for c in attrs])
    changed = current_rows(dim).join(new, key, "inner").where(
        ~null_safe_equal([F.col(c) for c in attrs], [F.col(f"_new_{c}") for c in attrs]))
    end = F.lit(as_of).cast("timestamp_ntz") if not hasattr(as_of, "alias") else as_of
    return changed.select(key, *attrs, F.col("start_date"),
                          end.cast("timestamp_ntz").alias("end_date"),
                          F.lit(False).alias("current_flag"))


def scd2_open(dim: DataFrame, batch: DataFrame, key: str, attrs: Sequence[str],
              as_of) -> DataFrame:
    """New open versions for keys of one batch that are new or whose attributes changed.

    The ``reason`` column says which: ``new`` or ``changed``.
    """
    attrs = list(attrs)
    old = current_rows(dim).select(key, *[F.col(c).alias(f"_old_{c}") for c in attrs],
                                   F.lit(True).alias("_known"))
    joined = batch.select(key, *attrs).join(old, key, "left")
    same = null_safe_equal([F.col(c) for c in attrs], [F.col(f"_old_{c}") for c in attrs])
    reason = F.when(F.col("_known").isNull(), F.lit("new")).when(~same, F.lit("changed"))
    start = F.lit(as_of).cast("timestamp_ntz") if not hasattr(as_of, "alias") else as_of
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(key, *attrs, start.cast("timestamp_ntz").alias("start_date"),
                    F.lit(None).cast("timestamp_ntz").alias("end_date"),
                    F.lit(True).alias("current_flag"), "reason"))
