"""Raw feed rows to typed, validated staging rows, with a quarantine of set-aside rows.

Per batch (one extract date of one feed): clean every field, count exact repeats
once, set aside rows with a NULL key part (``null_key``) or a numeric field that does
not match its pattern (``bad_number``), then every remaining row whose key still
occurs more than once in the batch (``conflict``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.cleaning import clean_text
from starloom.functions.keys import join_key
from starloom.functions.numbers import matches_decimal, matches_integer
from starloom.schemas import (
    BATCH_DATE, EXTRACTED_AT, FEEDS, MISSING_TOKENS, SOURCE_FILE, FeedSpec,
)
from starloom.sources.feeds import batch_date

QUARANTINE_COLUMNS = ("table_name", BATCH_DATE, "key", "reason", "row", EXTRACTED_AT,
                      SOURCE_FILE)


@dataclass
class Staged:
    """Result of staging one feed: the kept rows and the set-aside rows.

    Rows without a key or with a bad number may be held in ``apart`` instead of ``flagged``.
    """

    spec: FeedSpec
    flagged: DataFrame
    apart: DataFrame | None = None

    @property
    def staged(self) -> DataFrame:
        """Kept rows: typed feed columns and ``extracted_at``."""
        typed = [F.col(c).try_cast(self.spec.staged_type(c)).alias(c)
                 if c in self.spec.numeric else F.col(c) for c in self.spec.columns]
        return self.flagged.where(F.col("reason").isNull()).select(*typed, EXTRACTED_AT)

    @property
    def quarantine(self) -> DataFrame:
        """Set-aside rows with their reason, batch, key text, cleaned fields and file."""
        rows = self.flagged.where(F.col("reason").isNotNull())
        return (rows if self.apart is None else rows.unionByName(self.apart)).select(
            F.lit(self.spec.table).alias("table_name"), BATCH_DATE,
            F.when(F.col("reason") != "null_key", join_key(list(self.spec.key))).alias("key"),
            "reason",
            F.to_json(F.struct(*self.spec.columns)).alias("row"),
            EXTRACTED_AT, SOURCE_FILE)


def clean_feed(raw: DataFrame, spec: FeedSpec, tokens=MISSING_TOKENS,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Flatten line feeds and null the missing markers in every feed column."""
    toks = list(tokens)
    return raw.select(*[clean_text(c, toks).alias(c) for c in spec.columns],
                      F.col(EXTRACTED_AT), F.col(SOURCE_FILE), *carry)


def null_key(spec: FeedSpec):
    cond = F.lit(False)
    for k in spec.key:
        cond = cond | F.col(k).isNull()
    return cond


def bad_number(spec: FeedSpec):
    cond = F.lit(False)
    for c in spec.integers:
        cond = cond | (F.col(c).isNotNull() & ~matches_integer(c))
    for c in spec.decimals:
        cond = cond | (F.col(c).isNotNull() & ~matches_decimal(c))
    return cond


def stage_feed(raw: DataFrame, spec: FeedSpec | str, tokens=MISSING_TOKENS,
               batch_cols: tuple[str, ...] = (BATCH_DATE,), together: tuple[str, ...] = ()) -> Staged:
    """Clean, de-duplicate and validate one feed; see the module docstring for the rules.

    A batch is one extract date by default; ``batch_cols`` names other columns that
    split batches, such as the id of the file the rows were parsed from.

    ``together`` names key columns whose rows of all batches are brought to one task, so that
    upserts and histories by key need no shuffle of their own.  Rows without a key or with a
    bad number are then read and held apart.
    """
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    carry = tuple(c for c in batch_cols if c != BATCH_DATE)
    keys = [*spec.key, *batch_cols]
    rows = clean_feed(raw, spec, tokens, carry).withColumn(BATCH_DATE, batch_date()).withColumn(
        "_pre", F.when(null_key(spec), F.lit("null_key")).when(bad_number(spec),
                                                                 F.lit("bad_number")))
    apart = None
    if together:
        found = [*spec.columns, EXTRACTED_AT, *carry, BATCH_DATE, F.col("_pre").alias("reason")]
        rejected = rows.where(F.col("_pre").isNotNull()).groupBy(*found).agg(F.min(SOURCE_FILE).alias(SOURCE_FILE))
        apart = rejected.select(*spec.columns, EXTRACTED_AT, *carry, SOURCE_FILE, BATCH_DATE, "reason")
        # Naming the keys too lets later filters on them vanish, so that equal loads share a shuffle.
        rows = reduce(DataFrame.where, [F.col(k).isNotNull() for k in spec.key], rows.where(F.col("_pre").isNull()))
    # Rows that fail the first two tests take no part in conflicts.  A hash of their own
    # keeps them out of the count, and spreads those without a key over all tasks.
    rows = rows.withColumn("_apart", F.when(F.col("_pre").isNotNull(), F.xxhash64(*spec.columns)))
    # Whole rows are shuffled and sorted once, by key: repeats then meet in one task, and so
    # do the different rows of a key.  The first file name is kept to trace each row.
    by_key = [*keys, "_apart"]
    rest = [c for c in (*spec.columns, EXTRACTED_AT, BATCH_DATE, "_pre") if c not in keys]
    distinct = rows.repartition(*(together or by_key)).groupBy(*by_key, *rest).agg(F.min(SOURCE_FILE).alias(SOURCE_FILE))
    flagged = distinct.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*by_key)))
    reason = F.coalesce("_pre", F.when(F.col("_n") > 1, F.lit("conflict")))
    return Staged(spec, flagged.select(*spec.columns, EXTRACTED_AT, *carry, SOURCE_FILE, BATCH_DATE, reason.alias("reason")), apart)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Set-aside rows per table, batch, key and reason."""
    return (quarantine.groupBy("table_name", BATCH_DATE, "key", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def batch_key_check(raw: DataFrame, spec: FeedSpec | str, tokens=MISSING_TOKENS) -> DataFrame:
    """Keys that are NULL or carry two or more distinct rows within one batch.

    Works on cleaned rows before any other validation.  Exact repeats over the feed
    columns count once.  A NULL key gives one row per batch with ``key`` NULL.
    """
    spec = FEEDS[spec] if isinstance(spec, str) else spec
    cleaned = clean_feed(raw, spec, tokens).withColumn(BATCH_DATE, batch_date())
    distinct = cleaned.select(BATCH_DATE, *spec.columns).distinct()
    is_null = null_key(spec)
    keyed = distinct.select(
        BATCH_DATE, *[F.when(~is_null, F.col(k)).alias(k) for k in spec.key],
        F.when(is_null, F.lit("null_key")).otherwise(F.lit("conflict")).alias("reason"))
    grouped = keyed.groupBy(BATCH_DATE, *spec.key, "reason").agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    return grouped.where((F.col("reason") == "null_key") | (F.col("distinct_rows") > 1)).select(
        F.lit(spec.table).alias("table_name"), BATCH_DATE,
        join_key(list(spec.key)).alias("key"), "reason", "distinct_rows")
