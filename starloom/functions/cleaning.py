"""Cell cleaning: line feeds, missing-value markers and the load-time stamp."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.schemas import MISSING_TOKENS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_newline_col(c: str | Column) -> Column:
    """Each line feed becomes one space; carriage returns and other characters stay."""
    return F.replace(_col(c).cast("string"), F.lit("\n"), F.lit(" "))


def is_missing_token(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the whole cell equals a missing-value marker (case-sensitive, untrimmed)."""
    return _col(c).isin(list(tokens))


def normalize_missing_col(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The cell, or NULL when it is a missing-value marker."""
    col = _col(c)
    return F.when(~is_missing_token(col, tokens), col)


def clean_text(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Cleaning applied to every raw feed cell: flatten line feeds, then null the markers."""
    return normalize_missing_col(flatten_newline_col(c), tokens)


def flatten_newlines(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace line feeds by spaces in the given columns; other columns pass through."""
    cols = set(columns)
    return df.select([flatten_newline_col(c).alias(c) if c in cols else F.col(c)
                      for c in df.columns])


def normalize_missing(df: DataFrame, columns: Iterable[str],
                      tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value markers into NULL in the given columns."""
    cols = set(columns)
    toks = list(tokens)
    return df.select([normalize_missing_col(c, toks).alias(c) if c in cols else F.col(c)
                      for c in df.columns])


def load_timestamp_text(ts: str | Column) -> Column:
    """Load-time stamp as ``yyyy-MM-dd HH:mm:ss`` text (24-hour clock, no fraction, no zone)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
