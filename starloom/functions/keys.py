"""Surrogate ids for lookup members and text forms of composite keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(value: str | Column, separator: str, mode: str = "hash") -> Column:
    """Id of a lookup member: a prefix, the separator, then the value itself.

    ``mode="hash"`` uses the lower-case hex SHA-256 of the value's UTF-8 bytes, so the
    id is the same on every run and every executor.  ``mode="uuid"`` draws a random
    UUID; such ids must be stored once and never recomputed.
    """
    v = _col(value)
    if mode == "hash":
        prefix = F.sha2(v, 256)
    elif mode == "uuid":
        prefix = F.expr("uuid()")
    else:
        raise ValueError(f"unknown surrogate key mode {mode!r}")
    return F.when(v.isNotNull(), F.concat(prefix, F.lit(separator), v))


def join_key(parts: Sequence[str | Column]) -> Column:
    """Composite key as text, parts joined with ``|``; NULL when any part is NULL."""
    cols = [_col(p) for p in parts]
    if len(cols) == 1:
        return cols[0]
    return F.concat(*[x for pair in zip(cols, [F.lit("|")] * len(cols)) for x in pair][:-1])
