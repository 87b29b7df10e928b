"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of
these vectors modulo powers of two.  The order of paragraphs does not matter, and adding
or removing one needs only its own vector.  The vector has two parts: four lanes modulo
2**64 hashed from the whole paragraph, which tell texts apart, and a count with 128 lanes
modulo 2**16 hashed from its word pairs, whose differences tell how much two texts share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import arrays

IDENTITY_LANES = 4
LANES = 128
LAYOUT = np.dtype([("identity", "<u8", IDENTITY_LANES), ("pairs", "<u4"), ("lanes", "<u2", LANES)])


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """The fingerprint of each text, as records of ``LAYOUT``; all 0 for an empty text."""
    codes, starts = arrays.code_points(texts)
    out = np.zeros(len(texts), dtype=LAYOUT)
    of = arrays.span_hasher(codes)
    left, right = arrays.runs(codes != 10)
    doc = np.searchsorted(starts, left, side="right") - 1
    whole = of(left, right)
    total = np.zeros((len(left) + 1, IDENTITY_LANES), dtype=np.uint64)
    for k in range(IDENTITY_LANES):
        np.cumsum(arrays.mix(whole + np.uint64(k + 1)), out=total[1:, k])
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    out["identity"] = total[first[1:]] - total[first[:-1]]

    begin, end = arrays.runs(~arrays.is_space(codes))
    if len(begin):
        word = of(begin, end)
        paragraph = np.searchsorted(left, begin, side="right")
        after = np.where(np.diff(paragraph, append=-1) == 0, np.append(word[1:], 0), 0).astype(np.uint64)
        pair = arrays.mix(word * np.uint64(arrays.BASE) + after)
        signs = np.unpackbits(np.stack((pair, arrays.mix(pair + np.uint64(1))), axis=1).view(np.uint8), axis=1)
        first = np.searchsorted(begin, starts)
        some = np.flatnonzero(np.diff(first))
        n = np.diff(first)[some]
        ones = np.add.reduceat(signs, first[some], axis=0, dtype=np.int32)
        out["pairs"][some] = n
        out["lanes"][some] = (2 * ones - n[:, None]).astype(np.uint16)
    return out


def add(a: np.ndarray, b: np.ndarray, sign: int = 1) -> np.ndarray:
    """The fingerprint with the paragraphs of ``b`` inserted into ``a`` (deleted for -1)."""
    out = np.zeros_like(a)
    for part in LAYOUT.names:
        out[part] = a[part] + b[part] if sign > 0 else a[part] - b[part]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of word pairs that two texts have in common, 0 to 1.

    Each lane of the difference has a variance of as many pairs as the texts do not share.
    """
    apart = (a["lanes"] - b["lanes"]).astype(np.int16).astype(float)
    total = a["pairs"].astype(float) + b["pairs"]
    same = (a["identity"] == b["identity"]).all(axis=1)
    return np.where(same, 1.0, np.clip(1 - (apart**2).mean(axis=1) / np.maximum(total, 1), 0, 1) * (total > 0))


def _records(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype=LAYOUT)


def fingerprint(text: str) -> Column:
    """The fingerprint of each text as bytes; NULL counts as empty."""
    def make(texts: pd.Series) -> pd.Series:
        out = np.empty(len(texts), dtype=object)
        sizes = np.cumsum([len(t) if t is not None else 0 for t in texts])
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // 1_000_000)) + 1):
            out[part] = [x.tobytes() for x in fingerprints([texts.iloc[k] for k in part])]
        return pd.Series(out)

    return F.pandas_udf(make, "binary")(F.col(text))


def similarity(one: str, other: str) -> Column:
    """The likeness of two fingerprints."""
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(likeness(_records(a), _records(b)))

    return F.pandas_udf(compare, "double")(F.col(one), F.col(other))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` from the document with the next lower id; the lowest has the highest next.

    Documents are cut into as many ranges of ids as a shuffle has partitions, and the first
    document of each range is copied to the one before, so the rows move once and what is
    known about the ranges stays small, however many documents there are.  Rows
    without an id form an order of their own, whose last has the highest next.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col(id_col).cast("double").alias("at"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(ids.approxQuantile("at", [k / parts for k in range(1, parts)], 0.2 / parts))) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="at", outputCol="range", handleInvalid="keep")
    dealt = ranges.transform(docs.select(*dict.fromkeys([id_col, *columns])).withColumn("at", F.col(id_col).cast("double")))
    dealt = dealt.withColumn("range", F.when(F.col("at").isNull(), -1.0).otherwise(F.col("range")))
    # One row per range: which document is its first, and which range comes before.
    tops = sorted((r["range"], r["top"]) for r in dealt.groupBy("range").agg(F.max(id_col).alias("top")).collect())
    known = [t for t in tops if t[1] is not None]
    first = [(top, [known[(k + 1) % len(known)][0]]) for k, (_, top) in enumerate(known)]
    if first and len(known) < len(tops):  # the last of the rows without an id also has the highest next
        first[-1][1].append(tops[0][0])
    copies = spark.createDataFrame(first, f"{id_col} {dict(docs.dtypes)[id_col]}, before array<double>")
    where = F.array(F.struct(F.col("range").alias("to"), F.lit(False).alias("copy")))
    also = F.transform("before", lambda to: F.struct(to.alias("to"), F.lit(True).alias("copy")))
    rows = (dealt.join(F.broadcast(copies), id_col, "left")
            .withColumn("place", F.explode(F.when(F.col("before").isNull(), where).otherwise(F.concat(where, also)))))
    order = Window.partitionBy("place.to").orderBy("place.copy", F.desc_nulls_last(id_col))
    return (rows.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("not place.copy").select(id_col, *columns, *[f"next_{c}" for c in columns]))
