"""Choosing documents that resemble a target text collection, by importance resampling.

Hashed word n-grams are counted over all documents and over the target.  A document's
weight adds up how much more common each of its n-grams is in the target, with noise from
its id on top: taking the highest sums then draws documents by their weight, without
replacement.  The order comes from a radix sort that is spread over the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import small_batches, stored

LONG = 256  # bytes of a word from which on its checksum is computed on its own
DIGIT = 12  # bits of the sort key that one pass sorts by
BLOCK = 1_000_000  # rows that are counted together in a pass


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """How a CRC-32 changes when zero bytes follow: [number of bytes, place, byte value]."""
    step = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], dtype=np.uint32)
    now = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    out = [now]
    for _ in range(LONG):
        now = now >> np.uint32(8) ^ step[now & np.uint32(255)]
        out.append(now)
    return np.stack(out)


def followed(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The part that checksums have in those of their texts with ``size`` more bytes."""
    table, crc, left = _shifts(), crc.copy(), size.copy()
    some = slice(None)
    while True:
        now, c = np.minimum(left[some], LONG), crc[some]
        crc[some] = (table[now, 0, c & 255] ^ table[now, 1, c >> 8 & 255] ^ table[now, 2, c >> 16 & 255] ^ table[now, 3, c >> 24])
        left[some] -= now
        some = np.flatnonzero(left)
        if not len(some):
            return crc


def ngram_buckets(texts: list[str | None], longest: int, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length the bucket of every n-gram, all texts in a row, and where each
    text's words start.

    An n-gram that would run past its text has bucket -1.  Buckets are CRC-32 checksums of
    the words joined by one space, modulo ``buckets``.  Checksums are linear, so that of a
    word is put together from its bytes' shares, and that of an n-gram from its words'.
    """
    raw = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    begin, end = arrays.runs(inside)
    starts = np.concatenate(([0], np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)))
    first = np.searchsorted(begin, starts)
    if not len(begin):
        return [np.zeros(0, dtype=np.int64)] * longest, first
    size = end - begin
    table = _shifts()
    at = np.flatnonzero(inside)
    behind = np.minimum(np.repeat(end, size) - at, LONG)
    word = np.bitwise_xor.reduceat(table[behind, 0, data[at]], np.cumsum(size) - size)
    word ^= np.array([zlib.crc32(bytes(n)) for n in range(LONG + 1)], dtype=np.uint32)[np.minimum(size, LONG)]
    for k in np.flatnonzero(size > LONG):
        word[k] = zlib.crc32(data[begin[k]:end[k]].tobytes())
    spaced = word ^ followed(np.full(len(word), zlib.crc32(b" "), dtype=np.uint32), size)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(word))  # words up to the text's end
    out, crc = [], word
    for n in range(longest):
        if n:
            crc = followed(crc[:-1], size[n:] + 1) ^ spaced[n:]
        grams = np.full(len(word), -1, dtype=np.int64)
        grams[:len(crc)] = crc % buckets
        out.append(np.where(left > n, grams, -1))
    return out, first


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets + 1, dtype=np.int64)
        for f in arrays.chunks(frames, "text"):
            for grams in ngram_buckets(f["text"].tolist(), longest, buckets)[0]:
                total += np.bincount(grams + 1, minlength=buckets + 1)
        at = np.flatnonzero(total[1:])
        yield pd.DataFrame({"bucket": at, "n": total[1:][at]})

    out = np.zeros(buckets, dtype=np.int64)
    for r in (texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how many thousandths of a natural logarithm each bucket is more common in the target."""
    s, t, n = source.astype(float), target.astype(float), float(len(source))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) of every document: its n-grams and their gains added up."""
    small_batches(docs.sparkSession)
    gains = np.append(gains, 0)  # for n-grams that are none

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text"):
            grams, first = ngram_buckets(f["text"].tolist(), longest, len(gains) - 1)
            total = np.concatenate(([0], np.cumsum(sum(gains[g] for g in grams))))
            n = np.diff(first)
            yield pd.DataFrame({"id": f["id"], "n_words": n, "n_features": sum(np.maximum(n - k, 0) for k in range(longest)),
                                "weight": np.diff(total[first])})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(score, f"id {dict(docs.dtypes)[id_col]}, n_words long, n_features long, weight long")
            .withColumnRenamed("id", id_col))


def noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def radix_rank(rows: DataFrame, keys: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows 1, 2, 3, ... in ascending order of whole-numbered keys.

    A radix sort from the last digit to the first, each pass a stable counting sort: the
    rows of a digit follow those of all smaller ones, those of a block of rows the same
    digit's rows of earlier blocks, and within a block they keep their order.  The counts
    before each say where a row goes, so no task ever sorts more than one block.  Each pass
    is written down, which keeps places fixed if a task runs again.  Rows with equal keys
    are numbered in any order; NULL keys come last.
    """
    names = [f"_key{k}" for k in range(len(keys))]
    now = stored(rows.select("*", *[k.cast("long").alias(n) for k, n in zip(keys, names)],
                             F.monotonically_increasing_id().alias("_place")), "radix-start")
    span = now.agg(*[f(n) for n in names for f in (F.min, F.max)]).first()
    digits = []
    for k in reversed(range(len(names))):
        low, high = span[2 * k], span[2 * k + 1]
        if low is not None:
            value = F.coalesce(F.col(names[k]) - F.lit(low), F.lit(high - low + 1))
            bits = (high - low + 1).bit_length()
            passes = -(-bits // DIGIT)
            width = -(-bits // passes)
            digits += [F.shiftright(value, width * p).bitwiseAND(F.lit((1 << width) - 1)) for p in range(passes)]
    for digit in digits:
        dealt = now.withColumns({"_digit": digit, "_block": F.floor(F.col("_place") / BLOCK)})
        counts = dealt.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
        smaller = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)  # over one row per digit
        earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        base = counts.groupBy("_digit").agg(F.sum("_n").alias("_all")).select(
            "_digit", F.coalesce(F.sum("_all").over(smaller), F.lit(0)).alias("_base"))
        offsets = counts.select("_digit", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")).join(base, "_digit")
        inside = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place"))
        now = stored(dealt.withColumn("_inside", inside).join(offsets, ["_digit", "_block"])
                     .withColumn("_place", F.col("_base") + F.col("_before") + F.col("_inside") - 1)
                     .select(*now.columns), "radix-pass")
    return now.select(*rows.columns, (F.col("_place") + 1).alias(rank_col))


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                        longest: int = 3, buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents, by how much they resemble the target's texts.

    Words are runs of ASCII letters and digits and of all other non-ASCII characters, A-Z
    lower-cased; features are all runs of 1 to ``longest`` of them, repeats counted.  Returns
    (id, n_words, n_features, weight, score, rank) for every document; ``rank`` numbers the
    drawn ones by falling score, ties by rising id, and is NULL for the others.  Documents
    with fewer than ``min_words`` words, NULL texts among them, are never drawn.  Rows that
    repeat an id are drawn on their own; those without one come last among ties.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    scored = stored(weigh(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + noise(id_col, seed)),
                    "importance-scores")
    able = F.col("n_words") >= min_words
    draw = scored.where(able).count() * percent // 100
    ranked = radix_rank(scored.where(able), [-F.col("score"), F.col(id_col)])
    return ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank"))).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("long")))
