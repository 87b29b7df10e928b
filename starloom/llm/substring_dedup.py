"""Removal of passages that occur more than once, by fixed-block anchors.

Every document is cut into non-overlapping blocks of half a window's length, so each
window of words holds one of them whole.  The blocks are the index; every rolling run of
the same length, of every document, probes it.  Only blocks found at a second place are
extended: the windows around them are compared in full, and the equal ones together make
up the maximal repeats.

Texts are dealt to groups of bounded size, and a group sends each hash once however often
it has it.  So a passage that very many documents share reaches no task more often than
there are groups, and no pair of documents is ever formed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import small_batches

GROUP_BYTES = 2_000_000  # text that is worked on at once
BUCKET_WORDS = 2_000_000  # hashes that are compared at once
LOW = (1 << 30) - 1  # a probe's hash within its bucket; two more bits say what it is
REPEATED, BLOCK = 1, 2


@dataclass
class Words:
    """The words of some texts in a row, and which text each belongs to."""

    codes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts) -> Words:
        codes, starts = arrays.code_points(texts)
        begin, end = arrays.runs(~arrays.is_space(codes))
        return cls(codes, begin, end, np.searchsorted(begin, starts))

    def hasher(self):
        """Hashes of word sequences, given by their first and last (exclusive) word."""
        return arrays.span_hasher(arrays.span_hasher(self.codes)(self.begin, self.end))

    def positions(self, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Where ``size`` successive words start in texts of at least ``window`` words, and
        how many words stand before each in its text."""
        n = np.diff(self.first)
        many = np.where(n >= window, n - size + 1, 0)
        offsets = np.cumsum(many) - many
        inside = np.arange(many.sum()) - np.repeat(offsets, many)
        return inside + np.repeat(self.first[:-1], many), inside


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values a sorted array holds."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def dealt(group: int, bucket: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """One row per bucket, with all its values."""
    order = np.argsort(bucket, kind="stable")
    bucket, values = bucket[order], values[order]
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)])) if len(bucket) else np.zeros(1, dtype=int)
    return pd.DataFrame({"g": group, "bucket": bucket[cuts[:-1]].astype(np.int64),
                         "found": [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})


def once(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, sorted, and whether each occurs more than once."""
    s = np.sort(hashes)
    at = np.flatnonzero(np.concatenate(([True], s[1:] != s[:-1]))) if len(s) else np.zeros(0, dtype=int)
    return s[at], np.diff(np.append(at, len(s))) > 1


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that a repeated run of ``window`` words covers.

    Words are runs of characters other than ASCII white space, compared exactly.  A run is
    repeated if the same words also start anywhere else, in the same document or another;
    all its copies go, the first one too.  Runs are judged on the texts as given.

    Returns (id, n_words, n_removed, text, removed): the remaining words joined by one
    space, and the dropped stretches as first and last (exclusive) word.  NULL and blank
    texts have no words and give an empty text.  Rows that repeat an id, or have none,
    count as documents of their own.  Sequences are compared by 63-bit hashes.
    """
    small_batches(docs.sparkSession)
    block = (window + 1) // 2
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    buckets = total // (4 * BUCKET_WORDS) + 1  # words are hardly ever shorter than four bytes with their space
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(id_col, text_col), F.lit(groups)).alias("g"))

    def low(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (h >> np.uint64(32)) % np.uint64(buckets), (h & np.uint64(LOW)).astype(np.uint32)

    def probe(f: pd.DataFrame) -> pd.DataFrame:
        """Every rolling run of a block's length, once; marked if it is a block or repeated."""
        arrays.release_memory()
        words = Words.of(f["text"])
        at, inside = words.positions(block, window)
        h = words.hasher()(at, at + block) if len(at) else np.zeros(0, dtype=np.uint64)
        own, repeated = once(h)
        marks = np.where(repeated, np.uint32(REPEATED), np.uint32(0))
        marks |= np.where(among(own, np.unique(h[inside % block == 0])), np.uint32(BLOCK), np.uint32(0))
        bucket, value = low(own)
        return dealt(f["g"].iloc[0], bucket, value << np.uint32(2) | marks)

    def meet(f: pd.DataFrame) -> pd.DataFrame:
        """Per group, its blocks that were found at a second place."""
        parts = [np.frombuffer(x, dtype=np.uint32) for x in f["found"]]
        s = np.sort(np.concatenate(parts))
        last = np.flatnonzero(np.append(s[1:] >> 2 != s[:-1] >> 2, True))
        several = (np.diff(np.concatenate(([-1], last))) > 1) | (s[last] & REPEATED > 0)
        # Marks sort last, so the last entry of a hash tells whether any of them is a block.
        known = s[last[several & (s[last] & BLOCK > 0)]] >> 2
        hit = [p[(p & BLOCK > 0)] >> 2 for p in parts]
        f["found"] = [p[among(p, known)].tobytes() for p in hit]
        return f[f["found"].str.len() > 0]

    def extend(f: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        """The windows around those blocks, once each; the lowest bit marks repeated ones."""
        arrays.release_memory()
        if not len(f) or not len(hits):
            return dealt(0, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))
        words = Words.of(f["text"])
        hasher = words.hasher()
        at, inside = words.positions(block, window)
        at = at[inside % block == 0]
        bucket, value = low(hasher(at, at + block))
        known = np.sort(np.concatenate([np.uint64(b) << np.uint64(30) | np.frombuffer(x, dtype=np.uint32).astype(np.uint64)
                                        for b, x in zip(hits["bucket"], hits["found"])]))
        at = at[among(bucket << np.uint64(30) | value.astype(np.uint64), known)]
        near = np.zeros(len(words.begin) + 1, dtype=np.int64)
        np.add.at(near, np.maximum(at - (window - block), 0), 1)
        near[at + 1] -= 1
        starts, _ = words.positions(window, window)
        starts = starts[np.cumsum(near)[starts] > 0]
        own, repeated = once(hasher(starts, starts + window) >> np.uint64(1))
        return dealt(f["g"].iloc[0], own % np.uint64(buckets), own << np.uint64(1) | repeated.astype(np.uint64))

    def agree(f: pd.DataFrame) -> pd.DataFrame:
        """Per group, its windows that occur more than once in all."""
        parts = [np.frombuffer(x, dtype=np.uint64) for x in f["found"]]
        every = np.concatenate(parts)
        known, several = once(every >> np.uint64(1))
        known = known[several | among(known, np.unique(every[every & np.uint64(1) > 0] >> np.uint64(1)))]
        f["found"] = [x[among(x, known)].tobytes() for x in (p >> np.uint64(1) for p in parts)]
        return f[f["found"].str.len() > 0]

    def drop(f: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        arrays.release_memory()
        words = Words.of(f["text"])
        n = len(words.begin)
        covered = np.zeros(n + 1, dtype=np.int64)
        if len(hits):
            starts, _ = words.positions(window, window)
            known = np.sort(np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in hits["found"]]))
            starts = starts[among(words.hasher()(starts, starts + window) >> np.uint64(1), known)]
            covered[starts] += 1
            covered[starts + window] -= 1
        gone = np.cumsum(covered)[:n] > 0
        # Each remaining word is taken with the one character after it, turned into a space.
        codes = words.codes.copy()
        codes[words.end] = 0x20
        edge = np.zeros(len(codes) + 1, dtype=np.int8)
        edge[words.begin[~gone]] += 1
        edge[words.end[~gone] + 1] -= 1
        left = codes[np.cumsum(edge, dtype=np.int8)[:-1] > 0].tobytes().decode("utf-32-le", "surrogatepass")
        kept = np.concatenate(([0], np.cumsum(np.where(gone, 0, words.end - words.begin + 1))))[words.first].tolist()
        removed = np.concatenate(([0], np.cumsum(gone)))[words.first]
        # Dropped stretches end with their text.
        new = np.zeros(n + 1, dtype=bool)
        new[words.first] = True
        opens = np.flatnonzero(gone & (new[:-1] | ~np.append(True, gone)[:n]))
        closes = np.flatnonzero(gone & (new[1:] | ~np.append(gone, False)[1:])) + 1
        doc = np.searchsorted(words.first, opens, side="right") - 1
        spans: list[list] = [[] for _ in range(len(f))]
        for d, a, b in zip(doc.tolist(), (opens - words.first[doc]).tolist(), (closes - words.first[doc]).tolist()):
            spans[d].append({"start": a, "stop": b})
        return pd.DataFrame({"id": f["id"], "n_words": np.diff(words.first), "n_removed": np.diff(removed),
                             "text": [left[a:max(a, b - 1)] for a, b in zip(kept, kept[1:])], "removed": spans})

    found = "g long, bucket long, found binary"
    by_group = texts.groupBy("g")
    anchors = by_group.applyInPandas(probe, found).groupBy("bucket").applyInPandas(meet, found)
    windows = by_group.cogroup(anchors.groupBy("g")).applyInPandas(extend, found)
    repeats = windows.groupBy("bucket").applyInPandas(agree, found)
    kind = dict(docs.dtypes)[id_col]
    return by_group.cogroup(repeats.groupBy("g")).applyInPandas(
        drop, f"id {kind}, n_words long, n_removed long, text string, removed array<struct<start: long, stop: long>>"
    ).withColumnRenamed("id", id_col)
