"""Benchmark passages in training documents, also when their parts are reordered.

Greedy string tiling: words that a document and a benchmark item share in runs are marked,
longest run first, none twice.  The share of the item that ends up marked does not depend
on the order of its parts.  A running Karp-Rabin hash over a few words finds where runs can
start, so only documents with such a seed are looked at.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import small_batches

BLOCK_CHARS = 10_000_000  # benchmark text that one pass over the documents looks for
TILES = "array<struct<doc_word: int, item_word: int, words: int>>"


# First and last code point of the characters that are words of their own: Han and kana.
SINGLE = [(0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF),
          (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, and offsets.

    Words are runs of letters and digits, in lower case, and single Han or kana characters.
    """
    codes, starts = arrays.code_points(texts)
    word = arrays.is_letter(codes) | (codes >= 48) & (codes <= 57)
    begin, end = arrays.runs(word)
    if codes.max(initial=0) >= SINGLE[0][0]:
        single = word & np.logical_or.reduce([(codes >= low) & (codes <= high) for low, high in SINGLE])
        cut = np.flatnonzero(word[1:] & word[:-1] & (single[1:] | single[:-1])) + 1
        begin, end = np.sort(np.concatenate((begin, cut))), np.sort(np.concatenate((end, cut)))
    return arrays.span_hasher(arrays.lower(codes))(begin, end), np.searchsorted(begin, starts)


def tile(pairs: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches (document word, item word, words).

    ``pairs`` are the places at which ``size`` successive words agree.  A match that runs
    into marked words is cut to what is left of it and waits for its new turn.
    """
    runs: dict[int, list[list[int]]] = defaultdict(list)
    for i, j in sorted(pairs):
        line = runs[i - j]
        if line and line[-1][1] == i - 1:
            line[-1][1] = i
        else:
            line.append([i, i])
    queue = [(-(b - a + size), a, a - shift) for shift, line in runs.items() for a, b in line]
    heapq.heapify(queue)
    seen_doc: set[int] = set()
    seen_item: set[int] = set()
    tiles = []
    while queue:
        n, i, j = heapq.heappop(queue)
        free = [k for k in range(-n) if i + k not in seen_doc and j + k not in seen_item]
        if len(free) == -n:
            tiles.append((i, j, -n))
            seen_doc.update(range(i, i - n))
            seen_item.update(range(j, j - n))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= size:
                    heapq.heappush(queue, (start - k, i + free[start], j + free[start]))
                start = k
    return sorted(tiles)


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 5, coverage: float = 0.6,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", short_items: bool = False) -> DataFrame:
    """Which documents hold which benchmark items: (id, item_id, coverage, tiles).

    One row for each document and item of which at least ``coverage`` of the words lie in
    shared runs of ``size`` words or more.  Items of fewer words match only with
    ``short_items``, where a document holds their whole word sequence; so short a phrase is
    no evidence of a leak by itself.  NULL or empty texts match nothing.

    The benchmark is taken in blocks of bounded size, each held in memory by the tasks of
    one pass over the documents; documents are never shuffled.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {dict(docs.dtypes)[id_col]}, item {dict(items.dtypes)['item']}, coverage double, tiles {TILES}"
    found = [_search(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toPandas(), size, coverage, schema, short_items)
             for b in range(blocks)]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], schema)).withColumnsRenamed(
        {"id": id_col, "item": "item_id"})


def _search(texts: DataFrame, items: pd.DataFrame, size: int, coverage: float, schema: str,
            short_items: bool) -> DataFrame:
    words, first = words_of(items["text"].tolist())
    lengths = np.diff(first)
    grams, at = arrays.shingles(words, first, size)
    item = np.repeat(np.arange(len(items)), np.diff(at))
    place = np.arange(len(grams)) - at[item]
    long = lengths[item] >= size
    short = []  # for each length below ``size``: the items' hashes, sorted, and the items
    for n in np.unique(lengths[item[~long]]).tolist() if short_items else ():
        some = np.flatnonzero(lengths[item] == n)
        some = some[np.argsort(grams[some], kind="stable")]
        short.append((n, grams[some], item[some]))
    grams, item, place = grams[long], item[long], place[long]
    order = np.argsort(grams, kind="stable")
    grams, item, place = grams[order], item[order], place[order]
    names = items["item"].tolist()
    likely = np.zeros(1 << 22, dtype=bool)  # a first, cheap test of each seed
    likely[grams >> np.uint64(42)] = True

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text"):
            words, first = words_of(f["text"].tolist())
            seeds, at = arrays.shingles(words, first, size)
            hit = np.flatnonzero(likely[seeds >> np.uint64(42)])
            low, high = np.searchsorted(grams, seeds[hit], side="left"), np.searchsorted(grams, seeds[hit], side="right")
            hit, low, high = hit[high > low], low[high > low], high[high > low]
            doc = np.searchsorted(at, hit, side="right") - 1
            met: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
            for d, i, a, b in zip(doc.tolist(), (hit - at[doc]).tolist(), low.tolist(), high.tolist()):
                for k in range(a, b):
                    met[d, int(item[k])].append((i, int(place[k])))
            rows = []
            for (d, q), pairs in met.items():
                # No tiling can mark more of the item than its seeds span.
                if len({j + k for _, j in pairs for k in range(size)}) < coverage * lengths[q]:
                    continue
                tiles = tile(pairs, size)
                share = sum(n for _, _, n in tiles) / lengths[q]
                if share >= coverage:
                    rows.append((f["id"].iloc[d], names[q], share, [dict(zip(("doc_word", "item_word", "words"), t)) for t in tiles]))
            for n, whole, which in short:
                seeds, at = arrays.shingles(words, first, n)
                low, high = np.searchsorted(whole, seeds, side="left"), np.searchsorted(whole, seeds, side="right")
                hit = np.flatnonzero(high > low)
                doc = np.searchsorted(at, hit, side="right") - 1
                # The first place of each phrase in each document.
                for k in np.unique(doc * len(whole) + low[hit], return_index=True)[1].tolist():
                    d, start = int(doc[k]), int(hit[k] - at[doc[k]])
                    rows += [(f["id"].iloc[d], names[q], 1.0, [{"doc_word": start, "item_word": 0, "words": n}])
                             for q in which[low[hit[k]]:high[hit[k]]].tolist()]
            yield pd.DataFrame(rows, columns=["id", "item", "coverage", "tiles"])

    return texts.mapInPandas(search, schema)
