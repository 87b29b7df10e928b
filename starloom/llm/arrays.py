"""Texts as flat numpy arrays: code points, words and span hashes of a whole batch at once.

Tasks that look at every word of a corpus use these helpers inside ``mapInPandas``
so that the work per character is a few vector operations rather than Python steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def release_memory() -> None:
    """Give back to the system what numpy and Arrow keep in reserve after large arrays.

    Spark keeps Python workers for later tasks, several on each executor, so reserves that
    only one of them still uses would add up.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunks(frames: Iterable[pd.DataFrame], column: str, chars: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into frames of about ``chars`` characters, longest texts first.

    Rows are never split, so one longer text makes a frame of its own.  Memory is then
    bounded by ``chars`` or the longest single text, whichever is larger.
    """
    for frame in frames:
        release_memory()
        if not len(frame):
            continue
        sizes = frame[column].str.len().fillna(0).to_numpy(dtype=np.int64)
        order = np.argsort(-sizes, kind="stable")
        part = np.cumsum(sizes[order]) // chars
        for piece in np.split(order, np.flatnonzero(np.diff(part)) + 1):
            yield frame.iloc[piece].reset_index(drop=True)
        del frame
    release_memory()


def code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, each followed by a line feed; and the starts.

    ``starts`` has one more entry than there are texts.  NULL counts as empty.
    """
    texts = [t if isinstance(t, str) else "" for t in texts]
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return codes, starts


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """A-Z in lower case, everything else as it is."""
    return np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Where a code point is one of ``ASCII_SPACES``."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the stretches where ``mask`` holds."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
    return edge[::2], edge[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64.

    Each is one of two short lists' products, so no long list is kept between batches.
    """
    def first(factor: int, many: int) -> np.ndarray:
        out = np.full(many, factor, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return np.multiply.outer(first(base ** 1024 % 2 ** 64, n // 1024 + 1), first(base, 1024)).ravel()[:n]


def span_hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function (starts, ends) giving 64-bit hashes of spans; equal spans hash alike anywhere.

    A polynomial of the code points: one running sum serves every span, and the inverse
    of the base moves each span back to the origin.
    """
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint32(1)) * powers(BASE, len(codes)), out=total[1:])
    back = powers(pow(BASE, -1, 1 << 64), len(codes) + 1)
    return lambda starts, ends: mix((total[ends] - total[starts]) * back[starts])


@lru_cache(maxsize=1)
def _folding() -> tuple[np.ndarray, np.ndarray]:
    letters, lower = np.zeros(0x110000, dtype=bool), np.arange(0x110000, dtype=np.uint32)
    # A few at a time: a million Python strings at once would take more than a batch of texts.
    for a in range(0, len(lower), 4096):
        some = [chr(c) for c in range(a, a + 4096)]
        letters[a:a + 4096] = [c.isalpha() for c in some]
        lower[a:a + 4096] = [ord(x) if len(x := c.lower()) == 1 else ord(c) for c in some]
    return letters, lower


def is_letter(codes: np.ndarray) -> np.ndarray:
    """Where a code point is a letter of any script."""
    return _folding()[0][codes]


def lower(codes: np.ndarray) -> np.ndarray:
    """Every letter in lower case, one code point for one."""
    return _folding()[1][codes]


def in_step(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk many sequences side by side: at each step the sequences that go on, and their items.

    ``first`` has the offset of each sequence's first item and the end of the last one.
    One pass makes as many steps as the longest sequence has items.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    alive = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    for t, n in enumerate(alive):
        yield order[:n], first[order[:n]] + t


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` successive words of each document, and their offsets.

    ``words`` are word hashes of all documents in a row, ``first`` the document offsets
    (one more than documents).  A document with fewer words gives its whole sequence as
    one shingle, one without words gives none.
    """
    n = np.diff(first)
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    offsets = np.concatenate(([0], np.cumsum(many)))
    doc = np.repeat(np.arange(len(n)), many)
    at = np.arange(offsets[-1]) - offsets[doc] + first[doc]
    h = np.zeros(len(at), dtype=np.uint64)
    last = first[doc + 1]
    for k in range(size):
        there = at + k < last
        h = np.where(there, mix(h * np.uint64(BASE) + words[np.minimum(at + k, len(words) - 1)] + np.uint64(k + 1)), h) if len(at) else h
    return h, offsets


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the space-separated words of each text, A-Z lower-cased, and text offsets."""
    codes, starts = code_points(texts)
    codes = lower_ascii(codes)
    begin, end = runs(~is_space(codes))
    return span_hasher(codes)(begin, end), np.searchsorted(begin, starts)
