"""SentencePiece encoding and decoding by a streaming Viterbi pass.

Encodes text with the vocabulary of a byte-pair model.  For every prefix of a text exactly
one piece can be the last of its encoding: the longest one that merging would leave whole
beside the piece before it.  So one back-pointer per position is enough, only the
last few positions can still matter, and ids are committed as soon as all paths that are
alive run through the same boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import small_batches

SPACE = "▁"  # what the vocabulary writes for a space
PAIRS = 1 << 20  # neighbouring pieces that a task remembers the fit of
WORDS = 50_000  # words that are encoded side by side


class PieceModel:
    """A byte-pair vocabulary with byte fallback, read from a SentencePiece model's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_proto=model)
        pieces = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        special = [m.is_control(i) or m.is_unknown(i) or m.is_unused(i) or m.is_byte(i) for i in range(len(pieces))]
        self.ids = {p: i for i, (p, s) in enumerate(zip(pieces, special)) if not s}
        self.rank = {p: -m.get_score(i) for p, i in self.ids.items()}
        self.unknown = m.unk_id()
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if m.is_byte(i)}
        raw = [bytes([int(p[3:5], 16)]) if m.is_byte(i) else b"" if m.is_control(i) else
                    " ⁇ ".encode() if m.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.raw = np.frombuffer(b"".join(raw), dtype=np.uint8)
        self.raw_size = np.array([len(x) for x in raw])
        self.raw_at = np.cumsum(self.raw_size) - self.raw_size
        self.longest = max(map(len, self.ids), default=1)
        # Where no piece holds a space after another letter, each word is encoded on its own.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.apart = not inner
        # A letter that is no piece stands for itself, numbered after the pieces.
        self.texts = pieces
        self.grown: dict[str, tuple | None] = {}
        self.pair = np.full(PAIRS, -1, dtype=np.int64)
        self.pair_fits = np.zeros(PAIRS, dtype=bool)
        # Every beginning of a piece by its hash, with the piece's number if it is whole.
        codes, starts = arrays.code_points(list(self.ids))
        size = np.diff(starts) - 1
        begin = np.repeat(starts[:-1], size)
        end = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin + 1
        number = np.where(end == np.repeat(starts[1:] - 1, size), np.repeat(list(self.ids.values()), size), -1)
        hashes = arrays.span_hasher(codes)(begin, end)
        order = np.lexsort((-number, hashes))
        order = order[np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0]
        self.hashes, self.numbers = hashes[order], number[order].astype(np.int32)

    def edges(self, piece: str):
        """How merging builds a piece: the parts at its right and left end, one after another.

        Each part comes with the rank of the merge that takes it up.  None for a piece that
        merging never makes.
        """
        if piece in self.grown:
            return self.grown[piece]
        parts, ends = list(piece), ([], [])
        while len(parts) > 1:
            rank, k = min(((self.rank[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank),
                          default=(None, 0))
            if rank is None:
                break
            if k == len(parts) - 2:
                ends[0].append((parts[-1], rank))
            if k == 0:
                ends[1].append((parts[0], rank))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        whole = [(piece, float("inf"))]
        found = self.grown[piece] = (ends[0] + whole, ends[1] + whole) if len(parts) == 1 else None
        return found

    def text_of(self, number: int) -> str:
        """The text of a piece or letter, empty for -1."""
        return "" if number < 0 else self.texts[number] if number < len(self.texts) else chr(number - len(self.texts))

    def fit(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging leaves two pieces as they are, side by side, for many pairs."""
        key = (before.astype(np.int64) + 1) << 21 | piece
        slot = (arrays.mix(key.view(np.uint64)) >> np.uint64(44)).astype(np.int64)
        out = self.pair_fits[slot]
        new = np.flatnonzero(self.pair[slot] != key)
        if len(new):
            _, at, back = np.unique(key[new], return_index=True, return_inverse=True)
            found = np.array([self._apart(self.text_of(a), self.text_of(b))
                              for a, b in zip(before[new[at]].tolist(), piece[new[at]].tolist())])
            out[new] = found[back]
            self.pair[slot[new]], self.pair_fits[slot[new]] = key[new], out[new]
        return out

    def _apart(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are, side by side.

        It does unless, at some time, the parts that touch would merge with each other
        sooner than with the rest of their own piece.  In a tie the left merge is first.
        """
        right = self.edges(piece)
        if right is None or not before:
            return right is not None
        left, right = self.edges(before)[0], right[1]
        i = j = 0
        while True:
            (a, a_rank), (b, b_rank) = left[i], right[j]
            rank = self.rank.get(a + b)
            if rank is not None and rank < a_rank and rank <= b_rank:
                return False
            if a_rank == b_rank == float("inf"):
                return True
            if a_rank <= b_rank:
                i += 1
            else:
                j += 1

    def pieces_at(self, codes: np.ndarray) -> np.ndarray:
        """The piece that begins at each place, by its length less one; -1 where there is none.

        A letter that is no piece stands for itself, numbered after the pieces.
        """
        out = np.full((self.longest, len(codes)), -1, dtype=np.int32)
        of, some = arrays.span_hasher(codes), np.arange(len(codes))
        for k in range(self.longest):
            some = some[some + k < len(codes)]  # where a piece may still begin
            h = of(some, some + k + 1)
            at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            known = self.hashes[at] == h
            some = some[known]
            out[k, some] = self.numbers[at[known]]
        out[0] = np.where(out[0] < 0, len(self.texts) + codes.astype(np.int32), out[0])
        return out

    def split(self, codes: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of many words, given one after another, and how many each word has.

        All words are walked through side by side, letter by letter.  Each keeps the
        back-pointers of a window of eight times the longest piece.  When it is full, or
        the word ends, the paths that are still alive are followed back to the boundary
        that all of them share, and the pieces up to it are committed.
        """
        table, longest = self.pieces_at(codes), self.longest
        order = np.argsort(-size, kind="stable")
        size, origin = size[order], (np.cumsum(size) - size)[order]
        window = 8 * longest
        width = min(window, int(size.max(initial=0))) + 1
        last = np.full((len(size), width), -1, dtype=np.int32)  # the last piece of each prefix's encoding
        step = np.zeros((len(size), width), dtype=np.int16)  # and its length
        start = np.zeros(len(size), dtype=np.int64)  # what is committed
        done: list[tuple[np.ndarray, ...]] = []
        for end in range(1, int(size.max(initial=0)) + 1):
            left = np.arange(np.searchsorted(-size, -end, side="right"))
            at = end - start[left]
            ending, full = left[size[left] == end], left[(at == width - 1) & (size[left] > end)]
            for k in range(min(longest, end), 0, -1):
                piece = table[k - 1, origin[left] + end - k]
                some = np.flatnonzero((piece >= 0) & (at >= k))
                if len(some):
                    some = some[self.fit(last[left[some], at[some] - k], piece[some])]
                    last[left[some], at[some]], step[left[some], at[some]] = piece[some], k
                    rest = np.ones(len(left), dtype=bool)
                    rest[some] = False
                    left, at = left[rest], at[rest]
                    if not len(left):
                        break
            for w in full.tolist():
                alive = set(range(width - longest, width))
                while len(alive) > 1:
                    top = max(alive)
                    alive.remove(top)
                    alive.add(top - int(step[w, top]))
                shared = alive.pop()
                self._commit(np.array([w]), np.array([shared]), last, step, start, done)
                last[w, :width - shared], step[w, :width - shared] = last[w, shared:].copy(), step[w, shared:].copy()
                start[w] += shared
            self._commit(ending, end - start[ending], last, step, start, done)
        word, place, piece = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (zip(*done) if done else ((), (), ())))
        word = order[word]
        sort = np.lexsort((place, word))
        return piece[sort], np.bincount(word, minlength=len(size))

    @staticmethod
    def _commit(words, at, last, step, start, done) -> None:
        """Note the pieces of some words up to a boundary, from the last to the first."""
        while len(words):
            done.append((words, start[words] + at, last[words, at]))
            at = at - step[words, at]
            words, at = words[at > 0], at[at > 0]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of some texts.  Each spelling is encoded once."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        starts = np.concatenate(([0], np.cumsum([len(t) for t in marked], dtype=np.int64)))
        new = np.zeros(len(codes) + 1, dtype=bool)
        if self.apart:
            space = codes == ord(SPACE)
            new[1:-1] = space[1:] & ~space[:-1]
        new[starts] = True
        cut = np.flatnonzero(new)
        begin, size = cut[:-1], np.diff(cut)
        _, at, back = np.unique(arrays.span_hasher(codes)(begin, cut[1:]), return_index=True, return_inverse=True)
        ids, many = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        for a in range(0, len(at), WORDS):
            part = at[a:a + WORDS]
            n = size[part]
            found, count = self.split(codes[np.arange(n.sum()) + np.repeat(begin[part] - np.cumsum(n) + n, n)], n)
            odd = np.flatnonzero(found >= len(self.texts))
            if len(odd):
                # Letters that are no piece: their bytes, or the sign for the unknown.
                spelt = [[self.bytes[b] for b in self.text_of(x).encode("utf-8", "replace")] if self.bytes else [self.unknown]
                         for x in found[odd].tolist()]
                longer = np.ones(len(found), dtype=np.int64)
                longer[odd] = [len(x) for x in spelt]
                word = np.repeat(np.arange(len(n)), count)
                whole = np.repeat(found, longer)
                whole[np.repeat(found >= len(self.texts), longer)] = np.concatenate(spelt)
                found, count = whole, np.bincount(word, weights=longer, minlength=len(n)).astype(np.int64)
            ids.append(found)
            many.append(count)
        flat, many = np.concatenate(ids).astype(np.int32), np.concatenate(many)
        n = many[back]
        till = np.concatenate(([0], np.cumsum(n)))
        out = flat[np.arange(till[-1]) + np.repeat((np.cumsum(many) - many)[back] - till[:-1], n)]
        edge = till[np.searchsorted(begin, starts)]
        return [out[a:b] for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]

    def decode(self, texts: list[np.ndarray]) -> list[str]:
        """The texts of some lists of ids."""
        ids = np.concatenate([*texts, np.zeros(0, dtype=np.int64)]).astype(np.int64)
        size = self.raw_size[ids]
        at = np.concatenate(([0], np.cumsum(size)))
        flat = self.raw[np.arange(at[-1]) + np.repeat(self.raw_at[ids] - at[:-1], size)].tobytes()
        cut = at[np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))].tolist()
        # The encoder puts a space before each text.
        return [flat[a + (flat[a:a + 1] == b" " and a < b):b].decode("utf-8", "replace") for a, b in zip(cut, cut[1:])]


@lru_cache(maxsize=2)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: (id, pieces), the ids of its pieces.  NULL stays NULL.

    ``model_path`` is read on the driver; a vocabulary is a few hundred kilobytes.  The
    model must be of the byte-pair kind and leave text as it is (identity normalisation).
    """
    small_batches(docs.sparkSession)
    with open(model_path, "rb") as f:
        proto = f.read()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(proto)
        for f in arrays.chunks(frames, "text"):
            there = f["text"].notna().tolist()
            found = model.encode([t if ok else "" for t, ok in zip(f["text"], there)])
            yield pd.DataFrame({"id": f["id"], "pieces": pd.Series([x if ok else None for x, ok in zip(found, there)], dtype=object)})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(encode, f"id {dict(docs.dtypes)[id_col]}, pieces array<int>").withColumnRenamed("id", id_col))


def decode_pieces(encoded: DataFrame, model_path: str, pieces_col: str = "pieces", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for.  NULL stays NULL.

    The text is the encoded one, but that the sign which the vocabulary writes for a space
    comes back as a space.
    """
    with open(model_path, "rb") as f:
        proto = f.read()

    def decode(pieces: pd.Series) -> pd.Series:
        out = np.full(len(pieces), None, dtype=object)
        some = np.flatnonzero(pieces.notna())
        for a in range(0, len(some), 500):
            out[some[a:a + 500]] = _model(proto).decode([pieces.iloc[k] for k in some[a:a + 500]])
        return pd.Series(out, dtype=object)

    return encoded.withColumn(text_col, F.pandas_udf(decode, "string")(F.col(pieces_col)))
