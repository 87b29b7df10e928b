"""Toxic spans by a linear-chain conditional random field.

The field tags every word as toxic or clean from its spelling, its affixes and its
neighbour's tag.  Forward-backward marginals give the offending spans, and their sums the
score of a document.  Corpora are labelled by document, so the words to learn from are
labelled first: in a toxic document, those whose features hardly occur in clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import class_share, labelled_texts, logistic, small_batches

BUCKETS = 1 << 18
PREFIXES = (4, 5, 6, 7, 8)  # letters at a word's start that count as features of their own
WINDOW = 12  # words on either side of a labelled word that the field learns from
SPANS = "array<struct<start: int, stop: int, probability: double>>"


@dataclass
class ToxicityModel:
    """Feature weights, tag transitions [from, to] and the document-level calibration."""

    weights: np.ndarray
    moves: np.ndarray
    scale: np.ndarray


def words_of(texts: list[str | None]):
    """Starts and ends of the words in each text, text offsets, and the words' feature buckets."""
    codes, starts = arrays.code_points(texts)
    begin, end = arrays.runs(arrays.is_letter(codes))
    first = np.searchsorted(begin, starts)
    of = arrays.span_hasher(arrays.lower(codes))
    features = [of(begin, end) + np.uint64(1)]
    features += [np.where(end - begin >= n, of(begin, np.minimum(begin + n, end)) + np.uint64(n), np.uint64(0)) for n in PREFIXES]
    features = np.stack([np.where(h == 0, 0, (arrays.mix(h) >> np.uint64(46)) | np.uint64(1)) for h in features], axis=1).astype(np.int32)
    origin = np.repeat(starts[:-1], np.diff(first))
    return begin - origin, end - origin, first, features


def forward_backward(emission: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that each word is toxic, given the words up to it, and given those after it.

    Their sum is the log-odds given the whole text.

    Both passes carry the log-odds of the two tags, for all texts of a batch side by side.
    """
    ahead, behind = np.zeros(len(emission)), np.zeros(len(emission))
    state = np.zeros(len(first) - 1)
    steps = list(arrays.in_step(first))
    for t, (who, at) in enumerate(steps):
        r = emission[at]
        if t:
            odds = np.exp(state[who])
            r += np.log((moves[0, 1] + odds * moves[1, 1]) / (moves[0, 0] + odds * moves[1, 0]))
        ahead[at] = r
        state[who] = np.clip(r, -50, 50)
    going = np.zeros(len(first) - 1, dtype=bool)
    for who, at in reversed(steps):
        odds = np.exp(np.clip(state[who], -50, 50))
        r = np.where(going[who], np.log((moves[1, 0] + moves[1, 1] * odds) / (moves[0, 0] + moves[0, 1] * odds)), 0)
        behind[at] = r
        state[who] = r + emission[at]
        going[who] = True
    return ahead, behind


def evidence(odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, from its words' log-odds: constant, strongest word, expected number, share."""
    p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    n = np.diff(first)
    total = np.concatenate(([0], np.cumsum(p)))
    total = total[first[1:]] - total[first[:-1]]
    top = np.zeros(len(n))
    if len(p):
        top[n > 0] = np.maximum.reduceat(p, first[:-1][n > 0])
    return np.stack((np.ones(len(n)), top, np.log1p(total), total / np.maximum(n, 1)), axis=1)


def fit_field(features: np.ndarray, tags: np.ndarray, steps: int = 60, rate: float = 0.5, ridge: float = 1e-4):
    """Maximise the likelihood of tagged windows (window, word, feature) by Adagrad."""
    weights, moves = np.zeros(BUCKETS), np.zeros((2, 2))
    seen_w, seen_m = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    n, length, _ = features.shape
    first = np.arange(n + 1) * length
    pairs = np.array([[((tags[:, :-1] == a) & (tags[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        emission = weights[features].sum(axis=2).ravel()
        ahead, behind = forward_backward(emission, first, np.exp(moves))
        odds = ahead + behind
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = np.repeat((tags.ravel() - p), features.shape[2])
        g = np.bincount(features.ravel(), weights=slope, minlength=BUCKETS) / n - ridge * weights
        g[0] = 0
        u = np.exp(np.clip(ahead, -50, 50)).reshape(n, length)[:, :-1]
        v = np.exp(np.clip(behind + emission, -50, 50)).reshape(n, length)[:, 1:]
        joint = np.exp(moves)[:, :, None, None] * np.array([[np.ones_like(u), v], [u, u * v]])
        both = (joint / joint.sum(axis=(0, 1))).sum(axis=(2, 3))
        m = (pairs - both) / n - ridge * moves
        seen_w += g * g
        seen_m += m * m
        weights += rate * g / np.sqrt(seen_w)
        moves += 0.1 * rate * m / np.sqrt(seen_m)
    return weights, np.exp(moves)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6_000, label: str = "toxic",
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the field and its calibration on about ``rows`` labelled documents of each class."""
    small_batches(docs.sparkSession)
    known = labelled_texts(docs, labels, label, rows, id_col, text_col).select("text", "label")

    def presence(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros((2, BUCKETS + 1), dtype=np.int64)
        for f in arrays.chunks(frames, "text"):
            _, _, first, features = words_of(f["text"].tolist())
            doc = np.repeat(np.arange(len(f)), np.diff(first) * features.shape[1])
            once = np.unique(doc * BUCKETS + features.ravel())
            y = f["label"].to_numpy()
            for c in (0, 1):
                count[c, :BUCKETS] += np.bincount(once[y[once // BUCKETS] == c] % BUCKETS, minlength=BUCKETS)
                count[c, BUCKETS] += (y == c).sum()
        for c in (0, 1):
            at = np.flatnonzero(count[c])
            yield pd.DataFrame({"label": c, "at": at, "n": count[c, at]})

    found = (known.mapInPandas(presence, "label long, at long, n long").groupBy("label", "at")
             .agg(F.sum("n").alias("n")).toPandas())
    count = np.zeros((2, BUCKETS + 1))
    count[found["label"], found["at"]] = found["n"]
    share = (count[:, :-1] + 0.2) / (count[:, -1:] + 1)
    telling = np.log(share[1] / share[0])
    telling[(count[1, :-1] < 3) | (telling < 2.5)] = 0
    telling[0] = 0

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text"):
            _, _, first, features = words_of(f["text"].tolist())
            strength = telling[features].max(axis=1)
            rows = []
            for toxic, a, b in zip(f["label"].tolist(), first[:-1], first[1:]):
                if a == b:
                    continue
                # The most suspicious word, and the middle one as a plain example.
                for at in {a + int(strength[a:b].argmax()), (a + b) // 2}:
                    near = np.arange(at - WINDOW, at + WINDOW + 1)
                    inside = (near >= a) & (near < b)
                    near = np.clip(near, a, b - 1)
                    x = np.where(inside[:, None], features[near], 0)
                    rows.append((x.astype(np.int32).tobytes(), (inside & (strength[near] > 0) & bool(toxic)).astype(np.int8).tobytes()))
            yield pd.DataFrame(rows, columns=["x", "y"])

    seen = known.mapInPandas(windows, "x binary, y binary").toPandas()
    size = 2 * WINDOW + 1
    x = np.frombuffer(b"".join(seen["x"]), dtype=np.int32).reshape(len(seen), size, len(PREFIXES) + 1)
    y = np.frombuffer(b"".join(seen["y"]), dtype=np.int8).reshape(len(seen), size)
    weights, moves = fit_field(x, y) if len(seen) else (np.zeros(BUCKETS), np.ones((2, 2)))
    weights = weights.astype(np.float32)

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text"):
            _, _, first, features = words_of(f["text"].tolist())
            x = evidence(sum(forward_backward(weights[features].sum(axis=1), first, moves)), first)
            yield pd.DataFrame(x[:, 1:], columns=["top", "number", "share"]).assign(y=f["label"])

    table = known.mapInPandas(judged, "top double, number double, share double, y int").toPandas()
    x = np.column_stack((np.ones(len(table)), table[["top", "number", "share"]]))
    return ToxicityModel(weights, moves, logistic(x, table["y"].to_numpy(dtype=float), class_share(labels, label)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   keep: float = 0.5) -> DataFrame:
    """Score every whole text and mark its toxic spans.

    Returns (id, score, spans): the probability that the document is toxic and the words,
    as offsets in code points, whose own probability is ``keep`` or more.  A text that is
    NULL or has no word gets the score of a text without any toxic word, and no spans.
    """
    small_batches(docs.sparkSession)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text", 2_000_000):
            begin, end, first, features = words_of(f["text"].tolist())
            odds = sum(forward_backward(model.weights[features].sum(axis=1), first, model.moves))
            p = 1 / (1 + np.exp(-np.clip(evidence(odds, first) @ model.scale, -30, 30)))
            spans: list[list] = [[] for _ in range(len(f))]
            hit = np.flatnonzero(odds >= np.log(keep / (1 - keep)))
            for d, a, b, o in zip((np.searchsorted(first, hit, side="right") - 1).tolist(), begin[hit].tolist(),
                                  end[hit].tolist(), odds[hit].tolist()):
                spans[d].append({"start": a, "stop": b, "probability": 1 / (1 + np.exp(-min(o, 30)))})
            yield pd.DataFrame({"id": f["id"], "score": p, "spans": spans})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(score, f"id {dict(docs.dtypes)[id_col]}, score double, spans {SPANS}")
            .withColumnRenamed("id", id_col))


def keep_clean(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below ``limit``."""
    small_batches(docs.sparkSession)

    def score(texts: pd.Series) -> pd.Series:
        out = pd.Series(0.0, index=texts.index)
        for f in arrays.chunks([pd.DataFrame({"text": texts, "at": texts.index})], "text", 500_000):
            _, _, first, features = words_of(f["text"].tolist())
            odds = sum(forward_backward(model.weights[features].sum(axis=1), first, model.moves))
            out[f["at"]] = 1 / (1 + np.exp(-np.clip(evidence(odds, first) @ model.scale, -30, 30)))
        return out

    return docs.where(F.pandas_udf(score, "double")(F.col(text_col)) < limit)
