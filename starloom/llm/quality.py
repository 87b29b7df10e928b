"""A text quality classifier from trusted examples and unlabelled text.

Positive-unlabelled learning: good documents are known, the rest of the corpus is an
unknown mix.  With the share of good documents in the mix (the class prior) the risk of a
classifier can be estimated without any bad example; keeping its negative part from
falling below zero stops the fit from turning that freedom into overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import bounded_sample, class_share, labelled_texts, logistic, small_batches

FEATURES = ("words", "word_length", "letters", "capitals", "digits", "symbols", "symbol_runs", "bare_symbols",
            "different_words", "different_pairs", "same_as_before", "lines", "different_lines", "line_length")
BINS = 12


@dataclass
class QualityModel:
    """Bin edges per feature, a weight per bin, the intercept and the class prior."""

    edges: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float


def measure(texts: list[str | None]) -> np.ndarray:
    """What a text looks like: one row of ``FEATURES`` per text, all 0 for one without words."""
    codes, starts = arrays.code_points(texts)
    n = len(texts)

    def count(at: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(at, starts)).astype(float)

    def different(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, doc))
        h, d = hashes[order], doc[order]
        new = np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1]))) if len(h) else np.zeros(0, bool)
        return np.bincount(d[new], minlength=n).astype(float)

    space, letter, low = arrays.is_space(codes), arrays.is_letter(codes), arrays.lower(codes)
    digit = (codes >= 48) & (codes <= 57)
    symbol = ~(space | letter | digit)
    of = arrays.span_hasher(low)
    begin, end = arrays.runs(~space)
    doc = np.searchsorted(starts, begin, side="right") - 1
    words, word = count(begin), of(begin, end)
    lettered = np.concatenate(([0], np.cumsum(letter)))
    follows = doc[1:] == doc[:-1]
    left, right = arrays.runs(codes != 10)
    line_doc = np.searchsorted(starts, left, side="right") - 1
    lines = count(left)
    chars = np.maximum(np.diff(starts) - 1, 1)
    per_word, per_line = np.maximum(words, 1), np.maximum(lines, 1)
    return np.stack((
        np.log1p(words), (chars / per_word), count(np.flatnonzero(letter)) / chars,
        count(np.flatnonzero(letter & (low != codes))) / np.maximum(count(np.flatnonzero(letter)), 1),
        count(np.flatnonzero(digit)) / chars, count(np.flatnonzero(symbol)) / chars,
        count(np.flatnonzero(symbol[1:] & (codes[1:] == codes[:-1]))) / per_word,
        count(begin[lettered[end] == lettered[begin]]) / per_word,
        different(word, doc) / per_word,
        different(arrays.mix(word[:-1]) + word[1:], doc[:-1]) / per_word if len(word) else words,
        count(begin[1:][follows & (word[1:] == word[:-1])]) / per_word if len(word) else words,
        np.log1p(lines), different(of(left, right), line_doc) / per_line, np.log1p(chars / per_line),
    ), axis=1) * (words > 0)[:, None]


def binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The number of each value's bin, counted through all features."""
    return np.stack([np.searchsorted(edges[:, k], x[:, k]) + k * (BINS + 1) for k in range(x.shape[1])], axis=1)


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 400,
                            rate: float = 0.05, ridge: float = 1e-3) -> QualityModel:
    """Minimise the non-negative risk of a logistic classifier over binned features by Adam."""
    edges = np.quantile(np.vstack((good, mixed)), np.linspace(0, 1, BINS + 2)[1:-1], axis=0)
    size = len(FEATURES) * (BINS + 1)

    def table(x: np.ndarray) -> np.ndarray:
        out = np.zeros((len(x), size + 1), dtype=np.float32)
        np.put_along_axis(out, binned(x, edges), 1, axis=1)
        out[:, -1] = 1
        return out

    p, u = table(good), table(mixed)
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    decay = np.append(np.full(size, ridge), 0)
    for t in range(1, steps + 1):
        at_p, at_u = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        # Losses log(1 + exp(-z)) for good and log(1 + exp(z)) for bad; slopes p - 1 and p.
        missed = prior * ((at_p - 1) @ p) / len(p)
        bad = (at_u @ u) / len(u) - prior * (at_p @ p) / len(p)
        risk = -np.log1p(-np.minimum(at_u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(at_p, 1 - 1e-9)).mean()
        slope = (missed + bad if risk >= 0 else -bad) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-9)
    return QualityModel(edges, w[:-1], float(w[-1]), prior)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 10_000, prior: float | None = None,
                label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on about ``rows`` trusted documents and as many unlabelled ones at most.

    Only documents labelled 1 serve as examples.  The class prior is the share of 1 among
    all labels, unless it is given.  Documents labelled 0, if there are any, only put the
    finished classifier's scores on the scale of probabilities.
    """
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text"):
            yield pd.DataFrame({"label": f["label"], "x": list(measure(f["text"].tolist()))})

    small_batches(docs.sparkSession)
    prior = class_share(labels, label) if prior is None else prior
    corpus = bounded_sample(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", rows)
    seen = (labelled_texts(docs, labels, label, rows, id_col, text_col).select("text", "label")
            .unionByName(corpus.select("text", F.lit(-1).alias("label")))
            .mapInPandas(describe, "label int, x array<double>").toPandas())
    y, x = seen["label"].to_numpy(), np.array(seen["x"].tolist()).reshape(-1, len(FEATURES))
    if not (y == 1).any():
        return QualityModel(np.zeros((BINS, len(FEATURES))), np.zeros(len(FEATURES) * (BINS + 1)),
                            float(np.log(prior / (1 - prior))), prior)
    model = fit_positive_unlabelled(x[y == 1], x[y == -1], prior)
    if (y == 0).any():
        z = model.weights[binned(x[y >= 0], model.edges)].sum(axis=1) + model.intercept
        shift, stretch = logistic(np.column_stack((np.ones(len(z)), z)), y[y >= 0].astype(float), prior)
        model.weights, model.intercept = model.weights * stretch, float(shift + stretch * model.intercept)
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: (id, score), the probability that the document is good.

    A text that is NULL, empty or blank is scored as one whose measures are all 0.
    """
    small_batches(docs.sparkSession)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text"):
            z = model.weights[binned(measure(f["text"].tolist()), model.edges)].sum(axis=1) + model.intercept
            yield pd.DataFrame({"id": f["id"], "score": 1 / (1 + np.exp(-z))})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(score, f"id {dict(docs.dtypes)[id_col]}, score double").withColumnRenamed("id", id_col))
