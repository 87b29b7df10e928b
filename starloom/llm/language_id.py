"""Language identification of mixed-language text, word by word.

Script ranges narrow the candidate languages of each word.  A Viterbi pass over the
words' scores, with a penalty for each switch of language, labels the spans of a text;
the language with most letters in them is that of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import small_batches

UNKNOWN = "und"
# First and last code point of the scripts told apart, by the Unicode block tables.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
BUCKETS = 1 << 16
ORDERS = (2, 4)  # letters per n-gram, word edges included
SWITCH = 12.0  # log-probability that a change of language costs
SPANS = "array<struct<start: int, stop: int, lang: string>>"


@dataclass
class LanguageModel:
    """Log-probabilities of hashed letter n-grams (bucket, language) and usable scripts."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray  # (script, language): whether the language is written in it
    prior: np.ndarray


def script_of(codes: np.ndarray) -> np.ndarray:
    """The number of each code point's script; 0 for letters of none of ``SCRIPTS``."""
    out = np.zeros(len(codes), dtype=np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for low, high in ranges:
            if k == 1 or len(codes) and codes.max() >= low:
                out[(codes >= low) & (codes <= high)] = k
    return out


@dataclass
class Words:
    """The words (runs of letters of one script) of a batch of texts."""

    begin: np.ndarray  # offset in its text, in code points
    size: np.ndarray
    script: np.ndarray
    first: np.ndarray  # offset of each text's first word, and the end
    distinct: np.ndarray  # for each word, the number of its spelling
    at: np.ndarray  # offsets of the spellings in ``grams``
    grams: list[np.ndarray]  # buckets of the n-grams that start at each letter, per order


def words_of(texts: list[str | None]) -> Words:
    """Find the words of a batch, and the n-grams of each different one."""
    codes, starts = arrays.code_points(texts)
    kind = np.where(arrays.is_letter(codes), script_of(codes) + np.uint8(1), np.uint8(0))
    edge = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    edge = np.concatenate(([0], edge, [len(codes)])) if len(codes) else edge
    begin, end = edge[:-1], edge[1:]
    keep = kind[begin] > 0
    begin, end = begin[keep], end[keep]
    first = np.searchsorted(begin, starts)
    low = arrays.lower(codes)
    _, example, distinct = np.unique(arrays.span_hasher(low)(begin, end), return_index=True, return_inverse=True)
    # The letters of all spellings in a row, each spelling between two zeros.
    size = (end - begin)[example] + 2
    at = np.concatenate(([0], np.cumsum(size)))
    source = np.arange(at[-1]) + np.repeat(begin[example] - at[:-1] - 1, size)
    flat = low[np.clip(source, 0, len(low) - 1)]
    flat[at[:-1]] = 0
    flat[at[1:] - 1] = 0
    left = np.repeat(at[1:], size) - np.arange(at[-1])
    grams = []
    for n in ORDERS:
        h = np.full(len(flat), n, dtype=np.uint32)
        for j in range(n):
            h[: len(flat) - j] ^= flat[j:]
            h *= np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        grams.append(np.where(left >= n, h & np.uint32(BUCKETS - 1), np.uint32(BUCKETS)))
    return Words(begin - np.repeat(starts[:-1], np.diff(first)), end - begin, kind[begin] - 1, first, distinct, at, grams)


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", key: str = "doc_id",
                  rows: int = 10_000) -> LanguageModel:
    """Learn n-gram probabilities from about ``rows`` texts of each language at most.

    A language with fewer texts is learned from all of them, however large the others are.
    """
    small_batches(docs.sparkSession)
    known = docs.select(key, F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    texts = known.groupBy("lang").agg(F.count("*").alias("texts")).toPandas().sort_values("lang")
    languages = texts["lang"].tolist()
    known_rows = texts["texts"].to_numpy(dtype=float)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple[str, str], np.ndarray] = {}
        for f in arrays.chunks(frames, "text"):
            for lang, part in f.groupby("lang"):
                w = words_of(part["text"].tolist())
                often = np.repeat(np.bincount(w.distinct, minlength=len(w.at) - 1), np.diff(w.at))
                grams = sum(np.bincount(g, weights=often, minlength=BUCKETS + 1) for g in w.grams)
                for what, found in (("gram", grams[:BUCKETS]),
                                    ("script", np.bincount(w.script, weights=w.size, minlength=len(SCRIPTS) + 1))):
                    total[what, lang] = total.get((what, lang), 0) + found
        for (what, lang), found in total.items():
            at = np.flatnonzero(found)
            yield pd.DataFrame({"what": what, "lang": lang, "at": at, "n": found[at].astype(np.int64)})

    # Only languages with more texts than the bound are thinned out.
    large = {lang: int(1_000_000 * rows / n) for lang, n in zip(languages, known_rows) if n > rows}
    if large:
        share = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        known = known.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < F.coalesce(share[F.col("lang")], F.lit(1_000_000)))
    counts = (known.select("text", "lang")
              .mapInPandas(count, "what string, lang string, at long, n long")
              .groupBy("what", "lang", "at").agg(F.sum("n").alias("n")).toPandas())

    def table(what: str, size: int) -> np.ndarray:
        part = counts[counts["what"] == what]
        out = np.zeros((size, len(languages)))
        out[part["at"].to_numpy(dtype=np.int64), np.searchsorted(languages, part["lang"])] = part["n"]
        return out

    grams, scripts = table("gram", BUCKETS), table("script", len(SCRIPTS) + 1)
    scores = np.log((grams + 0.1) / (grams.sum(axis=0) + 0.1 * BUCKETS)) if languages else grams
    usual = scripts >= 0.01 * scripts.sum(axis=0, initial=1)
    return LanguageModel(languages, np.vstack((scores, np.zeros((1, len(languages))))).astype(np.float32),
                         usual, np.log((known_rows + 1) / (known_rows + 1).sum()) if languages else known_rows)


def label_words(scores: np.ndarray, first: np.ndarray, prior: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of every word: Viterbi over all texts of a batch side by side."""
    n_lang, texts = scores.shape[1], len(first) - 1
    best = np.tile(prior.astype(np.float32), (texts, 1))
    back = np.zeros(len(scores), dtype=np.int64)  # the language before, had there been a change
    kept = np.ones(scores.shape, dtype=bool)
    steps = list(arrays.in_step(first))
    for t, (who, at) in enumerate(steps):
        v = best.take(who, axis=0)
        if t:
            back[at] = v.argmax(axis=1)
            change = v.max(axis=1)[:, None] - np.float32(switch)
            kept[at] = v >= change
            np.maximum(v, change, out=v)
        v += scores.take(at, axis=0)
        best[who] = v
    state = best.argmax(axis=1)
    out = np.zeros(len(scores), dtype=np.int64)
    for who, at in reversed(steps):
        now = state[who]
        out[at] = now
        state[who] = np.where(kept[at, now], now, back[at])
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every whole text with its language and the spans of each language in it.

    Returns (id, lang_pred, score, spans).  ``spans`` are stretches of one language as
    offsets in code points.  ``lang_pred`` is the language with most letters (the first
    by name in a tie); ``score`` is its share of the letters times its probability over
    the whole text.  A text that is NULL or has no letter gets ``und``, 0 and no spans;
    so does every text when the model knows no language.
    """
    small_batches(docs.sparkSession)
    languages = np.array([*model.languages, UNKNOWN], dtype=object)
    unwritten = np.where(model.scripts | ~model.scripts.any(axis=1, keepdims=True), 0, -1e4).astype(np.float32)

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text", 2_000_000):
            w = words_of(f["text"].tolist())
            begin, size, first = w.begin, w.size, w.first
            texts, n_lang = len(f), len(model.languages)
            lang, score = np.full(texts, n_lang), np.zeros(texts)
            spans: list[list] = [[] for _ in range(texts)]
            if len(begin) and n_lang:
                each = sum(model.scores.take(g, axis=0) for g in w.grams)
                scores = np.add.reduceat(each, w.at[:-1], axis=0)[w.distinct] + unwritten[w.script]
                chosen = label_words(scores, first, model.prior)
                doc = np.repeat(np.arange(texts), np.diff(first))
                letters = np.bincount(doc * n_lang + chosen, weights=size, minlength=texts * n_lang).reshape(texts, n_lang)
                some = letters.sum(axis=1) > 0
                lang[some] = letters[some].argmax(axis=1)
                total = model.prior + np.array([np.bincount(doc, weights=scores[:, k], minlength=texts) for k in range(n_lang)]).T
                total = np.exp(total - total.max(axis=1, keepdims=True))
                won = lang[some][:, None]
                score[some] = (np.take_along_axis(letters[some], won, 1) / letters[some].sum(axis=1, keepdims=True)
                               * np.maximum(np.take_along_axis(total[some], won, 1) / total[some].sum(axis=1, keepdims=True), 0.5))[:, 0]
                cut = np.flatnonzero(np.concatenate(([True], (np.diff(doc) > 0) | (np.diff(chosen) != 0))))
                last = np.append(cut[1:], len(doc)) - 1
                for d, a, b, k in zip(doc[cut].tolist(), begin[cut].tolist(), (begin + size)[last].tolist(), chosen[cut].tolist()):
                    spans[d].append({"start": a, "stop": b, "lang": model.languages[k]})
            yield pd.DataFrame({"id": f["id"], "lang_pred": languages[lang], "score": score, "spans": spans})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(label, f"id {dict(docs.dtypes)[id_col]}, lang_pred string, score double, spans {SPANS}")
            .withColumnRenamed("id", id_col))
