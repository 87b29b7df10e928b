"""Ready-made corpus jobs: each takes ``(spark, data_folder)`` and returns its whole result.

They read ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) from the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (decontamination, fingerprints, importance, jaccard_join, language_id, main_text, pieces, quality,
                          secrets, substring_dedup, toxicity, url_filter, vector_codes)
from starloom.llm.shared import remainder
from starloom.operators.skew import split_left_join

MODEL = "piece_bpe_32k.model"
ALLOW = ("org/", "com/fr/")
BLOCK = ("example.org/es/", "example.org/en/1", "com/de/")
LIKELY = 0.3  # score from which on a label of 1 is predicted


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model_path() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the known ones."""
    docs = table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by 85 % similarity of their four-word shingles."""
    return jaccard_join.ngram_jaccard_join(table(spark, folder, "documents"), size=4, percent=85)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edit replaces the last third of a text by the start of the next document, so the
    likeness shows what a fingerprint still tells after a change of known size.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprints.fingerprint("text"))
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    both = fingerprints.with_next(docs, ["text", "fingerprint"]).select(
        "doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    return (both.withColumn("edited_fingerprint", fingerprints.fingerprint("edited"))
            .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                    F.lower(F.hex("fingerprint")).alias("fingerprint"),
                    F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
                    fingerprints.similarity("fingerprint", "edited_fingerprint").alias("near_edited"),
                    fingerprints.similarity("fingerprint", "next_fingerprint").alias("near_next")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the basic ones and all spans."""
    docs = table(spark, folder, "documents")
    found = secrets.secrets_by_document(docs, secrets.scan_blobs(docs))
    count = [F.size(secrets.of_kinds("findings", kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *count, F.sha2(secrets.listed("findings", secrets.BASE_KINDS).cast("binary"), 256).alias("base_sha256"),
                        secrets.listed("findings").alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(remainder("doc_id", 4) != 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages")
    return main_text.extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page").select(
        "page.page_id", "page.url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in whatever order."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"),
                                             short_items=True)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(remainder("doc_id", 5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, by rule or by path template."""
    return url_filter.judge_urls(table(spark, folder, "pages"), ALLOW, BLOCK)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids, and the text decoded from them."""
    path = piece_model_path()
    return pieces.decode_pieces(pieces.encode_pieces(table(spark, folder, "documents"), path), path)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that is most like the benchmark texts, drawn by weight."""
    drawn = importance.importance_resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur more than once."""
    left = substring_dedup.remove_repeats(table(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook entries, with the error that this makes, per label too."""
    vectors = table(spark, folder, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    coded = vector_codes.encode_vectors(vectors, books, carry=("label",)).withColumn(
        "kind", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    errors = coded.groupBy(F.col("kind").alias("of_kind")).agg(F.sum("error").alias("label_error"))
    return split_left_join(coded, errors, "kind", "of_kind").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(None if books is None else books.digest()).cast("string").alias("codebooks_sha256"))
