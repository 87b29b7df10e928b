"""Secrets in versioned text, found once per distinct content.

Every version of a document is addressed by the SHA-256 of its text.  A ledger holds which
contents were scanned under which version of the rules; only unseen pairs are scanned, and
the findings are joined back to every document that has, or had, that content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.shared import small_batches

RULES_VERSION = "2"
ASSIGNMENT = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
HINT = re.compile("passw|secret|token|api_?key")
BASE_KINDS = ("assign", "access", "hex")
# Kinds in the order that spans with the same start are listed in.  The lower bounds of
# "access" and "hex" only skip runs that are too short anyway.
PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,30}PRIVATE KEY-----"),
    "web_token": re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "host_token": re.compile(r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
    "url_login": re.compile(r"://[^\s/:@]*+:[^\s/:@]++@"),
}
KINDS = ("assign", *PATTERNS)
FINDINGS = "array<struct<kind: string, start: int, stop: int>>"


def find_secrets(text: str) -> list[dict]:
    """All findings of a text as kind, start and stop in code points, by start, then kind."""
    found = []
    if HINT.search(text.lower()):
        found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    for order, pattern in enumerate(PATTERNS.values(), 1):
        found += [(m.start(), order, m.end()) for m in pattern.finditer(text)]
    return [{"kind": KINDS[k], "start": a, "stop": b} for a, k, b in sorted(found)]


def blob_id(text: str | Column) -> Column:
    """The address of a text's content; NULL has that of the empty text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_blobs(docs: DataFrame, ledger: DataFrame | None = None, rules_version: str = RULES_VERSION,
               text_col: str = "text") -> DataFrame:
    """Ledger rows (blob, rules_version, findings) for contents not scanned under these rules.

    Append them to ``ledger`` for the next run.  Equal texts are merged before they are
    shuffled, so each content is scanned once, however many documents share it.
    """
    small_batches(docs.sparkSession)
    blobs = docs.select(blob_id(F.col(text_col)).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == rules_version).select("blob").distinct(), "blob", "left_anti")

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in arrays.chunks(frames, "text"):
            yield pd.DataFrame({"blob": f["blob"], "findings": [find_secrets(t) for t in f["text"]]})

    return (blobs.groupBy("blob").agg(F.first("text").alias("text"))
            .mapInPandas(scan, f"blob string, findings {FINDINGS}")
            .select("blob", F.lit(rules_version).alias("rules_version"), "findings"))


def secrets_by_document(docs: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join the ledger's findings back to all documents: (id, findings).

    Texts that are NULL or empty have an empty list; a content that the ledger does not
    hold under these rules has NULL.
    """
    known = ledger.where(F.col("rules_version") == rules_version).select("blob", "findings")
    return (docs.select(F.col(id_col), blob_id(F.col(text_col)).alias("blob")).join(known, "blob", "left")
            .select(id_col, "findings"))


def of_kinds(findings: str, *kinds: str) -> Column:
    """The findings of some kinds."""
    return F.filter(findings, lambda x: x["kind"].isin(*kinds))


def listed(findings: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """Findings of some kinds as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(
        of_kinds(findings, *kinds),
        lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, ledger: DataFrame, rules_version: str = RULES_VERSION,
                   text_col: str = "text") -> DataFrame:
    """The same rows and columns, each secret in the text replaced by its kind in brackets.

    Overlapping findings are replaced together, under the name of the first.  Texts that
    the ledger has no findings for stay as they are.
    """
    known = ledger.where((F.col("rules_version") == rules_version) & (F.size("findings") > 0)).select(
        F.col("blob").alias("_blob"), F.col("findings").alias("_findings"))
    text = F.col(text_col)

    def step(done: Column, x: Column) -> Column:
        before = F.substring(text, done["at"] + 1, x["start"] - done["at"])
        return F.when(x["start"] >= done["at"], F.struct(
            x["stop"].alias("at"), F.concat(done["out"], before, F.lit("["), x["kind"], F.lit("]")).alias("out"))
        ).otherwise(F.struct(F.greatest(done["at"], x["stop"]).alias("at"), done["out"].alias("out")))

    clean = F.aggregate("_findings", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return (docs.withColumn("_blob", blob_id(text)).join(known, "_blob", "left")
            .withColumn(text_col, F.when(F.col("_findings").isNull(), text).otherwise(clean)).select(*docs.columns))
