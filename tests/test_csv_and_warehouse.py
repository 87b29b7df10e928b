"""Raw-file parsing against Python's csv module, pipe CSV round trips and warehouse runs."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from starloom import jobs
from starloom.schemas import CUSTOMER
from starloom.sources.tables import latest_run, pipe_csv_writer, publish, read_pipe_csv
from tests.conftest import data_root


def python_fields(body: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(body, newline=""), escapechar="\\", doublequote=False))


def test_pipe_csv_keeps_nulls_spaces_and_microseconds(spark, scratch):
    # Made-up customer rows with awkward text.
    rows = [("1", None, "", " x ", None, "f"), ("2", 'q"|\\,\nz', "é漢", "\r", None, "g"),
            ("3", "\\N", "\\\\N", "\\", None, "\\N")]
    df = spark.createDataFrame(rows, "customer_id string, customer_name string, "
                                     "customer_email string, customer_phone string, "
                                     "extracted_at timestamp_ntz, source_file string")
    df = df.withColumn("extracted_at", F.lit("2024-01-02 03:04:05.123456").cast("timestamp_ntz"))
    publish(df, scratch, pipe_csv_writer)
    publish(df.limit(1), scratch, pipe_csv_writer)
    back = read_pipe_csv(spark, latest_run(spark, scratch), CUSTOMER.raw_schema())
    assert back.count() == 1
    publish(df, scratch, pipe_csv_writer)
    back = read_pipe_csv(spark, latest_run(spark, scratch), CUSTOMER.raw_schema())
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


TOKENS = {"", "nan", "NaN", "-nan", "-NaN", "NA", "<NA>", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA",
          "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def test_feed_ingest_and_malformed_match_brute_force(spark, scratch):
    root = f"{data_root()}/sf0.1"
    files = jobs.read_feed_files(spark, root)
    got = {(r.file_id, r.record_no, r.column_name): r.value
           for r in jobs.feed_ingest(spark, root, out=scratch).collect()}
    expected, bad = {}, set()
    for f in files.collect():
        rows = python_fields(f.body)
        header = rows[0]
        stamp = f.extracted_at.strftime("%Y-%m-%d %H:%M:%S")
        for n, row in enumerate(rows[1:], start=1):
            if len(row) != len(header):
                bad.add((f.file_id, n, len(row), len(header)))
            for i, name in enumerate(header):
                v = row[i].replace("\n", " ") if i < len(row) else None
                expected[(f.file_id, n, name)] = None if v in TOKENS else v
            expected[(f.file_id, n, "dw_created_date")] = stamp
    assert got == expected
    found = {tuple(r) for r in jobs.malformed_records(spark, root).collect()}
    assert found == bad


def test_raw_files_to_staging_accounts_for_every_record(spark, scratch):
    root = f"{data_root()}/sf0.1"
    report = jobs.raw_files_to_staging(spark, root, out=scratch).collect()
    files = {r.file_id: r.body for r in jobs.read_feed_files(spark, root).collect()}
    assert len(report) == len(files)
    for r in report:
        rows = python_fields(files[r.file_id])
        distinct = {tuple(x) for x in rows[1:]}
        assert r.records == len(rows) - 1
        assert r.staged + r.set_aside <= len(distinct)
        assert r.staged + r.set_aside >= 1


def test_uuid_ids_have_the_uuid_form_and_are_unique(spark):
    import re
    rows = jobs.payment_method_uuid_ids(spark, f"{data_root()}/sf0.01").collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}-(.*)$",
                         re.S)
    assert rows and len({r.payment_method_id for r in rows}) == len(rows)
    for r in rows:
        m = pattern.match(r.payment_method_id)
        assert m and m.group(1) == r.payment_method
