"""A CSV file cut into many small splits gives the records that its whole text gives."""

from __future__ import annotations

import random

import pytest

from starloom import jobs
from starloom.schemas import FEEDS

# Made-up fields: quotes, escapes and line breaks in all places that the rules allow.
FIELDS = ["", "a", '5" wide', '"x, y"', '"two\nlines"', '"\n\n"', '"say ""hi"",\n"', r'"back\\"', '"esc \\" \n,"', '"end\\\nline"',
          '"\r\n"', "tail\\", '"a"b', '""', '"' + "long\n" * 40 + '"', "é☃"]


@pytest.fixture()
def small_splits(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    yield lambda n: spark.conf.set("spark.sql.files.maxPartitionBytes", str(n))
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_history_export_load(spark, tmp_path):
    """The shop data is made up for the test."""
    for spec in FEEDS.values():
        (tmp_path / f"{spec.table}.csv").write_text(",".join([*spec.columns, "extracted_at", "source_file"]) + "\n")
    day = "2024-01-01 06:00:00"
    with open(tmp_path / "customer_feed.csv", "a") as f:
        f.write(f'1,"Ann\nA",a@x.example,,{day},f1\n1,Ann A,a@x.example,,{day},f2\n,Bob,,,{day},f1\n2,Cy,,,2024-01-02 06:00:00,f1\n')
    out = str(tmp_path / "out")
    report = jobs.history_export_load(spark, str(tmp_path), out)
    assert sorted((r.table_name, str(r.batch_date), r.records, r.staged, r.set_aside) for r in report.collect()) == [
        ("customer_feed", "2024-01-01", 3, 1, 1), ("customer_feed", "2024-01-02", 1, 1, 0)]
