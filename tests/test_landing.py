"""A landing folder of CSV files is loaded day by day, repeats across files counted once."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from starloom import jobs
from starloom.schemas import FEED_FILES_SCHEMA

CUSTOMER = "customer_id,customer_name,customer_email,customer_phone\n"
ORDER = "order_id,order_customer_id,order_total_price,order_date,order_payment_method\n"


def land(folder: Path, name: str, text: str) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_landing_folder_load(spark, tmp_path):
    """The shop data is made up for the test."""
    folder, out = tmp_path / "landing", str(tmp_path / "out")
    land(folder, "customer/2024-01-01/a.csv", CUSTOMER + '007,"Ann ""A"", B",a@x.example,1\r\n8,5" wide,,')
    land(folder, "customer/2024-01-01/b.csv", CUSTOMER + '007,"Ann \\"A\\", B",a@x.example,1\n9,"two\nlines",nan,2\n')
    land(folder, "order/2024-01-01/a.csv", ORDER + "S1,007,5.00,1/2/2024,paypal\nS2,8,x,1/2/2024,paypal\n")
    land(folder, "order/2024-01-01/b.csv", ORDER)
    land(folder, "other/2024-01-01/a.csv", "a,b\n1,2\n")
    counts = {r.table_name: r.row_count for r in jobs.landing_folder_load(spark, str(folder), out).collect()}
    assert (counts["customer_dim"], counts["order_fact"], counts["payment_method_dim"]) == (3, 1, 1)
    assert counts["inventory_fact"] == 0 and len(counts) == 9

    land(folder, "customer/2024-01-02/a.csv", CUSTOMER + "8,renamed,,\n")
    counts = {r.table_name: r.row_count for r in jobs.landing_folder_load(spark, str(folder), out).collect()}
    assert (counts["customer_dim"], counts["order_fact"]) == (4, 1)

    # A file that comes late for a loaded day: the order keeps its place before the renaming.
    land(folder, "order/2024-01-01/late.csv", ORDER + "S3,8,7.00,1/1/2024,paypal\nS4,9,1,1/1/2024,\"never closed\n")
    counts = {r.table_name: r.row_count for r in jobs.landing_folder_load(spark, str(folder), out).collect()}
    assert (counts["customer_dim"], counts["order_fact"], counts["payment_method_dim"]) == (4, 3, 2)


def test_landing_stream_reads_a_table_of_several_files(spark, tmp_path):
    """The shop data is made up for the test."""
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "customer", "c.csv", day, CUSTOMER + "7,Ann,,\n8,Bob,,\n"), (2, "order", "o.csv", day, ORDER + "S1,7,5.00,1/1/2024,paypal\n")]
    spark.createDataFrame(rows, FEED_FILES_SCHEMA).repartition(2).write.parquet(str(tmp_path / "landing_files.parquet"))
    totals = jobs.landing_stream_totals(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(totals.collect()) == [("7", "Ann", 5.0), ("8", "Bob", None)]
