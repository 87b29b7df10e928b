"""Published table outputs: each write goes to a new run folder, never over old data.

A run folder becomes visible only after its data is complete, by appending one row
to the table's run log.  Readers take the latest logged run, so a replacement is
atomic, a failed write is simply repeated, and no earlier output is ever deleted
(removing old runs is left to the storage retention policy).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_LOG = "_runs"

# CSV settings for an exact text round trip: pipe separator, header, every field
# quoted, quotes doubled, NULL written as \N (so it differs from ""), spaces kept.  Text that
# starts with a backslash is written with a second one before it, so \N itself survives.
PIPE_CSV_WRITE = {
    "sep": "|", "header": "true", "quoteAll": "true", "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "lineSep": "\n", "encoding": "UTF-8",
}
PIPE_CSV_READ = {
    "sep": "|", "header": "true", "escape": '"', "nullValue": "\\N", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "encoding": "UTF-8", "mode": "FAILFAST",
}


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def publish(df: DataFrame, root: str, write: Callable[[DataFrame, str], None],
            run_id: str | None = None, note: str = "") -> str:
    """Write ``df`` into a new run folder under ``root`` and log it as the latest run."""
    run_id = run_id or new_run_id()
    path = f"{root.rstrip('/')}/run={run_id}"
    write(df, path)
    spark = df.sparkSession
    log = spark.createDataFrame(
        [(run_id, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)],
        "run_id string, path string, published_at timestamp_ntz, note string")
    log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{RUN_LOG}")
    return path


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet log, or None if nothing was logged yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest published run under ``root``, or None if there is none."""
    log = read_if_there(spark, f"{root.rstrip('/')}/{RUN_LOG}")
    if log is None:
        return None
    row = log.orderBy(F.desc("published_at"), F.desc("run_id")).select("path").first()
    return row[0] if row else None


def parquet_writer(partition_by: list[str] | None = None):
    def write(df: DataFrame, path: str) -> None:
        df.write.partitionBy(*partition_by or []).parquet(path)
    return write


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(c)).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])


def pipe_csv_writer(df: DataFrame, path: str) -> None:
    marked = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.options(**PIPE_CSV_WRITE).csv(path)


def read_pipe_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read pipe CSV written by :func:`pipe_csv_writer` against a declared schema."""
    read = spark.read.schema(schema).options(**PIPE_CSV_READ).csv(path)
    return _texts(read, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def read_latest_parquet(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    path = latest_run(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
