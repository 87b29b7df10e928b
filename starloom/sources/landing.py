"""Reading a landing folder of raw CSV extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import EXTRACTED_AT


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file ``feed/yyyy-mm-dd/name.csv`` below a folder, with its whole text.

    The rows have the columns of the raw files table; ``extracted_at`` is the start of the
    folder's day.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    name = F.regexp_extract("_metadata.file_path", r"([^/]+/\d{4}-\d{2}-\d{2}/[^/]+)$", 1)
    part = F.split(name, "/")
    return files.select(
        F.xxhash64(name).alias("file_id"), part[0].alias("feed"), name.alias("file_name"),
        F.try_to_date(part[1]).cast("timestamp_ntz").alias(EXTRACTED_AT),
        F.col("value").alias("body")).where(F.col("file_name") != "")
