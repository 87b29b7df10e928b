"""Cleaning raw extract files continuously as they land.

Each micro-batch of newly landed files is parsed and cleaned like the batch job and
written once: its cleaned cells and one pipe CSV output per feed go to a fresh
folder, which is then appended to the epoch log.  A replayed micro-batch that is
already in the log is skipped; folders not in the log (a failed attempt) are never
read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.ingest import DW_CREATED, cleaned_fields, cleaned_records, feed_columns, wide_records
from starloom.schemas import FEED_FILES_SCHEMA
from starloom.sources.tables import pipe_csv_writer, read_if_there

EPOCH_LOG = "_epochs"


def _logged(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_there(spark, f"{root}/{EPOCH_LOG}")


def _ingest_epoch(batch: DataFrame, epoch: int, root: str, loaded_at=None) -> None:
    spark = batch.sparkSession
    log = _logged(spark, root)
    if log is not None and log.where(F.col("epoch") == epoch).limit(1).count() > 0:
        return
    path = f"{root}/epoch={epoch:09d}-{uuid.uuid4().hex[:8]}"
    files = batch.persist()
    cleaned_fields(files, loaded_at).write.parquet(f"{path}/cells")
    recs = cleaned_records(files, loaded_at)
    for feed in [r[0] for r in files.select("feed").distinct().collect()]:
        cols = feed_columns(recs, feed)
        wide = wide_records(recs.where(F.col("feed") == feed), cols).select(*cols, DW_CREATED)
        pipe_csv_writer(wide, f"{path}/csv/{feed}")
    files.unpersist()
    spark.createDataFrame([(epoch, path)], "epoch long, path string").coalesce(1).write.mode(
        "append").parquet(f"{root}/{EPOCH_LOG}")


def ingest_files_stream(spark: SparkSession, folder: str, root: str, glob: str | None = None,
                        max_files: int | None = None, loaded_at=None) -> DataFrame:
    """Ingest every file that has landed in ``folder``; return all cleaned cells so far."""
    reader = spark.readStream.schema(FEED_FILES_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    source = reader.parquet(folder)
    query = (source.writeStream
             .foreachBatch(lambda df, epoch: _ingest_epoch(df, epoch, f"{root}/out", loaded_at))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ingested_cells(spark, f"{root}/out")


def ingested_cells(spark: SparkSession, out: str) -> DataFrame:
    """Cleaned cells of every completed epoch."""
    log = _logged(spark, out)
    schema = "file_id bigint, record_no int, column_name string, value string"
    if log is None:
        return spark.createDataFrame([], schema)
    paths = [f"{r[0]}/cells" for r in log.select("path").distinct().collect()]
    return spark.read.schema(schema).parquet(*paths)
