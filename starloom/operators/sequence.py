"""Dense, gap-free sequence ids in a global order, without a single-partition window.

A ``row_number()`` over an unpartitioned window sorts every row in one task.  Here
rows are range-partitioned and sorted on the ordering columns, the sorted layout is
stored so that positions cannot change on a retry, and each partition adds the
row counts of the partitions before it.  The offset table has one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_work_dir


def sequence_ids(df: DataFrame, order_by: Sequence[Column], id_col: str,
                 start: int = 0) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row under ``order_by`` (1, 2, ...).

    ``order_by`` must order the rows totally (end with a unique key); otherwise
    ties are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    order_by = list(order_by)
    ranged = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
              .withColumn("_seq_pid", F.spark_partition_id())
              .withColumn("_seq_pos", F.monotonically_increasing_id()))
    # Fix partition contents and positions: a recomputation after an executor loss
    # could otherwise sample other range bounds and renumber rows.  A compressed table takes
    # a fraction of the space of a checkpoint.
    stored = new_work_dir(spark, "sequence")
    ranged.write.option("compression", "zstd").parquet(stored)
    fixed = spark.read.schema(ranged.schema).parquet(stored)
    counts = fixed.groupBy("_seq_pid").agg(F.count(F.lit(1)).alias("_seq_n"),
                                       F.min("_seq_pos").alias("_seq_first"))
    # One row per partition: the only unpartitioned window, over a bounded table.
    before = Window.orderBy("_seq_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_seq_pid", "_seq_first",
                            F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_base"))
    out = fixed.join(F.broadcast(offsets), "_seq_pid")
    rank = F.col("_seq_base") + (F.col("_seq_pos") - F.col("_seq_first")) + F.lit(1)
    return out.withColumn(id_col, F.lit(start).cast("long") + rank).drop(
        "_seq_pid", "_seq_pos", "_seq_first", "_seq_base")
