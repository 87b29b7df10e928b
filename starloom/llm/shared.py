"""Helpers of several text operators: stored intermediate tables, components, samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_work_dir


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Have Spark hand Python workers about 8 MB of rows at a time, unless the session says otherwise.

    A worker holds its batch several times over, as Arrow data and as Python strings, and
    Spark's own bound of 64 MB would make that most of an executor's memory.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "8m")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost executor
    costs only its own tasks, and nothing above the table runs twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as edges (a, b).

    Returns (node, component) for every node that has an edge to another one; the
    component is its smallest node.  Alternates two steps that hang neighbours onto
    smaller nodes until each component is a star, which takes few rounds even for long
    chains.  Minima are combined before the shuffle, so a node with very many edges does
    not gather them in one task.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return (df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = stored(tidy(edges), "components")
    before, after = None, state(now)
    while before != after:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = tidy(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("e")).select("e.*")
        now = stored(tidy(small), "components")
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def remainder(column: str, divisor: int):
    """A fixed split of the documents: the CRC-32 of the id's text, modulo ``divisor``."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by the hash of ``key``; all of a smaller table.

    Only for rows that a model is fitted on: the bound keeps what reaches the driver
    constant, whatever the size of the corpus.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * rows / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with their 0/1 label as (id, text, label): about ``rows`` of each class at most.

    The ids are a bounded sample, so they are broadcast and the texts stay where they are.
    Repeated or contradictory labels of an id count once, as 1 if any is 1.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)").groupBy("id").agg(F.max("label").alias("label"))
    chosen = bounded_sample(known.where("label = 1"), "id", rows).unionByName(
        bounded_sample(known.where("label = 0"), "id", rows))
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")


def class_share(labels: DataFrame, label: str) -> float:
    """The share of 1 among all 0/1 labels, kept off 0 and 1; 0.5 without labels."""
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    return 0.5 if share is None else min(max(share, 0.001), 0.999)


def logistic(x: np.ndarray, y: np.ndarray, share: float, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; the first column of ``x`` is 1.

    The classes may have been sampled apart: ``share`` is the true share of 1, to which the
    intercept is moved.
    """
    w = np.zeros(x.shape[1])
    if 0 < y.sum() < len(y):
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
        w[0] -= np.log(y.mean() / (1 - y.mean()))
    w[0] += np.log(share / (1 - share))
    return w


BITS = 1 << 26  # 8 MB, whatever the number of keys


def marks(places: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the places of all rows, numbers from 0 to BITS - 1, are set."""
    at = places.select((F.col(places.columns[0]) + 1).alias("at"))
    parts = (at.groupBy(F.expr("bitmap_bucket_number(at)").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(at))").alias("bits")).collect())
    bitmap = np.zeros(BITS // 8, dtype=np.uint8)
    for row in parts:
        bitmap[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap


def marked(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places are set in a bitmap of :func:`marks`."""
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def without_strangers(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` is surely not among ``keys``, ahead of a join with them.

    The keys are marked in a bitmap of fixed size.  Other rows may pass by chance, so the
    join decides; the rows dropped here need not be shuffled for it.
    """
    place = F.pmod(F.xxhash64(column), F.lit(BITS))
    bitmap = marks(keys.select(place))

    def known(at: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap, at.to_numpy()))

    return df.where(F.pandas_udf(known, "boolean")(place))
