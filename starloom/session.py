"""Session settings and the shared work folder that jobs write intermediate tables to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the jobs rely on; each is applied only where the session leaves it unset.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starloom",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (the Spark UI stays off)."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming progress there, so that a lost executor never
    loses state.  A session on a single machine may leave it unset; then a folder below
    the warehouse directory serves.  On a cluster that might be a disk of the driver's own,
    so there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/starloom/{purpose}-{uuid.uuid4().hex[:12]}"


def side_by_side(steps: Iterable[Callable[[], object]], at_once: int = 4) -> None:
    """Run independent Spark jobs at the same time, so that small ones don't leave the cluster idle.

    The first failure is raised once the steps that are running have ended.
    """
    with ThreadPoolExecutor(at_once) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()
