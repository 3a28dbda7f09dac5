"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at run time and splits skewed partitions; scan splits and shuffle
# partitions aim at about 256 MB each, which fits executor memory without
# spilling; the UI stays off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "starmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings that hold only within the block; the former ones return after it."""
    former = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in former.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep the tables and checkpoints they write.

    It is the folder given to ``SparkContext.setCheckpointDir`` or else the
    cluster's ``spark.checkpoint.dir``.  A local session without either uses its
    warehouse folder, which is then also the checkpoint folder; on a cluster,
    where that may be a folder of one machine, one of the two must be set.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    chosen = sc.getCheckpointDir()
    if chosen and not (root and posixpath.basename(root.rstrip("/")) in chosen):
        # Spark keeps its checkpoints in a folder of its own below the one that was set.
        root = posixpath.dirname(chosen.rstrip("/"))
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse.rstrip("/"), "starmart-work")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(posixpath.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`."""
    return posixpath.join(work_root(spark), "starmart", *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below :func:`work_root` for one run of a job."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")
