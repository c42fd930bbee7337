"""Session settings every job relies on.

Times in the service's data are UTC epoch milliseconds, and every calendar part
(hour, day, ISO week, weekday) is defined in UTC, so jobs pin the session time
zone.  Adaptive query execution re-plans joins and aggregations from runtime
statistics: it turns a small join side into a broadcast only when the measured
size is under the threshold, coalesces small shuffle partitions and splits
skewed ones.  Skew matters here: a single listener or song can carry a large
share of all events.

Logs take some thirty times their Parquet size in a task's memory, so they are
read in small splits, and shuffles start with many partitions, which adaptive
execution joins up to its advisory size, 16 MB as well.  A task then holds the same amount of
data however long the log is.  Settings that the session already has are kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_RUNTIME_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "600",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and make sure adaptive execution is on; returns the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs and progress state live under it, so they outlive one
    application.  Only when the setting is absent does this fall back to the
    context's checkpoint folder or, in a session on one machine, to a folder under
    the session's warehouse directory.  On a cluster that folder may be local to
    the driver, so a missing setting is an error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc is not None and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return warehouse.rstrip("/") + "/_checkpoints"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the session has none (a remote client session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def disk_path(spark: SparkSession, path: str) -> str | None:
    """``path`` without its scheme if it is on a disk (local, or mounted by all executors); None for other stores."""
    if "://" not in path and not path.startswith("file:"):
        sc = _context(spark)
        if sc is None or not sc._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").startswith("file:"):
            return None
        return os.path.abspath(path)
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else None


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; returns it."""
    sc = _context(spark)
    if sc is None:
        return shared_root(spark)
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_root(spark))
    return sc.getCheckpointDir() or shared_root(spark)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's outputs and state inside the shared folder."""
    base = shared_root(spark)
    return "/".join([base, "cadence", *[p.strip("/") for p in parts if p]])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under :func:`work_dir` for one run."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def input_tag(root: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never mix."""
    import hashlib

    norm = os.path.abspath(root) if "://" not in root else root
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
