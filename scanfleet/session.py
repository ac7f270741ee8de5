"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs depend on: all timestamps and day/week buckets are UTC; a
# JSON object with a repeated key keeps its last value instead of failing to
# parse; and adaptive execution stays on, because joins of links to the catalog
# on a catalog id or triple that a large share of links carry rely on its
# runtime broadcast choice and its splitting of skewed join partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    with no such setting gets a fresh private folder, so that tests and
    single-machine runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running this job"
        )
    folder = tempfile.mkdtemp(prefix="scanfleet-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/scanfleet-work/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
    return path


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the plan a single
    time (a reliable checkpoint of an unpersisted plan computes it twice) and
    the result is columnar, so later reads prune columns.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name) + "/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
