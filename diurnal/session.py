"""Session helpers: the shared work folder and fresh output locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, intermediate tables and default job outputs go there. The
    setting must name storage every executor can reach; it is read from
    the session and never invented here.
    """
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_SETTING} is not set: name a folder on shared storage for checkpoints and job outputs"
    )


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing location under the work folder."""
    return f"{work_dir(spark)}/diurnal/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))
