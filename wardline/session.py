"""Where jobs keep intermediate and output data.

Work folders live under the session's shared checkpoint directory
(``spark.checkpoint.dir``) so every executor can read what another wrote and a
lost executor never takes data with it. Only a local-mode session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, making sure RDD checkpoints use it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors before running"
        )
    folder = tempfile.mkdtemp(prefix="wardline-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/wardline/{purpose}-{uuid.uuid4().hex}"


def free_disk(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and checkpoints that no table needs any more.

    Spark does so only after the driver has collected its garbage. A driver with memory to
    spare seldom does, and the files of one step after another would fill the disks.
    """
    gc.collect()  # tables that Python still holds count as needed
    spark._jvm.System.gc()
