"""Work folders live under the session's shared checkpoint directory."""

from __future__ import annotations

import re
import time

from wardline.session import checkpoint_root, free_disk, new_work_dir


def test_work_dirs_are_unique_and_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def _stored_shuffles(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return set(re.findall(r"shuffle_\d+_", blocks.mkString(" ")))


def test_shuffle_files_of_finished_steps_are_deleted(spark):
    before = _stored_shuffles(spark)
    kept = spark.range(1000).repartition(4, "id")
    kept.count()
    made = _stored_shuffles(spark) - before
    del kept
    until = time.time() + 20  # Spark deletes them a little later
    while made & _stored_shuffles(spark) and time.time() < until:
        free_disk(spark)
        time.sleep(0.2)
    assert made and not made & _stored_shuffles(spark)
