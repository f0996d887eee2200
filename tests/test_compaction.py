"""Merging files keeps every row and leaves nothing to do."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.schemas import RAW_SCHEMA
from wardline.session import new_work_dir
from wardline.sources import compaction
from wardline.sources.folders import folder_size, subfolders
from wardline.sources.versions import Draft, current_version, published_tables
from tests.conftest import normalize


@pytest.fixture
def raw(spark):
    loads = [dt.datetime(2026, month, day) for month in (1, 2) for day in (1, 2, 3)]
    rows = [(f"e{i}", None, "P", "ARRIVAL", load, load, "S", None, "f", load) for load in loads for i in range(200)]
    return spark.createDataFrame(rows + rows[:5], RAW_SCHEMA)


def test_merged_months_keep_all_rows(spark, raw):
    root = f"{new_work_dir(spark, 'compact')}/stored"
    compaction.store_loads(spark, root, raw)
    assert {r.month: r.data_files for r in compaction.stored_months(spark, root).collect()} == {"01": 3, "02": 3}
    assert compaction.compact(spark, root) == 2
    assert normalize(compaction.read_stored(spark, root).collect()) == normalize(raw.collect())
    version = current_version(spark, root)
    assert compaction.compact(spark, root) == 0 and current_version(spark, root) == version


def test_files_of_a_month_lie_side_by_side(spark, raw):
    root = f"{new_work_dir(spark, 'compact')}/stored"
    without_time = raw.limit(3).withColumn("ingestion_ts", F.lit(None).cast("timestamp_ntz"))
    compaction.store_loads(spark, root, raw.unionByName(without_time))
    months = published_tables(spark, root)[compaction.RAW].paths(root, compaction.RAW)
    assert [subfolders(spark, month) for month in months] == [[], [], []]
    assert sorted(folder_size(spark, month)[0] for month in months) == [1, 3, 3]
    assert normalize(compaction.read_stored(spark, root).collect()) == normalize(raw.unionByName(without_time).collect())


def test_large_months_take_several_files(spark, raw):
    root = f"{new_work_dir(spark, 'compact')}/stored"
    compaction.store_loads(spark, root, raw)
    compaction.compact(spark, root, file_bytes=5000)
    months = compaction.stored_months(spark, root).collect()
    assert sum(r.row_count for r in months) == 1205 and all(r.data_files >= 1 for r in months)
    assert compaction.crowded_months(spark, root, file_bytes=5000) == {}


def test_stop_before_publishing_changes_nothing(spark, raw, monkeypatch):
    root = f"{new_work_dir(spark, 'compact')}/stored"
    compaction.store_loads(spark, root, raw)

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(Draft, "publish", stop)
        with pytest.raises(RuntimeError):
            compaction.compact(spark, root)
    assert compaction.read_stored(spark, root).count() == 1205
    compaction.compact(spark, root)
    assert {(r.month, r.row_count, r.data_files) for r in compaction.stored_months(spark, root).collect()} == {("01", 605, 1), ("02", 600, 1)}
