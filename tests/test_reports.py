"""Reports over small histories, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from wardline.plans.analytics import hourly_occupancy


def test_occupancy_counts_patients_who_never_left(spark):
    def at(hour: int, minute: int = 0) -> dt.datetime:
        return dt.datetime(2026, 9, 1, hour, minute)

    arrivals = [("stays", "S", at(9, 30)), ("leaves", "S", at(9, 40)), ("backwards", "S", at(11, 5)), ("later", "S", at(13)), ("absent", "S", None)]
    left = [("leaves", at(10, 20)), ("backwards", at(8))]
    got = hourly_occupancy(
        spark.createDataFrame(arrivals, "attendance_id string, source_system string, arrival_ts timestamp_ntz"),
        spark.createDataFrame(left, "attendance_id string, discharge_ts timestamp_ntz"),
        "2026-09-01 12:00:00",
    )
    assert sorted((r.hour_start.hour, r.present, r.arrivals, r.departures) for r in got.collect()) == [
        (9, 2, 2, 0), (10, 2, 0, 1), (11, 2, 1, 1), (12, 1, 0, 0),
    ]
