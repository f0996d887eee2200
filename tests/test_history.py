"""What was known after each load, and which fields were sent, worked out by hand."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from wardline.operators.fields import field_inventory
from wardline.operators.history import blocks_between, blocks_with
from wardline.plans.history import arrival_count_revisions, attendance_versions, latency_target_report
from wardline.schemas import RAW_FIELDS, RAW_SCHEMA
from wardline.operators.validate import scan_json_lines


def day(number: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, number, hour, minute)


def delivery(event, attendance, kind, happened, recorded, loaded):
    values = dict(event_id=event, attendance_id=attendance, patient_id="P1", event_type=kind, event_ts=happened,
                  recorded_ts=recorded, source_system="S", patient_name="n", source_filename="f", ingestion_ts=loaded)
    return tuple(values[c] for c in RAW_FIELDS)


# Event e1 is first an arrival of attendance A, then one of B, then of A again; A has an older arrival e0.
MOVES = [
    delivery("e0", "A", "ARRIVAL", day(1, 8), day(1, 8), day(1)),
    delivery("e1", "A", "arrival", day(2, 9), day(2, 9), day(2)),
    delivery("e1", "B", "ARRIVAL", day(2, 9), day(2, 10), day(3)),
    delivery("e1", "B", "ARRIVAL", day(2, 9), day(2, 10), day(4)),
    delivery("e1", "A", "ARRIVAL", day(2, 9), day(2, 11), day(5)),
    delivery("e2", "A", "TRIAGE_COMPLETED", day(1, 9), day(1, 9), day(5)),
]


def test_moved_event_gives_back_the_earlier_time(spark):
    got = attendance_versions(spark.createDataFrame(MOVES, RAW_SCHEMA)).collect()
    assert sorted(((r.attendance_id, r.valid_from, r.valid_to, r.arrival_ts, r.triage_ts) for r in got), key=lambda r: r[:2]) == [
        ("A", day(1), day(2), day(1, 8), None),
        ("A", day(2), day(3), day(2, 9), None),
        ("A", day(3), day(5), day(1, 8), None),
        ("A", day(5), None, day(2, 9), day(1, 9)),
        ("B", day(3), day(5), day(2, 9), None),
    ]


def test_arrivals_move_between_days(spark):
    got = arrival_count_revisions(spark.createDataFrame(MOVES, RAW_SCHEMA)).collect()
    assert sorted((r.arrival_date.day, r.load_date.day, r.attendances, r.change) for r in got) == [
        (1, 1, 1, 1), (1, 2, 0, -1), (1, 3, 1, 1), (1, 5, 0, -1), (2, 2, 1, 1),
    ]


def test_no_loads_have_no_history(spark):
    nothing = spark.createDataFrame([], RAW_SCHEMA)
    for report in (attendance_versions, arrival_count_revisions, latency_target_report):
        assert report(nothing).collect() == []


def test_target_includes_both_ends(spark):
    waits = [("on the minute", 0), ("just in time", 30), ("late", 31), ("ahead", -1)]
    rows = [delivery(name, "A", "ARRIVAL", day(1), day(1, 12), day(1, 12) + dt.timedelta(minutes=m)) for name, m in waits]
    again = [delivery("on the minute", "A", "ARRIVAL", day(1), day(1, 12), day(1, 20))]
    (row,) = latency_target_report(spark.createDataFrame(rows + again, RAW_SCHEMA)).collect()
    assert tuple(row) == (dt.date(2026, 3, 1), "S", 4, 2, 1, 1, 31.0)


def test_blocks_hold_exactly_their_times(spark):
    stays = spark.createDataFrame(list(combinations(range(1, 20), 2)), "since bigint, until bigint")
    held = stays.withColumn("time", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(20).cast("bigint")))).select(
        "since", "until", "time", F.size(F.array_intersect(blocks_between(F.col("since"), F.col("until")), blocks_with(F.col("time")))).alias("n")
    )
    assert held.where("n <> cast(time >= since and time < until as int)").count() == 0


def test_fields_of_any_depth_and_type(spark):
    # Lines made up for the test.
    lines = [
        ("f1", 1, day(1), '{"event_id": "1", "a": {"b": {"c": 1}, "d": [{"x": 1}]}, "a.d": true}'),
        ("f1", 2, day(1), '{"event_id": 7, "\\u0061": null, "long": ' + "9" * 900 + "}"),
        ("f2", 1, day(2), '{"event_id": "1", "a": {}}'),
        ("f2", 2, day(2), '{"event_id": "1"'),
        ("f2", 3, day(3), None),
    ]
    table = spark.createDataFrame(lines, "file_path string, line_no bigint, landed_ts timestamp_ntz, line string")
    got = {(r.field, r.json_type): (r.declared, r.lines, r.files, r.first_landed_ts.day, r.last_landed_ts.day) for r in field_inventory(table).collect()}
    absent = {key: value for key, value in got.items() if key[1] == "absent"}
    assert len(absent) == 7 and set(absent.values()) == {(True, 3, 2, 1, 2)}
    assert {key: value for key, value in got.items() if key not in absent} == {
        ("event_id", "string"): (True, 2, 2, 1, 2), ("event_id", "number"): (True, 1, 1, 1, 1),
        ("a", "object"): (False, 2, 2, 1, 2), ("a", "null"): (False, 1, 1, 1, 1),
        ("a.b", "object"): (False, 1, 1, 1, 1), ("a.b.c", "number"): (False, 1, 1, 1, 1),
        ("a.d", "array"): (False, 1, 1, 1, 1), ("a.d", "boolean"): (False, 1, 1, 1, 1),
        ("long", "number"): (False, 1, 1, 1, 1),
    }
    assert scan_json_lines(table).where("not malformed").count() == 3
