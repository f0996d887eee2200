"""How the reported figures came to be: what each load changed, over the whole raw history.

Every load adds raw rows, so an earlier report can only be explained by what was loaded
by then. These reports follow all loads in one pass (see :mod:`wardline.operators.history`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.timestamps import seconds_between
from wardline.operators.history import SINCE, states_over_time, versions, winners_over_time
from wardline.plans.models import DELIVERY_ORDER, MILESTONE_ORDER, normalize_events
from wardline.schemas import MILESTONES, STAGED_FIELDS

#: Minutes from recording to loading that count as on time.
LATENCY_TARGET_MINS = 30


def _milestones_over_time(raw: DataFrame, milestones: dict[str, str], every_attendance: bool) -> DataFrame:
    """Each attendance's milestone times whenever a load (``_since`` in ``raw``) may have changed them."""
    events = winners_over_time(
        normalize_events(raw, keep=[SINCE]), ["event_id"], DELIVERY_ORDER, STAGED_FIELDS, ["attendance_id", "event_type"]
    )
    if not every_attendance:
        events = events.where(F.col("event_type").isin(list(milestones.values())))
    latest = F.struct(*MILESTONE_ORDER, "event_ts")
    states = states_over_time(
        events, "attendance_id", {m: F.when(F.col("event_type") == t, latest) for m, t in milestones.items()}
    )
    return states.select("attendance_id", "time", "present", *[F.col(f"{m}.event_ts").alias(f"{m}_ts") for m in milestones])


def attendance_versions(raw: DataFrame) -> DataFrame:
    """Every state that the milestone times of an attendance have had, and the loads it lasted.

    ``valid_from`` is the load (``ingestion_ts``) that brought the state, ``valid_to`` the
    one that ended it, null for the current state. Loading a file again changes nothing;
    times that return to earlier values start a version of their own. An attendance whose
    events have all moved elsewhere has no version until one returns.
    """
    # Loads are numbered in one task: there is one short row for each.
    loads = raw.select("ingestion_ts").distinct().withColumn(SINCE, F.row_number().over(Window.orderBy("ingestion_ts")).cast("bigint"))
    numbered = raw.join(loads, "ingestion_ts")
    times = [f"{m}_ts" for m in MILESTONES]
    found = versions(_milestones_over_time(numbered, MILESTONES, every_attendance=True), "attendance_id", times)

    def load(column: str) -> DataFrame:
        return loads.select(F.col(SINCE).alias(column), F.col("ingestion_ts").alias(f"_{column}"))

    dated = found.join(load("valid_from"), "valid_from").join(load("valid_to"), "valid_to", "left")
    return dated.select("attendance_id", F.col("_valid_from").alias("valid_from"), F.col("_valid_to").alias("valid_to"), *times)


def arrival_count_revisions(raw: DataFrame) -> DataFrame:
    """How the number of arrivals reported for a day changed with the loads of later days.

    One row for each ``arrival_date`` and ``load_date`` after which the count differs from
    the one before: ``attendances``, the new count, and ``change``. A day's changes add up
    to its present count. An arrival that moves to another day lowers one and raises the other.
    """
    daily = raw.withColumn(SINCE, F.unix_date(F.col("ingestion_ts").cast("date")).cast("bigint"))
    arrivals = _milestones_over_time(daily, {"arrival": MILESTONES["arrival"]}, every_attendance=False)
    dated = arrivals.withColumn("arrival_date", F.col("arrival_ts").cast("date"))
    counted = versions(dated, "attendance_id", ["arrival_date"]).where(F.col("arrival_date").isNotNull())

    def step(day: str, change: int) -> Column:
        return F.struct(F.date_from_unix_date(F.col(day).cast("int")).alias("load_date"), F.lit(change).cast("bigint").alias("change"))

    steps = counted.select("arrival_date", F.inline(F.array(step("valid_from", 1), step("valid_to", -1))))
    changes = steps.where(F.col("load_date").isNotNull()).groupBy("arrival_date", "load_date").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("arrival_date").orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return changes.where("change <> 0").select(
        "arrival_date", "load_date", F.sum("change").over(so_far).alias("attendances"), "change"
    )


def latency_target_report(raw: DataFrame, target_mins: int = LATENCY_TARGET_MINS) -> DataFrame:
    """Per load date and source system, how many event versions could be used in time.

    A version is one event id, recorded time and system; it became available with the first
    load that brought it, so copies and files loaded again don't count. ``on_time`` took from
    0 to ``target_mins`` minutes, ``late`` longer, and those ``clock_ahead`` were recorded
    after they were loaded, which only a wrong clock explains.
    """
    version = ["event_id", "recorded_ts", F.upper("source_system").alias("source_system")]
    available = raw.groupBy(*version).agg(F.min("ingestion_ts").alias("loaded_ts"))
    delay = seconds_between("recorded_ts", "loaded_ts")
    waited = available.select(F.col("loaded_ts").cast("date").alias("load_date"), "source_system", (delay / 60).alias("mins"))
    return waited.groupBy("load_date", "source_system").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("mins").between(0, target_mins)).alias("on_time"),
        F.count_if(F.col("mins") > target_mins).alias("late"),
        F.count_if(F.col("mins") < 0).alias("clock_ahead"),
        F.max("mins").alias("max_delay_mins"),
    )
