"""Reports over the ED model: waits, throughput, lateness, revisions and lineage.

All are grouped aggregates with partial (map-side) aggregation; the
percentiles and distinct counts are approximate sketches (``percentile_approx``
and HyperLogLog++) whose state per group stays small however many rows it has,
so a hot group never collects its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.timestamps import hour_floor, hours_spanned, minutes_between, ntz_literal, seconds_between
from wardline.operators.latest import latest_of_types
from wardline.operators.sequence import previous_value, segment
from wardline.operators.validate import validate_lines
from wardline.plans.checks import check_discharge_order
from wardline.plans.models import stg_ed_events
from wardline.schemas import EVENT_TYPES, MILESTONES

# Rank accuracy of percentile sketches: error at most n / 10000 positions.
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

_WAITS = {
    "triage": "arrival_to_triage_mins",
    "review": "arrival_to_review_mins",
    "discharge": "arrival_to_discharge_mins",
}


def _month(ts: str):
    return F.substring(F.col(ts).cast("string"), 1, 7)


def daily_attendance_summary(attendances: DataFrame) -> DataFrame:
    """Per arrival date and system: attendances, milestone counts and mean waits."""
    arrived = attendances.where(F.col("arrival_ts").isNotNull())
    return arrived.groupBy(
        F.col("arrival_ts").cast("date").alias("arrival_date"), "source_system"
    ).agg(
        F.count(F.lit(1)).alias("attendances"),
        F.count("triage_ts").alias("triaged"),
        F.count("review_ts").alias("reviewed"),
        F.count("discharge_ts").alias("discharged"),
        F.avg("arrival_to_triage_mins").alias("mean_triage_mins"),
        F.avg("arrival_to_review_mins").alias("mean_review_mins"),
        F.avg("arrival_to_discharge_mins").alias("mean_discharge_mins"),
    )


def wait_time_percentiles(attendances: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of each wait per system and arrival month."""
    arrived = attendances.where(F.col("arrival_ts").isNotNull())
    aggs = [F.count(F.lit(1)).alias("attendances")]
    for name, col in _WAITS.items():
        aggs.append(
            F.percentile_approx(col, [0.5, 0.9], PERCENTILE_ACCURACY).alias(f"_{name}")
        )
    grouped = arrived.groupBy("source_system", _month("arrival_ts").alias("arrival_month")).agg(*aggs)
    return grouped.select(
        "source_system",
        "arrival_month",
        "attendances",
        *[
            F.col(f"_{name}")[i].cast("bigint").alias(f"{name}_p{q}")
            for name in _WAITS
            for i, q in ((0, 50), (1, 90))
        ],
    )


def distinct_patients_monthly(staged: DataFrame) -> DataFrame:
    """Arrivals per month (exact) and distinct arriving patients (approximate)."""
    arrivals = staged.where(F.col("event_type") == MILESTONES["arrival"])
    return arrivals.groupBy(_month("event_ts").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.approx_count_distinct("patient_key", DISTINCT_RSD).alias("patients_approx"),
    )


def lateness_percentiles(staged: DataFrame) -> DataFrame:
    """Recording delay (recorded minus event time, seconds) per source system."""
    late = staged.select("source_system", seconds_between("event_ts", "recorded_ts").alias("lateness"))
    grouped = late.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("lateness", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_p"),
        F.max("lateness").alias("max_s"),
    )
    return grouped.select(
        "source_system",
        "events",
        F.col("_p")[0].alias("p50_s"),
        F.col("_p")[1].alias("p90_s"),
        F.col("_p")[2].alias("p99_s"),
        "max_s",
    )


def milestone_revisions(staged: DataFrame) -> DataFrame:
    """Per attendance and milestone type: candidates, the winner, and whether it is the latest."""
    candidates = staged.where(F.col("event_type").isin(list(MILESTONES.values())))
    grouped = candidates.groupBy("attendance_id", "event_type").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.max(F.struct("recorded_ts", "event_id", "event_ts")).alias("_win"),
        F.max("event_ts").alias("max_event_ts"),
    )
    return grouped.select(
        "attendance_id",
        "event_type",
        "candidates",
        F.col("_win.event_id").alias("winning_event_id"),
        F.col("_win.event_ts").alias("winning_event_ts"),
        "max_event_ts",
        (F.col("_win.event_ts") < F.col("max_event_ts")).alias("winner_not_latest"),
    )


def event_lineage(raw: DataFrame) -> DataFrame:
    """Per event id: file and load run of the winning delivery, delivery count, first load."""
    ranked = F.struct(
        "recorded_ts",
        "event_ts",
        "attendance_id",
        "patient_id",
        F.upper("event_type").alias("event_type"),
        F.upper("source_system").alias("source_system"),
        F.lower("patient_name").alias("patient_name"),
        "ingestion_ts",
        "source_filename",
    )
    grouped = raw.groupBy("event_id").agg(
        F.max(ranked).alias("_win"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
    )
    return grouped.select(
        "event_id",
        F.col("_win.source_filename").alias("source_filename"),
        F.col("_win.ingestion_ts").alias("ingestion_ts"),
        "deliveries",
        "first_ingestion_ts",
    )


# Attendance ids that stand for "no id": missing, empty, or text left by a
# converter that wrote missing values as 'None' or 'nan'.
MISSING_ID_TEXT = ["", "None", "nan"]


def error_log(staged: DataFrame, attendances: DataFrame) -> DataFrame:
    """Discharges before arrival, events with no attendance id, events of unknown attendances."""
    before = (
        check_discharge_order(attendances)
        .select("attendance_id")
        .distinct()
        .select(
            F.lit("discharge_before_arrival").alias("error"),
            "attendance_id",
            F.lit(None).cast("string").alias("event_id"),
        )
    )
    missing_id = F.col("attendance_id").isNull() | F.col("attendance_id").isin(MISSING_ID_TEXT)
    missing = staged.where(missing_id).select(
        F.lit("missing_attendance_id").alias("error"), "attendance_id", "event_id"
    )
    arrived = (
        staged.where(F.col("event_type") == MILESTONES["arrival"]).select("attendance_id").distinct()
    )
    unknown = (
        staged.where(~missing_id)
        .join(arrived, "attendance_id", "left_anti")
        .select(F.lit("unknown_attendance").alias("error"), "attendance_id", "event_id")
    )
    return before.unionByName(missing).unionByName(unknown)


def reconcile_by_file(converted: DataFrame, raw: DataFrame, load_ledger: DataFrame) -> DataFrame:
    """Per converted file: rows converted, rows loaded into raw, load runs, and ledger status."""
    conv = converted.groupBy("converted_file").agg(F.count(F.lit(1)).alias("converted_rows"))
    loaded = raw.groupBy(F.col("source_filename").alias("converted_file")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("ingestion_ts").alias("load_runs"),
    )
    ledger = load_ledger.select(F.col("filepath").alias("converted_file")).distinct().withColumn(
        "in_ledger", F.lit(True)
    )
    joined = conv.join(loaded, "converted_file", "left").join(ledger, "converted_file", "left")
    return joined.select(
        "converted_file",
        "converted_rows",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("load_runs", F.lit(0)).cast("bigint").alias("load_runs"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
    )


def _event_keys(rows: DataFrame, *keep: str) -> DataFrame:
    """What tells an event apart at every stage; a missing id is a flag of its own."""
    missing = F.col("event_id").isNull()
    return rows.select(*keep, missing.alias("no_id"), F.coalesce("event_id", F.lit("")).alias("event_id"), "event_ts", "recorded_ts")


def reconcile_landing_to_raw(
    lines: DataFrame,
    conversions: DataFrame,
    convert_ledger: DataFrame,
    quarantine: DataFrame,
    converted: DataFrame,
    load_ledger: DataFrame,
    raw: DataFrame,
) -> DataFrame:
    """Per landed file, how many of its lines were converted, quarantined and loaded.

    ``lines`` are landed lines; ``conversions`` tells which converted files each
    landed file went into (``file_path``, ``converted_file``), several on both
    sides. Lines are found again by event id and both times. A line without an id
    also matches rows that hold the text 'None' or 'nan' instead, as older loads
    wrote it; a line without a time matches none. ``rows_loaded`` counts every load of
    a line, so a file loaded twice shows. Repeated rows of any table change nothing.
    """
    lines = lines.dropDuplicates(["file_path", "line_no"])
    conversions = conversions.select("file_path", "converted_file").distinct()

    # Every event in the converted files of these landed files, with its number of loads.
    wanted = conversions.join(lines.select("file_path"), "file_path", "left_semi").select(F.col("converted_file").alias("source_filename")).distinct()
    waiting = converted.select("event_id", "event_ts", "recorded_ts", F.col("converted_file").alias("source_filename"))
    events = raw.select("event_id", "event_ts", "recorded_ts", "source_filename", "ingestion_ts").unionByName(waiting, allowMissingColumns=True)
    events = events.join(wanted, "source_filename", "left_semi")
    unnamed = events.where(F.col("event_id").isin("None", "nan")).withColumn("event_id", F.lit(None).cast("string"))
    loads = (
        _event_keys(events.unionByName(unnamed), F.col("source_filename").alias("converted_file"), "ingestion_ts").distinct()
        .groupBy("converted_file", "no_id", "event_id", "event_ts", "recorded_ts")
        .agg(F.count("ingestion_ts").alias("loads"))
    )
    keyed = _event_keys(validate_lines(lines), "file_path", "line_no")
    traced = (
        keyed.join(conversions, "file_path")
        .join(loads, ["converted_file", "no_id", "event_id", "event_ts", "recorded_ts"])
        .groupBy("file_path", "line_no").agg(F.sum("loads").alias("loads"))
        .groupBy("file_path").agg(
            F.count("*").alias("lines_converted"), F.count_if(F.col("loads") > 0).alias("lines_loaded"), F.sum("loads").alias("rows_loaded")
        )
    )
    held = quarantine.select(F.col("source_filename").alias("file_path"), F.col("raw_line").alias("line")).distinct()
    held = lines.join(held, ["file_path", "line"], "left_semi").groupBy("file_path").agg(F.count("*").alias("lines_quarantined"))
    loaded = load_ledger.select(F.col("filepath").alias("converted_file")).distinct().withColumn("done", F.lit(True))
    recorded = conversions.join(loaded, "converted_file", "left").groupBy("file_path").agg(
        F.bool_and(F.coalesce("done", F.lit(False))).alias("load_recorded")
    )
    finished = convert_ledger.select(F.col("filepath").alias("file_path")).distinct().withColumn("convert_recorded", F.lit(True))
    found = lines.groupBy("file_path").agg(F.count("*").alias("lines_landed"))
    for part in (traced, held, finished, recorded):
        found = found.join(part, "file_path", "left")
    counts = ["lines_landed", "lines_converted", "lines_quarantined", "lines_loaded", "rows_loaded"]
    return found.select("file_path", *counts, "convert_recorded", "load_recorded").fillna(0, counts).fillna(
        False, ["convert_recorded", "load_recorded"]
    )


def attendance_pathways(staged: DataFrame) -> DataFrame:
    """The routes attendances take: the steps in the order they happened, how many took each, and how long.

    Of each known event type an attendance's latest recorded event counts. Steps at
    the same time are in the order of their names. ``mean_mins`` is the mean time
    from the first step to the last; a single step takes none.
    """
    names = {t.lower(): t for t in EVENT_TYPES}
    known = staged.where(F.col("event_type").isin(EVENT_TYPES))
    wide = latest_of_types(known, "attendance_id", "event_type", names, ["recorded_ts", "event_id"], "event_ts", carry=["event_type"])
    steps = F.array(*[F.struct(F.col(n).alias("at"), F.col(f"{n}_event_type").alias("step")) for n in names])
    ordered = wide.select(F.array_sort(F.filter(steps, lambda s: s["step"].isNotNull())).alias("steps"))
    routes = ordered.select(
        F.array_join(F.transform("steps", lambda s: s["step"]), " > ").alias("pathway"),
        F.col("steps")[0]["at"].alias("first"),
        F.element_at("steps", -1)["at"].alias("last"),
    )
    return routes.groupBy("pathway").agg(
        F.count("*").alias("attendances"), F.avg(minutes_between("first", "last")).alias("mean_mins")
    )


def patient_reattendances(attendances: DataFrame, unidentified: str = "P9999999999", within_days: int = 7) -> DataFrame:
    """Attendances at which a patient came back within days of their previous arrival.

    Several systems reporting one attendance count once. ``unidentified`` is the key
    shared by patients nobody knows; it and missing ids are left out.
    """
    missing = ["", "None", "nan"]
    arrivals = attendances.where(
        F.col("arrival_ts").isNotNull() & (F.col("patient_key") != unidentified)
        & ~F.col("patient_key").isin(missing) & ~F.col("attendance_id").isin(missing)
    ).select("patient_key", "attendance_id", "arrival_ts").distinct()
    order = ["arrival_ts", "attendance_id"]
    dealt = segment(arrivals, ["patient_key"], order)
    previous = previous_value(dealt, ["patient_key"], order, F.struct(*order), "previous")
    soon = F.col("arrival_ts") <= F.col("previous.arrival_ts") + F.expr(f"interval '{within_days}' day")
    return previous.where(soon).select(
        "patient_key", "attendance_id", "arrival_ts",
        F.col("previous.attendance_id").alias("previous_attendance_id"), F.col("previous.arrival_ts").alias("previous_arrival_ts"),
    )


def delivery_effects(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """What each delivered event does to the staged events: 'insert', 'update' or 'none'.

    Both tables hold raw rows; ``stored`` needs all of those with a delivered id and
    no others. The old and new attendance and patient name what must be refreshed;
    ``raw_files`` counts the loaded files that hold the event already.
    """
    before, after = stg_ed_events(stored), stg_ed_events(stored.unionByName(delivered))
    files = stored.groupBy("event_id").agg(F.count_distinct("source_filename").alias("raw_files"))

    def boxed(staged: DataFrame, name: str) -> DataFrame:
        rest = [c for c in staged.columns if c != "event_id"]
        return staged.select("event_id", F.struct(*rest).alias(name))

    both = boxed(after, "new").join(boxed(before, "old"), "event_id", "left").join(files, "event_id", "left")
    effect = F.when(F.col("old").isNull(), "insert").when(F.col("old") == F.col("new"), "none").otherwise("update")
    return both.select(
        "event_id", effect.alias("effect"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in ("attendance_id", "patient_key")],
        F.coalesce("raw_files", F.lit(0)).cast("bigint").alias("raw_files"),
    )


def _stays(attendances: DataFrame, departures: DataFrame) -> DataFrame:
    """Attendance rows with an arrival joined to how and when they left (any way of leaving)."""
    arrived = attendances.where(F.col("arrival_ts").isNotNull()).select(
        "attendance_id", "source_system", "arrival_ts"
    )
    return arrived.join(departures, "attendance_id").select(
        "attendance_id",
        "source_system",
        "arrival_ts",
        F.col("discharge_ts").alias("left_ts"),
        F.col("discharge_method").alias("left_by"),
        minutes_between("arrival_ts", "discharge_ts").alias("stay_mins"),
    )


def attendance_length_of_stay(attendances: DataFrame, departures: DataFrame) -> DataFrame:
    """Per arrival date and system: how attendances left and how long they stayed.

    ``departures`` is the latest recorded way of leaving per attendance
    (home, ward or unseen). Stays are signed minute waits from arrival; the
    percentiles are approximate (within 1% of rank), the means exact, and
    stays that end before they start are counted apart and included.
    """
    stays = _stays(attendances, departures)
    grouped = stays.groupBy(F.col("arrival_ts").cast("date").alias("arrival_date"), "source_system").agg(
        F.count(F.lit(1)).alias("left_count"),
        F.count_if(F.col("left_by") == "DISCHARGE_HOME").alias("home"),
        F.count_if(F.col("left_by") == "TRANSFER_TO_WARD").alias("ward"),
        F.count_if(F.col("left_by") == "LEFT_WITHOUT_BEING_SEEN").alias("unseen"),
        F.count_if(F.col("stay_mins") < 0).alias("negative_stays"),
        F.avg("stay_mins").alias("mean_stay_mins"),
        F.percentile_approx("stay_mins", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p"),
    )
    return grouped.select(
        "arrival_date",
        "source_system",
        "left_count",
        "home",
        "ward",
        "unseen",
        "negative_stays",
        "mean_stay_mins",
        F.col("_p")[0].alias("p50_stay_mins"),
        F.col("_p")[1].alias("p90_stay_mins"),
    )


def hourly_occupancy(attendances: DataFrame, departures: DataFrame, snapshot: str) -> DataFrame:
    """Per UTC hour and system: attendances present, arriving and leaving in that hour.

    An attendance is present from its arrival hour to its leaving hour, both
    included, whatever way it left. One that hasn't left by ``snapshot`` is
    present until then, and one recorded as leaving before it arrived only in
    its arrival hour. Arrivals after ``snapshot`` don't count. Hours with nobody
    present have no row.

    Each attendance gives three changes, not a row for every hour of its stay;
    their sums by hour are added up along a calendar of hours.
    """
    now = ntz_literal(snapshot)
    came = attendances.where(F.col("arrival_ts") <= now).select("attendance_id", "source_system", "arrival_ts")
    left = departures.where(F.col("discharge_ts") <= now).select("attendance_id", F.col("discharge_ts").alias("left_ts"))
    hours = came.join(left, "attendance_id", "left").select(
        "source_system",
        hour_floor("arrival_ts").alias("first"),
        hour_floor(F.greatest("arrival_ts", "left_ts")).alias("last"),
        F.col("left_ts").isNotNull().alias("gone"),
    )

    def change(hour: Column, present: int, arrivals: int, departures: int) -> Column:
        values = {"present": present, "arrivals": arrivals, "departures": departures}
        return F.struct(hour.alias("hour_start"), *[F.lit(v).alias(k) for k, v in values.items()])

    came_in = change(F.col("first"), 1, 1, 0)
    went_out = F.array(
        change(F.col("last"), 0, 0, 1), change(F.col("last") + F.expr("INTERVAL 1 HOUR"), -1, 0, 0)
    )
    changes = hours.select(
        "source_system",
        F.inline(F.concat(F.array(came_in), F.when(F.col("gone"), went_out).otherwise(F.slice(went_out, 1, 0)))),
    ).groupBy("source_system", "hour_start").agg(*[F.sum(c).alias(c) for c in ("present", "arrivals", "departures")])
    calendar = hours.groupBy("source_system").agg(F.min("first").alias("first")).select(
        "source_system", F.explode(hours_spanned(F.col("first"), now)).alias("hour_start")
    )
    so_far = Window.partitionBy("source_system").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    counts = calendar.join(changes, ["source_system", "hour_start"], "left").na.fill(0)
    return counts.select(
        "hour_start", "source_system", F.sum("present").over(so_far).alias("present"), "arrivals", "departures"
    ).where("present > 0")



def patient_version_attendances(dim: DataFrame, attendances: DataFrame) -> DataFrame:
    """Per patient version: the attendances that arrived while it was in force.

    One row per dimension row: its five columns, the number of attendance rows
    whose arrival matched it, and their first and last arrival. Versions that
    no arrival matched get 0 and nulls. Both sides are keyed by the version
    key, so the join is a plain equi-join after a partial aggregation.
    """
    per_version = attendances.where(F.col("patient_sk").isNotNull()).groupBy("patient_sk").agg(
        F.count(F.lit(1)).alias("attendances"),
        F.min("arrival_ts").alias("first_arrival_ts"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )
    joined = dim.join(per_version, "patient_sk", "left")
    return joined.select(
        "patient_sk",
        "patient_key",
        "patient_name",
        "from_dttm",
        "to_dttm",
        F.coalesce("attendances", F.lit(0)).cast("bigint").alias("attendances"),
        "first_arrival_ts",
        "last_arrival_ts",
    )
