"""Named views of the staging and intermediate models that always show the current raw table.

The views are kept in the session's catalog, so with a shared metastore any session
can read them by name. They hold no rows: each reads the raw table's folder anew and
so sees what has been loaded since it was defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Latest delivery of each event; the order of the fields decides between deliveries.
_STAGED = """
select event_id, best.attendance_id, best.patient_key, best.event_type, best.event_ts, best.recorded_ts,
       best.source_system, best.patient_name
from (
    select event_id, max(struct(recorded_ts, event_ts, attendance_id, patient_id as patient_key,
                                upper(event_type) as event_type, upper(source_system) as source_system,
                                lower(patient_name) as patient_name)) as best
    from parquet.`{raw}`
    group by event_id
)
"""
_SPINE = "select distinct attendance_id, source_system, patient_key from {schema}.stg_ed_events"
_LATEST = """
select attendance_id, max(struct(recorded_ts, event_id, event_ts)).event_ts as {column}
from {{schema}}.stg_ed_events
where event_type = '{event_type}'
group by attendance_id
"""

MODEL_VIEWS = {
    "stg_ed_events": _STAGED,
    "attendance_spine": _SPINE,
    "latest_arrival": _LATEST.format(column="arrival_ts", event_type="ARRIVAL"),
    "latest_triage": _LATEST.format(column="triage_ts", event_type="TRIAGE_COMPLETED"),
    "latest_review": _LATEST.format(column="clinic_review_ts", event_type="CLINICAL_REVIEW_STARTED"),
    "latest_discharge": _LATEST.format(column="discharge_ts", event_type="DISCHARGE_HOME"),
}


def publish_views(spark: SparkSession, raw_root: str, schema: str) -> None:
    """Define the model views in ``schema`` over the raw table stored in ``raw_root``.

    The schema is made if it doesn't exist; views of the same names are replaced.
    ``raw_root`` must hold at least one load.
    """
    spark.sql(f"create schema if not exists {schema}")
    for name, text in MODEL_VIEWS.items():
        spark.sql(f"create or replace view {schema}.{name} as {text.format(raw=raw_root, schema=schema)}")


def view_sizes(spark: SparkSession, schema: str) -> DataFrame:
    """``relation`` and ``row_count`` of every model view, read by its name."""
    counts = [
        spark.table(f"{schema}.{name}").agg(F.count("*").alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
        for name in MODEL_VIEWS
    ]
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out
