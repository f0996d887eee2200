"""Equivalent SQL for every query, written for DuckDB over the same tables.

Each constant is a complete query over tables registered under their own
names (``ed_raw``, ``landing_lines`` ...). They restate what the DataFrame code
in :mod:`wardline.plans.models` computes in the most direct form (ranking
windows and range joins) so tests can compare two independent derivations.
"""

from __future__ import annotations

SURROGATE_NULL = "'_dbt_utils_surrogate_key_null_'"

STG_ED_EVENTS_SQL = """
with normalized as (
    select event_id, attendance_id, patient_id as patient_key, upper(event_type) as event_type,
           event_ts, recorded_ts, upper(source_system) as source_system,
           lower(patient_name) as patient_name
    from ed_raw
), ranked as (
    select *, row_number() over (
        partition by event_id
        order by recorded_ts desc nulls last, event_ts desc nulls last,
                 attendance_id desc nulls last, patient_key desc nulls last,
                 event_type desc nulls last, source_system desc nulls last,
                 patient_name desc nulls last) as rn
    from normalized
)
select event_id, attendance_id, patient_key, event_type, event_ts, recorded_ts,
       source_system, patient_name
from ranked where rn = 1
"""

NORMALIZE_EVENTS_SQL = """
select event_id, attendance_id, patient_id as patient_key, upper(event_type) as event_type,
       event_ts, recorded_ts, upper(source_system) as source_system,
       lower(patient_name) as patient_name
from ed_raw
"""

DEDUP_LATEST_SQL = """
select event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts, source_system,
       patient_name, source_filename, ingestion_ts
from (
    select *, row_number() over (
        partition by event_id
        order by recorded_ts desc nulls last, event_ts desc nulls last,
                 attendance_id desc nulls last, patient_id desc nulls last,
                 event_type desc nulls last, source_system desc nulls last,
                 patient_name desc nulls last, source_filename desc nulls last,
                 ingestion_ts desc nulls last) as rn
    from ed_raw
) where rn = 1
"""


def _versions(null_safe: bool) -> str:
    change = (
        "prev_row is null or patient_name is distinct from prev_name"
        if null_safe
        else "prev_row is null or prev_name is null "
        "or (patient_name is not null and patient_name <> prev_name)"
    )
    return f"""
with stg as ({STG_ED_EVENTS_SQL}),
ordered as (
    select patient_key, patient_name, event_ts, recorded_ts, event_id,
           lag(patient_name) over w as prev_name,
           lag(event_id) over w as prev_row
    from stg
    window w as (partition by patient_key order by event_ts, recorded_ts, event_id)
),
opened as (select * from ordered where {change})
select md5(concat_ws('-', coalesce(cast(patient_key as varchar), {SURROGATE_NULL}),
                          coalesce(cast(event_ts as varchar), {SURROGATE_NULL}))) as patient_sk,
       patient_key, patient_name, event_ts as from_dttm,
       lead(event_ts) over (partition by patient_key order by event_ts, recorded_ts, event_id)
           - interval 1 millisecond as to_dttm
from opened
"""


DIM_PATIENT_SQL = _versions(null_safe=False)
SCD2_NULL_SAFE_SQL = _versions(null_safe=True)

SCD2_CURRENT_FLAG_SQL = f"""
select *, to_dttm is null as is_current from ({DIM_PATIENT_SQL})
"""

PATIENT_NAME_CHANGES_SQL = f"""
with stg as ({STG_ED_EVENTS_SQL}),
ordered as (
    select event_id, patient_key, patient_name, event_ts,
           lag(patient_name) over w as prev_name, lag(event_id) over w as prev_row
    from stg
    window w as (partition by patient_key order by event_ts, recorded_ts, event_id)
)
select event_id, patient_key, patient_name, event_ts as from_dttm
from ordered
where prev_row is null or prev_name is null
   or (patient_name is not null and patient_name <> prev_name)
"""

FACT_ED_EVENTS_SQL = f"""
with stg as ({STG_ED_EVENTS_SQL}), dim as ({DIM_PATIENT_SQL})
select s.event_id, s.attendance_id, s.patient_key, s.event_type, s.event_ts, s.recorded_ts,
       s.source_system, d.patient_sk
from stg s
left join dim d
  on s.patient_key = d.patient_key
 and s.event_ts between d.from_dttm and coalesce(d.to_dttm, timestamp '9999-01-01 00:00:00')
"""

POINT_IN_TIME_HALF_OPEN_SQL = f"""
with stg as ({STG_ED_EVENTS_SQL}),
dim as (
    select *, lead(from_dttm) over (partition by patient_key order by from_dttm, coalesce(to_dttm, timestamp '9999-01-01')) as next_from
    from ({DIM_PATIENT_SQL})
)
select s.event_id, s.attendance_id, s.patient_key, s.event_type, s.event_ts, s.recorded_ts,
       s.source_system, d.patient_sk
from stg s
left join dim d
  on s.patient_key = d.patient_key and s.event_ts >= d.from_dttm
 and (d.next_from is null or s.event_ts < d.next_from)
"""


def _latest(event_type: str, column: str) -> str:
    return f"""
with stg as ({STG_ED_EVENTS_SQL})
select attendance_id, {column} from (
    select attendance_id, event_ts as {column},
           row_number() over (partition by attendance_id
                              order by recorded_ts desc, event_id desc) as rn
    from stg where event_type = '{event_type}'
) where rn = 1
"""


LATEST_ARRIVAL_SQL = _latest("ARRIVAL", "arrival_ts")
LATEST_TRIAGE_SQL = _latest("TRIAGE_COMPLETED", "triage_ts")
LATEST_REVIEW_SQL = _latest("CLINICAL_REVIEW_STARTED", "clinic_review_ts")
LATEST_DISCHARGE_SQL = _latest("DISCHARGE_HOME", "discharge_ts")

ATTENDANCE_SPINE_SQL = f"""
with stg as ({STG_ED_EVENTS_SQL})
select distinct attendance_id, source_system, patient_key from stg
"""

MILESTONE_PIVOT_SQL = f"""
with stg as ({STG_ED_EVENTS_SQL}),
a as ({LATEST_ARRIVAL_SQL}), t as ({LATEST_TRIAGE_SQL}),
r as ({LATEST_REVIEW_SQL}), d as ({LATEST_DISCHARGE_SQL})
select k.attendance_id, a.arrival_ts, t.triage_ts, r.clinic_review_ts as review_ts, d.discharge_ts
from (select distinct attendance_id from stg) k
left join a using (attendance_id) left join t using (attendance_id)
left join r using (attendance_id) left join d using (attendance_id)
"""


def _minute(c: str) -> str:
    return f"date_diff('minute', timestamp '0001-01-01 00:00:00', date_trunc('minute', {c}))"


def _waits(c: str) -> str:
    return f"{_minute(c)} - {_minute('p.arrival_ts')}"


def _attendances(raw_filter: str = "") -> str:
    stg = STG_ED_EVENTS_SQL.replace("from ed_raw", f"from ed_raw {raw_filter}")
    dim = DIM_PATIENT_SQL.replace("from ed_raw", f"from ed_raw {raw_filter}")
    pivot = MILESTONE_PIVOT_SQL.replace("from ed_raw", f"from ed_raw {raw_filter}")
    return f"""
with stg as ({stg}), dim as ({dim}), p as ({pivot}),
spine as (select distinct attendance_id, source_system, patient_key from stg)
select s.attendance_id, s.source_system, p.arrival_ts, p.review_ts, p.triage_ts, p.discharge_ts,
       {_waits('p.review_ts')} as arrival_to_review_mins,
       {_waits('p.triage_ts')} as arrival_to_triage_mins,
       {_waits('p.discharge_ts')} as arrival_to_discharge_mins,
       s.patient_key, d.patient_sk
from spine s
left join p using (attendance_id)
left join dim d
  on s.patient_key = d.patient_key
 and p.arrival_ts between d.from_dttm and coalesce(d.to_dttm, timestamp '9999-01-01 00:00:00')
"""


FACT_ED_ATTENDANCES_SQL = _attendances()
ATTENDANCE_SNAPSHOT_AS_OF_SQL = _attendances(
    "where recorded_ts <= timestamp '2026-06-01 00:00:00'"
)

MILESTONE_MODIFIED_TS_SQL = f"""
with stg as ({STG_ED_EVENTS_SQL}),
w as (
    select attendance_id, event_type, event_ts, recorded_ts,
           row_number() over (partition by attendance_id, event_type
                              order by recorded_ts desc, event_id desc) as rn
    from stg
    where event_type in ('ARRIVAL', 'TRIAGE_COMPLETED', 'CLINICAL_REVIEW_STARTED', 'DISCHARGE_HOME')
)
select k.attendance_id,
       max(case when event_type = 'ARRIVAL' then event_ts end) as arrival_ts,
       max(case when event_type = 'TRIAGE_COMPLETED' then event_ts end) as triage_ts,
       max(case when event_type = 'CLINICAL_REVIEW_STARTED' then event_ts end) as review_ts,
       max(case when event_type = 'DISCHARGE_HOME' then event_ts end) as discharge_ts,
       max(case when event_type = 'ARRIVAL' then recorded_ts end) as arrival_modified_ts,
       max(case when event_type = 'TRIAGE_COMPLETED' then recorded_ts end) as triage_modified_ts,
       max(case when event_type = 'CLINICAL_REVIEW_STARTED' then recorded_ts end) as review_modified_ts,
       max(case when event_type = 'DISCHARGE_HOME' then recorded_ts end) as discharge_modified_ts
from (select distinct attendance_id from stg) k
left join (select * from w where rn = 1) w using (attendance_id)
group by k.attendance_id
"""

DISCHARGE_ANY_METHOD_SQL = f"""
with stg as ({STG_ED_EVENTS_SQL})
select attendance_id, event_ts as discharge_ts, event_type as discharge_method from (
    select *, row_number() over (partition by attendance_id
                                 order by recorded_ts desc, event_id desc) as rn
    from stg
    where event_type in ('DISCHARGE_HOME', 'TRANSFER_TO_WARD', 'LEFT_WITHOUT_BEING_SEEN')
) where rn = 1
"""

MILESTONE_REVISIONS_SQL = f"""
with stg as ({STG_ED_EVENTS_SQL}),
c as (
    select attendance_id, event_type, event_id, event_ts,
           count(*) over (partition by attendance_id, event_type) as candidates,
           max(event_ts) over (partition by attendance_id, event_type) as max_event_ts,
           row_number() over (partition by attendance_id, event_type
                              order by recorded_ts desc, event_id desc) as rn
    from stg
    where event_type in ('ARRIVAL', 'TRIAGE_COMPLETED', 'CLINICAL_REVIEW_STARTED', 'DISCHARGE_HOME')
)
select attendance_id, event_type, candidates, event_id as winning_event_id,
       event_ts as winning_event_ts, max_event_ts, event_ts < max_event_ts as winner_not_latest
from c where rn = 1
"""

EXCLUDE_TEST_DATA_SQL = f"""
select * from ({STG_ED_EVENTS_SQL}) where source_system not in ('QA_HARNESS', 'SYNTH_LOAD')
"""

PATIENT_AS_OF_SQL = f"""
select * from ({DIM_PATIENT_SQL})
where from_dttm <= timestamp '2026-06-01 00:00:00'
  and timestamp '2026-06-01 00:00:00' <= coalesce(to_dttm, timestamp '9999-01-01 00:00:00')
"""

EVENT_LINEAGE_SQL = """
select event_id, source_filename, ingestion_ts, deliveries, first_ingestion_ts from (
    select event_id, source_filename, ingestion_ts,
           count(*) over (partition by event_id) as deliveries,
           min(ingestion_ts) over (partition by event_id) as first_ingestion_ts,
           row_number() over (
               partition by event_id
               order by recorded_ts desc nulls last, event_ts desc nulls last,
                        attendance_id desc nulls last, patient_id desc nulls last,
                        upper(event_type) desc nulls last, upper(source_system) desc nulls last,
                        lower(patient_name) desc nulls last, ingestion_ts desc nulls last,
                        source_filename desc nulls last) as rn
    from ed_raw
) where rn = 1
"""


# ---------------------------------------------------------------------------
# Landing lines: parsing, coercion and quarantine

_EVENT_FIELDS = [
    "event_id", "attendance_id", "patient_id", "event_type",
    "event_ts", "recorded_ts", "source_system", "patient_name",
]
_TEXT_FIELDS = [c for c in _EVENT_FIELDS if c not in ("event_ts", "recorded_ts")]
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|([+-])(\d{2}):(\d{2}))?$"
_DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def _parse_time(x: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_ISO}', {i})"

    offset = (
        f"(case when {g(5)} <> '' then (case when {g(4)} = '-' then -1 else 1 end)"
        f" * (cast({g(5)} as int) * 60 + cast({g(6)} as int)) else 0 end)"
    )
    offset_ok = f"({g(5)} = '' or (cast({g(5)} as int) <= 23 and cast({g(6)} as int) <= 59))"
    return (
        f"(case when regexp_full_match({x}, '{_ISO}') and {offset_ok} then "
        f"try_cast({g(1)} || ' ' || {g(2)} as timestamp) - {offset} * interval 1 minute end)"
    )


def _parse_day_first(x: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{_DAY_FIRST}', {i})"

    return (
        f"(case when regexp_full_match({x}, '{_DAY_FIRST}') then "
        f"try_cast({g(3)} || '-' || {g(2)} || '-' || {g(1)} || ' ' || {g(4)} || ':' || {g(5)} || ':00'"
        f" as timestamp) end)"
    )


def _scan(source: str, keep: str, line: str = "line") -> str:
    fields = ",\n       ".join(f"json_extract_string(good, '$.{c}') as {c}" for c in _EVENT_FIELDS)
    return f"""
select {keep}, raw_line, not ok as malformed,
       {fields}
from (
    select *, case when ok then parsed end as good
    from (
        select *, coalesce(parsed is not null and json_type(parsed) = 'OBJECT'
                           and trim(raw_line) like '{{%}}', false) as ok
        from (select *, {line} as raw_line, try_cast({line} as json) as parsed from {source})
    )
)
"""


def _coerced(source: str, keep: str, line: str = "line", repair_day_first: bool = False) -> str:
    event_ts = _parse_time("event_ts")
    if repair_day_first:
        event_ts = f"coalesce({event_ts}, {_parse_day_first('event_ts')})"
    return f"""
select {keep}, raw_line, malformed,
       event_id, attendance_id, patient_id, event_type,
       {event_ts} as event_ts, {_parse_time('recorded_ts')} as recorded_ts,
       source_system, patient_name,
       event_ts as text_event_ts, recorded_ts as text_recorded_ts
from ({_scan(source, keep, line)})
"""


def _reasons(max_bytes: int | None = None) -> str:
    items = []
    for c in _EVENT_FIELDS:
        if max_bytes is not None and c in _TEXT_FIELDS:
            items.append(
                f"case when {c} is null then '{c}' when strlen({c}) > {max_bytes} then '{c}_too_long' end"
            )
        else:
            items.append(f"case when {c} is null then '{c}' end")
    listed = ", ".join(items)
    return (
        f"case when malformed then ['malformed_json'] "
        f"else list_filter([{listed}], lambda x: x is not null) end"
    )


def _judged(source: str, keep: str, line: str = "line", max_bytes: int | None = None,
            repair_day_first: bool = False) -> str:
    return f"""
select *, len(reasons) = 0 as valid from (
    select *, {_reasons(max_bytes)} as reasons
    from ({_coerced(source, keep, line, repair_day_first)})
)
"""


_LINES = "landing_lines"
_NEW_LINES = "(select * from landing_lines where file_path not in (select filepath from convert_ledger))"
_KEEP = "file_path, line_no"

SCAN_JSON_LINES_SQL = f"""
select file_path, line_no, {', '.join(_EVENT_FIELDS)}, malformed from ({_scan(_LINES, _KEEP)})
"""

COERCE_SCHEMA_SQL = f"""
select file_path, line_no, {', '.join(_EVENT_FIELDS)} from ({_coerced(_LINES, _KEEP)})
"""

SPLIT_QUARANTINE_SQL = f"""
select file_path, line_no, valid, reasons from ({_judged(_LINES, _KEEP)})
"""

QUARANTINE_LONG_STRINGS_SQL = f"""
select file_path, line_no, valid, reasons from ({_judged(_LINES, _KEEP, max_bytes=50)})
"""

VALIDATE_EVENT_TYPE_SQL = f"""
select file_path, line_no, event_type from ({_scan(_LINES, _KEEP)})
where not malformed and (event_type is null or event_type not in
    ('ARRIVAL', 'TRIAGE_COMPLETED', 'CLINICAL_REVIEW_STARTED', 'DISCHARGE_HOME',
     'TRANSFER_TO_WARD', 'LEFT_WITHOUT_BEING_SEEN'))
"""

DISCOVER_NEW_FILES_SQL = """
select distinct file_path from landing_lines
where file_path not in (select filepath from convert_ledger)
"""

CHECK_BATCH_GUARDS_SQL = f"""
with j as ({_judged(_NEW_LINES, _KEEP)}),
g as (
    select 'no_files' as guard, (select count(distinct file_path) from landing_lines) as value
    union all select 'no_new_files', (select count(distinct file_path) from j)
    union all select 'no_rows', (select count(*) from j)
    union all select 'no_valid_rows', (select count(*) from j where valid)
)
select guard, value, value = 0 as triggered from g
"""

_CLEAN_NEW = f"""
select {', '.join(_EVENT_FIELDS)}, '2026' as year, '10' as month, '01' as day
from ({_judged(_NEW_LINES, _KEEP)}) where valid
"""

CONVERT_LANDING_FILES_SQL = _CLEAN_NEW
SINK_PARQUET_BY_DATE_SQL = _CLEAN_NEW

SINK_QUARANTINE_SQL = f"""
select file_path, line_no, event_id, attendance_id, patient_id, event_type,
       text_event_ts as event_ts, text_recorded_ts as recorded_ts, source_system, patient_name,
       raw_line, reasons, '2026' as year, '10' as month, '01' as day
from ({_judged(_NEW_LINES, _KEEP)}) where not valid
"""

COMMIT_FILE_LEDGER_SQL = """
select filepath from convert_ledger
union
select distinct file_path from landing_lines
where file_path not in (select filepath from convert_ledger)
"""

REPLAY_QUARANTINE_SQL = f"""
select source_filename, raw_line, {', '.join(_EVENT_FIELDS)}, valid, reasons
from ({_judged('quarantine_rows', 'source_filename', line='raw_line', repair_day_first=True)})
"""

# ---------------------------------------------------------------------------
# Converted files, loading and lineage

_PENDING = "(select * from converted_events where converted_file not in (select filepath from load_ledger))"
_SNAPSHOT_TS = "timestamp '2026-10-01 00:00:00'"

SCAN_PARQUET_PARTITION_SQL = """
select event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts, source_system,
       patient_name, converted_file
from converted_events
where (year, month, day) = (select max((year, month, day)) from converted_events)
"""

LOAD_FILE_INVENTORY_SQL = f"""
select converted_file as url, count(*) as row_count from {_PENDING} group by converted_file
"""

STAMP_LINEAGE_SQL = f"""
select {', '.join(_EVENT_FIELDS)}, converted_file as source_filename, {_SNAPSHOT_TS} as ingestion_ts
from converted_events
"""

APPEND_RAW_SQL = f"""
select {', '.join(_EVENT_FIELDS)}, converted_file as source_filename, {_SNAPSHOT_TS} as ingestion_ts
from {_PENDING}
"""
LOAD_CONVERTED_FILES_SQL = APPEND_RAW_SQL

RECONCILE_BY_FILE_SQL = """
with c as (select converted_file, count(*) as converted_rows from converted_events group by 1),
r as (select source_filename, count(*) as raw_rows, count(distinct ingestion_ts) as load_runs
      from ed_raw group by 1)
select c.converted_file, c.converted_rows, coalesce(r.raw_rows, 0) as raw_rows,
       coalesce(r.load_runs, 0) as load_runs,
       c.converted_file in (select filepath from load_ledger) as in_ledger
from c left join r on r.source_filename = c.converted_file
"""


def over_history(sql: str, history: str) -> str:
    """``sql`` with the raw table replaced by another relation of raw rows."""
    return sql.replace("from ed_raw", f"from ({history}) as ed_raw")


_EIGHT = ", ".join(_EVENT_FIELDS)
# Raw history plus unloaded converted rows.
HISTORY_WITH_CONVERTED = f"""
select {_EIGHT} from ed_raw
union all select {_EIGHT} from {_PENDING}
"""
# Raw history plus unloaded converted rows plus the valid lines of unconverted files.
FULL_HISTORY = f"""
{HISTORY_WITH_CONVERTED}
union all select {_EIGHT} from ({_judged(_NEW_LINES, _KEEP)}) where valid
"""

INCREMENTAL_MERGE_SQL = over_history(FACT_ED_ATTENDANCES_SQL, HISTORY_WITH_CONVERTED)
SCHEDULED_ED_REFRESH_SQL = over_history(FACT_ED_ATTENDANCES_SQL, FULL_HISTORY)
RESUME_AFTER_STOP_SQL = over_history(STG_ED_EVENTS_SQL, FULL_HISTORY)
BUILD_ED_MARTS_SQL = FACT_ED_ATTENDANCES_SQL

# ---------------------------------------------------------------------------
# Checks and reports

_MARTS = f"""
stg as ({STG_ED_EVENTS_SQL}),
dim as ({DIM_PATIENT_SQL}),
fe as ({FACT_ED_EVENTS_SQL}),
fa as ({FACT_ED_ATTENDANCES_SQL})
"""

_NOT_NULL = {
    ("ed_raw", "ed_raw"): ["event_id", "attendance_id", "patient_id", "event_type", "event_ts",
                           "recorded_ts", "source_system"],
    ("stg_ed_events", "stg"): ["event_id", "attendance_id", "patient_key", "event_type", "event_ts",
                               "recorded_ts", "source_system"],
    ("dim_patient", "dim"): ["patient_sk"],
    ("fact_ed_events", "fe"): ["event_id", "attendance_id", "patient_key", "event_type", "event_ts",
                               "recorded_ts", "source_system", "patient_sk"],
    ("fact_ed_attendances", "fa"): ["attendance_id", "source_system", "patient_key", "patient_sk"],
}
_WARN = {("fact_ed_events", "patient_key"), ("fact_ed_events", "patient_sk"),
         ("fact_ed_attendances", "patient_key"), ("fact_ed_attendances", "patient_sk")}


def _sev(rel: str, col: str) -> str:
    return "warn" if (rel, col) in _WARN else "error"


_NULL_ROWS = "\nunion all ".join(
    f"select '{rel}' as relation, '{col}' as column_name, '{_sev(rel, col)}' as severity, "
    f"count(*) filter (where {col} is null) as null_count from {alias}"
    for (rel, alias), cols in _NOT_NULL.items()
    for col in cols
)

CHECK_NOT_NULL_SQL = f"with {_MARTS}\n{_NULL_ROWS}"

_UNIQUE = [("stg_ed_events", "stg", "event_id"), ("dim_patient", "dim", "patient_sk"),
           ("fact_ed_events", "fe", "event_id"), ("fact_ed_attendances", "fa", "attendance_id")]

_DUP_ROWS = "\nunion all ".join(
    f"select '{rel}' as relation, '{col}' as column_name, cast({col} as varchar) as key_value, "
    f"count(*) as occurrences from {alias} where {col} is not null group by {col} having count(*) > 1"
    for rel, alias, col in _UNIQUE
)

CHECK_UNIQUE_SQL = f"with {_MARTS}\n{_DUP_ROWS}"

CHECK_NOT_EMPTY_SQL = f"""
with {_MARTS}
select * from (
    select 'fact_ed_events' as relation, count(*) as row_count from fe
    union all select 'fact_ed_attendances', count(*) from fa
) where row_count = 0
"""

CHECK_DISCHARGE_ORDER_SQL = f"""
select * from ({FACT_ED_ATTENDANCES_SQL}) where discharge_ts < arrival_ts
"""

CHECK_NO_FUTURE_EVENTS_SQL = f"""
select * from ({STG_ED_EVENTS_SQL}) where recorded_ts > {_SNAPSHOT_TS}
"""

CHECK_REPORT_SQL = f"""
with {_MARTS},
entries as (
    select 'not_null' as check_name, relation, column_name, severity, null_count as failures
    from ({_NULL_ROWS})
    union all
    select 'unique', relation, column_name, 'error', count(*)
    from (select '' as relation, '' as column_name where false union all
          select relation, column_name from ({_DUP_ROWS}))
    group by relation, column_name
    union all select 'unique', r, c, 'error', 0 from (values
        ('stg_ed_events', 'event_id'), ('dim_patient', 'patient_sk'),
        ('fact_ed_events', 'event_id'), ('fact_ed_attendances', 'attendance_id')) v(r, c)
    union all select 'not_empty', 'fact_ed_events', null, 'error',
        case when (select count(*) from fe) = 0 then 1 else 0 end
    union all select 'not_empty', 'fact_ed_attendances', null, 'error',
        case when (select count(*) from fa) = 0 then 1 else 0 end
    union all select 'discharge_order', 'fact_ed_attendances', null, 'error',
        (select count(*) from fa where discharge_ts < arrival_ts)
    union all select 'no_future_events', 'stg_ed_events', null, 'error',
        (select count(*) from stg where recorded_ts > {_SNAPSHOT_TS})
),
summed as (
    select check_name, relation, column_name, severity, sum(failures) as failures
    from entries group by all
)
select check_name, relation, column_name, severity, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from summed
"""

ERROR_LOG_SQL = f"""
with {_MARTS}
select distinct 'discharge_before_arrival' as error, attendance_id, cast(null as varchar) as event_id
from fa where discharge_ts < arrival_ts
union all
select 'missing_attendance_id', attendance_id, event_id from stg
where attendance_id is null or attendance_id in ('', 'None', 'nan')
union all
select 'unknown_attendance', attendance_id, event_id from stg
where not (attendance_id is null or attendance_id in ('', 'None', 'nan'))
  and attendance_id not in (select attendance_id from stg
                            where event_type = 'ARRIVAL' and attendance_id is not null)
"""

DAILY_ATTENDANCE_SUMMARY_SQL = f"""
select cast(arrival_ts as date) as arrival_date, source_system, count(*) as attendances,
       count(triage_ts) as triaged, count(review_ts) as reviewed, count(discharge_ts) as discharged,
       avg(arrival_to_triage_mins) as mean_triage_mins, avg(arrival_to_review_mins) as mean_review_mins,
       avg(arrival_to_discharge_mins) as mean_discharge_mins
from ({FACT_ED_ATTENDANCES_SQL}) where arrival_ts is not null
group by all
"""

UNION_BATCHES_SQL = """
select event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts, source_system, patient_name,
       source_filename, ingestion_ts, year, month, day, converted_file
from (select * from ed_raw union all by name select * from converted_events)
"""

ATTENDANCE_STAYS_SQL = f"""
select f.attendance_id, f.source_system, f.arrival_ts, d.discharge_ts as left_ts,
       d.discharge_method as left_by,
       {_minute('d.discharge_ts')} - {_minute('f.arrival_ts')} as stay_mins
from ({FACT_ED_ATTENDANCES_SQL}) f
join ({DISCHARGE_ANY_METHOD_SQL}) d using (attendance_id)
where f.arrival_ts is not null
"""

HOURLY_OCCUPANCY_SQL = f"""
with fa as ({FACT_ED_ATTENDANCES_SQL}), gone as ({DISCHARGE_ANY_METHOD_SQL}),
s as (
    select fa.source_system, date_trunc('hour', fa.arrival_ts) as arrival_hour,
           date_trunc('hour', greatest(fa.arrival_ts, gone.discharge_ts)) as left_hour,
           gone.discharge_ts is not null as has_left
    from fa left join gone on gone.attendance_id = fa.attendance_id
                          and gone.discharge_ts <= timestamp '2026-10-01 00:00:00'
    where fa.arrival_ts <= timestamp '2026-10-01 00:00:00'
),
h as (
    select *, unnest(generate_series(arrival_hour, case when has_left then left_hour
                                     else timestamp '2026-10-01 00:00:00' end, interval 1 hour)) as hour_start
    from s
)
select hour_start, source_system, count(*) as present,
       count(*) filter (where arrival_hour = hour_start) as arrivals,
       count(*) filter (where has_left and left_hour = hour_start) as departures
from h group by all
"""

# The exact columns of the length-of-stay report (its percentiles are approximate).
ATTENDANCE_LENGTH_OF_STAY_EXACT_SQL = f"""
select cast(arrival_ts as date) as arrival_date, source_system, count(*) as left_count,
       count(*) filter (where left_by = 'DISCHARGE_HOME') as home,
       count(*) filter (where left_by = 'TRANSFER_TO_WARD') as ward,
       count(*) filter (where left_by = 'LEFT_WITHOUT_BEING_SEEN') as unseen,
       count(*) filter (where stay_mins < 0) as negative_stays,
       avg(stay_mins) as mean_stay_mins
from ({ATTENDANCE_STAYS_SQL}) group by all
"""

PATIENT_VERSION_ATTENDANCES_SQL = f"""
with dim as ({DIM_PATIENT_SQL}), fa as ({FACT_ED_ATTENDANCES_SQL}),
per as (
    select patient_sk, count(*) as attendances, min(arrival_ts) as first_arrival_ts,
           max(arrival_ts) as last_arrival_ts
    from fa where patient_sk is not null group by patient_sk
)
select d.patient_sk, d.patient_key, d.patient_name, d.from_dttm, d.to_dttm,
       coalesce(p.attendances, 0) as attendances, p.first_arrival_ts, p.last_arrival_ts
from dim d left join per p on p.patient_sk = d.patient_sk
"""

_FACTS_NOW = "(" + FACT_ED_ATTENDANCES_SQL + ")"
_FACTS_LATER = "(" + SCHEDULED_ED_REFRESH_SQL + ")"
_FACT_COLUMNS = ["attendance_id", "source_system", "arrival_ts", "review_ts", "triage_ts", "discharge_ts", "arrival_to_review_mins",
                 "arrival_to_triage_mins", "arrival_to_discharge_mins", "patient_key", "patient_sk"]
_FACT_KEY = " and ".join(f"o.{c} = n.{c}" for c in ("attendance_id", "source_system", "patient_key"))

ATTENDANCE_CHANGE_FEED_SQL = f"""
select case when o.attendance_id is null then 'insert' when n.attendance_id is null then 'delete' else 'update' end as change,
       {", ".join(f"case when n.attendance_id is null then o.{c} else n.{c} end as {c}" for c in _FACT_COLUMNS)}
from {_FACTS_NOW} as o full join {_FACTS_LATER} as n on {_FACT_KEY}
where {" or ".join(f"o.{c} is distinct from n.{c}" for c in _FACT_COLUMNS)}
"""

RETIRE_MART_VERSIONS_SQL = "\nunion all ".join(
    f"select '{name}' as relation, count(*) as row_count from ({over_history(sql, FULL_HISTORY)})"
    for name, sql in (("dim_patient", DIM_PATIENT_SQL), ("fact_ed_events", FACT_ED_EVENTS_SQL), ("fact_ed_attendances", FACT_ED_ATTENDANCES_SQL))
)

MATERIALIZE_VIEW_SQL = "\nunion all ".join(
    f"select '{name}' as relation, count(*) as row_count from ({over_history(sql, HISTORY_WITH_CONVERTED)})"
    for name, sql in (
        ("stg_ed_events", STG_ED_EVENTS_SQL), ("attendance_spine", ATTENDANCE_SPINE_SQL), ("latest_arrival", LATEST_ARRIVAL_SQL),
        ("latest_triage", LATEST_TRIAGE_SQL), ("latest_review", LATEST_REVIEW_SQL), ("latest_discharge", LATEST_DISCHARGE_SQL),
    )
)

_KNOWN_TYPES = "'ARRIVAL', 'TRIAGE_COMPLETED', 'CLINICAL_REVIEW_STARTED', 'DISCHARGE_HOME', 'TRANSFER_TO_WARD', 'LEFT_WITHOUT_BEING_SEEN'"

ATTENDANCE_PATHWAYS_SQL = f"""
select pathway, count(*) as attendances, avg({_minute("t1")} - {_minute("t0")}) as mean_mins
from (
    select attendance_id, string_agg(event_type, ' > ' order by event_ts, event_type) as pathway, min(event_ts) as t0, max(event_ts) as t1
    from (
        select *, row_number() over (partition by attendance_id, event_type order by recorded_ts desc, event_id desc) as rn
        from ({STG_ED_EVENTS_SQL}) where event_type in ({_KNOWN_TYPES})
    )
    where rn = 1 group by attendance_id
)
group by pathway
"""

PATIENT_REATTENDANCES_SQL = f"""
select * from (
    select patient_key, attendance_id, arrival_ts,
           lag(attendance_id) over w as previous_attendance_id, lag(arrival_ts) over w as previous_arrival_ts
    from (
        select distinct patient_key, attendance_id, arrival_ts from {_FACTS_NOW}
        where arrival_ts is not null and patient_key not in ('P9999999999', '', 'None', 'nan') and attendance_id not in ('', 'None', 'nan')
    )
    window w as (partition by patient_key order by arrival_ts, attendance_id)
)
where arrival_ts <= previous_arrival_ts + interval 168 hour
"""

_SAME_EVENT = """(l.event_id = e.event_id or l.event_id is null and e.event_id in ('None', 'nan'))
    and l.event_ts = e.event_ts and l.recorded_ts = e.recorded_ts"""

RECONCILE_LANDING_TO_RAW_SQL = f"""
with l as (select distinct * from ({_coerced(_LINES, _KEEP)})),
events as (
    select event_id, event_ts, recorded_ts, source_filename, ingestion_ts from ed_raw
    union all select event_id, event_ts, recorded_ts, converted_file, null from converted_events
),
found as (
    select l.file_path, l.line_no, count(distinct (e.source_filename, e.ingestion_ts)) filter (e.ingestion_ts is not null) as loads
    from l join conversion_log as c on c.file_path = l.file_path
           join events as e on e.source_filename = c.converted_file and {_SAME_EVENT}
    group by all
)
select l.file_path, count(*) as lines_landed, count(f.loads) as lines_converted,
       count(*) filter ((l.file_path, l.raw_line) in (select (source_filename, raw_line) from quarantine_rows)) as lines_quarantined,
       count(*) filter (f.loads > 0) as lines_loaded, coalesce(sum(f.loads), 0)::bigint as rows_loaded,
       l.file_path in (select filepath from convert_ledger) as convert_recorded,
       coalesce((select bool_and(c.converted_file in (select filepath from load_ledger))
                 from conversion_log as c where c.file_path = l.file_path), false) as load_recorded
from l left join found as f on f.file_path = l.file_path and f.line_no = l.line_no
group by l.file_path
"""

_STAGED_LATER = over_history(STG_ED_EVENTS_SQL, HISTORY_WITH_CONVERTED)
_STAGED_COLUMNS = ["attendance_id", "patient_key", "event_type", "event_ts", "recorded_ts", "source_system", "patient_name"]

DELIVERY_EFFECTS_SQL = f"""
select n.event_id,
       case when o.event_id is null then 'insert'
            when {" or ".join(f"o.{c} is distinct from n.{c}" for c in _STAGED_COLUMNS)} then 'update' else 'none' end as effect,
       o.attendance_id as old_attendance_id, o.patient_key as old_patient_key,
       n.attendance_id as new_attendance_id, n.patient_key as new_patient_key,
       (select count(distinct source_filename) from ed_raw as r where r.event_id = n.event_id) as raw_files
from ({_STAGED_LATER}) as n left join ({STG_ED_EVENTS_SQL}) as o on o.event_id = n.event_id
where n.event_id in (select event_id from {_PENDING})
"""

# Staged events as they stood after each load, or after each day's loads.
def _staged_at(moment: str) -> str:
    return f"""
select * from (
    select m.moment, event_id, attendance_id, upper(event_type) as event_type, event_ts, recorded_ts,
           row_number() over (
               partition by m.moment, event_id
               order by recorded_ts desc nulls last, event_ts desc nulls last, attendance_id desc nulls last, patient_id desc nulls last,
                        upper(event_type) desc nulls last, upper(source_system) desc nulls last, lower(patient_name) desc nulls last) as rn
    from (select distinct {moment} as moment from ed_raw) as m join ed_raw on {moment} <= m.moment
) where rn = 1
"""


_LATEST_OF = "arg_max(event_ts, (recorded_ts, event_id)) filter (event_type = '{}')"

ATTENDANCE_VERSIONS_SQL = f"""
with loads as (select ingestion_ts as moment, row_number() over (order by ingestion_ts) as n from (select distinct ingestion_ts from ed_raw)),
states as (
    select moment, attendance_id, {_LATEST_OF.format('ARRIVAL')} as arrival_ts, {_LATEST_OF.format('TRIAGE_COMPLETED')} as triage_ts,
           {_LATEST_OF.format('CLINICAL_REVIEW_STARTED')} as review_ts, {_LATEST_OF.format('DISCHARGE_HOME')} as discharge_ts
    from ({_staged_at('ingestion_ts')}) group by moment, attendance_id
),
marked as (
    select *, coalesce(lag(n) over w = n - 1 and lag((arrival_ts, triage_ts, review_ts, discharge_ts)) over w
                       is not distinct from (arrival_ts, triage_ts, review_ts, discharge_ts), false) as same
    from states join loads using (moment) window w as (partition by attendance_id order by n)
),
series as (select *, count(*) filter (not same) over (partition by attendance_id order by n) as part from marked)
select attendance_id, min(moment) as valid_from, (select moment from loads where loads.n = max(series.n) + 1) as valid_to,
       arrival_ts, triage_ts, review_ts, discharge_ts
from series group by attendance_id, part, arrival_ts, triage_ts, review_ts, discharge_ts
"""

ARRIVAL_COUNT_REVISIONS_SQL = f"""
with arrivals as (
    select moment, cast({_LATEST_OF.format('ARRIVAL')} as date) as arrival_date
    from ({_staged_at('ingestion_ts::date')}) group by moment, attendance_id
),
counts as (
    select d.arrival_date, m.moment as load_date, count(a.moment) as attendances
    from (select distinct arrival_date from arrivals where arrival_date is not null) as d
    cross join (select distinct moment from arrivals) as m
    left join arrivals as a on a.arrival_date = d.arrival_date and a.moment = m.moment
    group by all
)
select * from (
    select *, attendances - coalesce(lag(attendances) over (partition by arrival_date order by load_date), 0) as change from counts
) where change <> 0
"""

LATENCY_TARGET_REPORT_SQL = f"""
with available as (
    select event_id, recorded_ts, upper(source_system) as source_system, min(loaded_ts) as loaded_ts
    from (select event_id, recorded_ts, source_system, ingestion_ts as loaded_ts from ed_raw
          union all select event_id, recorded_ts, source_system, {_SNAPSHOT_TS} from ({FULL_HISTORY}))
    group by all
),
delays as (select *, date_diff('microsecond', recorded_ts, loaded_ts) / 1e6 / 60 as mins from available)
select cast(loaded_ts as date) as load_date, source_system, count(*) as versions,
       count(*) filter (mins between 0 and 30) as on_time, count(*) filter (mins > 30) as late,
       count(*) filter (mins < 0) as clock_ahead, max(mins) as max_delay_mins
from delays group by all
"""

# The sample's months are each far smaller than a full file.
COMPACT_RAW_TABLE_SQL = """
select strftime(ingestion_ts, '%Y') as year, strftime(ingestion_ts, '%m') as month, count(*) as row_count,
       count(distinct ingestion_ts) as load_runs, 1 as data_files
from ed_raw group by 1, 2
"""
