"""Type-2 history and point-in-time lookups.

``scd2`` turns a stream of observations into versions: a version opens where
the tracked attribute changes in event-time order, and ends one millisecond
before the next version opens. ``as_of_join`` attaches to each fact the version
in force at a probe time.

Both run on :mod:`wardline.operators.sequence` scans, so one very busy key
(such as the shared "unidentified patient" id) is spread over many tasks. The
as-of join never pairs every fact with every version of its key: versions and
facts are merged into one ordered stream and each fact takes the latest
version that started at or before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.keys import surrogate_key
from wardline.functions.timestamps import OPEN_END, ntz_literal
from wardline.operators.sequence import SEGMENT, next_value, previous_value, segment_busy


def _one_millisecond():
    return F.expr("INTERVAL '0.001' SECOND")


def scd2(
    df: DataFrame,
    key: str,
    attribute: str,
    ts: str,
    tiebreak: Sequence[str] = (),
    null_safe: bool = False,
    key_name: str = "patient_sk",
    from_name: str = "from_dttm",
    to_name: str = "to_dttm",
    segments: int | None = None,
) -> DataFrame:
    """Versions of ``attribute`` per ``key`` in ``(ts, *tiebreak)`` order.

    A row opens a version when it is the key's first row, when the previous
    row's attribute is null, or when both are non-null and differ. With
    ``null_safe`` a null is a value of its own: a row opens a version when its
    attribute is distinct from the previous one. Each version carries the
    opening row's attribute, starts at its ``ts``, ends 1 ms before the next
    version's start (null for the last) and is keyed by the MD5 surrogate of
    the key and start.

    Output columns: ``key_name``, ``key``, ``attribute``, ``from_name``, ``to_name``.
    """
    order = [ts, *tiebreak]
    rows = df.select(key, attribute, *order)
    seg = segment_busy(rows, [key], ts, segments)
    with_prev = previous_value(
        seg, [key], order, F.struct(F.col(attribute).alias("a")), "_prev", ignore_nulls=False
    )
    prev = F.col("_prev.a")
    first = F.col("_prev").isNull()
    if null_safe:
        opens = first | ~F.col(attribute).eqNullSafe(prev)
    else:
        opens = first | prev.isNull() | (F.col(attribute).isNotNull() & (F.col(attribute) != prev))
    versions = with_prev.where(opens).drop("_prev")
    ended = next_value(versions, [key], order, F.col(ts), "_next_start", ignore_nulls=True)
    return ended.select(
        surrogate_key(key, ts).alias(key_name),
        F.col(key),
        F.col(attribute),
        F.col(ts).alias(from_name),
        (F.col("_next_start") - _one_millisecond()).alias(to_name),
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    probe: str,
    take: Sequence[str],
    start: str = "from_dttm",
    end: str = "to_dttm",
    half_open: bool = False,
    segments: int | None = None,
    fact_key: str | None = None,
) -> DataFrame:
    """Attach to each fact the ``take`` columns of the version in force at ``probe``.

    ``versions`` is a type-2 history: per key, intervals ordered by ``start``
    that do not overlap, the last one possibly open (null ``end``). By default
    a version matches when ``start <= probe <= coalesce(end, 9999-01-01)``, so a
    probe in the 1 ms gap before a change matches nothing. With ``half_open``
    it matches from its start until the next version's start, the last one
    open-ended. Versions sharing a start leave only the last of them (the one
    whose interval is not empty) matchable. Unmatched facts get nulls; the fact
    row count never changes. ``fact_key`` names the fact's key column when it
    differs from the versions' ``key``.
    """
    fact_key = fact_key or key
    fact_cols = facts.columns
    open_end = ntz_literal(OPEN_END)
    marker = F.struct(
        F.col(start).alias("_start"),
        F.coalesce(F.col(end), open_end).alias("_end"),
        *[F.col(c).alias(f"_v_{c}") for c in take],
    )
    markers = versions.select(
        F.col(key).alias("_k"),
        F.col(start).alias("_t"),
        F.lit(0).alias("_kind"),
        F.coalesce(F.col(end), open_end).alias("_tb"),
        marker.alias("_m"),
        F.lit(None).cast(facts.select(F.struct(*fact_cols).alias("p")).schema["p"].dataType).alias("_p"),
        F.lit(None).cast("bigint").alias("_spread"),
    )
    probes = facts.select(
        F.col(fact_key).alias("_k"),
        F.col(probe).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("_tb"),
        F.lit(None).cast(versions.select(marker.alias("m")).schema["m"].dataType).alias("_m"),
        F.struct(*fact_cols).alias("_p"),
        # Facts without a probe time match nothing; a hash keeps them apart from each other.
        F.when(F.col(probe).isNull(), F.xxhash64(*fact_cols)).alias("_spread"),
    )
    keys, order = ["_k", "_spread"], ["_t", "_kind", "_tb"]
    seg = segment_busy(markers.unionByName(probes), keys, "_t", segments)
    scanned = previous_value(seg, keys, order, F.col("_m"), "_in_force", ignore_nulls=True)
    found = F.col("_in_force")
    hit = found.isNotNull() & F.col("_t").isNotNull()
    if not half_open:
        hit = hit & (F.col("_t") <= found.getField("_end"))
    out = scanned.where(F.col("_kind") == 1).select(
        *[F.col(f"_p.{c}").alias(c) for c in fact_cols],
        *[F.when(hit, found.getField(f"_v_{c}")).alias(c) for c in take],
    )
    return out.drop(SEGMENT) if SEGMENT in out.columns else out


def version_at(versions: DataFrame, instant, start: str = "from_dttm", end: str = "to_dttm") -> DataFrame:
    """The versions whose closed interval ``[start, coalesce(end, 9999-01-01)]`` holds ``instant``."""
    t = ntz_literal(instant) if isinstance(instant, str) else instant
    return versions.where(
        (F.col(start) <= t) & (t <= F.coalesce(F.col(end), ntz_literal(OPEN_END)))
    )
