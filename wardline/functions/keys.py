"""Deterministic keys built from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that stands for a null part of a surrogate key, so (a, null) and
# (null, a) hash differently and a null never vanishes from the key.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', nulls replaced by a token.

    Timestamps render as 'YYYY-MM-DD hh:mm:ss' with a fraction only when it is
    not zero, trailing zeros dropped.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_TOKEN))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
