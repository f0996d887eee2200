"""Column functions over whole texts, evaluated in Arrow batches on the executors."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf


def per_text(function: Callable[[str], Any], arrow_type: pa.DataType, spark_type: str) -> Callable[[str], Column]:
    """A column function that applies ``function`` to each text; a null text counts as empty."""

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([function(t.as_py() or "") for t in texts], type=arrow_type)

    batch.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # The type's text needs a running session, so the function is made when it is applied.
    return lambda column: arrow_udf(batch, returnType=spark_type)(column)


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until the table has no column of that name in any case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
