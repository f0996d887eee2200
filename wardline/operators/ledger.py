"""File ledgers: which files a stage has already finished.

A ledger is a table of ``filepath`` values. Finding new work is a left anti
join of candidate files against it (Spark broadcasts the ledger only when its
measured size is under the broadcast threshold, otherwise it sort-merges), and
a run is named by a fingerprint of exactly the files it takes, so rerunning
the same work overwrites its own earlier output instead of adding to it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_files(candidates: DataFrame, ledger: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Distinct candidate paths absent from the ledger, compared as exact text."""
    done = ledger.select(F.col("filepath").alias(path_col))
    return candidates.select(path_col).distinct().join(done, path_col, "left_anti")


def unprocessed(rows: DataFrame, ledger: DataFrame, path_col: str) -> DataFrame:
    """Rows whose ``path_col`` file is absent from the ledger, copies kept."""
    done = ledger.select(F.col("filepath").alias(path_col))
    return rows.join(done, path_col, "left_anti")


def run_fingerprint(files: DataFrame, path_col: str = "file_path") -> str | None:
    """A name for the run that processes exactly these files; None when there are none.

    Computed by one aggregate (count and two order-free hash sums) over the
    distinct paths, so it is the same for any order or split of the listing.
    """
    distinct = files.select(path_col).distinct()
    row = distinct.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(path_col).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(path_col).cast("decimal(38,0)")).alias("h2"),
    ).first()
    if row is None or row["n"] == 0:
        return None
    text = f"{row['n']}:{row['h1']}:{row['h2']}"
    # Begins with a letter, so that a folder of this name never reads as a number.
    return "r" + hashlib.sha256(text.encode()).hexdigest()[:24]


def ledger_after(ledger: DataFrame, finished: DataFrame, path_col: str = "file_path") -> DataFrame:
    """The ledger once ``finished`` files are added: each path once."""
    added = finished.select(F.col(path_col).alias("filepath"))
    return ledger.select("filepath").unionByName(added).distinct()
