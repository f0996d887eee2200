"""Sets of tables that change together, bucket by bucket.

A table's rows are dealt into buckets by its keys, and every bucket is a folder of
its own: ``<root>/<table>/<write>/_bucket=<n>``. ``<root>/_published/version=<n>``
lists the folders that make up each version. A new version writes only the buckets
that changed and lists the others where they are, so a small change costs little
however large the tables have grown. A version counts from the moment its list is
complete: readers see the whole of it or the version before, and a writer that
fails leaves the current one as it was.

Row changes don't rewrite a bucket either: it gets a small second folder, a layer,
with its new rows and with marks for the rows of the first that no longer count.
:meth:`Draft.settle` writes such buckets anew without these rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.changes import COPIES, apply_changes
from wardline.sources.folders import remove_folder, subfolders
from wardline.sources.sinks import read_or_empty
from wardline.sources.small_files import write_apart

BUCKET = "_bucket"
_LIST = "relation string, columns string, keys array<string>, buckets int, bucket int, folders array<string>"
#: In a layer, the mark of a row that no longer counts; null beside a row that does.
HIDES = "_hides"
_MARK_BITS = 44
#: So many marks, of 8 bytes each, go to every task, so that the rows they are compared with aren't shuffled.
_FEW_MARKS = 4_000_000
#: Folders that this process wrote. It removes no others.
_made: set[str] = set()


@dataclass(frozen=True)
class StoredTable:
    """Where a table's buckets lie: ``folders`` has the write that each one comes from, and that of its layer."""

    columns: T.StructType
    keys: tuple[str, ...]
    buckets: int
    folders: dict[int, tuple[str, ...]]

    def bucket_of_row(self) -> Column:
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets)) if self.keys else F.lit(0)

    def paths(self, root: str, name: str, only: Sequence[int] | None = None) -> list[str]:
        return self._paths(root, name, only, slice(None))

    def _paths(self, root: str, name: str, only: Sequence[int] | None, which: slice) -> list[str]:
        wanted = self.folders if only is None else [b for b in only if b in self.folders]
        return [f"{root}/{name}/{write}/{BUCKET}={b}" for b in wanted for write in self.folders[b][which] if write]

    def mark(self) -> Column:
        """A number that equal rows share and, but for rare cases within a bucket, no others."""
        digest = F.xxhash64(*[F.col(f"`{c}`") for c in self.columns.names])
        return F.shiftleft(self.bucket_of_row().cast("bigint"), _MARK_BITS) + F.pmod(digest, F.lit(1 << _MARK_BITS))

    def base(self, spark: SparkSession, root: str, name: str, only: Sequence[int] | None = None) -> DataFrame:
        """The rows of the buckets' first folders, whether they still count or not."""
        return _read(spark, self.columns, self._paths(root, name, only, slice(1)))

    def layer(self, spark: SparkSession, root: str, name: str, only: Sequence[int] | None = None) -> DataFrame | None:
        """The new rows and the marks of the buckets' layers, told apart by ``_hides``; None without layers."""
        paths = self._paths(root, name, only, slice(1, None))
        return _read(spark, T.StructType([*self.columns.fields, T.StructField(HIDES, T.LongType())]), paths) if paths else None

    def read(self, spark: SparkSession, root: str, name: str, only: Sequence[int] | None = None) -> DataFrame:
        """The rows of all buckets or of some."""
        rows, layer = self.base(spark, root, name, only), self.layer(spark, root, name, only)
        if layer is None:
            return rows
        return self.marked(rows, _marks(layer), "left_anti").unionByName(_counting(layer))

    def marked(self, rows: DataFrame, marks: DataFrame, how: str) -> DataFrame:
        """Rows with one of the marks (``left_semi``) or with none (``left_anti``)."""
        return rows.join(marks, self.mark() == marks[HIDES], how)


def _read(spark: SparkSession, columns: T.StructType, paths: list[str]) -> DataFrame:
    # Folders within a bucket only keep files apart; they are no columns.
    files = spark.read.schema(columns).option("recursiveFileLookup", "true")
    return files.parquet(*paths) if paths else spark.createDataFrame([], columns)


def _counting(layer: DataFrame) -> DataFrame:
    return layer.where(F.col(HIDES).isNull()).drop(HIDES)


def _marks(rows: DataFrame) -> DataFrame:
    marks = rows.where(F.col(HIDES).isNotNull()).select(HIDES)
    return F.broadcast(marks) if marks.count() <= _FEW_MARKS else marks


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest published version under ``root``, or None if none was published."""
    lists = read_or_empty(spark, f"{root}/_published", T.StructType([T.StructField("version", T.IntegerType())]))
    return lists.agg(F.max("version")).first()[0]


def published_tables(spark: SparkSession, root: str, version: int | None = None) -> dict[str, StoredTable]:
    """The tables of ``version`` (default: the current one) and where their buckets lie."""
    v = current_version(spark, root) if version is None else version
    if v is None:
        raise ValueError(f"no version has been published under {root}")
    tables: dict[str, StoredTable] = {}
    # One row for each table and one for each of its buckets, whose number is fixed.
    rows = spark.read.schema(_LIST).parquet(f"{root}/_published/version={v}").collect()
    for row in rows:
        if row.bucket is None:
            tables[row.relation] = StoredTable(T.StructType.fromJson(json.loads(row.columns)), tuple(row["keys"]), row.buckets, {})
    for row in rows:
        if row.bucket is not None:
            tables[row.relation].folders[row.bucket] = tuple(row.folders)
    return tables


def read_version(spark: SparkSession, root: str, tables: Sequence[str], version: int | None = None) -> dict[str, DataFrame]:
    """The named tables of ``version`` (default: the current one)."""
    stored = published_tables(spark, root, version)
    return {t: stored[t].read(spark, root, t) for t in tables}


def read_differences(spark: SparkSession, root: str, name: str, old: int, new: int) -> tuple[DataFrame, DataFrame]:
    """A table's rows in two versions, without most of those that both have in common."""
    before, after = (published_tables(spark, root, v)[name] for v in (old, new))
    differ = [b for b in before.folders | after.folders if before.folders.get(b) != after.folders.get(b)]
    layered = [b for b in differ if len(after.folders.get(b, ())) > 1 and before.folders.get(b, ("",))[0] == after.folders[b][0]]
    rest = [b for b in differ if b not in layered]
    old_rows, new_rows = (t.read(spark, root, name, rest) for t in (before, after))
    if not layered:
        return old_rows, new_rows
    # The first folder is the same: only rows marked since then differ, and those of the layers.
    was, now = (t.layer(spark, root, name, layered) for t in (before, after))
    gone = after.marked(before.base(spark, root, name, layered), _marks(now), "left_semi")
    if was is not None:
        gone = before.marked(gone, _marks(was), "left_anti").unionByName(_counting(was))
    return old_rows.unionByName(gone), new_rows.unionByName(_counting(now))


def read_keys(spark: SparkSession, root: str, name: str, keys: DataFrame) -> DataFrame:
    """The rows of a current table whose keys are among ``keys``, from the buckets that may hold them.

    ``keys`` has the columns by which the table is dealt into buckets; null keys
    equal each other. All other files stay unread.
    """
    table = published_tables(spark, root)[name]
    keys = keys.select(*table.keys).distinct()
    # No more numbers than the table has buckets.
    asked = [r[0] for r in keys.select(table.bucket_of_row().alias(BUCKET)).distinct().collect()]
    rows = table.read(spark, root, name, asked)
    wanted = keys.select(F.struct(*table.keys).alias("_wanted"))
    return rows.join(wanted, F.struct(*[rows[k] for k in table.keys]) == wanted["_wanted"], "left_semi")


def read_buckets(spark: SparkSession, root: str, name: str, buckets: Sequence[int]) -> DataFrame:
    """The rows of some buckets of a current table."""
    return published_tables(spark, root)[name].read(spark, root, name, buckets)


class Draft:
    """A version in the making. Nothing of it is visible to readers until :meth:`publish`."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, StoredTable] | None = None):
        """``tables`` are those of a published version to begin with, by default none."""
        self.spark, self.root, self.tables = spark, root, dict(tables or {})

    def _write(self, name: str, rows: DataFrame, table: StoredTable, apart: str | None = None) -> dict[int, tuple[str, ...]]:
        """Write rows, one file for each bucket unless they name their bucket, and return where each bucket is."""
        write = uuid.uuid4().hex
        folder = f"{self.root}/{name}/{write}"
        _made.add(folder)
        if BUCKET not in rows.columns:
            # Spark deals rows out by the same hash, so each task writes one bucket.
            dealt = rows.repartition(table.buckets, *table.keys) if table.keys else rows.coalesce(1)
            rows = dealt.withColumn(BUCKET, table.bucket_of_row())
        if apart:
            write_apart(rows, folder, BUCKET, apart)
        else:
            # Ids and digests, most of what the tables hold, take about half the space in zstd.
            rows.write.partitionBy(BUCKET).option("compression", "zstd").parquet(folder)
        return {int(b.split("=")[1]): (write,) for b in subfolders(self.spark, folder) if b.startswith(BUCKET)}

    def place(self, name: str, rows: DataFrame, apart: str | None = None) -> None:
        """Store ``rows`` in the buckets named in their column ``_bucket``, in place of what these held.

        Rows are written as they are partitioned, or, with an extra column ``apart``, those of
        each of its values to a file of their own. Other buckets of the table stay as they are.
        """
        columns = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields if f.name not in (BUCKET, apart)])
        table = self.tables.get(name) or StoredTable(columns, (), 0, {})
        self.tables[name] = replace(table, folders=table.folders | self._write(name, rows, table, apart))

    def write(self, name: str, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Replace a whole table, dealt into as many buckets as there are shuffle partitions, and return it.

        Without ``keys``, for small tables, there is one bucket.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions")) if keys else 1
        columns = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields])
        table = StoredTable(columns, tuple(keys), buckets, {})
        self.tables[name] = replace(table, folders=self._write(name, rows, table))
        return self.read(name)

    def update(self, name: str, changes: DataFrame) -> list[int]:
        """Apply row changes to a table, writing only layers for the buckets they fall in; returns these.

        ``changes`` come from :func:`wardline.operators.changes.row_changes`. Rows that no
        longer count stay stored until :meth:`settle`.
        """
        table, where = self.tables[name], (self.spark, self.root, name)
        changes = changes.withColumn(BUCKET, table.bucket_of_row()).checkpoint()
        touched = sorted(r[0] for r in changes.select(BUCKET).distinct().collect())
        if touched:
            marks = _marks(changes.where(F.col(COPIES) < 0).select(table.mark().alias(HIDES)).distinct())
            # Rows that share a mark are compared as a whole; what is left of them is stored again.
            marked = table.marked(table.read(*where, touched), marks, "left_semi")
            new = apply_changes(marked, changes.drop(BUCKET), table.keys, table.buckets)
            hidden, layer = marks, table.layer(*where, touched)
            if layer is not None:
                hidden = hidden.unionByName(layer.where(F.col(HIDES).isNotNull()).select(HIDES))
            rest = hidden.withColumn(BUCKET, F.shiftright(HIDES, _MARK_BITS).cast("int"))
            if layer is not None:
                kept = table.marked(_counting(layer), marks, "left_anti").withColumn(BUCKET, table.bucket_of_row())
                rest = kept.unionByName(rest, allowMissingColumns=True)
            both = new.withColumn(BUCKET, table.bucket_of_row()).unionByName(
                rest.repartition(table.buckets, BUCKET), allowMissingColumns=True
            )
            layers = self._write(name, both, table)
            self.tables[name] = replace(
                table, folders=table.folders | {b: table.folders.get(b, ("",))[:1] + layers[b] for b in layers}
            )
        return touched

    def settle(self, name: str, share: float = 0) -> None:
        """Write the buckets with rows that no longer count anew without these.

        With a ``share``, nothing is done until the layers have more than that share of the
        table's rows, so that many small changes cost little more than one large one.
        """
        table, where = self.tables[name], (self.spark, self.root, name)
        layer = table.layer(*where)
        if layer is None or (share and layer.count() <= share * table.base(*where).count()):
            return
        marked = layer.where(F.col(HIDES).isNotNull()).select(F.shiftright(HIDES, _MARK_BITS).alias(BUCKET))
        buckets = [r[0] for r in marked.distinct().collect()]
        if buckets:
            # Rows stay where they are read: their files name their bucket, so nothing is shuffled.
            written = self._write(name, table.read(*where, buckets).withColumn(BUCKET, table.bucket_of_row()), table)
            kept = {b: f for b, f in table.folders.items() if b not in buckets}
            self.tables[name] = replace(table, folders=kept | written)

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark, self.root, name)

    def publish(self) -> int:
        """Make this the current version and return its number.

        If another writer has published that number meanwhile, this one fails.
        """
        version = (current_version(self.spark, self.root) or 0) + 1
        rows = []
        for name, table in self.tables.items():
            rows.append((name, table.columns.json(), list(table.keys), table.buckets, None, None))
            rows += [(name, None, None, None, bucket, list(folders)) for bucket, folders in table.folders.items()]
        folder = f"{self.root}/_published/version={version}"
        self.spark.createDataFrame(rows, _LIST).coalesce(1).write.parquet(folder)
        _made.add(folder)
        return version


def retire_versions(spark: SparkSession, root: str) -> None:
    """Remove what this process wrote under ``root`` and the current version doesn't use.

    That holds for superseded versions and for what failed runs left behind. Queries
    that still read an older version must begin again. Files of other processes
    stay; :func:`stored_versions` shows them.
    """
    version = current_version(spark, root)
    if version is None:
        return
    used = {path for name, table in published_tables(spark, root, version).items() for path in table.paths(root, name)}
    for folder in sorted(f for f in _made if f.startswith(f"{root}/")):
        if "/_published/" in folder:
            gone = not folder.endswith(f"/version={version}")
        else:
            parts = [f"{folder}/{b}" for b in subfolders(spark, folder)]
            gone = used.isdisjoint(parts)
            for part in parts if not gone else []:
                if part not in used:
                    remove_folder(spark, part)
        if gone:
            remove_folder(spark, folder)
            _made.discard(folder)


def stored_versions(spark: SparkSession, root: str, tables: Sequence[str]) -> DataFrame:
    """``relation``, ``version`` and ``row_count`` of all data stored under ``root``, used or not.

    ``version`` is the current version's number, or the name of a write of which
    buckets are left that the current version doesn't use, or 'replaced' for single rows
    that no longer count but are still in its files.
    """
    current, counts = published_tables(spark, root), []
    for name in tables:
        table = current[name]
        used = table.paths(root, name)
        found = {str(current_version(spark, root)): table.read(spark, root, name)}
        for write in subfolders(spark, f"{root}/{name}"):
            left = [p for b in subfolders(spark, f"{root}/{name}/{write}") if (p := f"{root}/{name}/{write}/{b}") not in used]
            found |= {write: _read(spark, table.columns, left)} if left else {}
        counts += [
            rows.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("relation"), F.lit(version).alias("version"), "row_count")
            for version, rows in found.items()
        ]
        layer = table.layer(spark, root, name)
        if layer is not None:
            replaced = layer.agg(F.count(HIDES).alias("row_count")).where("row_count > 0")
            counts.append(replaced.select(F.lit(name).alias("relation"), F.lit("replaced").alias("version"), "row_count"))
    out = counts[0]
    for count in counts[1:]:
        out = out.unionByName(count)
    return out
