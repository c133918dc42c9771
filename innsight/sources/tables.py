"""Snapshots: typed scans of the hotel tables and versioned snapshot writes.

A snapshot is an immutable mapping of table name to DataFrame. Jobs never
update tables in place; a job that changes tables writes a new snapshot
version folder and marks it complete only after every table is written, so a
reader never sees half a version.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from innsight.functions.columns import canonical, nights, wall_clock
from innsight.session import cut_lineage, list_dir, path_exists, read_marker, release, write_marker
from innsight.sources.schema import DEFAULTS, ENUMS, SCHEMAS, TABLES

COMPLETE_MARKER = "_VERSION_COMPLETE"

#: Whole-number columns that conformed tables have beside the declared ones, derived from them.
DERIVED: dict[str, dict[str, Callable[[], Column]]] = {"reservation": {"num_nights": nights}}


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


class Snapshot(Mapping):
    """Table name -> DataFrame, loaded lazily on first use."""

    def __init__(self, tables: Mapping[str, DataFrame] | None = None,
                 loader: Callable[[str], DataFrame] | None = None, names: tuple[str, ...] = TABLES):
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._loader = loader
        self._names = tuple(dict.fromkeys(tuple(names) + tuple(self._tables)))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None or name not in self._names:
                raise KeyError(name)
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def replace(self, **tables: DataFrame) -> "Snapshot":
        """A new snapshot with some tables swapped; the others are shared."""
        merged = {name: self[name] for name in self._names if name not in tables}
        merged.update(tables)
        return Snapshot(merged, names=tuple(dict.fromkeys(self._names + tuple(tables))))

    @property
    def spark(self) -> SparkSession:
        return self[next(iter(self._names))].sparkSession


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """Scan one table with its declared schema.

    ``path`` is a folder of tables or a snapshot version. With ``strict``, the
    schemas in all file footers are merged by a Spark job first; different types
    or columns raise :class:`SchemaMismatch`.
    """
    return _scan(spark, table_folders(spark, path).get(name, [table_path(path, name)]), name, strict)


def _scan(spark: SparkSession, locations: list[str], name: str, strict: bool, derived: StructType = StructType()) -> DataFrame:
    """Scan files of one table. ``derived`` columns are computed for rows stored without them."""
    declared = StructType([*SCHEMAS[name], *derived])
    if strict:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(*locations).schema
        except (PySparkException, Py4JJavaError) as exc:
            if "CANNOT_MERGE" in str(exc):
                raise SchemaMismatch(f"{name}: files differ in their schemas") from exc
            raise
        check_schema(name, stored, declared)
    rows = spark.read.schema(declared).parquet(*locations)
    return rows.withColumns({f.name: F.coalesce(f.name, DERIVED[name][f.name]()) for f in derived}) if derived else rows


def _shape(dtype) -> str:
    return dtype.simpleString()


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    got = [(f.name, _shape(f.dataType)) for f in stored.fields]
    want = [(f.name, _shape(f.dataType)) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")


def load_tables(spark: SparkSession, path: str, strict: bool = False) -> Snapshot:
    """The hotel tables under ``path`` (one ``NAME.parquet`` each) as a lazy snapshot.

    ``path`` may also be a snapshot version written by :func:`write_snapshot`, or
    a folder of them, of which the latest complete one is read.
    """
    base = latest_version(spark, path) or path
    folders, derived = _version(spark, base)
    return Snapshot(loader=lambda name: _scan(
        spark, folders.get(name, [table_path(base, name)]), name, strict, derived.get(name, StructType())))


def fill_defaults(df: DataFrame, table: str, now=None) -> DataFrame:
    """Cast to the declared schema, adding omitted columns with their declared
    default (NULL when none). Columns present keep their values, NULLs included."""
    declared = SCHEMAS[table]
    now = now or dt.datetime.now().replace(microsecond=0)
    cols = []
    for field in declared.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        if default == "now":
            value = wall_clock(now)
        elif isinstance(default, str) and field.dataType.typeName() == "decimal":
            value = F.lit(Decimal(default))
        else:
            value = F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_rows(df: DataFrame, table: str, now=None) -> DataFrame:
    """Conform a table's rows: declared schema and defaults for omitted columns,
    canonical enum spelling, derived ``num_nights``.

    Every row is kept. Enum values lose surrounding spaces and take the
    canonical spelling when they match an allowed value ignoring case; other
    values stay as they are.
    """
    if set(df.columns) != set(SCHEMAS[table].fieldNames()):
        df = fill_defaults(df, table, now)
    for enum_table, column, allowed in ENUMS:
        if enum_table != table:
            continue
        if "." in column:
            parent, child = column.split(".")
            df = df.withColumn(parent, F.col(parent).withField(child, canonical(F.col(column), allowed)))
        else:
            df = df.withColumn(column, canonical(column, allowed))
    if table == "reservation":
        df = df.withColumn("num_nights", nights())
    return df


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of table ``name`` in their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name]])


def patched(rows: DataFrame, patch: DataFrame) -> DataFrame:
    """``rows`` with new values in the rows that ``patch`` names.

    ``patch`` has the columns of a key, each key once, and a struct ``new`` of the
    columns to change. Rows are deleted where ``new`` is null or missing. Rows with a
    null in their key are never changed.
    """
    keys = [c for c in patch.columns if c != "new"]
    if "new" not in patch.columns:
        return rows.join(patch, keys, "left_anti").select(*rows.columns)
    changed = patch.schema["new"].dataType.fieldNames()
    named = patch.select(*[F.col(k).alias(f"patch_{k}") for k in keys], F.lit(True).alias("patch_hit"), F.col("new").alias("patch_new"))
    both = rows.join(named, reduce(Column.__and__, [F.col(k) == F.col(f"patch_{k}") for k in keys]), "left")
    return both.filter("patch_hit is null or patch_new is not null").select(*[
        F.when(F.col("patch_hit"), F.col("patch_new")[f.name]).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
        if f.name in changed else F.col(f.name) for f in rows.schema])


def _rewrite(spark: SparkSession, name: str, locations: list[str], patch: DataFrame, folder: str) -> list[str]:
    """Apply a patch by rewriting only the files that hold a row it names; returns the table's files.

    Exports and inserts come in order of their ids, so a day's changes meet few files.
    """
    rows = _scan(spark, locations, name, False)
    files = set(map(unquote, rows.inputFiles()))
    patch = cut_lineage(patch)
    if len(files) == 1:
        touched = set() if patch.isEmpty() else files
    else:
        keys = [c for c in patch.columns if c != "new"]
        hit = rows.select(*keys, F.input_file_name().alias("file")).join(patch.select(*keys), keys, "left_semi")
        # File names only: a few bytes for each file that changes.
        touched = {unquote(row.file) for row in hit.select("file").distinct().collect()}
    if touched:
        after = patched(_scan(spark, sorted(touched), name, False), patch)
        after.withColumns({c: value() for c, value in DERIVED.get(name, {}).items()}).write.parquet(folder)
    release(patch)
    return [*sorted(files - touched), folder] if touched else locations


def write_snapshot(tables: Mapping[str, DataFrame], root: str, version: str | None = None,
                   added: Mapping[str, DataFrame] | None = None, base: str | None = None,
                   changed: Mapping[str, DataFrame] | None = None) -> str:
    """Write a new snapshot version folder under ``root`` and return it.

    ``tables`` are written whole. With ``base``, the folder or version that the
    change started from, the rows of ``added`` are written beside its tables, the
    patches in ``changed`` (see :func:`patched`) rewrite only the files with rows that
    change, and all else is taken over as it is. The marker that completes the
    version names the places of every table and is written last.
    """
    added, changed = added or {}, changed or {}
    spark = next(iter([*tables.values(), *added.values(), *changed.values()])).sparkSession
    version = version or f"v{time.time_ns()}"
    folder = f"{root.rstrip('/')}/{version}"
    folders, derived = {}, {}
    if base:
        base = latest_version(spark, base) or base
        folders, derived = _version(spark, base)
        folders = {name: [table_path(base, name)] for name in TABLES} | folders
    for name, patch in changed.items():
        folders[name] = _rewrite(spark, name, folders[name], patch, table_path(folder, f"{name}_changed"))
        if name in DERIVED:
            derived[name] = StructType([StructField(c, IntegerType()) for c in DERIVED[name]])
    for name, df in {**tables, **added}.items():
        df.write.mode("overwrite").parquet(table_path(folder, name))
        kept = folders.get(name, []) if name in added else []
        folders[name] = [*kept, table_path(folder, name)]
        extra = StructType([f for f in df.schema if f.name in DERIVED.get(name, ())])
        if name in tables:
            derived[name] = extra
    content = {"folders": folders, "derived": {name: fields.json() for name, fields in derived.items() if fields}}
    write_marker(spark, f"{folder}/{COMPLETE_MARKER}", json.dumps(content))
    return folder


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder under ``root``, or None."""
    versions = [v for v in list_dir(spark, root) if v.startswith("v")]
    for version in sorted(versions, key=lambda v: (len(v), v), reverse=True):
        if path_exists(spark, f"{root.rstrip('/')}/{version}/{COMPLETE_MARKER}"):
            return f"{root.rstrip('/')}/{version}"
    return None


def _version(spark: SparkSession, path: str) -> tuple[dict[str, list[str]], dict[str, StructType]]:
    """Where a snapshot version keeps each table, and its derived columns; empty if ``path`` is no version."""
    marker = f"{path.rstrip('/')}/{COMPLETE_MARKER}"
    if not path_exists(spark, marker):
        return {}, {}
    content = json.loads(read_marker(spark, marker))
    return content["folders"], {name: StructType.fromJson(json.loads(fields)) for name, fields in content["derived"].items()}


def table_folders(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files and folders of each table of a snapshot version; empty if ``path`` is no version."""
    return _version(spark, path)[0]
