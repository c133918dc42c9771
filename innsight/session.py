"""Spark session settings and the shared work folder.

Jobs that write snapshot versions, stream state or lineage cuts put them under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage; a machine-local fallback is only created for
``local[...]`` masters, as in tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Frames returned by cut_lineage in this process, with the folder of each.
_LINEAGE_FOLDERS: dict[int, tuple[DataFrame, str]] = {}
#: Frames that cut_lineage returned inside the current released_after block.
_MADE: ContextVar[list[DataFrame] | None] = ContextVar("made", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "innsight", extra: dict | None = None) -> SparkSession:
    """A session with the settings the library expects (UTC clock, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder under the
    system temporary directory is created and registered as the checkpoint
    directory. On a cluster an unset checkpoint directory is an error, since
    executors cannot see a driver-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="innsight-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of one job under :func:`work_root`."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return it read back.

    The plan runs once (a reliable RDD checkpoint would run it twice), the
    result survives the loss of any executor, and later stages start from
    the written files instead of the whole lineage.
    """
    spark = df.sparkSession
    folder = f"{work_root(spark)}/lineage-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    written = spark.read.parquet(folder)
    _LINEAGE_FOLDERS[id(written)] = (written, folder)
    if (made := _MADE.get()) is not None:
        made.append(written)
    return written


@contextmanager
def released_after() -> Iterator[None]:
    """Delete what :func:`cut_lineage` writes inside the block when the block ends.

    For jobs whose results are stored elsewhere by then.
    """
    token = _MADE.set([])
    try:
        yield
    finally:
        made = _MADE.get()
        _MADE.reset(token)
        release(*made)


def release(*frames: DataFrame) -> None:
    """Delete the folders that :func:`cut_lineage` wrote for these frames.

    Call it once nothing reads them any more. Frames from elsewhere are ignored.
    """
    for df in frames:
        _, folder = _LINEAGE_FOLDERS.pop(id(df), (None, None))
        if folder:
            jvm = df.sparkSession.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, empty if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


__all__ = [
    "SESSION_DEFAULTS", "build_session", "work_root", "new_job_dir", "cut_lineage", "release", "released_after",
    "path_exists", "write_marker", "read_marker", "list_dir", "local_path", "is_local_path",
]

