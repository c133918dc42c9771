"""Per-batch change tables for streaming jobs.

A streaming job's ``foreachBatch`` writes the rows a micro-batch adds under
``ROOT/TABLE/batch=N`` and then a commit marker ``ROOT/_commits/N``. Readers
only see committed batches, so a batch that failed half-way is invisible, and
a replayed batch rewrites its own partition and changes nothing. Appended rows
are the union of committed batches; upserted rows are the latest per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from innsight.session import list_dir, path_exists, write_marker
from innsight.sources.tables import table_path


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        return sorted(int(n) for n in list_dir(self.spark, f"{self.root}/_commits") if n.isdigit())

    def is_committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.root}/_commits/{batch_id}")

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Write one batch's rows per table, then mark the batch committed."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
        write_marker(self.spark, f"{self.root}/_commits/{batch_id}", ",".join(tables))

    def rows(self, name: str, schema: StructType) -> DataFrame:
        """Rows of ``name`` over all committed batches, with a ``batch`` column."""
        done = self.committed()
        folder = f"{self.root}/{name}"
        if not done or not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0).cast("int"))
        # Batches commit in order, so only one after the last commit can be half-written.
        stored = self.spark.read.schema(StructType(schema.fields + [StructField("batch", IntegerType())])).parquet(folder)
        return stored.filter(F.col("batch") <= done[-1])

    def latest(self, name: str, schema: StructType, key: list[str]) -> DataFrame:
        """The newest committed row per ``key`` of an upserted table."""
        rows = self.rows(name, schema)
        others = [c for c in schema.fieldNames() if c not in key]
        latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "batch").alias("_v"))
        return latest.select(*key, "_v.*")


def table_stream(spark: SparkSession, path: str, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``path`` in arrival order.

    A table stored as a folder streams its files; a table stored as a single
    file is matched by a one-file pattern, since the file source lists folders.
    """
    location = table_path(path, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hpath).isDirectory():
        location = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(location)


__all__ = ["BatchLog", "table_stream", "table_path"]
