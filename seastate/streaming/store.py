"""Per-micro-batch state tables for ``foreachBatch`` jobs.

Two shapes, both idempotent when Spark re-runs a batch after a failure:

* appended tables: each batch writes ``<name>/batch=<id>/`` (overwritten on a
  re-run); readers see batches before a given id, optionally pruned by
  further partition columns such as ``day`` or a cell bucket;
* snapshots: small tables (per cell, per run) rewritten as ``<name>/v=<id>/``
  from the previous complete version, so a re-run recomputes the same one.

Progress through the source is tracked by the stream's own checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 256


def cell_bucket(lat: str = "latitude", lon: str = "longitude"):
    """A stable bucket of a grid cell, used to partition per-cell state."""
    return F.pmod(F.xxhash64(F.col(lat), F.col(lon)), F.lit(BUCKETS)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{root}/{name}/batch={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 before: int | None = None, upto: int | None = None) -> DataFrame:
    """Rows of all batches (``batch < before`` or ``batch <= upto``), with a ``batch`` column."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    path = f"{root}/{name}"
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    if upto is not None:
        df = df.where(F.col("batch") <= upto)
    return df


def write_snapshot(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}/v={int(batch_id):010d}")


def snapshot_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    p, fs = _fs(spark, f"{root}/{name}")
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        if n.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(n[2:]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str, name: str, schema: T.StructType,
                    before: int | None = None) -> DataFrame:
    """The newest complete snapshot older than ``before`` (all when None), else an empty table."""
    vs = [v for v in snapshot_versions(spark, root, name) if before is None or v < before]
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}/v={vs[-1]:010d}")


def table_files(folder: str, table: str) -> str:
    """All that holds a table in ``folder``: ``<table>*.parquet``, each a file or a folder of part files."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def table_source(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one table in a folder."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    return r.parquet(table_files(folder, table))


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop (restartable)."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
