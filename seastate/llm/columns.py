"""Helpers shared by the operators: Arrow passes that add columns, and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from seastate.session import work_path

#: Rows whose texts or sets are held as Python objects at a time, and sent back together.
PART_ROWS = 500


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of PART_ROWS at most, so that a task needs little memory."""
    for b in batches:
        for i in range(0, len(b), PART_ROWS):
            yield b.slice(i, PART_ROWS)


def encoded(values: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [v or b"" for v in values.cast(pa.large_binary()).to_pylist()]


def add_columns(
    df: DataFrame, source: str, fields: list[StructField],
    compute: Callable[[], Callable[[list[bytes]], list[list]]],
) -> DataFrame:
    """``df`` with columns computed from the whole text in column ``source``, in one Arrow pass.

    ``compute`` runs once in each task and returns a function from some texts, PART_ROWS at most, to one
    list of values for each new field. Other columns pass through unread, whatever their names: inside the
    pass all columns go by position. If a new name is already taken, the earlier column is dropped.
    """
    names = df.columns
    at = names.index(source)
    kept = [i for i, n in enumerate(names) if n not in {f.name for f in fields}]
    plain = df.toDF(*[f"c{i}" for i in range(len(names))])
    if at not in kept:
        raise ValueError(f"the new columns would replace their source, {source}")
    plain = plain.select(*[f"c{i}" for i in kept])
    out = StructType([*plain.schema.fields, *[StructField(f"n{i}", f.dataType) for i, f in enumerate(fields)]])
    position = kept.index(at)
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = compute()
        for b in parts(batches):
            new = [pa.array(v, type=k) for v, k in zip(values(encoded(b.column(position))), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*b.columns, *new], names=out.names)

    return plain.mapInArrow(run, out).toDF(*[names[i] for i in kept], *[f.name for f in fields])


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    The files cut the lineage and outlive lost executors; their size tells Spark whether a join may
    broadcast them.
    """
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table. Unlike one made from a Python list, it starts no Python workers."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])


def small_table(spark: SparkSession, columns: list[list], schema: str) -> DataFrame:
    """A table of the values in ``columns``, sent as Arrow data.

    Spark turns Python rows into a table in Python workers of another kind than those of Arrow passes,
    so each core would hold two workers.
    """
    fields = StructType.fromDDL(schema).fields
    arrays = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, fields, strict=True)]
    return spark.createDataFrame(pa.Table.from_arrays(arrays, names=[f.name for f in fields]))


def roughly_in(
    df: DataFrame, column: str, keys: DataFrame, most_bits: int = 26,
    then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None, schema: str | None = None,
) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in the one column of ``keys``, and a few others.

    A join would move all of ``df`` to find the few rows that it needs; this looks them up in a bit
    map on the way. The map has 16 bits for each key, up to 2**most_bits; with more keys than that
    suits, more other rows pass. A join afterwards drops them.

    ``then`` turns the batches of these rows into others of ``schema``, in the same Python worker, so
    a task needs the memory of one.
    """
    spark = df.sparkSession
    bits = min(most_bits, max(12, (16 * keys.count()).bit_length()))
    slot = lambda c: F.shiftrightunsigned(F.xxhash64(c), 64 - bits)
    words = (
        keys.select(slot(keys.columns[0]).alias("slot")).groupBy(F.shiftright("slot", 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 31 AS INT))")).alias("bits")).toPandas()
    )
    bitmap = np.zeros(1 << (bits - 5), np.int64)
    bitmap[words["word"]] = words["bits"]
    shared = spark.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.column(b.num_columns - 1).to_numpy()
            yield b.filter(pa.array((shared.value[at >> 5] >> (at & 31)) & 1 == 1))

    marked = df.withColumn("_slot", slot(column))
    if then:
        return marked.mapInArrow(lambda batches: then(run(batches)), schema)
    return marked.mapInArrow(run, marked.schema).drop("_slot")


def uniform(seed: int, *columns) -> F.Column:
    """A repeatable draw from [0, 1) for each row, fixed by the seed and the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))
