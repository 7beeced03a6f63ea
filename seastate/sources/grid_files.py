"""Parallel ingest of gridded binary files into slabs (one row per file and time step).

Files are found with the ``binaryFile`` source selecting only ``path`` (file
contents are never read by Spark or shipped through it). A first pass reads
each file's time axis; the files are then cut into time-step ranges that are
spread over tasks, and each task decodes its ranges into one slab per time
step, so a multi-year file is neither one task nor one huge value.

Decoders: ``npz`` (NumPy archives with ``time``, ``latitude``,
``longitude`` and one ``[time][lat][lon]`` array per variable) and
``netcdf`` (needs xarray on the executors; imported lazily).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.schema import RAW_VALUE_COLUMNS


def slab_schema(variables: Sequence[str] = tuple(RAW_VALUE_COLUMNS)) -> T.StructType:
    grid = T.ArrayType(T.ArrayType(T.DoubleType()))
    return T.StructType([
        T.StructField("source_file", T.StringType()), T.StructField("time", T.TimestampNTZType()),
        T.StructField("latitude", T.ArrayType(T.DoubleType())), T.StructField("longitude", T.ArrayType(T.DoubleType())),
        *[T.StructField(v, grid) for v in variables],
    ])


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def npz_steps(path: str) -> int:
    with np.load(_local(path), allow_pickle=False) as z:
        return int(z["time"].shape[0])


def decode_npz(path: str, variables: Sequence[str], start: int = 0, stop: int | None = None) -> Iterator[dict]:
    with np.load(_local(path), allow_pickle=False) as z:
        times = z["time"].astype("datetime64[us]")
        lat = z["latitude"].astype(np.float64).tolist()
        lon = z["longitude"].astype(np.float64).tolist()
        arrays = {v: z[v] for v in variables}
        end = len(times) if stop is None else min(stop, len(times))
        for k in range(start, end):
            row = {"time": pd.Timestamp(times[k]).to_pydatetime(), "latitude": lat, "longitude": lon}
            for v in variables:
                row[v] = np.asarray(arrays[v][k], dtype=np.float64).tolist()
            yield row


def _netcdf(path: str):
    try:
        import xarray as xr
    except ImportError as e:
        raise ImportError("the netcdf decoder needs xarray installed on the executors") from e
    ds = xr.open_dataset(_local(path))
    return ds, ("time" if "time" in ds.coords else "valid_time")


def netcdf_steps(path: str) -> int:
    ds, tname = _netcdf(path)
    return int(ds.sizes[tname])


def decode_netcdf(path: str, variables: Sequence[str], start: int = 0, stop: int | None = None) -> Iterator[dict]:
    ds, tname = _netcdf(path)
    lat = ds["latitude"].values.astype(np.float64).tolist()
    lon = ds["longitude"].values.astype(np.float64).tolist()
    end = ds.sizes[tname] if stop is None else min(stop, ds.sizes[tname])
    for k in range(start, end):
        row = {"time": pd.Timestamp(ds[tname].values[k]).to_pydatetime(), "latitude": lat, "longitude": lon}
        for v in variables:
            row[v] = ds[v].isel({tname: k}).values.astype(np.float64).tolist()
        yield row


DECODERS: dict[str, tuple[Callable[[str], int], Callable[..., Iterator[dict]]]] = {
    "npz": (npz_steps, decode_npz),
    "netcdf": (netcdf_steps, decode_netcdf),
}


def list_grid_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Paths and sizes of the matching files under ``folder`` (contents are not read)."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true").load(folder).select("path", "length")
    )


def ingest_grid_files(spark: SparkSession, folder: str, pattern: str = "*.nc", decoder: str = "netcdf",
                      variables: Sequence[str] = tuple(RAW_VALUE_COLUMNS), steps_per_task: int = 64,
                      tasks: int | None = None) -> DataFrame:
    """Decode every matching file in parallel into slabs named like the raw grid.

    A first pass reads only each file's time axis; each file is then cut
    into ranges of ``steps_per_task`` time steps, and the ranges (not whole
    files) are spread over tasks, so one long file does not become one task.
    """
    count, dec = DECODERS[decoder]
    vs = list(variables)
    schema = slab_schema(vs)
    files = list_grid_files(spark, folder, pattern)
    n = tasks or spark.sparkContext.defaultParallelism
    step = int(steps_per_task)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"path": pdf["path"], "steps": [count(p) for p in pdf["path"]]})

    counted = files.select("path").repartition(n, "path").mapInPandas(sizes, "path string, steps long")
    ranges = counted.select(
        "path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("steps") - 1, F.lit(0)), F.lit(step))).alias("start")
    ).where(F.col("start") < F.greatest(F.col("steps"), F.lit(1)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, start in zip(pdf["path"], pdf["start"]):
                name = path.rsplit("/", 1)[-1]
                rows = [{"source_file": name, **r} for r in dec(path, vs, int(start), int(start) + step)]
                if rows:
                    yield pd.DataFrame(rows, columns=schema.fieldNames())

    return ranges.repartition(n, "path", "start").mapInPandas(run, schema)


def slab_to_npz_arrays(pdf: pd.DataFrame, variables: Sequence[str]) -> dict:
    """The arrays of one file's slabs (rows of one ``source_file``), time-ordered, for ``np.savez``."""
    pdf = pdf.sort_values("time")
    out = {
        "time": pdf["time"].to_numpy().astype("datetime64[us]"),
        "latitude": np.asarray(pdf["latitude"].iloc[0], dtype=np.float64),
        "longitude": np.asarray(pdf["longitude"].iloc[0], dtype=np.float64),
    }
    for v in variables:
        out[v] = np.stack([np.stack([np.asarray(r, dtype=np.float64) for r in g]) for g in pdf[v]])
    return out


def write_npz_files(slabs: DataFrame, folder: str, variables: Sequence[str] = tuple(RAW_VALUE_COLUMNS)) -> DataFrame:
    """Write one ``.npz`` archive per source file (one task per file); returns (file, steps) written."""
    vs = list(variables)

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        name = str(pdf["source_file"].iloc[0])
        target = f"{_local(folder).rstrip('/')}/{name}.npz"
        np.savez(target, **slab_to_npz_arrays(pdf, vs))
        return pd.DataFrame({"source_file": [name], "steps": [len(pdf)]})

    return slabs.groupBy("source_file").applyInPandas(write, "source_file string, steps long")
