"""Jobs over gridded slabs and the long grid: flatten, reorder, lattice, points, frames, QA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators import grid as G
from seastate.operators.features import coordinate_bounds, derive_row_features, normalize_coordinates
from seastate.plans import sqlparts as sq
from seastate.schema import FULL_COLUMNS, RAW_COLUMNS, RAW_VALUE_COLUMNS
from seastate.session import work_path
from seastate.sources.tables import read_query_points, read_sea_obs, read_slabs


def flatten_slabs_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded slabs of every file flattened to distinct long-grid rows."""
    return G.flatten_slabs(read_slabs(spark, root)).select(*RAW_COLUMNS)


def ascending_slab_rasters_job(spark: SparkSession, root: str) -> DataFrame:
    return G.ascending_slabs(read_slabs(spark, root))


def grid_axes_job(spark: SparkSession, root: str) -> DataFrame:
    return G.grid_axes(read_sea_obs(spark, root))


def validate_raw_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return G.validate_raw_grid(read_sea_obs(spark, root))


def nearest_cell_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    obs = read_sea_obs(spark, root, ["latitude", "longitude"])
    return G.nearest_cells(read_query_points(spark, root), obs).select(
        "point_id", "latitude", "longitude", "cell_latitude", "cell_longitude"
    )


def extract_point_series_job(spark: SparkSession, root: str) -> DataFrame:
    return G.point_series(read_sea_obs(spark, root), read_query_points(spark, root))


def point_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Full feature table of each point's series; norms use the requested coordinates' bounds."""
    series = extract_point_series_job(spark, root)
    rows = derive_row_features(series, "full", carry=("point_id",))
    return normalize_coordinates(rows, coordinate_bounds(series)).select("point_id", *FULL_COLUMNS)


def point_features_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Point features labelled with the site name, for points that carry a non-blank name.

    The join is on ``point_id``; the points table is as large as the request
    list, so adaptive execution broadcasts it when small and shuffles otherwise.
    """
    names = read_query_points(spark, root).where(
        F.col("name").isNotNull() & (F.trim(F.col("name")) != F.lit(""))
    ).select("point_id", "name")
    return point_features_job(spark, root).join(names, "point_id").select("point_id", "name", *FULL_COLUMNS)


def write_frames(frames: DataFrame, path: str) -> None:
    """Replace the whole frames output folder with ``frames``."""
    frames.write.mode("overwrite").parquet(path)


def export_time_frames_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Wave-height frames of the 5,000 earliest time steps with 120 bands, written and read back."""
    frames = G.time_frames(G.flatten_slabs(read_slabs(spark, root)), "swh", 5000, 120)
    path = out or work_path(spark, "frames")
    write_frames(frames, path)
    return spark.read.parquet(path)


# ---- reference SQL (DuckDB) ------------------------------------------------

_VARS = ", ".join(RAW_VALUE_COLUMNS)


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


FLAT_CTE = f"""
slab_rows AS (SELECT g.*, unnest(range(1, len(g.latitude) + 1)) AS i FROM grid_slabs g),
slab_cells AS (SELECT r.*, unnest(range(1, len(r.longitude) + 1)) AS j FROM slab_rows r),
flat AS (
  SELECT DISTINCT time, latitude[i] AS lat_v, longitude[j] AS lon_v,
         {", ".join(f"{_nan(f'{v}[i][j]')} AS {v}_v" for v in RAW_VALUE_COLUMNS)}
  FROM slab_cells),
flat_named AS (SELECT time, lat_v AS latitude, lon_v AS longitude,
                      {", ".join(f"{v}_v AS {v}" for v in RAW_VALUE_COLUMNS)} FROM flat)
"""

FLATTEN_SLABS_SQL = sq.with_ctes(FLAT_CTE) + f"SELECT time, latitude, longitude, {_VARS} FROM flat_named"

GRID_AXES_SQL = sq.with_ctes(sq.OBS_CTE) + """,
counts AS (SELECT latitude, longitude, count(*) AS n FROM obs GROUP BY ALL),
lats AS (SELECT latitude, CAST(row_number() OVER (ORDER BY latitude) - 1 AS BIGINT) AS lat_index
         FROM (SELECT DISTINCT latitude FROM obs)),
lons AS (SELECT longitude, CAST(row_number() OVER (ORDER BY longitude) - 1 AS BIGINT) AS lon_index
         FROM (SELECT DISTINCT longitude FROM obs))
SELECT a.latitude, o.longitude, a.lat_index, o.lon_index, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM lats a CROSS JOIN lons o LEFT JOIN counts c ON c.latitude = a.latitude AND c.longitude = o.longitude
"""

_RAW = ", ".join(
    ["CAST(time AS TIMESTAMP) AS time"]
    + [f"{_nan(f'CAST({c} AS DOUBLE)')} AS {c}" for c in RAW_COLUMNS[1:]]
)

VALIDATE_RAW_GRID_SQL = f"""
WITH raw AS (SELECT {_RAW} FROM sea_obs),
d AS (SELECT latitude, longitude, count(*) AS n FROM (SELECT DISTINCT * FROM raw) GROUP BY ALL)
SELECT r.latitude, r.longitude, CAST(count(*) AS BIGINT) AS n_rows, CAST(any_value(d.n) AS BIGINT) AS n_distinct,
       CAST(count(*) FILTER (WHERE swh IS NULL) AS BIGINT) AS n_wave_missing,
       CAST(count(*) FILTER (WHERE u10 IS NULL OR v10 IS NULL) AS BIGINT) AS n_wind_missing,
       bool_and(swh IS NULL) AS is_land
FROM raw r JOIN d USING (latitude, longitude) GROUP BY r.latitude, r.longitude
"""

_SNAP = """
lats AS (SELECT DISTINCT CAST(latitude AS DOUBLE) AS v FROM sea_obs),
lons AS (SELECT DISTINCT CAST(longitude AS DOUBLE) AS v FROM sea_obs),
snapped AS (
  SELECT p.point_id, p.latitude, p.longitude,
    (SELECT v FROM lats ORDER BY abs(v - p.latitude), v DESC LIMIT 1) AS cell_latitude,
    (SELECT v FROM lons ORDER BY abs(v - p.longitude), v DESC LIMIT 1) AS cell_longitude
  FROM query_points p)
"""

NEAREST_CELL_LOOKUP_SQL = sq.with_ctes(_SNAP) + """
SELECT point_id, latitude, longitude,
       CASE WHEN latitude IS NOT NULL THEN cell_latitude END AS cell_latitude,
       CASE WHEN longitude IS NOT NULL THEN cell_longitude END AS cell_longitude
FROM snapped
"""

EXTRACT_POINT_SERIES_SQL = sq.with_ctes(sq.OBS_CTE, _SNAP) + f"""
SELECT s.point_id, o.time, s.latitude, s.longitude, {", ".join(f"o.{v}" for v in RAW_VALUE_COLUMNS)}
FROM snapped s JOIN obs o ON o.latitude = s.cell_latitude AND o.longitude = s.cell_longitude
WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
"""

EXPORT_TIME_FRAMES_SQL = sq.with_ctes(FLAT_CTE) + """,
times AS (SELECT DISTINCT time FROM flat_named ORDER BY time LIMIT 5000),
rows AS (SELECT f.time, f.latitude, f.longitude, f.swh FROM flat_named f JOIN times USING (time)),
b AS (SELECT time, min(swh) AS lo, max(swh) AS hi FROM rows GROUP BY time)
SELECT 'variable_' || strftime(r.time, '%Y-%m-%d_%H:%M:%S') AS frame, r.time, r.latitude, r.longitude, r.swh,
       CAST(CASE WHEN r.swh IS NULL THEN NULL WHEN b.hi = b.lo THEN 1
                 ELSE least(floor((r.swh - b.lo) / (b.hi - b.lo) * 120) + 1, 120) END AS BIGINT) AS band
FROM rows r JOIN b USING (time)
"""

_SERIES_CTE = _SNAP + f""",
series AS (
  SELECT s.point_id, o.time, s.latitude, s.longitude, {", ".join(f"o.{v}" for v in RAW_VALUE_COLUMNS)}
  FROM snapped s JOIN obs o ON o.latitude = s.cell_latitude AND o.longitude = s.cell_longitude
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL)
"""

POINT_FEATURES_SQL = sq.with_ctes(
    sq.OBS_CTE, _SERIES_CTE,
    sq.FEATURES_CTE.replace("FROM obs),", "FROM series),").replace(
        'f0 AS (SELECT time AS "Time",', 'f0 AS (SELECT point_id, time AS "Time",').replace(
        '  SELECT "Time", latitude, longitude, "Hs",', '  SELECT point_id, "Time", latitude, longitude, "Hs",'),
) + f"SELECT point_id, {sq.FULL_SELECT} FROM features"

# Point features of named sites, labelled with the name.
POINT_FEATURES_BY_NAME_SQL = (
    "SELECT f.point_id, q.name, f.* EXCLUDE (point_id) FROM (" + POINT_FEATURES_SQL + ") f "
    "JOIN query_points q ON CAST(q.point_id AS BIGINT) = f.point_id "
    "WHERE q.name IS NOT NULL AND trim(q.name) <> ''"
)
