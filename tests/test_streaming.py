"""Streaming jobs: split a table into arriving files, stop part-way, restart, compare with the batch job."""

import datetime
import math
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seastate.plans import baseline as B
from seastate.plans import grid as GR
from seastate.plans import model as MD
from seastate.session import work_path
from seastate.streaming import jobs as SJ

STATIC = ["run_settings", "query_points", "model_params"]


def _arrivals(src_root, dst, table, parts, move_last_to_front=False):
    """Copy the static tables and split ``table`` into ``parts`` files in file order."""
    os.makedirs(dst, exist_ok=True)
    for t in STATIC:
        shutil.copy(os.path.join(src_root, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    tab = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    n = tab.num_rows
    step = max(1, math.ceil(n / parts))
    chunks = [tab.slice(i, step) for i in range(0, n, step)]
    if move_last_to_front:
        chunks = [chunks[-1], *chunks[:-1]]
    return chunks


def _deliver(dst, table, chunks, start, stop):
    for k in range(start, stop):
        pq.write_table(chunks[k], os.path.join(dst, f"{table}-{k:03d}.parquet"))


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def _run_twice(spark, tmp_path, src, table, fn, parts=4, **kw):
    dst = str(tmp_path / "in")
    chunks = _arrivals(src, dst, table, parts, **kw)
    state = work_path(spark, f"test-{table}")
    half = len(chunks) // 2
    _deliver(dst, table, chunks, 0, half)
    fn(spark, dst, state, files_per_batch=1)
    _deliver(dst, table, chunks, half, len(chunks))
    return fn(spark, dst, state, files_per_batch=1)


SEA = [
    (SJ.stream_prepare_features, lambda s, r: B.features(s, r).drop("lat_norm", "lon_norm")),
    (SJ.stream_validate_raw_grid, GR.validate_raw_grid_job),
    (SJ.stream_split_audit, B.split_audit_job),
    (SJ.stream_cell_climatology, B.cell_climatology_job),
    (SJ.stream_cell_error_map, B.cell_error_map_job),
    (SJ.stream_model_scores, MD.model_scores_job),
    (SJ.stream_extract_point_series, GR.extract_point_series_job),
]


@pytest.mark.parametrize("fn,batch", SEA, ids=[f[0].__name__ for f in SEA])
def test_sea_obs_streams_match_batch(spark, tmp_path, odd, fn, batch):
    got = _run_twice(spark, tmp_path, odd, "sea_obs", fn, move_last_to_front=True)
    assert _rows(got) == _rows(batch(spark, odd))


@pytest.mark.parametrize("fn,batch", [
    (SJ.stream_flatten_slabs, GR.flatten_slabs_job),
    (SJ.stream_time_frames, GR.export_time_frames_job),
], ids=["flatten", "frames"])
def test_slab_streams_match_batch(spark, tmp_path, odd, fn, batch):
    got = _run_twice(spark, tmp_path, odd, "grid_slabs", fn, parts=5, move_last_to_front=True)
    assert _rows(got) == _rows(batch(spark, odd))


def test_csv_stream_fails_on_a_file_that_never_gets_a_header(spark, tmp_path, odd):
    lines = pq.read_table(os.path.join(odd, "feature_csv_lines.parquet")).to_pandas()
    first = lines["file_name"].min()
    lines = lines[(lines["file_name"] != first) | (lines["line_no"] > 1)]
    lines.to_parquet(tmp_path / "feature_csv_lines.parquet", index=False)
    with pytest.raises(ValueError, match="no header line in 1 files"):
        SJ.stream_load_feature_csv_job(spark, str(tmp_path))


def test_frames_of_steps_within_one_second_stay_apart(spark, tmp_path, odd):
    slabs = pq.read_table(os.path.join(odd, "grid_slabs.parquet")).slice(0, 1)
    for k in range(2):  # the later step arrives in a batch of its own
        time = pa.array([datetime.datetime(2020, 1, 1, 0, 0, 0, 250_000 * k)], slabs.schema.field("time").type)
        pq.write_table(slabs.set_column(slabs.schema.get_field_index("time"), "time", time), tmp_path / f"grid_slabs-{k}.parquet")
    got = SJ.stream_time_frames(spark, str(tmp_path), work_path(spark, "test-frames"), files_per_batch=1)
    assert got.select("time").distinct().count() == 2
