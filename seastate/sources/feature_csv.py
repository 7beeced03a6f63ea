"""Delivered feature CSV text (one row per line) to a typed feature table.

Each file's header is parsed once into a position array (one entry per
output column), so every data line costs one split and a fixed number of
array lookups. Headers are joined to lines by file name; a file holds at
most one chunk of rows, so no join key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.functions.physics import nan_to_null
from seastate.operators.cleaning import parse_time, stripped
from seastate.schema import FULL_COLUMNS, LOADER_REQUIRED

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def file_headers(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per file: trimmed header names and, for each wanted column, its 1-based field position (0 if absent)."""
    cols = list(columns or FULL_COLUMNS)
    names = F.transform(F.split(F.col("line"), ",", -1), stripped)
    heads = lines.where(F.col("line_no") == 1).select("file_name", names.alias("header"))
    wanted = F.array(*[F.lit(c) for c in cols])
    return heads.withColumn(
        "positions", F.transform(wanted, lambda c: F.array_position(F.col("header"), c).cast("int"))
    )


def check_headers(headers: DataFrame, required: list[str] | None = None, limit: int = 20) -> None:
    """Fail, naming missing and available columns, if any file lacks a required column.

    The message counts all offending files and names at most ``limit`` of them."""
    req = list(required or LOADER_REQUIRED)
    missing = F.filter(F.array(*[F.lit(c) for c in req]), lambda c: ~F.array_contains(F.col("header"), c))
    bad = headers.select("file_name", "header", missing.alias("missing")).where(F.size("missing") > 0)
    rows = bad.limit(limit).collect()
    if rows:
        parts = [f"{r.file_name}: missing {list(r.missing)}; available {list(r.header)}" for r in rows]
        raise ValueError(f"feature CSV lacks required columns in {bad.count()} files: " + " | ".join(parts))


def check_first_lines(lines: DataFrame, limit: int = 20) -> None:
    """Fail if any file has no header line, since its rows can't be read; names at most ``limit`` files."""
    bad = lines.groupBy("file_name").agg(F.min("line_no").alias("first")).where("first > 1")
    names = [r.file_name for r in bad.orderBy("file_name").limit(limit).collect()]
    if names:
        raise ValueError(f"feature CSV has no header line in {bad.count()} files: " + ", ".join(map(str, names)))


def _field(k: int) -> Column:
    pos = F.element_at(F.col("positions"), k + 1)
    return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))


def _number(text: Column) -> Column:
    return nan_to_null(stripped(text).try_cast("double"))


def parse_lines(lines: DataFrame, headers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed rows of every data line, bad times kept: adds ``_time_text``, ``file_name``, ``line_no``, ``line``."""
    cols = list(columns or FULL_COLUMNS)
    data = lines.where(F.col("line_no") > 1).join(headers.select("file_name", "positions"), "file_name")
    data = data.withColumn("_fields", F.split(F.col("line"), ",", -1))
    out = []
    for k, c in enumerate(cols):
        if c == "Time":
            out.append(stripped(_field(k)).alias("_time_text"))
            out.append(parse_time(_field(k)).alias("Time"))
        else:
            out.append(_number(_field(k)).alias(c))
    return data.select("file_name", "line_no", "line", *out)


def load_feature_csv(lines: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(typed distinct rows with a valid Time, quarantined lines with file name, line number and reason).

    Required columns are checked per file before any data line is parsed.
    """
    cols = list(columns or FULL_COLUMNS)
    headers = file_headers(lines, cols)
    check_first_lines(lines)
    check_headers(headers)
    parsed = parse_lines(lines, headers, cols)
    good = parsed.where(F.col("Time").isNotNull()).select(*cols).distinct()
    quarantine = parsed.where(F.col("Time").isNull()).select(
        "file_name", "line_no", "line",
        F.when(F.coalesce(F.col("_time_text"), F.lit("")) == "", F.lit("empty time"))
        .otherwise(F.lit("unreadable time")).alias("reason"),
    )
    return good, quarantine


def feature_csv_with_bad_times(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct parsed data rows, rows with unreadable times kept (``Time`` NULL, raw text in ``_time_text``)."""
    cols = list(columns or FULL_COLUMNS)
    headers = file_headers(lines, cols)
    check_first_lines(lines)
    check_headers(headers)
    return parse_lines(lines, headers, cols).select("_time_text", *cols).distinct()
