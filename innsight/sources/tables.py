"""Reading stored tables and captured pages.

Every table lives as ``<base_dir>/<name>.parquet`` (a file or a folder of
parts) or, once a job has written a new version, under the path the version
pointer names (see ``sources.sinks``). Reads always use the declared schema.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight import schemas
from innsight.functions.text import clean_text

CAPTURE_KINDS = ("search", "hotel", "stay", "api_hotels", "api_regions")


def table_path(base_dir: str, name: str) -> str:
    """Current path of a table: the version pointer if present, else the file."""
    from innsight.sources.sinks import current_version

    pointed = current_version(base_dir, name)
    return pointed or os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a stored table with its declared schema and an optional projection.

    The projection reaches the Parquet reader, so only the named columns are
    read from storage. Dates of timestamps (run days, observation days) are
    defined in UTC, so the session time zone is pinned to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    path = table_path(base_dir, name)
    if name in schemas.TABLE_DDL:
        declared = schemas.schema(name)
        df = spark.read.schema(declared).parquet(path).select(*declared.names)
    else:
        df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_history(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """An observation table with its bookkeeping columns, NULL where never stored."""
    full = schemas.history_schema(name)
    return spark.read.schema(full).parquet(table_path(base_dir, name)).select(*full.names)


def read_partitions(spark: SparkSession, base_dir: str, name: str,
                    partitions: list[tuple] | None = None) -> DataFrame:
    """``read_history`` of a table laid out by day and run, with ``obs_date``.

    ``partitions`` names the (obs_date, run_id) pairs to read; files of others are
    not opened.
    """
    full = schemas.history_schema(name).add("obs_date", "date")
    rows = spark.read.schema(full).parquet(table_path(base_dir, name)).select(*full.names)
    if partitions is None:
        return rows
    runs: dict = {}
    for day, run in partitions:
        runs.setdefault(run, []).append(day)
    days: dict = {}  # runs that share their days need one condition
    for run, on in runs.items():
        days.setdefault(tuple(sorted(on)), []).append(run)
    named = [F.col("obs_date").isin(*on) & F.col("run_id").isin(*some) for on, some in days.items()]
    return rows.where(reduce(lambda a, b: a | b, named))


def read_captures(spark: SparkSession, base_dir: str,
                  kinds: tuple[str, ...] | None = None,
                  run_prefix: str | None = None,
                  run_id: str | None = None,
                  with_body: bool = True) -> DataFrame:
    """Captured pages with the declared schema, filtered before any parse.

    The kind and run filters are plain column predicates, so they are pushed
    into the Parquet scan and skip row groups whose statistics rule them out.
    """
    df = read_table(spark, base_dir, "captures")
    if kinds:
        df = df.where(F.col("kind").isin(*kinds))
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    elif run_prefix:
        df = df.where(F.col("run_id").startswith(run_prefix))
    if not with_body:
        df = df.drop("body")
    return df


def read_capture_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Captures of some files of the log."""
    return spark.read.schema(schemas.schema("captures")).parquet(*paths)


def capture_problem() -> Column:
    """Why a capture cannot be used, or NULL when it is good."""
    kind = F.col("kind")
    return (
        F.when(~kind.isin(*CAPTURE_KINDS) | kind.isNull(), F.lit("unknown kind"))
        .when(kind.isin("hotel", "stay") & F.col("booking_id").isNull(),
              F.lit("missing hotel id"))
        .when((kind == "stay") & (F.col("checkin").isNull() | F.col("checkout").isNull()),
              F.lit("missing stay dates"))
        .when((kind == "stay") & (F.col("checkout") <= F.col("checkin")),
              F.lit("checkout not after checkin"))
        .when(F.col("body").isNull() & F.col("fetch_error").isNull(),
              F.lit("no body and no fetch error"))
    )


def _scan_position() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("f"),
                    F.col("_metadata.row_index").alias("r"))


def repeated_captures(captures: DataFrame) -> DataFrame | None:
    """Capture ids stored more than once, with the copy to keep, or None.

    Only (capture_id, file, row index) from the scan metadata is shuffled;
    None when ``captures`` is not a plain file scan.
    """
    try:
        pos = captures.select("capture_id", _scan_position().alias("_pos"))
    except Exception:
        return None
    return (pos.groupBy("capture_id")
            .agg(F.count("*").alias("_n"), F.min("_pos").alias("_keep"))
            .where(F.col("_n") > 1).select("capture_id", "_keep"))


def one_copy_per_capture(captures: DataFrame) -> DataFrame:
    """Keep one row per capture_id without shuffling page bodies.

    Redelivered captures are identical rows. For a file scan, each row's
    (file, row index) is known from the scan metadata; only those small
    columns are shuffled to find the capture ids that occur more than once
    and the copy to keep (the first by file and row). The few repeated ids
    then meet the full rows in a join that adaptive execution broadcasts
    when the repeats are few. Frames that are not file scans fall back to
    ``dropDuplicates``.
    """
    repeated = repeated_captures(captures)
    if repeated is None:
        return captures.dropDuplicates(["capture_id"])
    return (captures.withColumn("_pos", _scan_position())
            .join(repeated, "capture_id", "left")
            .where(F.col("_keep").isNull() | (F.col("_pos") == F.col("_keep")))
            .drop("_pos", "_keep"))


def load_captures(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split captures into (good, bad) with one row per capture_id.

    Redelivered captures are identical rows, so any copy stands for the
    capture. ``bad`` carries a ``reason`` column.
    """
    unique = one_copy_per_capture(captures).withColumn("reason", capture_problem())
    good = unique.where(F.col("reason").isNull()).drop("reason")
    bad = unique.where(F.col("reason").isNotNull())
    return good, bad


def read_lines(df: DataFrame, source: str | None = None) -> DataFrame:
    """Clean line values: Unicode-trimmed, blank lines dropped, order kept.

    ``line_no`` is the 0-based position of the line in its table.
    """
    numbered = _with_line_no(df)
    out = (numbered.select("line_no", clean_text(F.col("value")).alias("value"))
           .where(F.col("value").isNotNull() & (F.col("value") != "")))
    if source is not None:
        out = out.select(F.lit(source).alias("source"), "line_no", "value")
    return out


def _with_line_no(df: DataFrame) -> DataFrame:
    """Attach the 0-based row position in file order.

    ``monotonically_increasing_id`` encodes (partition, offset), so ranking it
    gives file order. Line files hold tens of lines (search filters, region
    ids) and do not grow with the data, so one ordered window is cheap.
    """
    from pyspark.sql import Window

    ordered = df.withColumn("_mid", F.monotonically_increasing_id())
    return (ordered.withColumn("line_no", (F.row_number().over(Window.orderBy("_mid")) - 1)
                               .cast("int"))
            .drop("_mid"))
