"""Shared inputs of the jobs: parsed and classified captures of a job.

Page jobs read stored page records where there are any and parse the other captures
they need from the log itself, so that new pages count at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import extract, pages, sweeps
from innsight.sources.sinks import append_rows, current_version
from innsight.sources.tables import read_capture_files, read_captures, read_table, table_path

# Default run-id prefixes of the three stay-page jobs.
DAILY = "daily-"
CATALOG = "catalog-"
FORWARD = "forward-"


def _kept(df: DataFrame, kinds: tuple[str, ...] | None, job: str | None, run_id: str | None) -> DataFrame:
    df = df.where(F.col("kind").isin(*kinds)) if kinds else df
    if run_id is not None:
        return df.where(F.col("run_id") == run_id)
    return df.where(F.col("run_id").startswith(job)) if job else df


def parsed(spark: SparkSession, base_dir: str, kinds: tuple[str, ...] | None = None,
           job: str | None = None, run_id: str | None = None, with_rows: bool = True,
           wanted: DataFrame | None = None) -> DataFrame:
    """Parsed captures (one row per capture_id) of the given kinds and runs.

    ``with_rows`` False skips reading offer-table row fields (status-only jobs);
    ``wanted`` names the only capture ids needed. Pages with a stored record (see
    ``write_page_records``) are read from there, and only newer capture files are
    parsed.
    """
    files = new_capture_files(spark, base_dir)
    if files is None:
        captures = read_captures(spark, base_dir, kinds=kinds, run_prefix=job, run_id=run_id)
        return pages.parsed_unique(captures, wanted, with_rows)
    records = _kept(spark.read.parquet(current_version(base_dir, RECORDS)), kinds, job, run_id)
    if wanted is not None:
        records = records.join(wanted.select("capture_id").distinct(), "capture_id", "left_semi")
    if files:
        captures = _kept(read_capture_files(spark, [f["path"] for f in files]), kinds, job, run_id)
        newer = pages.parsed_unique(captures, wanted, with_rows)
        records = records.unionByName(newer).dropDuplicates(["capture_id"])
    return records


# -- stored page records -----------------------------------------------------------

RECORDS = "page_records"
RECORD_FILES = "page_record_files"  # capture files whose pages all have a record


def new_capture_files(spark: SparkSession, base_dir: str) -> list | None:
    """Capture files that came or changed since records were stored; None without records."""
    covered = current_version(base_dir, RECORD_FILES)
    return None if covered is None else _capture_files(spark, base_dir).join(
        spark.read.parquet(covered), ["path", "modificationTime", "length"], "left_anti").collect()


def _capture_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return (spark.read.format("binaryFile").load(table_path(base_dir, "captures"))
            .select("path", "modificationTime", "length"))


def write_page_records(spark: SparkSession, base_dir: str) -> None:
    """Store what every captured page holds, for all page jobs to read.

    A later run parses only pages without a record, from capture files that are new.
    The log of captures only grows: a record stays when its capture goes. Files are
    noted after their records are stored, so that a failed run can be repeated.
    """
    files = new_capture_files(spark, base_dir)
    if files is None:
        files = _capture_files(spark, base_dir).collect()
    if not files:
        return
    captures = read_capture_files(spark, [f["path"] for f in files])
    stored, wanted = current_version(base_dir, RECORDS), None
    if stored is not None:
        wanted = captures.select("capture_id").join(
            spark.read.parquet(stored).select("capture_id"), "capture_id", "left_anti")
    append_rows(pages.parsed_unique(captures, wanted), base_dir, RECORDS)
    append_rows(spark.createDataFrame(files, "path string, modificationTime timestamp, length long"),
                base_dir, RECORD_FILES)


def stay_status(spark: SparkSession, base_dir: str, job: str | None = None,
                run_id: str | None = None, with_rows: bool = True) -> DataFrame:
    """Classified stay pages (raw rows kept) of one run or of every run of a job."""
    return extract.classify(parsed(spark, base_dir, ("stay",), job, run_id, with_rows))


def captured_stays(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Run, hotel and time of fetch of the pages in ``stay_status``, without reading pages.

    A page that is both in the log and among the stored records is listed twice.
    """
    columns = ["run_id", "booking_id", "fetched_at"]
    caps = read_captures(spark, base_dir, kinds=("stay",), run_prefix=job, with_body=False).select(*columns)
    stored = current_version(base_dir, RECORDS)
    if stored is None:
        return caps
    return caps.unionByName(_kept(spark.read.parquet(stored), ("stay",), job, None).select(*columns))


def sweep_status(spark: SparkSession, base_dir: str, run_id: str | None = None,
                 job: str = CATALOG, with_rows: bool = True) -> DataFrame:
    """Classified pages of one sweep run, or of each hotel's latest sweep.

    The latest run per hotel is chosen from the capture columns alone (no
    body, no parse), and only that run's pages are parsed. The scope has one
    row per hotel; adaptive execution broadcasts it when it is small.
    """
    if run_id is not None:
        return stay_status(spark, base_dir, run_id=run_id, with_rows=with_rows)
    caps = read_captures(spark, base_dir, kinds=("stay",), run_prefix=job)
    scope = sweeps.latest_run_per_hotel(caps.select("run_id", "booking_id", "fetched_at"))
    chosen = caps.select("capture_id", "run_id", "booking_id").join(
        scope, ["run_id", "booking_id"], "left_semi")
    return extract.classify(parsed(spark, base_dir, ("stay",), job, None, with_rows, chosen))


def swept_hotels(spark: SparkSession, base_dir: str, run_id: str | None = None,
                 job: str = CATALOG) -> DataFrame:
    """Hotels with a page in the sweep (any run of the job when run_id is None)."""
    caps = read_captures(spark, base_dir, kinds=("stay",), run_prefix=None if run_id else job,
                         run_id=run_id, with_body=False)
    return caps.select("booking_id").where(F.col("booking_id").isNotNull()).distinct()


def latest_parsed(spark: SparkSession, base_dir: str, kinds: tuple[str, ...],
                  job: str | None = None, run_id: str | None = None,
                  with_rows: bool = True) -> DataFrame:
    """Parsed latest page with a body per hotel, by (fetched_at, capture_id).

    The choice is made on capture columns before the parse, so only one
    page per hotel is parsed.
    """
    caps = read_captures(spark, base_dir, kinds=kinds, run_prefix=job, run_id=run_id)
    meta = (caps.where(F.col("body").isNotNull() & F.col("booking_id").isNotNull())
            .select("booking_id", "capture_id", "fetched_at"))
    latest = extract.latest_page(meta).select("capture_id")
    return parsed(spark, base_dir, kinds, job, run_id, with_rows, latest)


def table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    return read_table(spark, base_dir, name, columns)
