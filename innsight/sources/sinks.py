"""Writing tables: new snapshot versions, appends and text exports.

Plain Parquet has no UPDATE or MERGE, and a job must never overwrite the
files it is reading. A table that a job rewrites is therefore written as a
new version folder ``<base>/_versions/<name>/v<N>``. A version is current from
the moment Spark commits it, until a later one is; readers find it through
``sources.tables.table_path``. Old versions stay until an operator removes them.
Paths may be in any file system that Spark reaches.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.schemas import history_schema
from innsight.session import checkpoint_dir


def _file_system(path: str):
    """Hadoop's file system for a path, and the path as it takes it."""
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(path: str) -> bool:
    """Whether a file or folder is there, in whatever file system it names."""
    system, hadoop_path = _file_system(path)
    return system.exists(hadoop_path)


def is_folder(path: str) -> bool:
    system, hadoop_path = _file_system(path)
    return exists(path) and system.getFileStatus(hadoop_path).isDirectory()


def _versions(base_dir: str, name: str) -> dict[int, str]:
    """Number and path of every version folder, finished or not."""
    folder = os.path.join(base_dir, "_versions", name)
    system, hadoop_path = _file_system(folder)
    names = [f.getPath().getName() for f in system.listStatus(hadoop_path)] if exists(folder) else []
    return {int(n[1:]): os.path.join(folder, n) for n in names if re.fullmatch(r"v\d+", n)}


def current_version(base_dir: str, name: str) -> str | None:
    """Path of the latest finished version of a table, or None when never rewritten."""
    for _, path in sorted(_versions(base_dir, name).items(), reverse=True):
        if exists(os.path.join(path, "_SUCCESS")):
            return path
    return None


def write_snapshot(df: DataFrame, base_dir: str, name: str,
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a table, current once it is complete."""
    number = max(_versions(base_dir, name), default=0) + 1
    target = os.path.join(base_dir, "_versions", name, f"v{number}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


RUN_PARTITIONS = ["obs_date", "run_id"]


def append_rows(df: DataFrame, base_dir: str, name: str) -> str:
    """Add rows to the current version of a table that a job keeps, or start the table."""
    path = current_version(base_dir, name)
    if path is None:
        return write_snapshot(df, base_dir, name)
    df.write.mode("append").parquet(path)
    return path


# -- observation tables ----------------------------------------------------------
#
# Rows of an observation table lie in one partition for each day they were stored
# and each run that stored them. Jobs that change rows rewrite only partitions
# that hold such rows; the files of all others stay as they are.

def shared_table(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of an observation table, laid out by day and run.

    The first job to write turns the stored table into that layout; where none is
    stored yet, the table starts empty. Rows of no known run share one partition
    for each day.
    """
    from innsight.sources.tables import read_history, table_path

    path = current_version(base_dir, name)
    if path is None or _has_loose_files(path):
        rows = (read_history(spark, base_dir, name) if exists(table_path(base_dir, name))
                else spark.createDataFrame([], history_schema(name)))
        rows = (rows.withColumn("obs_date", F.to_date("created_at"))
                .withColumn("run_id", F.coalesce("run_id", F.lit("earlier"))))
        path = write_snapshot(rows.hint("rebalance", *RUN_PARTITIONS), base_dir, name, RUN_PARTITIONS)
    return path


def _has_loose_files(path: str) -> bool:
    system, hadoop_path = _file_system(path)
    return any(f.isFile() and f.getPath().getName().startswith("part-")
               for f in system.listStatus(hadoop_path))


def _partitions(rows: DataFrame) -> list[tuple]:
    """The partitions that rows lie in; a table has one for each day and run."""
    return [tuple(r) for r in rows.select(*RUN_PARTITIONS).distinct().collect()]


def _replace_partitions(rows: DataFrame, path: str, partitions: list[tuple]) -> None:
    """Make ``rows`` the whole content of the named partitions.

    A partition that is left without rows becomes an empty file. ``rows`` must not be
    read from the files that are replaced.
    """
    overwrite_partition(rows.hint("rebalance", *RUN_PARTITIONS), path, RUN_PARTITIONS)
    for partition in set(partitions) - set(_partitions(rows)):
        empty_partition(rows.sparkSession, rows.drop(*RUN_PARTITIONS).schema, path,
                        dict(zip(RUN_PARTITIONS, partition)))


def rewrite_partitions(spark: SparkSession, base_dir: str, name: str, touched: DataFrame,
                       change: Callable[[DataFrame], DataFrame]) -> str:
    """Change rows of an observation table in the partitions that ``touched`` names.

    ``touched`` has the columns of ``RUN_PARTITIONS``; ``change`` gets all rows of those
    partitions and returns their next state, which may hold new rows for them.
    """
    from innsight.sources.tables import read_partitions

    path = shared_table(spark, base_dir, name)
    partitions = _partitions(touched)
    if partitions:
        checkpoint_dir(spark)
        rows = change(read_partitions(spark, base_dir, name, partitions).drop("obs_date"))
        rows = rows.withColumn("obs_date", F.to_date("created_at")).checkpoint(eager=True)
        _replace_partitions(rows, path, partitions)
    return path


def add_run_rows(df: DataFrame, base_dir: str, name: str, created_at) -> str:
    """Add the rows of whole runs to an observation table, stamped with ``created_at``.

    They replace all that was stored for the same runs, on whatever day, so that a
    job can be repeated.
    """
    from innsight.sources.tables import read_partitions

    spark = df.sparkSession
    path = shared_table(spark, base_dir, name)
    checkpoint_dir(spark)
    stamped = (df.withColumn("is_imputed", F.lit(False))
               .withColumn("created_at", F.lit(created_at).cast("timestamp"))
               .withColumn("obs_date", F.to_date("created_at")).checkpoint(eager=True))
    runs = [r[0] for r in stamped.select("run_id").distinct().collect()]
    earlier = _partitions(read_partitions(spark, base_dir, name).where(F.col("run_id").isin(runs)))
    _replace_partitions(stamped, path, earlier)
    return path


def add_page_rows(df: DataFrame, base_dir: str, name: str) -> str:
    """Add the rows of single pages to an observation table, each page once.

    ``df`` carries ``capture_id``, ``run_id`` and ``created_at``. A page whose rows are
    stored already is left out, so that a batch can be repeated after a failure and
    pages can arrive again later: only ids stored for the same runs are looked up.
    """
    from innsight.sources.tables import read_partitions

    spark = df.sparkSession
    path = shared_table(spark, base_dir, name)
    runs = [r[0] for r in df.select("run_id").distinct().collect()]
    stored = (read_partitions(spark, base_dir, name).where(F.col("run_id").isin(runs))
              .select("capture_id").where("capture_id is not null").distinct())
    new = (df.join(stored, "capture_id", "left_anti").withColumn("is_imputed", F.lit(False))
           .withColumn("obs_date", F.to_date("created_at")))
    new.write.mode("append").partitionBy(*RUN_PARTITIONS).parquet(path)
    return path


def overwrite_partition(df: DataFrame, path: str, partition_cols) -> None:
    """Rewrite only the partitions present in ``df`` (dynamic overwrite)."""
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def empty_partition(spark, df_schema, path: str, values: dict) -> None:
    """Replace one partition folder with an empty file of the table's schema."""
    target = path.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in values.items())
    spark.createDataFrame([], df_schema).write.mode("overwrite").parquet(target)


def export_lines(df: DataFrame, column: str, path: str) -> None:
    """Overwrite a text folder with one line per row of ``column``.

    Rows keep the DataFrame's order: sort it first where order matters; the
    sort is distributed and part files are numbered in that order.
    """
    df.select(F.col(column).cast("string")).write.mode("overwrite").text(path)
