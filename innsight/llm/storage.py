"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.session import checkpoint_dir


def new_folder(spark, name: str) -> str:
    """A path of its own below the shared checkpoint folder; nothing is there yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps start from files that every executor can read, and Spark knows
    the table's true size when it picks a join. Zstandard makes texts smaller than the
    default codec does, and needs no buffers outside the heap that grow with them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeping_own(docs: DataFrame, added: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs``, as ``work`` leaves them.

    Columns of ``docs`` named like one that ``work`` adds wait under another name, so
    that they come back with their own values.
    """
    away = {c: f"own {c}" for c in docs.columns if c in added}
    done = work(docs.withColumnsRenamed(away))
    return done.select(*[F.col(f"`{away.get(c, c)}`").alias(c) for c in docs.columns])


# Places for marks: 8 MB of bits in a million rows at most, whatever is marked.
PLACES = 1 << 26


def split_by_marks(docs: DataFrame, wanted: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``docs`` that ``wanted`` may name by its columns ``key``, and all others.

    Whole texts stay where they are: every executor gets a table of marks, whose size
    doesn't depend on the number of rows. Each key is marked at the place of its hash.
    A few other rows share those places, so the first result still needs a join with
    ``wanted``, but holds little more than its rows.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(PLACES))
    marks = (wanted.select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("_at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("_bits")))
    marks = stored(marks, "marks")
    placed = docs.withColumn("_place", place).withColumn("_at", F.shiftright("_place", 6))
    bit = F.expr("coalesce(shiftrightunsigned(_bits, cast(_place & 63 as int)) & 1, 0)")
    marked = placed.join(F.broadcast(marks), "_at", "left").withColumn("_marked", bit == 1)
    return tuple(marked.where(which).select(*docs.columns) for which in ("_marked", "not _marked"))
