"""Rises and falls of room counts, followed as availability rows arrive.

A look is what was seen of one room and stay at one moment. Looks are kept in a
table with the look before each, partitioned by check-in. A batch adds its looks
to the check-ins it touches and compares those anew, so that late rows correct what
was written before. Looks merge by smallest and largest values: rows that come
twice, in another order or in other batches lead to the same table, and a batch
that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.operators.history import identified_room
from innsight.session import checkpoint_dir
from innsight.sources import sinks
from innsight.streaming.snapshots import table_stream

STAY = ["room_id", "checkin", "checkout"]
LOOKS = ("room_id BIGINT, checkout DATE, created_at TIMESTAMP, available_rooms INT, booking_id BIGINT, "
         "previous_at TIMESTAMP, previous_rooms INT, checkin DATE")

STREAM_COUNT_CHANGES_SQL = """WITH looks AS (
  SELECT room_id, checkin, checkout, created_at, max(available_rooms) AS available_rooms,
         min(booking_id) AS booking_id
  FROM availability WHERE room_id <> 0 GROUP BY ALL),
compared AS (
  SELECT *, lag(created_at) OVER stay AS previous_at, lag(available_rooms) OVER stay AS previous_rooms
  FROM looks WINDOW stay AS (PARTITION BY room_id, checkin, checkout ORDER BY created_at))
SELECT room_id, booking_id, checkin, checkout, created_at, previous_at, previous_rooms, available_rooms,
       available_rooms - previous_rooms AS change
FROM compared WHERE available_rooms <> previous_rooms"""


def looks(history: DataFrame) -> DataFrame:
    """One row for each room, stay and moment."""
    return (history.where(identified_room()).groupBy(*STAY, "created_at")
            .agg(F.max("available_rooms").alias("available_rooms"), F.min("booking_id").alias("booking_id")))


def compared(all_looks: DataFrame) -> DataFrame:
    """Looks with time and count of the one before."""
    order = Window.partitionBy(*STAY).orderBy("created_at")
    return (all_looks.withColumn("previous_at", F.lag("created_at").over(order))
            .withColumn("previous_rooms", F.lag("available_rooms").over(order)))


def read_changes(spark: SparkSession, looks_dir: str) -> DataFrame:
    """Every look whose count differs from that of the look before."""
    change = F.col("available_rooms") - F.col("previous_rooms")
    return (spark.read.schema(LOOKS).parquet(looks_dir).where(change != 0)
            .select("room_id", "booking_id", "checkin", "checkout", "created_at", "previous_at",
                    "previous_rooms", "available_rooms", change.alias("change")))


def start_change_stream(spark: SparkSession, base_dir: str, looks_dir: str, checkpoint: str,
                        max_files: int | None = None):
    """Start the stream (trigger availableNow) and return the running query."""
    if not sinks.exists(looks_dir):
        spark.createDataFrame([], LOOKS).write.partitionBy("checkin").parquet(looks_dir)
    checkpoint_dir(spark)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        new = looks(batch).checkpoint(eager=True)
        nights = [r[0] for r in new.select("checkin").distinct().collect()]
        stored = spark.read.schema(LOOKS).parquet(looks_dir).where(F.col("checkin").isin(nights))
        merged = compared(looks(stored.select(*new.columns).unionByName(new))).checkpoint(eager=True)
        sinks.overwrite_partition(merged.hint("rebalance", "checkin"), looks_dir, "checkin")

    return (table_stream(spark, base_dir, "availability", max_files).writeStream.foreachBatch(add_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def stream_count_changes(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over all availability rows and return the changes.

    ``work_dir`` (default: a fresh folder under the session's checkpoint folder) holds
    the looks and the stream's checkpoint; a later run continues there.
    """
    work = work_dir or os.path.join(checkpoint_dir(spark), f"changes-{uuid.uuid4().hex}")
    looks_dir = os.path.join(work, "looks")
    start_change_stream(spark, base_dir, looks_dir, os.path.join(work, "checkpoint")).awaitTermination()
    return read_changes(spark, looks_dir)
