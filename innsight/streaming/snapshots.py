"""The daily snapshot as a restartable Structured Streaming job.

Captures are read as a file stream with the declared schema. Each micro-batch is
parsed and its rows are added to the table ``availability``, which the batch jobs
read and write too. That table is all the memory the stream needs: a page whose
rows it holds is not added again, whether a batch is replayed after a failure, a
capture is delivered twice, or a batch job was first. So no state grows with the
number of captures.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight import schemas
from innsight.operators import extract, pages
from innsight.plans.common import DAILY, table
from innsight.plans.snapshot_jobs import SNAPSHOT_COLUMNS, add_pages
from innsight.session import checkpoint_dir
from innsight.sources import sinks
from innsight.sources.tables import read_history, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table as a stream: a folder of part files, or the single table file."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schemas.schema(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if sinks.is_folder(path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def start_snapshot_stream(spark: SparkSession, base_dir: str, checkpoint: str,
                          run_id: str | None = None, job: str = DAILY,
                          max_files: int | None = None, target_dir: str | None = None):
    """Start the stream (trigger availableNow) and return the running query.

    Rows go to ``availability`` in ``target_dir``, by default beside the captures.
    """
    catalog = table(spark, base_dir, "room_catalog")
    stream = table_stream(spark, base_dir, "captures", max_files).where(F.col("kind") == "stay")
    stream = (stream.where(F.col("run_id") == run_id) if run_id
              else stream.where(F.col("run_id").startswith(job)))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        status = extract.classify(batch.dropDuplicates(["capture_id"])).checkpoint(eager=True)
        add_pages(status, catalog, target_dir or base_dir)

    checkpoint_dir(spark)
    return (pages.parse_captures(stream).writeStream.foreachBatch(add_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def stream_snapshots(spark: SparkSession, base_dir: str, run_id: str | None = None,
                     job: str = DAILY, work_dir: str | None = None) -> DataFrame:
    """Run the snapshot stream over all captures and return its rows.

    The stored tables stay as they are: the stream fills a history of its own in
    ``work_dir`` (default: a fresh folder under the session's checkpoint folder).
    """
    work = work_dir or os.path.join(checkpoint_dir(spark), f"stream-{uuid.uuid4().hex}")
    sinks.shared_table(spark, work, "availability")
    query = start_snapshot_stream(spark, base_dir, os.path.join(work, "checkpoint"), run_id, job,
                                  target_dir=work)
    query.awaitTermination()
    return read_history(spark, work, "availability").select(*SNAPSHOT_COLUMNS)
