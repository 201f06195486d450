"""Flat token files: writing them, and finding their documents without an index.

A token file is a stream of fixed-width little-endian token ids in which a
separator id ends each document. Nothing says where documents start, so files
are read in blocks: each block is searched for separators as one array, and a
running maximum over the blocks tells each where its first document began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.llm.storage import stored

BLOCK_TOKENS = 1 << 21


def write_token_files(tokens: DataFrame, path: str, separator: int, width: int = 2) -> None:
    """Write the binary column ``tokens``, one document in each row, as token files.

    Spark's text writer copies the bytes and ends each row with the separator's,
    so that lost tasks are repeated and committed like those of any other table.
    """
    end = separator.to_bytes(width, "little").decode("latin-1")
    (tokens.select(F.coalesce("tokens", F.lit(b"")).cast("string").alias("value"))
     .write.option("lineSep", end).option("encoding", "ISO-8859-1").text(path))


def _ends(path: str, start: int, length: int, separator: int, width: int) -> tuple[np.ndarray, int]:
    """Positions of the separators in one block, and the file's tokens up to its end."""
    uri = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path))
    system, name = fs.FileSystem.from_uri(uri)
    with system.open_input_file(name) as file:
        data = file.read_at(min(length, file.size() - start * width) // width * width, start * width)
    ids = np.frombuffer(data, f"<u{width}")
    return np.flatnonzero(ids == separator) + start, start + len(ids)


def document_lengths(spark: SparkSession, path: str, separator: int, width: int = 2,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document of the token files below ``path``: ``file``,
    ``document`` (its number in the file), ``start`` and ``n_tokens``.

    Documents without tokens count too. Tokens behind a file's last separator
    are a document of their own. Executors read the files by their URI, for
    which they need a file system that pyarrow knows.
    """
    block_bytes = block_tokens * width
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .where(F.col("length") >= width).select(F.col("path").alias("file"), "length"))
    blocks = files.select("file", F.explode(F.sequence(
        F.lit(0), F.expr(f"(length - 1) div {block_bytes}"))).alias("block"), "length")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, length in zip(*[c.to_pylist() for c in batch.columns]):
                ends, upto = _ends(file, block * block_tokens, block_bytes, separator, width)
                if upto == length // width and (not len(ends) or ends[-1] != upto - 1):
                    ends = np.append(ends, upto)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block], pa.int64()),
                     pa.array([ends], pa.list_(pa.int64()))], names=["file", "block", "ends"])
    # Stored, as two steps below need them: no token file is read twice.
    found = stored(blocks.repartition("file", "block")
                   .mapInArrow(search, "file string, block long, ends array<long>"), "separators")
    # Before a block: its last separator so far, and how many there are.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("file", "block", F.array_max("ends").alias("last"),
                          F.size("ends").alias("n")).select(
        "file", "block", F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("last"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    start = F.when(F.col("k") == 0, F.col("last")).otherwise(F.get("ends", F.col("k") - 1)) + 1
    return (found.join(before, ["file", "block"])
            .select("file", "last", "n", "ends", F.posexplode("ends").alias("k", "end"))
            .select("file", (F.col("n") + F.col("k")).alias("document"), start.alias("start"),
                    (F.col("end") - start).alias("n_tokens")))
