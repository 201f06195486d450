"""The operators of this package, applied to a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and, where named, ``benchmark.parquet``, and covers every row and whole texts.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (benchmark_overlap, byte_bpe, fill_in_middle, license_scan, line_dedup,
                          pseudonyms, repeated_passages, similar_sets, text_quality, toxicity)


def _documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", *columns, "text")


def site_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that more than a twentieth of their source's pages hold."""
    return line_dedup.without_boilerplate(_documents(spark, base_dir, "source"))


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text, for each document."""
    return byte_bpe.encoded(_documents(spark, base_dir), vocabulary(), keep_ids=False)


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    docs = _documents(spark, base_dir)
    return similar_sets.similar_documents(docs, size=4, percent=85).drop("text_key",
                                                                             "group_key")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in each document, with their similarity and place."""
    return license_scan.licenses(_documents(spark, base_dir))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and items that each document shares with the table ``benchmark``."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = benchmark_overlap.benchmark_hits(_documents(spark, base_dir), items)
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and digest of each document without passages of 35 words that recur."""
    return repeated_passages.without_repeats(_documents(spark, base_dir), keep_text=False)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distances to the reference languages and verdict for each document."""
    return text_quality.quality(_documents(spark, base_dir, "lang"), keep_text=False).drop("lang")


def personal_data_replaced(spark: SparkSession, base_dir: str, key: bytes | None = None) -> DataFrame:
    """Documents with pseudonyms for personal values.

    Without ``key`` a new one is drawn and forgotten: values then stay linked
    within this result, but not with any other.
    """
    return pseudonyms.with_pseudonyms(_documents(spark, base_dir), key or secrets.token_bytes(32))


def middles_moved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form and cuts of each document as a fill-in-the-middle example, with digests of
    the example and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_documents(spark, base_dir))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the table ``labels``.

    A fifth of the documents, chosen by their id, is held out: their labels are never
    read, so that they can test the scores.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _documents(spark, base_dir)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    scored = toxicity.with_scores(docs, *toxicity.learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
