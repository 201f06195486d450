"""From raw documents to tokens: the stages of a training corpus, in order.

Each stage takes the documents that the one before has kept and returns those
it keeps, with the same columns; the last returns their tokens. Every stage's
result is written to the shared folder, so that a lost executor costs no more
than the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (benchmark_overlap, byte_bpe, jobs, line_dedup, similar_sets, storage,
                          text_quality)


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or look like no reference language.

    NULL and empty texts have too few words and go.
    """
    added = [*text_quality.COUNTS, *text_quality.SHARES, *text_quality.VERDICT]
    return storage.keeping_own(docs, added, lambda d: text_quality.quality(d).where("kept"))


def line_deduplication(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that a large share of a source's documents repeat.

    Documents without a source count as one site. ``n_chars`` follows the text.
    """
    found = storage.keeping_own(docs, ["n_lines", "n_dropped"], line_dedup.without_boilerplate)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % common five-word shingles.

    The smallest id stays; rows that are equal in id and text become one.
    """
    return similar_sets.one_of_each(docs, size=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the table ``benchmark``."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return benchmark_overlap.without_benchmark(docs, items)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every text with the 50k vocabulary; columns named like its results are replaced."""
    return byte_bpe.encoded(docs, jobs.vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
