"""Jobs that read captured pages: offers, statuses, images, links, profiles.

Each job takes (spark, base_dir) plus parameters and returns a DataFrame;
``base_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import text as T
from innsight.operators import extract
from innsight.plans.common import latest_parsed, parsed, stay_status
from innsight.sources.tables import load_captures as split_captures
from innsight.sources.tables import read_captures


def extract_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One offer per room row of every captured stay page."""
    return extract.extract_offers(parsed(spark, base_dir, ("stay",)))


def classify_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and night hints of every captured stay page."""
    return extract.classify_pages(parsed(spark, base_dir, ("stay",), with_rows=False))


def extract_images(spark: SparkSession, base_dir: str, variant: str = "gallery",
                   image_prefix: str = T.DEFAULT_IMAGE_PREFIX) -> DataFrame:
    """Image URL list of every hotel and stay page, by one variant."""
    return extract.extract_images(parsed(spark, base_dir, ("hotel", "stay"), with_rows=False),
                                  variant,
                                  image_prefix).select("capture_id", "booking_id", "images")


def extract_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every result link of every captured search page, query removed."""
    return extract.extract_links(parsed(spark, base_dir, ("search",)))


def extract_rate_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rate row of every captured stay page with its room title."""
    return extract.extract_rate_plans(parsed(spark, base_dir, ("stay",)))


def valid_offers(spark: SparkSession, base_dir: str, rule: str = "identified") -> DataFrame:
    """Offers kept by a rule: 'identified' or 'in_stock'."""
    offers = extract.extract_offers(parsed(spark, base_dir, ("stay",)))
    return extract.valid_offers(offers, rule)


def parse_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer price text read three ways: all digits, first run, decimal."""
    offers = extract.offers(parsed(spark, base_dir, ("stay",)))
    return (offers.where(F.col("price_text").isNotNull())
            .select("capture_id", "row_pos", "price_text",
                    T.price_digits("price_text", "bigint").alias("digits"),
                    T.price_first_run("price_text", "bigint").alias("first_run"),
                    T.price_decimal("price_text").alias("decimal_price")))


def capture_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages, hotels and fetch span per run, kind and status."""
    stay = extract.classify(parsed(spark, base_dir, ("stay",), with_rows=False)).select(
        "capture_id", "run_id", "kind", "booking_id", "fetched_at", "status")
    other = (read_captures(spark, base_dir)
             .where((F.col("kind") != "stay") | F.col("kind").isNull())
             .select("capture_id", "run_id", "kind", "booking_id", "fetched_at",
                     F.when(F.col("body").isNotNull(), F.lit("ok")).otherwise(F.lit("failed"))
                     .alias("status"))
             .dropDuplicates(["capture_id"]))
    return (stay.unionByName(other)
            .groupBy("run_id", "kind", "status")
            .agg(F.count("*").alias("pages"),
                 F.countDistinct("booking_id").alias("hotels"),
                 F.min("fetched_at").alias("first_fetched"),
                 F.max("fetched_at").alias("last_fetched")))


def load_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good captures, one row per capture_id, read with the declared schema."""
    good, _bad = split_captures(read_captures(spark, base_dir))
    return good


def quarantine_captures(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write bad captures, whole and with their reason, to ``out_dir``; return the good ones."""
    good, bad = split_captures(read_captures(spark, base_dir))
    bad.write.mode("overwrite").parquet(out_dir)
    return good


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.profiles(latest_parsed(spark, base_dir, ("hotel",)))


def property_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property type from each hotel's latest profile page."""
    return _profiles(spark, base_dir).select(F.col("id").alias("booking_id"), "type")


def review_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count from each hotel's latest profile page."""
    return _profiles(spark, base_dir).select(F.col("id").alias("booking_id"), "review_count")


def unreadable_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay pages whose reading failed, with the error; no job takes them as sold out."""
    status = stay_status(spark, base_dir, with_rows=False).where(F.col("status") == "unreadable")
    return status.select("capture_id", "run_id", "booking_id", "url", "read_error")


def bad_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures that cannot be used, one row per capture_id, with the reason (body left out)."""
    _good, bad = split_captures(read_captures(spark, base_dir))
    return bad.drop("body")


def page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each captured page holds: its status, offers, images and links.

    ``write_page_records`` stores these records, with all other fields of a page, for
    the page jobs; this view of them is the same before and after.
    """
    return extract.page_records(parsed(spark, base_dir))
