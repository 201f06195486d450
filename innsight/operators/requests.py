"""Request tables for an external fetcher: search pages, API pages, stay pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import calendars as C
from innsight.functions import text as T
from innsight.functions import urls as U

DEFAULT_SEARCH_URL = "https://www.stay.test/searchresults.en-gb.html?ss=Bali&nflt="
DEFAULT_API_URL = "https://api.stay.test/v1/hotels/search"

# Fixed hotel-search API parameters, in request order; dest_id and page_number
# are filled per request.
API_PARAMS = [
    ("checkout_date", "2024-09-15"),
    ("order_by", "popularity"),
    ("filter_by_currency", "AED"),
    ("include_adjacency", "true"),
    ("room_number", "1"),
    ("dest_id", None),
    ("dest_type", "region"),
    ("adults_number", "2"),
    ("page_number", None),
    ("checkin_date", "2024-09-14"),
    ("locale", "en-gb"),
    ("units", "metric"),
]


def search_requests(lines: DataFrame, base_url: str = DEFAULT_SEARCH_URL,
                    limit: int = 1000, step: int = 25) -> DataFrame:
    """Paged search URLs: offsets 1, 1 + step, ... below limit, per filter line.

    ``lines`` has (line_no, value) with values already cleaned.
    """
    return lines.select(
        "line_no", F.col("value").alias("filter_text"),
        F.explode(F.sequence(F.lit(1), F.lit(limit), F.lit(step))).alias("offset")
    ).select("line_no", "filter_text", F.col("offset").cast("int").alias("offset"),
             F.concat(F.lit(base_url), U.path_encode(F.col("filter_text")),
                      F.lit("&offset="), F.col("offset").cast("string")).alias("url"))


def api_requests(regions: DataFrame, api_url: str = DEFAULT_API_URL, pages: int = 59) -> DataFrame:
    """One URL per distinct region id and result page 1..pages."""
    ids = (regions.where(F.col("value").rlike("^[0-9]+$"))
           .select(F.col("value").try_cast("bigint").alias("region_id"))
           .where(F.col("region_id").isNotNull()).distinct())
    paged = ids.select("region_id", F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page_number"))
    parts = []
    for key, value in API_PARAMS:
        if key == "dest_id":
            v = F.col("region_id").cast("string")
        elif key == "page_number":
            v = F.col("page_number").cast("string")
        else:
            v = F.lit(value)
        parts.append(F.concat(F.lit(f"{key}="), v))
    return paged.select("region_id", F.col("page_number").cast("int").alias("page_number"),
                        F.concat(F.lit(api_url + "?"), F.concat_ws("&", *parts)).alias("url"))


def stay_requests(hotels: DataFrame, dates, run_id: str) -> DataFrame:
    """One stay-page request per hotel and calendar night.

    ``dates`` is an array-of-date Column (a calendar expression). It is
    exploded on each hotel row, so no calendar table is joined.
    """
    return (hotels.where(F.col("link").isNotNull())
            .select(F.col("id").alias("booking_id"), "link",
                    F.posexplode(dates).alias("idx", "checkin"))
            .select(F.lit(run_id).alias("run_id"), "booking_id", "link",
                    U.stay_url("link", F.col("checkin"), F.date_add("checkin", 1)).alias("url"),
                    "checkin", F.date_add("checkin", 1).alias("checkout"),
                    F.col("idx").cast("int").alias("probe_idx"),
                    F.col("idx").cast("int").alias("priority")))


def min_stay_requests(status: DataFrame, captured: DataFrame, source: str = "header") -> DataFrame:
    """Follow-up requests for pages demanding n > 1 nights.

    ``captured`` holds (run_id, url) of every capture; a request whose URL
    was already captured in its run is dropped, and equal URLs are listed
    once, from the smallest capture_id.
    """
    hint = {"header": "header_nights", "alert": "alert_nights"}[source]
    asks = (status.where((F.col("status") == "min_stay") & (F.col(hint) > 1))
            .select("capture_id", "run_id", "booking_id", "link", "checkin",
                    F.date_add("checkin", F.col(hint)).alias("checkout"),
                    F.col(hint).alias("nights")))
    asks = asks.withColumn("url", U.stay_url("link", F.col("checkin"), F.col("checkout")))
    fresh = asks.join(captured.select("run_id", "url").distinct(), ["run_id", "url"], "left_anti")
    return (fresh.groupBy("url")
            .agg(F.min_by(F.struct("capture_id", "booking_id", "link", "checkin", "checkout",
                                   "nights"), F.col("capture_id")).alias("r"))
            .select("r.capture_id", "r.booking_id", "r.link", "url", "r.checkin", "r.checkout",
                    F.col("r.nights").cast("int").alias("nights")))


def run_starts(captures: DataFrame, job: str) -> DataFrame:
    """(run_id, as_of) for runs whose id starts with ``job``: earliest fetch."""
    return (captures.where(F.col("run_id").startswith(job))
            .groupBy("run_id").agg(F.min("fetched_at").alias("as_of")))


def stay_calendar(captures: DataFrame, job: str, preset: str) -> DataFrame:
    if preset not in C.PRESETS:
        raise ValueError(f"unknown calendar preset: {preset}")
    return (run_starts(captures, job)
            .select("run_id", F.posexplode(C.stay_dates(F.col("as_of"), preset)).alias("idx", "checkin"))
            .select("run_id", F.col("idx").cast("int").alias("idx"), "checkin",
                    F.date_add("checkin", 1).alias("checkout")))


def monthly_week_calendar(captures: DataFrame, job: str = "catalog-", months: int = 3) -> DataFrame:
    return (run_starts(captures, job)
            .select("run_id", F.posexplode(C.monthly_week_dates(F.col("as_of"), months))
                    .alias("probe_idx", "d"))
            .select("run_id", F.col("probe_idx").cast("int").alias("probe_idx"),
                    F.col("d.month_idx").cast("int").alias("month_idx"),
                    F.col("d.checkin").alias("checkin"),
                    F.date_add("d.checkin", 1).alias("checkout")))


def first_week_calendar(captures: DataFrame, job: str, ahead: int = 5) -> DataFrame:
    return (run_starts(captures, job)
            .select("run_id", F.posexplode(C.first_week_dates(F.col("as_of"), ahead))
                    .alias("idx", "checkin"))
            .select("run_id", F.col("idx").cast("int").alias("idx"), "checkin",
                    F.date_add("checkin", 1).alias("checkout")))
