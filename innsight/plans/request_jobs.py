"""Request tables for the external fetcher and the calendars behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.functions import calendars as C
from innsight.operators import requests as R
from innsight.operators.hotels import select_hotels
from innsight.plans.common import CATALOG, FORWARD, table
from innsight.sources.tables import read_captures, read_lines

DEFAULT_AS_OF = "2024-12-01 06:00:00"


def search_requests(spark: SparkSession, base_dir: str, base_url: str = R.DEFAULT_SEARCH_URL,
                    limit: int = 1000, step: int = 25) -> DataFrame:
    """Paged search URLs for every search filter line."""
    lines = read_lines(table(spark, base_dir, "search_filters"))
    return R.search_requests(lines, base_url, limit, step)


def api_requests(spark: SparkSession, base_dir: str, api_url: str = R.DEFAULT_API_URL,
                 pages: int = 59) -> DataFrame:
    """Search-API URLs for every region id and result page."""
    lines = read_lines(table(spark, base_dir, "region_codes"))
    return R.api_requests(lines, api_url, pages)


def stay_calendar(spark: SparkSession, base_dir: str, job: str = FORWARD,
                  preset: str = "next_30") -> DataFrame:
    """Nights each run of a snapshot job requests, from the run's start."""
    caps = read_captures(spark, base_dir, with_body=False)
    return R.stay_calendar(caps, job, preset)


def monthly_week_calendar(spark: SparkSession, base_dir: str, job: str = CATALOG,
                          months: int = 3) -> DataFrame:
    """The 21 sample nights of each catalog sweep run."""
    caps = read_captures(spark, base_dir, with_body=False)
    return R.monthly_week_calendar(caps, job, months)


def first_week_calendar(spark: SparkSession, base_dir: str, job: str = CATALOG,
                        ahead: int = 5) -> DataFrame:
    """Days 1-7 of the month ``ahead`` months after each run's start."""
    caps = read_captures(spark, base_dir, with_body=False)
    return R.first_week_calendar(caps, job, ahead)


def stay_requests(spark: SparkSession, base_dir: str, mode=None, preset: str = "next_30",
                  as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """One stay request per selected hotel and night of a preset calendar."""
    hotels = select_hotels(table(spark, base_dir, "hotels", ["id", "link", "priority"]), mode)
    run = run_id or f"{FORWARD}{C.parse_date(as_of).isoformat()}"
    return R.stay_requests(hotels, C.stay_dates(C.to_ts_lit(C.parse_ts(as_of)), preset), run)
