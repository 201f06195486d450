"""Reports that compare hotels, cities and lead times, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innsight.operators import market
from innsight.plans.common import table
from innsight.plans.history_jobs import FORWARD_FINAL_TOTALS_SQL, LATEST_ROOM_NIGHTS_SQL, catalog_by_room_sql

MARKET_REPORT_SQL = f"""WITH nights AS (
  SELECT CAST(date_trunc('month', l.checkin) AS DATE) AS month, COALESCE(h.country, '') AS country,
         COALESCE(h.city, '') AS city, COALESCE(c.max_available, 0) AS cap,
         COALESCE(c.max_available, 0) - least(l.available_rooms, COALESCE(c.max_available, 0)) AS sold,
         COALESCE(l.price, c.price) AS price
  FROM ({LATEST_ROOM_NIGHTS_SQL}) l JOIN ({catalog_by_room_sql()}) c USING (room_id)
  LEFT JOIN hotels h ON h.id = c.cat_booking_id
  WHERE l.checkout = l.checkin + 1),
sums AS (
  SELECT CASE GROUPING(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
         month, country, city, sum(cap) AS room_nights, sum(sold) AS sold_nights,
         COALESCE(sum(sold * price), 0) AS revenue, sum(sold) FILTER (WHERE price IS NOT NULL) AS priced
  FROM nights GROUP BY GROUPING SETS ((month, country, city), (month, country), (month)))
SELECT level, month, country, city, room_nights, sold_nights,
       sold_nights / NULLIF(CAST(room_nights AS DOUBLE), 0) AS occupancy_rate,
       revenue / NULLIF(CAST(priced AS DOUBLE), 0) AS avg_price, revenue
FROM sums"""


def market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly occupancy, price and revenue by city, by country and over all."""
    return market.market_report(*(table(spark, base_dir, name)
                                  for name in ("availability", "room_catalog", "hotels")))


BOOKING_PACE_SQL = f"""WITH ahead AS (
  SELECT booking_id, checkin, run_date, sum(max_available_rooms) AS ahead
  FROM ({FORWARD_FINAL_TOTALS_SQL}) WHERE checkout = checkin + 1 GROUP BY ALL),
"left" AS (
  SELECT booking_id, checkin, sum(available_rooms) AS rooms
  FROM ({LATEST_ROOM_NIGHTS_SQL}) WHERE checkout = checkin + 1 GROUP BY ALL),
means AS (
  SELECT booking_id, checkin - run_date AS lead_days, count(*) AS nights, avg(ahead) AS rooms_ahead,
         avg(rooms) AS rooms_left
  FROM ahead JOIN "left" USING (booking_id, checkin) GROUP BY ALL)
SELECT *, 1 - rooms_left / NULLIF(rooms_ahead, 0) AS sold_share FROM means"""


def booking_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the rooms offered ahead were sold by the night, per hotel and lead time."""
    return market.booking_pace(*(table(spark, base_dir, name)
                                 for name in ("forward_availability", "availability")))


def rival_prices(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Average price of each hotel and of the hotels nearest to it."""
    return market.rival_prices(table(spark, base_dir, "hotels", ["id", "location"]),
                               table(spark, base_dir, "availability"), k)


def fair_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price of each hotel and the price expected for a hotel like it."""
    hotels = table(spark, base_dir, "hotels", ["id", "star", "score", "review_count", "type", "country"])
    return market.fair_prices(hotels, table(spark, base_dir, "availability"))
