"""Market reports against SQL, brute force and hand-worked cases."""

import datetime as dt
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.operators import market
from innsight.plans import market_jobs

from oracle import assert_same, duck

HISTORY = ("booking_id long, room_id long, room_type string, available_rooms int, price int, "
           "checkin date, checkout date, created_at timestamp")


@pytest.mark.parametrize("job,sql", [(market_jobs.market_report, market_jobs.MARKET_REPORT_SQL),
                                     (market_jobs.booking_pace, market_jobs.BOOKING_PACE_SQL)],
                         ids=["market_report", "booking_pace"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, job, sql, folder):
    base = f"{data_dir}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_totals_are_the_sums_of_their_parts(spark, sf001):
    sums = {(r.level, r.month): r for r in market_jobs.market_report(spark, sf001)
            .groupBy("level", "month").agg(*[F.sum(c).alias(c) for c in
                                             ("room_nights", "sold_nights", "revenue")]).collect()}
    months = {month for _, month in sums}
    assert months
    for month in months:
        assert len({sums[level, month][2:] for level in ("city", "country", "all")}) == 1


def test_pace_of_one_hotel(spark):
    """Five rooms on offer ten days ahead of a night, two left on it; another night sells out."""
    day, seen = dt.date(2024, 10, 20), dt.datetime(2024, 10, 10, 9)
    nights = [(day, 5, 2), (day + dt.timedelta(1), 3, 0)]
    forward, history = [], []
    for night, ahead, left in nights:
        out = night + dt.timedelta(1)
        stamp = seen + (night - day)
        forward += [(1, "Suite", 1, night, out, stamp), (1, "Suite", ahead - 1, night, out, stamp),
                    (1, "Twin", 1, night, out, stamp), (1, "Twin", 1, night, out, stamp)]
        history.append((1, 11, "Suite", left, 80, night, out, stamp))
    forward.append((1, "Suite", 9, day + dt.timedelta(9), day + dt.timedelta(10), seen))  # no outcome
    got = market.booking_pace(
        spark.createDataFrame(forward, "booking_id long, room_type string, max_available_rooms int, "
                                       "checkin date, checkout date, created_at timestamp"),
        spark.createDataFrame(history, HISTORY)).collect()
    assert [tuple(r) for r in got] == [(1, 10, 2, 4.0, 1.0, 0.75)]


def _km(a, b):
    (lat1, lng1), (lat2, lng2) = (map(math.radians, p) for p in (a, b))
    h = (math.sin((lat2 - lat1) / 2) ** 2
         + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2)
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("k", [1, 5])
def test_rivals_equal_all_pairs(spark, k):
    """Invented hotels in dense towns, at the poles, across the date line and alone."""
    rng, places = random.Random(9), {}
    towns = [(48.1, 11.5, 0.01), (89.99, 0, 0.02), (-90, 0, 0.5), (10, 180, 0.05), (0, 0, 60)]
    for lat, lng, wide in towns:
        for _ in range(40):
            at = lat + rng.uniform(-wide, wide), lng + rng.uniform(-wide, wide)
            at = max(-90, min(90, at[0])), (at[1] + 180) % 360 - 180
            places[len(places) + 1] = tuple(round(x, 6) for x in at)
    for _ in range(12):
        places[len(places) + 1] = (48.1, 11.5)  # one building
    hotels = [(i, f" {lat} ,{lng}\n") for i, (lat, lng) in places.items()]
    hotels += [(900, None), (901, "somewhere"), (902, "91,0"), (903, "1,2,3"), (904, "48.1,11.5")]
    night = dt.date(2024, 10, 1)
    history = [(i, i * 10, "A", 1, i * 7 % 90, night, night + dt.timedelta(1), dt.datetime(2024, 9, 1))
               for i in [*places, 900, 901]]
    got = {r.id: r for r in market.rival_prices(
        spark.createDataFrame(hotels, "id long, location string"),
        spark.createDataFrame(history, HISTORY), k).collect()}
    assert set(got) == set(places)
    for i, at in places.items():
        near = sorted((_km(at, p), j) for j, p in places.items() if j != i)[:k]
        price = sum(j * 7 % 90 for _, j in near) / k
        assert got[i].rivals == k and math.isclose(got[i].farthest_km, near[-1][0], abs_tol=1e-6)
        assert math.isclose(got[i].rival_price, price, abs_tol=1e-9), (i, near)


def test_only_cubes_within_reach_are_searched(spark):
    """A hotel whose nearest ones are a kilometre away does not look at whole countries."""
    home = spark.createDataFrame([(48.1, 11.5, 4)], "lat double, lng double, level int").select(
        F.struct("lat", "lng").alias("at"), "level", *market._cell(F.col("level")))
    near, far, all_cubes = (market._cubes_within(home.withColumn("reach", F.lit(km).cast("double"))).count()
                            for km in (1, 800, None))
    assert near == 1 < far < all_cubes


def test_few_hotels_have_fewer_rivals(spark):
    night = dt.date(2024, 10, 1)
    history = spark.createDataFrame(
        [(i, i, "A", 1, 50 * (i - 1), night, night + dt.timedelta(1), dt.datetime(2024, 9, 1))
         for i in (1, 2)], HISTORY)
    hotels = spark.createDataFrame([(1, "0,0"), (2, "0,180"), (3, "5,5")], "id long, location string")
    one, two = sorted(market.rival_prices(hotels, history).collect())
    assert one.rivals == 1 and math.isclose(one.farthest_km, math.pi * 6371) and one.rival_price == 50
    assert one.price_ratio == 0 and two.rival_price == 0 and two.price_ratio is None
    alone = market.rival_prices(hotels.where("id = 1"), history).first()
    assert tuple(alone) == (1, 0.0, 0, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_prices_are_a_least_squares_fit(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = {r.id: r for r in market_jobs.fair_prices(spark, base).collect()}
    hotels = [h for h in spark.read.parquet(f"{base}/hotels.parquet").collect() if h.id in got]
    assert len(hotels) == len(got) > 100
    levels = {(c, getattr(h, c) or "") for h in hotels for c in ("type", "country")}
    columns = {level: i for i, level in enumerate(sorted(levels))}
    x = np.zeros((len(hotels), len(columns) + 7))
    for row, h in zip(x, hotels):
        score = re.fullmatch(r"(?:.*\s)?(\d+(?:\.\d+)?)\s*", h.score or "", re.S)
        values = [h.star, score and float(score[1]), h.review_count]
        for i, value in enumerate(values):
            missing = value is None or value < 0
            row[2 * i:2 * i + 2] = (0, 1) if missing else (math.log1p(value) if i == 2 else value, 0)
        row[6] = row[7 + columns["type", h.type or ""]] = row[7 + columns["country", h.country or ""]] = 1
    y = np.log([got[h.id].avg_price for h in hotels])
    fitted = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.allclose(np.log([got[h.id].expected_price for h in hotels]), fitted, atol=1e-6)
    left = np.log([got[h.id].price_ratio for h in hotels])
    assert np.allclose(x[:, 6:].T @ left, 0, atol=1e-6)
