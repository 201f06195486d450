"""History jobs against their SQL statements, plus laws and hand-derived cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight import schemas
from innsight.operators import history as H
from innsight.plans import history_jobs as HJ
from innsight.plans import hotel_jobs as HO

from oracle import assert_same, duck

PAIRS = [
    (HJ.availability_stats, HJ.AVAILABILITY_STATS_SQL),
    (HJ.recent_history, HJ.RECENT_HISTORY_SQL),
    (HJ.latest_room_nights, HJ.LATEST_ROOM_NIGHTS_SQL),
    (HJ.hotel_sellout_days, HJ.HOTEL_SELLOUT_DAYS_SQL),
    (HJ.dedupe_availability, HJ.DEDUPE_AVAILABILITY_SQL),
    (HJ.occupancy, HJ.OCCUPANCY_SQL),
    (HJ.rooms_missing_from_catalog, HJ.ROOMS_MISSING_FROM_CATALOG_SQL),
    (HJ.availability_gaps, HJ.AVAILABILITY_GAPS_SQL),
    (HJ.impute_availability, HJ.IMPUTE_AVAILABILITY_SQL),
    (HJ.impute_missing_days, HJ.IMPUTE_MISSING_DAYS_SQL),
    (HJ.upsert_availability, HJ.UPSERT_AVAILABILITY_SQL),
    (HJ.estimate_accuracy, HJ.ESTIMATE_ACCURACY_SQL),
    (HJ.high_water_marks, HJ.HIGH_WATER_MARKS_SQL),
    (HJ.drop_partial_hotel, HJ.DROP_PARTIAL_HOTEL_SQL),
    (HJ.resume_daily_snapshot, HJ.RESUME_DAILY_SNAPSHOT_SQL),
    (HJ.recover_room_ids, HJ.RECOVER_ROOM_IDS_SQL),
    (HJ.cascade_delete, HJ.CASCADE_DELETE_SQL),
    (HJ.forward_final_totals, HJ.FORWARD_FINAL_TOTALS_SQL),
    (HJ.date_range, HJ.DATE_RANGE_SQL),
    (HO.select_hotels, HO.SELECT_HOTELS_SQL),
    (HO.hotels_missing_images, HO.HOTELS_MISSING_IMAGES_SQL),
    (HO.shard_hotels, HO.SHARD_HOTELS_SQL),
    (HO.reset_processed, HO.RESET_PROCESSED_SQL),
    (HO.export_hotel_links, HO.EXPORT_HOTEL_LINKS_SQL),
    (HO.split_address, HO.SPLIT_ADDRESS_SQL),
    (HO.active_rooms, HO.ACTIVE_ROOMS_SQL),
    (HO.promote_links, HO.PROMOTE_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, folder):
    base = f"{data_dir}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def test_imputation_laws(spark, sf001):
    a = HJ.impute_availability(spark, sf001)
    rows = a.join(HJ.availability_stats(spark, sf001).select("room_id", "max_available"), "room_id")
    assert rows.where((F.col("available_rooms") < 0)
                      | (F.col("available_rooms") > F.coalesce("max_available", F.lit(0)))).count() == 0
    assert sorted(a.collect(), key=repr) == sorted(HJ.impute_availability(spark, sf001).collect(), key=repr)


def test_upsert_twice_is_stable(spark, sf001):
    hist = H.recent_history(spark.read.parquet(f"{sf001}/availability.parquet"), "2024-10-26 12:00:00")
    cat = spark.read.parquet(f"{sf001}/room_catalog.parquet")
    new = H.impute_availability(hist, cat, "2024-10-20", "2024-10-31", "2024-10-26 12:00:00")
    once = H.upsert_availability(hist, new, "2024-10-26 12:00:00", "2024-10-20", "2024-10-31")
    twice = H.upsert_availability(once, new, "2024-10-26 12:00:00", "2024-10-20", "2024-10-31")
    assert once.count() == hist.count() + new.join(hist, ["room_id", "checkin", "checkout"],
                                                   "left_anti").count()
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


HIST_DDL = ("booking_id BIGINT, room_id BIGINT, room_type STRING, available_rooms INT, price INT, "
            "checkin DATE, checkout DATE, created_at TIMESTAMP")


def test_recover_room_ids_example(spark):
    d = dt.date
    t = dt.datetime(2024, 9, 1)
    hist = spark.createDataFrame([
        (1, None, "Suite", 1, None, d(2024, 9, 1), d(2024, 9, 2), t),
        (1, 5, "Suite", 1, None, d(2024, 12, 1), d(2024, 12, 2), t),
        (1, 0, "Suite", 1, None, d(2024, 12, 1), d(2024, 12, 2), t),
        (1, None, None, 1, None, d(2024, 9, 1), d(2024, 9, 2), t),
    ], HIST_DDL)
    cat = spark.createDataFrame([(7, 1, "Suite", 3, True, 1), (6, 1, "Suite", 3, True, 1)],
                                "room_id BIGINT, booking_id BIGINT, room_type STRING, "
                                "max_available INT, active BOOLEAN, price INT")
    got = [r.room_id for r in H.recover_room_ids(hist, cat, "2024-08-01", "2024-10-10")
           .orderBy("checkin", "room_type", "available_rooms").collect()]
    assert sorted(got, key=lambda x: (x is None, x)) == [7, 7, 7, None]
    only = [r.room_id for r in H.recover_room_ids(hist, cat, "2024-08-01", "2024-10-10", True).collect()]
    assert sorted(only, key=lambda x: (x is None, x)) == [0, 5, 7, None]


def test_stats_example_and_month_edge(spark):
    d = dt.date
    t = dt.datetime(2024, 2, 1)
    hist = spark.createDataFrame([
        (1, 11, "A", c, None, day, day + dt.timedelta(days=1), t)
        for c, day in [(1, d(2024, 2, 1)), (2, d(2024, 2, 2)), (6, d(2024, 2, 3)),
                       (9, d(2024, 1, 10))]], HIST_DDL)
    cat = spark.createDataFrame([(11, 1, "A", 9, False, 5)], "room_id BIGINT, booking_id BIGINT, "
                                "room_type STRING, max_available INT, active BOOLEAN, price INT")
    noon = H.availability_stats(hist, cat, "2024-02-10 12:00:00").first()
    assert (noon.avg_available, noon.variation, noon.n_obs) == (3.0, 2.5, 3)
    midnight = H.availability_stats(hist, cat, "2024-02-10 00:00:00").first()
    assert midnight.n_obs == 4


def test_recover_room_ids_with_collation(spark):
    d = dt.date
    t = dt.datetime(2024, 9, 1)
    hist = spark.createDataFrame([(1, None, "suite", 1, None, d(2024, 9, 1), d(2024, 9, 2), t)],
                                 HIST_DDL)
    cat = spark.createDataFrame([(7, 1, "Suite", 3, True, 1)],
                                "room_id BIGINT, booking_id BIGINT, room_type STRING, "
                                "max_available INT, active BOOLEAN, price INT")
    exact = H.recover_room_ids(hist, cat, "2024-08-01", "2024-10-10").first()
    loose = H.recover_room_ids(hist, cat, "2024-08-01", "2024-10-10",
                               collation="UNICODE_CI_AI").first()
    assert exact.room_id is None and loose.room_id == 7 and loose.room_type == "suite"


def test_room_price_trend_against_a_direct_count(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/availability.parquet")
    got = H.room_price_trend(hist)
    valid = hist.where(F.col("room_id").isNotNull() & (F.col("room_id") != 0))
    assert got.agg(F.sum("n_obs")).first()[0] == valid.count()
    bad = got.where((F.col("median_price") < F.col("min_price"))
                    | (F.col("median_price") > F.col("max_price"))
                    | (F.col("sold_out_share") < 0) | (F.col("sold_out_share") > 1))
    assert bad.count() == 0
    assert got.where(F.dayofweek("week_start") != 2).count() == 0


def test_sellout_needs_every_active_room(spark):
    day = lambda d: dt.date(2024, 10, d)
    seen = [(1, 11, 0, 5), (1, 12, 0, 5), (1, 11, 0, 6), (1, 12, 3, 6), (1, 11, 0, 7)]
    rows = [(b, r, "A", n, None, day(d), day(d + 1), dt.datetime(2024, 10, 1)) for b, r, n, d in seen]
    rows.append((1, 12, "A", 0, None, day(7), day(9), dt.datetime(2024, 10, 1)))  # two nights
    history = spark.createDataFrame(rows, "booking_id long, room_id long, room_type string, "
                                          "available_rooms int, price int, checkin date, checkout date, "
                                          "created_at timestamp")
    active = spark.createDataFrame([(1, 11), (1, 12), (2, 21)], "booking_id long, room_id long")
    assert [tuple(r) for r in H.hotel_sellout_days(history, active).collect()] == [(1, day(1), 2, 1)]


def test_estimates_are_replayed_without_a_row_for_each_later_night(spark):
    night = dt.date(2024, 10, 1)
    seen = [(1, 11, "A", rooms, 80, night + dt.timedelta(at), night + dt.timedelta(at + 1),
             dt.datetime(2024, 10, 1 + at, hour)) for at, rooms, hour in [(0, 4, 9), (1, 2, 18), (2, 4, 9), (3, 1, 9)]]
    history = spark.createDataFrame(seen, schemas.schema("availability"))
    catalog = spark.createDataFrame([(11, 1, "A", 9, True, 80)], schemas.schema("room_catalog"))
    found = H.estimate_accuracy(history, catalog)
    assert "explode" not in found._jdf.queryExecution().toString().lower()
    # The count of 2 came in the evening: too late for the next night, in time for the one after.
    assert [(r.nights, r.repeat_error) for r in found.collect()] == [(3, (2 + 0 + 3) / 3)]
