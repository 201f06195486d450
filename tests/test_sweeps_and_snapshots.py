"""Sweeps, catalog sync and snapshots on small invented captures."""

import datetime as dt


from innsight.operators import catalog as K
from innsight.operators import extract, pages
from innsight.plans.snapshot_jobs import snapshot_rows

from pagekit import EMPTY, MIN_STAY_HEADER, NOT_BOOKABLE, capture, captures_df, offer_row, offers_page

CATALOG_DDL = ("room_id BIGINT, booking_id BIGINT, room_type STRING, max_available INT, "
               "active BOOLEAN, price INT")


def status_of(spark, rows):
    return extract.classify(pages.parsed_unique(captures_df(spark, rows)))


def test_daily_snapshot_zero_rows(spark):
    catalog = spark.createDataFrame([(1, 10, "One", 5, True, 50), (2, 10, "Two", 2, True, 60),
                                     (3, 10, "Old", 1, False, 1)], CATALOG_DDL)
    rows = [capture(1, offers_page([offer_row(1, "One", 2, "40"), offer_row(9, "Nine", 1, "70")]),
                    booking_id=10),
            capture(2, EMPTY, booking_id=10), capture(3, NOT_BOOKABLE, booking_id=10),
            capture(4, MIN_STAY_HEADER, booking_id=10), capture(5, None, booking_id=10,
                                                                 fetch_error="boom")]
    got = snapshot_rows(status_of(spark, rows), catalog).collect()
    by_page = {}
    for g in got:
        by_page.setdefault(g.capture_id, set()).add((g.room_id, g.room_type, g.available_rooms, g.price))
    assert by_page[1] == {(1, "One", 2, 40), (9, "Nine", 1, 70), (2, "Two", 0, None)}
    assert by_page[2] == {(1, None, 0, None), (2, None, 0, None)}
    assert by_page[3] == {(1, None, 0, None), (2, None, 0, None)}
    assert 4 not in by_page and 5 not in by_page


def test_diff_room_types(spark):
    rt = spark.createDataFrame(
        [(1, 10, "A", 5, True, 50, dt.datetime(2024, 1, 1)), (2, 10, "B", 2, True, 60, dt.datetime(2024, 1, 1)),
         (3, 11, "Q", 2, True, 60, dt.datetime(2024, 1, 1))],
        "id BIGINT, booking_id BIGINT, room_type STRING, max_available INT, active BOOLEAN, "
        "price INT, created_at TIMESTAMP")
    found = spark.createDataFrame([(10, "A", 4, None), (10, "C", 1, 9), (10, "Aa", 1, 9)],
                                  "booking_id BIGINT, room_type STRING, max_available INT, price INT")
    swept = spark.createDataFrame([(10,)], "booking_id BIGINT")
    out = {r.room_type: r for r in K.diff_room_types(rt, found, swept, "2024-12-01 00:00:00").collect()}
    assert (out["A"].max_available, out["A"].price, out["A"].active) == (4, None, True)
    assert (out["B"].active, out["Q"].active) == (False, True)
    assert (out["Aa"].id, out["C"].id) == (4, 5)


def _sweep(run, start, offers, **extra):
    """One page of a sweep of hotel 1, with rooms as (id, count)."""
    body = offers_page([offer_row(i, f"Room {i}", n, "80") for i, n in offers]) if offers else EMPTY
    return capture(start, body, run_id=f"catalog-{run}", fetched_at=dt.datetime(2024, 9, start), **extra)


def _readings(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
