"""Hand-worked values of readers, requests, filters, merges and exports. All rows are invented."""

import datetime as dt
from urllib.parse import parse_qs, urlsplit

from innsight.operators import catalog as K
from innsight.operators import extract, pages, requests
from innsight.sources import api_json, sinks
from innsight.sources.tables import read_lines

from pagekit import MIN_STAY_HEADER, capture, captures_df, offer_row, offers_page

DAY = dt.date(2024, 10, 1)


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "value string").coalesce(1)


def test_lines_are_trimmed_and_keep_their_number(spark):
    got = read_lines(lines(spark, "class=4 ", "\t", "price=1\r", "", "class=4"), "filter")
    assert values(got) == [("filter", 0, "class=4"), ("filter", 2, "price=1"), ("filter", 4, "class=4")]


def test_regions_and_hotels_of_api_pages(spark):
    body = '{"result": [{"region_id": 7}, {"other": 1}, {"region_id": 9, "url": "https://s.test/a.html"}]}'
    caps = captures_df(spark, [capture(1, body, kind="api_regions"), capture(2, '{"x": 1}', kind="api_regions"),
                               capture(3, "no json", kind="api_regions"), capture(4, None, kind="api_regions")])
    assert values(api_json.regions_from_json(caps)) == [(1, 0, 7), (1, 2, 9)]
    assert values(api_json.hotels_from_json(caps))[2] == (1, 2, None, "https://s.test/a.en-gb.html")


def test_exported_lines_keep_their_order(spark, tmp_path):
    out = str(tmp_path / "out")
    for top in (9, 5):  # the second export replaces the first
        rows = spark.createDataFrame([(i,) for i in range(top)], "id int").repartition(3).orderBy("id")
        sinks.export_lines(rows, "id", out)
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert "".join(p.read_text() for p in parts).split() == [str(i) for i in range(5)]


def test_rules_for_valid_offers(spark):
    body = offers_page([offer_row(1, "A", 2, "1"), offer_row(None, "B", 3, "1"), offer_row(2, "", 1, "1"),
                        offer_row(3, "C", 0, "1")])
    offers = extract.extract_offers(pages.parsed_unique(captures_df(spark, [capture(1, body)])))
    kept = lambda rule: [r.row_pos for r in extract.valid_offers(offers, rule).orderBy("row_pos").collect()]
    assert kept("identified") == [0, 3] and kept("in_stock") == [0, 1, 2]


def test_search_requests_page_through_each_filter(spark):
    table = spark.createDataFrame([(3, "class=5;pool & spa")], "line_no int, value string")
    got = values(requests.search_requests(table, "https://s.test/?nflt=", limit=60))
    start = "https://s.test/?nflt=class%3D5%3Bpool%20%26%20spa&offset="
    assert got == [(3, "class=5;pool & spa", n, f"{start}{n}") for n in (1, 26, 51)]


def test_api_requests_ask_for_each_region_once(spark):
    got = values(requests.api_requests(lines(spark, "12", "12", "x1", "-3"), "https://api.test/s", pages=2))
    assert [r[:2] for r in got] == [(12, 1), (12, 2)]
    query = parse_qs(urlsplit(got[1][2]).query)
    assert (query["dest_id"], query["page_number"], query["dest_type"]) == (["12"], ["2"], ["region"])


def test_stay_requests_for_each_hotel_and_night(spark):
    from pyspark.sql import functions as F

    hotels = spark.createDataFrame([(1, "https://s.test/a.html"), (2, None)], "id long, link string")
    nights = F.array(F.lit(DAY), F.lit(DAY + dt.timedelta(4)))
    got = values(requests.stay_requests(hotels, nights, "daily-x"))
    assert [(r[1], r[4], r[5], r[6]) for r in got] == [
        (1, DAY, DAY + dt.timedelta(1), 0), (1, DAY + dt.timedelta(4), DAY + dt.timedelta(5), 1)]
    assert parse_qs(urlsplit(got[1][3]).query)["checkin"] == ["2024-10-05"]


def test_minimum_stays_are_asked_for_once(spark):
    caps = captures_df(spark, [capture(1, MIN_STAY_HEADER), capture(2, MIN_STAY_HEADER),
                               capture(3, MIN_STAY_HEADER, booking_id=2, link="https://stay.test/h/y.html")])
    status = extract.classify(pages.parsed_unique(caps))
    got = requests.min_stay_requests(status, caps)
    assert [(r.capture_id, r.nights, r.checkout) for r in got.orderBy("capture_id").collect()] == [
        (1, 2, DAY + dt.timedelta(2)), (3, 2, DAY + dt.timedelta(2))]
    held = got.where("capture_id = 1").selectExpr("'daily-2024-10-01-s1' as run_id", "url")
    assert [r.capture_id for r in requests.min_stay_requests(status, held).collect()] == [3]


def test_rate_plans_keep_larger_counts_and_take_new_prices(spark):
    from decimal import Decimal as D

    ddl = ("booking_id long, row_pos int, title string, max_people int, prices decimal(12,2), "
           "max_available_rooms int, checkin date, checkout date")
    out = DAY + dt.timedelta(1)
    old = [(1, 0, "Suite", 2, D(90), 5, DAY, out), (1, 1, "Twin", 4, D(50), 1, DAY, out)]
    new = [(1, 0, "Other name", 3, None, 2, out, out), (2, 0, "New", 1, D(10), 1, DAY, out)]
    merged = K.merge_rate_plans(spark.createDataFrame(old * 2, ddl), spark.createDataFrame(new, ddl))
    assert values(merged) == [(1, 0, "Suite", 3, None, 5, DAY, out), old[1], new[1]]


def test_only_rooms_of_named_hotels_are_deactivated(spark):
    rooms = spark.createDataFrame([(1, 10, True), (2, 10, False), (3, 20, True), (4, None, True)],
                                  "room_id long, booking_id long, active boolean")
    named = spark.createDataFrame([(10,), (10,), (99,)], "booking_id long")
    assert values(K.deactivate_rooms(rooms, named)) == [
        (1, 10, False), (2, 10, False), (3, 20, True), (4, None, True)]
