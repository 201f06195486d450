"""Hand-derived cases for the scalar and calendar expressions."""

import datetime as dt

from pyspark.sql import functions as F

from innsight.functions import calendars as C
from innsight.functions import estimates as E
from innsight.functions import text as T


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_strip_query_and_localize(spark):
    assert one(spark, T.strip_query(F.lit("https://stay.test/a.html?x=1#f"))) == "https://stay.test/a.html"
    assert one(spark, T.strip_query(F.lit("https://stay.test/a.html#f"))) == "https://stay.test/a.html#f"
    assert one(spark, T.localize_link(F.lit("/a.html"))) == "/a.en-gb.html"
    assert one(spark, T.localize_link(F.lit("/a.en-gb.html"))) == "/a.en-gb.en-gb.html"


def test_split_address(spark):
    df = spark.createDataFrame(
        [("1 Beach Rd, Block B, 80361 Nusa Dua, Indonesia",), ("1 Beach Rd, Nusa Dua, Indonesia",),
         ("Ubud, Indonesia",), (None,)], "a string")
    rows = df.select(T.split_address("a").alias("p")).select("p.*").collect()
    assert tuple(rows[0]) == ("1 Beach Rd, Block B", "Nusa Dua", "Indonesia")
    assert rows[1]["city"] == "Dua"
    assert tuple(rows[2]) == ("", "", "")
    assert tuple(rows[3]) == (None, None, None)


def test_property_type(spark):
    df = spark.createDataFrame(
        [("Resort Villa", None), ("Palm Villas", None), ("villa one", "All Bed and Breakfasts"),
         ("villa one", "Bali"), ("Blue Bungalows Resort", "x")], "t string, b string")
    got = [r[0] for r in df.select(T.property_type("t", "b")).collect()]
    assert got == ["Resort", "Villas", "Bed and breakfasts", "Hotel", "Resort"]


def test_review_count_and_prices(spark):
    df = spark.createDataFrame([("Superb 1,204 reviews",), ("reviews",), (None,), ("a b c",)], "t string")
    assert [r[0] for r in df.select(T.review_count("t")).collect()] == [1204, None, None, None]
    p = F.lit("US$1,234.50")
    assert one(spark, T.price_digits(p)) == 123450
    assert one(spark, T.price_first_run(p)) == 1
    assert str(one(spark, T.price_decimal(p))) == "1234.50"
    assert one(spark, T.price_digits(F.lit("n/a"))) is None
    assert one(spark, T.max_guests(F.lit("Only for 9: 2 - 4"))) == 4
    assert one(spark, T.alert_nights(F.lit("There is a minimum length of stay of 3 nights"))) == 3
    assert one(spark, T.alert_nights(F.lit("No availability"))) is None
    assert one(spark, T.header_nights(F.lit("Price for 2 nights"))) == 2


def test_clean_text_strips_unicode_space(spark):
    assert one(spark, T.clean_text(F.lit(" \n  Double Room \r\n\t"))) == "Double Room"
    assert one(spark, T.to_count(F.lit(""))) == 0
    assert one(spark, T.to_count(F.lit(None).cast("string"))) == 0
    assert one(spark, T.to_count(F.lit("3"))) == 3


def test_bounded_estimate(spark):
    df = spark.createDataFrame([(2.5, 9), (3.5, 9), (7.0, 5), (4.0, None)], "a double, c int")
    got = [r[0] for r in df.select(E.bounded_estimate("a", F.lit(None), "c", F.lit(0.5))).collect()]
    assert got == [2, 4, 5, 0]


def test_noise_is_the_md5_prefix(spark):
    import hashlib

    u = one(spark, E.noise_u(42, F.lit(77701), F.lit(dt.date(2024, 10, 27))))
    want = int(hashlib.md5(b"42|77701|2024-10-27").hexdigest()[:8], 16) / 2 ** 32
    assert abs(u - want) < 1e-12


def test_monthly_weeks(spark):
    df = spark.createDataFrame([("2024-10-15 00:00:00",), ("2024-10-03 00:00:00",),
                                ("2025-01-30 00:00:00",)], "t string")
    got = [r[0] for r in df.select(C.monthly_week_starts("t")).collect()]
    assert got == [[dt.date(2024, 11, 11), dt.date(2024, 12, 9), dt.date(2025, 1, 13)],
                   [dt.date(2024, 10, 28), dt.date(2024, 11, 25), dt.date(2024, 12, 30)],
                   [dt.date(2025, 2, 17), dt.date(2025, 3, 24), dt.date(2025, 4, 28)]]
    dates = one(spark, C.monthly_week_dates(F.lit("2024-10-15 00:00:00")))
    assert len(dates) == 21 and dates[7]["month_idx"] == 2


def test_first_week_and_ranges(spark):
    assert one(spark, C.first_week_dates(F.lit("2024-10-15 00:00:00"))) == [
        dt.date(2025, 3, d) for d in range(1, 8)]
    got = one(spark, C.date_range(F.lit(dt.date(2024, 10, 27)), F.lit(dt.date(2024, 11, 7))))
    assert len(got) == 12
    assert one(spark, C.date_range(F.lit(dt.date(2024, 11, 7)), F.lit(dt.date(2024, 10, 27)))) == []


def test_presets(spark):
    t = F.lit("2024-01-31 20:00:00")
    assert one(spark, C.stay_dates(t, "month_1")) == [dt.date(2024, 2, 29)]
    assert one(spark, C.stay_dates(t, "tonight_shifted")) == [dt.date(2024, 2, 1)]
    assert len(one(spark, C.stay_dates(t, "next_30"))) == 30
    assert one(spark, C.stay_dates(t, "day_60")) == [dt.date(2024, 3, 31), dt.date(2024, 4, 1)]
    assert C.add_months(dt.datetime(2024, 3, 31, 12), -1) == dt.datetime(2024, 2, 29, 12)
