"""Room forecasts: accuracy on later nights, bounds, and the stored model."""

import os

import pytest
from pyspark.sql import functions as F

from innsight.operators.market import single_nights
from innsight.plans import forecast_jobs as FJ
from innsight.sources.tables import read_table


@pytest.mark.parametrize("as_of", ["2024-10-10", "2024-11-01"])
def test_forecasts_beat_or_match_each_rooms_mean(spark, sf001, as_of):
    history = read_table(spark, sf001, "availability")
    made = FJ.forecast_rooms(spark, sf001, f"{as_of} 00:00:00")
    before = (history.where((F.col("created_at") < as_of) & (F.col("checkout") == F.date_add("checkin", 1)))
              .groupBy("room_id").agg(F.avg("available_rooms").alias("mean")))
    both = (made.join(single_nights(history).select("room_id", "checkin", "available_rooms"),
                      ["room_id", "checkin"]).join(before, "room_id"))
    error, plain, n = both.select(
        F.avg(F.abs(F.col("expected_rooms") - F.col("available_rooms"))),
        F.avg(F.abs(F.col("mean") - F.col("available_rooms"))), F.count("*")).first()
    assert n > 500 and error <= 1.02 * plain


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_active_room_has_thirty_bounded_nights(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    made = FJ.forecast_rooms(spark, base)
    rooms = read_table(spark, base, "room_catalog").where("active").groupBy("room_id").agg(
        F.max("max_available").alias("cap"))
    assert made.count() == 30 * rooms.count() == made.select("room_id", "checkin").distinct().count()
    wrong = "expected_rooms is null or expected_rooms < 0 or expected_rooms > cap"
    assert made.join(rooms, "room_id").where(wrong).count() == 0


def test_a_stored_model_gives_the_same_forecast(spark, sf001, tmp_path):
    for name in ("availability", "room_catalog", "hotels"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    base = str(tmp_path)
    FJ.write_forecast_model(spark, base)
    rows = lambda df: {(r.room_id, r.checkin): round(r.expected_rooms, 9) for r in df.collect()}
    assert rows(FJ.stored_forecast(spark, base, FJ.DEFAULT_AS_OF)) == rows(FJ.forecast_rooms(spark, base))
    held = FJ.forecast_error(spark, base).first()
    assert held.nights > 100 and held.error <= 1.05 * held.error_of_means
