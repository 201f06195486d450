"""Forecasts of free rooms, their stored model and their error on nights held back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import calendars as C
from innsight.operators import forecast
from innsight.operators.market import single_nights
from innsight.plans.common import table
from innsight.sources import sinks

DEFAULT_AS_OF = "2024-11-01 00:00:00"
MODEL = "room_forecast_model"


def _inputs(spark, base_dir):
    return table(spark, base_dir, "room_catalog"), table(spark, base_dir, "hotels", ["id", "country"])


def forecast_rooms(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, nights: int = 30) -> DataFrame:
    """Rooms expected to be free on each of the next nights, learned from all rows before."""
    inputs = _inputs(spark, base_dir)
    model = forecast.learn(table(spark, base_dir, "availability"), *inputs, as_of)
    return forecast.forecast(model, *inputs, as_of, nights)


def write_forecast_model(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> str:
    """Learn from the history before ``as_of`` and keep the model for later forecasts."""
    model = forecast.learn(table(spark, base_dir, "availability"), *_inputs(spark, base_dir), as_of)
    return sinks.write_snapshot(model, base_dir, MODEL)


def stored_forecast(spark: SparkSession, base_dir: str, as_of, nights: int = 30) -> DataFrame:
    """A forecast from the stored model."""
    return forecast.forecast(table(spark, base_dir, MODEL), *_inputs(spark, base_dir), as_of, nights)


def forecast_error(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, held_back: int = 14) -> DataFrame:
    """Mean absolute error on the last ``held_back`` nights before ``as_of``, of a model that
    knows nothing from their first day on, beside that of each room's plain mean."""
    start = C.parse_ts(as_of) - dt.timedelta(days=held_back)
    history = table(spark, base_dir, "availability")
    inputs = _inputs(spark, base_dir)
    model = forecast.learn(history, *inputs, start)
    means = model.where("level = 'room'").select(F.col("key").try_cast("long").alias("room_id"), "value")
    seen = single_nights(history).select("room_id", "checkin", "available_rooms")
    return (forecast.forecast(model, *inputs, start, held_back).join(seen, ["room_id", "checkin"])
            .join(means, "room_id")
            .agg(F.count("*").alias("nights"),
                 F.avg(F.abs(F.col("expected_rooms") - F.col("available_rooms"))).alias("error"),
                 F.avg(F.abs(F.col("value") - F.col("available_rooms"))).alias("error_of_means")))
