"""Jobs over the odd tables (nulls, repeated rows, repeated keys): keys stay unique."""

import pytest
from pyspark.sql import functions as F

from innsight.plans import hotel_jobs


def test_refresh_hotels_adds_api_hotels_and_keeps_the_rest(spark, odd_dir):
    hotels = spark.read.parquet(f"{odd_dir}/hotels.parquet")
    nxt = hotel_jobs.refresh_hotels(spark, odd_dir, as_of="2024-12-01 00:00:00")
    new = hotel_jobs.discover_api_hotels(spark, odd_dir)
    assert nxt.count() == hotels.count() + new.count()
    added = nxt.join(hotels.select("id"), "id", "left_anti")
    assert added.where(F.col("processed") | (F.size("images") != 0)).count() == 0
    profiled = hotel_jobs.refresh_profiles(spark, odd_dir).select("id", "title")
    merged = nxt.join(profiled.withColumnRenamed("title", "t"), "id")
    assert merged.where(~F.col("title").eqNullSafe(F.col("t"))).count() == 0
