"""JSON API responses in captures, parsed against declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.text import localize_link

HOTELS_JSON = "result ARRAY<STRUCT<hotel_name_trans: STRING, url: STRING>>"
REGIONS_JSON = "result ARRAY<STRUCT<region_id: BIGINT>>"


def hotels_from_json(captures: DataFrame, locale: str = "en-gb") -> DataFrame:
    """One row per item of a body's top-level 'result' array.

    A body without 'result', or not valid JSON, gives no rows. The link is
    the item's url with every '.html' localized.
    """
    parsed = captures.select("capture_id", F.from_json("body", HOTELS_JSON).alias("j"))
    return (parsed.select("capture_id", F.posexplode("j.result").alias("pos", "item"))
            .select("capture_id", F.col("pos").cast("int").alias("pos"),
                    F.col("item.hotel_name_trans").alias("title"),
                    localize_link(F.col("item.url"), locale).alias("link")))


def regions_from_json(captures: DataFrame) -> DataFrame:
    """One row per region id in a body's top-level 'result' array."""
    parsed = captures.select("capture_id", F.from_json("body", REGIONS_JSON).alias("j"))
    return (parsed.select("capture_id", F.posexplode("j.result").alias("pos", "item"))
            .where(F.col("item.region_id").isNotNull())
            .select("capture_id", F.col("pos").cast("int").alias("pos"),
                    F.col("item.region_id").alias("region_id")))
