"""Rooms expected to be free on coming nights, from counts seen before.

A room's own mean count is drawn towards what is usual for a room of its capacity
in the hotel, else in the country, else anywhere: the less often the room was seen,
the more. Rooms never seen get the usual count alone. Nights differ by weekday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import calendars as C
from innsight.operators.history import catalog_by_room, identified_room

# Seen nights that the usual count weighs as much as.
USUAL_WEIGHT = 1.0


def learn(history: DataFrame, catalog: DataFrame, hotels: DataFrame, as_of) -> DataFrame:
    """The model: ``level``, ``key``, ``n`` (rows seen) and ``value``.

    The value is a mean count for levels "room" and "rooms" (all of them), and the free
    share of the capacity for "hotel", "country", "weekday" and "all". Only one-night
    rows stored before ``as_of`` count.
    """
    seen = (history.where(identified_room() & (F.col("created_at") < C.to_ts_lit(C.parse_ts(as_of)))
                          & (F.col("checkout") == F.date_add("checkin", 1)))
            .groupBy("room_id", F.weekday("checkin").alias("weekday"))
            .agg(F.sum("available_rooms").alias("free"), F.count("*").alias("n")))
    rooms = (catalog_by_room(catalog, with_hotel=True).where("max_available > 0")
             .select("room_id", "max_available", F.col("cat_booking_id").alias("id"))
             .join(hotels.select("id", "country"), "id", "left"))
    known = seen.join(rooms, "room_id").select(
        "id", F.coalesce("country", F.lit("")).alias("country"), "weekday", "n", "free",
        (F.col("max_available") * F.col("n")).alias("capacity"))

    def level(rows: DataFrame, name: str, key, value) -> DataFrame:
        return (rows.groupBy(F.lit(name).alias("level"), key.cast("string").alias("key"))
                .agg(F.sum("n").alias("n"), value.cast("double").alias("value")))
    count = F.sum("free") / F.sum("n")
    share = F.least(F.sum("free") / F.sum("capacity"), F.lit(1.0))
    parts = [level(seen, "room", F.col("room_id"), count), level(seen, "rooms", F.lit(""), count),
             level(known, "hotel", F.col("id"), share), level(known, "country", F.col("country"), share),
             level(known, "weekday", F.col("weekday"), share), level(known, "all", F.lit(""), share)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def forecast(model: DataFrame, catalog: DataFrame, hotels: DataFrame, as_of, nights: int = 30) -> DataFrame:
    """``expected_rooms`` for each active room and each of the next nights.

    It is never negative and at most the room's capacity, where that is known.
    """
    general = {(r["level"], r["key"]): r["value"] for r in
               model.where("level in ('rooms', 'weekday', 'all')").collect()}  # nine rows at most
    usual = general.get(("all", ""), 0.5)
    days = F.create_map(*[F.lit(x) for day in range(7) for x in (
        day, general.get(("weekday", str(day)), usual) / usual if usual else 1.0)])

    def part(name: str, key: str) -> DataFrame:
        return model.where(F.col("level") == name).select(
            F.col("key").alias(key), F.col("value").alias(f"of_{name}"), F.col("n").alias(f"n_{name}"))
    rooms = (catalog.where("active").groupBy("room_id")
             .agg(F.min("booking_id").alias("booking_id"), F.max("max_available").alias("capacity"))
             .join(hotels.select(F.col("id").alias("booking_id"), "country"), "booking_id", "left")
             .withColumns({"room_key": F.col("room_id").cast("string"),
                           "hotel_key": F.col("booking_id").cast("string"),
                           "country_key": F.coalesce("country", F.lit(""))}))
    for name in ("room", "hotel", "country"):
        rooms = rooms.join(part(name, f"{name}_key"), f"{name}_key", "left")
    expected = F.coalesce(F.col("capacity") * F.coalesce("of_hotel", "of_country", F.lit(usual)),
                          F.lit(general.get(("rooms", ""), 0.0)))
    n = F.coalesce("n_room", F.lit(0))
    mean = (n * F.coalesce("of_room", F.lit(0.0)) + USUAL_WEIGHT * expected) / (n + USUAL_WEIGHT)
    first = F.lit(C.parse_ts(as_of).date())
    return (rooms.select("room_id", "booking_id", "capacity", mean.alias("mean"),
                         F.explode(F.sequence(first, F.date_add(first, nights - 1))).alias("checkin"))
            .select("room_id", "booking_id", "checkin",
                    F.greatest(F.lit(0.0), F.least(F.col("mean") * days[F.weekday("checkin")],
                                                   F.col("capacity").cast("double")))
                    .alias("expected_rooms")))
