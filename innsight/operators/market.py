"""Comparisons between hotels and over time: market figures, booking pace, rivals."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.operators.history import catalog_by_room, forward_final_totals, latest_room_nights

EARTH_RADIUS_KM = 6371.0


def single_nights(history: DataFrame) -> DataFrame:
    """The latest observation of each identified room and one-night stay."""
    return latest_room_nights(history.where(F.col("checkout") == F.date_add("checkin", 1)))


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole))


def market_report(history: DataFrame, catalog: DataFrame, hotels: DataFrame) -> DataFrame:
    """Capacity, nights sold, occupancy, average price and revenue per month, by city
    (``level`` "city"), by country ("country") and over all ("all").

    Room nights are reduced to counts per room and month before the catalog joins,
    and to one row per city before the three levels are summed from one aggregation.
    """
    counts = (single_nights(history)
              .groupBy("room_id", F.trunc("checkin", "month").alias("month"), "available_rooms",
                       F.col("price").alias("own_price"))
              .agg(F.count("*").alias("n")))
    rooms = catalog_by_room(catalog, with_hotel=True).select(
        "room_id", F.coalesce("max_available", F.lit(0)).cast("long").alias("cap"), "price",
        F.col("cat_booking_id").alias("id"))
    places = hotels.select("id", "country", "city")
    sold = (F.col("cap") - F.least("available_rooms", "cap")) * F.col("n")
    price = F.coalesce("own_price", "price")
    cities = (counts.join(rooms, "room_id").join(places, "id", "left")
              .groupBy("month", F.coalesce("country", F.lit("")).alias("country"),
                       F.coalesce("city", F.lit("")).alias("city"))
              .agg(F.sum(F.col("cap") * F.col("n")).alias("nights"), F.sum(sold).alias("sold"),
                   F.sum(F.when(price.isNotNull(), sold)).alias("priced"),
                   F.sum(sold * price).alias("income")))
    sums = cities.groupingSets(
        [["month", "country", "city"], ["month", "country"], ["month"]], "month", "country", "city").agg(
        F.grouping_id().alias("grouped"), F.sum("nights").alias("room_nights"),
        F.sum("sold").alias("sold_nights"), F.sum("priced").alias("priced"),
        F.coalesce(F.sum("income"), F.lit(0)).alias("revenue"))
    level = F.when(F.col("grouped") == 0, "city").when(F.col("grouped") == 1, "country").otherwise("all")
    return sums.select(level.alias("level"), "month", "country", "city", "room_nights", "sold_nights",
                       _ratio("sold_nights", "room_nights").alias("occupancy_rate"),
                       _ratio("revenue", "priced").alias("avg_price"), "revenue")


def booking_pace(forward: DataFrame, history: DataFrame) -> DataFrame:
    """Rooms on offer so many days ahead of a night against rooms left on it, per hotel.

    Each night of a 30-night run is paired with the night's own latest counts; nights
    seen only once are left out. ``sold_share`` is negative when rooms came back.
    """
    one_night = forward.where(F.col("checkout") == F.date_add("checkin", 1))
    ahead = (forward_final_totals(one_night).groupBy("booking_id", "checkin", "run_date")
             .agg(F.sum("max_available_rooms").alias("ahead")))
    left = (single_nights(history).groupBy("booking_id", "checkin")
            .agg(F.sum("available_rooms").alias("left")))
    means = (ahead.join(left, ["booking_id", "checkin"])
             .groupBy("booking_id", F.date_diff("checkin", "run_date").alias("lead_days"))
             .agg(F.count("*").alias("nights"), F.avg("ahead").alias("rooms_ahead"),
                  F.avg("left").alias("rooms_left")))
    return means.withColumn("sold_share", 1 - _ratio("rooms_left", "rooms_ahead"))


# -- nearest hotels ----------------------------------------------------------------

_NUMBER = r"([+-]?(?:\d+\.?\d*|\.\d+))"
_PLACE = rf"(?U)^\s*{_NUMBER}\s*,\s*{_NUMBER}\s*$"
# Cells are cubes; each level halves their edges, from half the earth to a metre.
_LEVELS = 24


def places(hotels: DataFrame) -> DataFrame:
    """``id``, ``lat`` and ``lng`` of the hotels whose location is one on the globe."""
    lat, lng = (F.regexp_extract("location", _PLACE, i).try_cast("double") for i in (1, 2))
    return (hotels.select("id", lat.alias("lat"), lng.alias("lng"))
            .where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)))


def _in_space(lat: str, lng: str) -> list[Column]:
    """A place on the globe as a point in space, with the globe's radius as unit."""
    lat, lng = F.radians(lat), F.radians(lng)
    return [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]


def _cell(level: Column) -> list[Column]:
    """The cube around a place at a level, in space, where neither the poles nor the
    date line part neighbours."""
    return [F.floor(axis * F.pow(F.lit(2.0), level - 1)).alias(name)
            for axis, name in zip(_in_space("lat", "lng"), "xyz")]


def _distance(one: str, other: str) -> Column:
    """Great-circle distance in km between the places in two structs."""
    lat1, lng1, lat2, lng2 = (F.radians(f"{p}.{c}") for p in (one, other) for c in ("lat", "lng"))
    h = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lng2 - lng1) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _nearest(hotels: DataFrame, k: int) -> DataFrame:
    """For each place the ``k`` + 1 hotels nearest to it, those at the place included,
    in order: ``lat``, ``lng`` and ``near`` (distance, id, price).

    Each place searches at its own level: the finest one where its cube holds ``k`` + 1
    hotels. The farthest of the nearest ones there says how far to look in other cubes,
    at most two away, so that few more hotels than asked for are ever ranked. Of hotels
    at one place only ``k`` + 1 can count.
    """
    here = Window.partitionBy("lat", "lng").orderBy("id")
    rivals = hotels.withColumn("n", F.row_number().over(here)).where(F.col("n") <= k + 1).drop("n")
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level")
    cells = rivals.select("*", levels).select("*", *_cell(F.col("level")))
    full = cells.groupBy("level", "x", "y", "z").count().where(F.col("count") > k).drop("count")
    asking = rivals.select("lat", "lng").distinct()
    finest = (asking.select("*", levels).select("*", *_cell(F.col("level")))
              .join(full, ["level", "x", "y", "z"]).groupBy("lat", "lng").agg(F.max("level").alias("level")))
    homes = (asking.join(finest, ["lat", "lng"], "left").fillna(0, ["level"])
             .select(F.struct("lat", "lng").alias("at"), "level", *_cell(F.col("level"))))
    rival = cells.select("level", "x", "y", "z", F.struct("id", "price", "lat", "lng").alias("rival"))

    def closest(search: DataFrame, within: Column) -> DataFrame:
        order = Window.partitionBy("at").orderBy("km", "id")
        return (search.join(rival, ["level", "x", "y", "z"])
                .withColumn("km", _distance("at", "rival")).where(within)
                .select("at", "km", "rival.id", "rival.price")
                .withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1))

    # Rounding may differ between two computations of a distance, hence the margin.
    reach = (closest(homes, F.lit(True)).groupBy("at")
             .agg(F.when(F.count("*") > k, F.max("km") * 1.000001 + 1e-6).alias("reach")))
    near = closest(_cubes_within(homes.join(reach, "at")), F.col("reach").isNull() | (F.col("km") <= F.col("reach")))
    return (near.groupBy("at").agg(F.array_sort(F.collect_list(F.struct("km", "id", "price"))).alias("near"))
            .select("at.*", "near"))


def _cubes_within(homes: DataFrame) -> DataFrame:
    """The cubes around each place that touch the globe within ``reach`` km of it, or
    all of them where that is NULL."""
    search = homes
    for axis in "xyz":
        search = (search.withColumn("step", F.explode(F.sequence(F.lit(-2), F.lit(2))))
                  .withColumn(axis, F.col(axis) + F.col("step")).drop("step"))
    edge = F.pow(F.lit(2.0), 1 - F.col("level"))
    lows, highs = ([F.col(c) * edge for c in "xyz"], [(F.col(c) + 1) * edge for c in "xyz"])
    inner = sum(F.pow(F.greatest(lo, -hi, F.lit(0.0)), 2) for lo, hi in zip(lows, highs))
    outer = sum(F.pow(F.greatest(-lo, hi), 2) for lo, hi in zip(lows, highs))
    gap = sum(F.pow(F.greatest(lo - at, at - hi, F.lit(0.0)), 2)
              for lo, hi, at in zip(lows, highs, _in_space("at.lat", "at.lng")))
    chord = F.col("reach") / EARTH_RADIUS_KM  # never shorter than the straight line
    return search.where((inner < 1.000001) & (outer > 0.999999)
                        & (F.col("reach").isNull() | (F.sqrt(gap) <= chord)))


def rival_prices(hotels: DataFrame, history: DataFrame, k: int = 5) -> DataFrame:
    """Each hotel's average price beside that of the ``k`` hotels nearest to it.

    Only hotels with a price and a place count. Equally distant hotels go by id.
    """
    prices = (single_nights(history).groupBy(F.col("booking_id").alias("id"))
              .agg(F.avg("price").alias("price")).where("price is not null"))
    priced = places(hotels).join(prices, "id")
    rivals = F.slice(F.filter("near", lambda r: r["id"] != F.col("id")), 1, k)
    total = F.aggregate("rivals", F.lit(0.0), lambda a, r: a + r["price"])
    return (priced.join(_nearest(priced, k), ["lat", "lng"])
            .select("id", F.col("price").alias("avg_price"), rivals.alias("rivals"))
            .withColumn("n", F.size("rivals"))
            .withColumn("rival_price", F.when(F.col("n") > 0, total / F.col("n")))
            .select("id", "avg_price", F.col("n").alias("rivals"), "rival_price",
                    F.array_max("rivals.km").alias("farthest_km"),
                    _ratio("avg_price", "rival_price").alias("price_ratio")))


# -- expected prices -----------------------------------------------------------------

def _traits() -> Column:
    """What a hotel's price may depend on, as (name, amount) pairs."""
    score = F.regexp_extract("score", r"(?U)(?:^|\s)(\d+\.?\d*|\.\d+)\s*$", 1).try_cast("double")
    amounts = {"star": F.col("star"), "score": score, "reviews": F.log1p("review_count")}
    known = {"star": F.col("star") >= 0, "score": score.isNotNull(), "reviews": F.col("review_count") >= 0}
    terms = [(F.lit("constant"), F.lit(1.0))]
    for name, amount in amounts.items():
        known_one = F.coalesce(known[name], F.lit(False))
        terms += [(F.lit(name), F.when(known_one, amount).otherwise(0)),
                  (F.lit(f"no {name}"), (~known_one).cast("int"))]
    terms += [(F.concat(F.lit(f"{c} "), F.coalesce(c, F.lit(""))), F.lit(1.0)) for c in ("type", "country")]
    return F.array(*[F.struct(name.alias("name"), x.cast("double").alias("x")) for name, x in terms])


def fair_prices(hotels: DataFrame, history: DataFrame) -> DataFrame:
    """Each hotel's average price beside the one expected for its stars, score, number of
    reviews, type and country.

    The logarithm of prices is fitted by least squares. Spark sums the products of all
    traits; only these sums, as many as pairs of types and countries, are solved on
    the driver. Where traits overlap, the smallest weights are taken.
    """
    prices = (single_nights(history).groupBy(F.col("booking_id").alias("id"))
              .agg(F.avg("price").alias("avg_price")).where("avg_price > 0"))
    traits = (hotels.join(prices, "id")
              .select("id", "avg_price", F.log("avg_price").alias("y"), _traits().alias("traits")))
    one = traits.select("traits", "y", F.explode("traits").alias("a")).where("a.x != 0")
    products = (one.select("a", F.explode("traits").alias("b"))
                .groupBy("a.name", F.col("b.name").alias("other"))
                .agg(F.sum(F.col("a.x") * F.col("b.x")).alias("total")).collect())
    moments = {r["name"]: r["total"] for r in one.groupBy("a.name").agg(
        F.sum(F.col("a.x") * F.col("y")).alias("total")).collect()}
    names = sorted(moments)
    place = {name: i for i, name in enumerate(names)}
    gram = np.zeros((len(names), len(names)))
    for r in products:
        if r["other"] in place:
            gram[place[r["name"]], place[r["other"]]] = r["total"]
    weights = np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ [moments[n] for n in names]
    solved = hotels.sparkSession.createDataFrame(
        list(zip(names, weights.tolist())), "name string, weight double")
    expected = (traits.select("id", "avg_price", F.explode("traits").alias("t"))
                .select("id", "avg_price", "t.*").join(solved, "name")
                .groupBy("id", "avg_price").agg(F.exp(F.sum(F.col("x") * F.col("weight"))).alias("expected_price")))
    return expected.withColumn("price_ratio", F.col("avg_price") / F.col("expected_price"))
