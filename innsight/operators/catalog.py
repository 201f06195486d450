"""Room catalog, room types and rate plans: next versions from sweep results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions import calendars as C
from innsight.operators.hotels import with_new_ids

CATALOG_COLUMNS = ["room_id", "booking_id", "room_type", "max_available", "active", "price"]
ROOM_TYPE_COLUMNS = ["id", "booking_id", "room_type", "max_available", "active", "price",
                     "created_at"]
RATE_PLAN_COLUMNS = ["booking_id", "row_pos", "title", "max_people", "prices",
                     "max_available_rooms", "checkin", "checkout"]


def active_rooms(catalog: DataFrame) -> DataFrame:
    """Active rooms, one row per (booking_id, room_id), smallest name kept."""
    return (catalog.where(F.col("active"))
            .groupBy("booking_id", "room_id").agg(F.min("room_type").alias("room_type")))


def deactivate_rooms(rooms: DataFrame, hotel_ids: DataFrame) -> DataFrame:
    """Every room of the given hotels marked inactive; other rooms unchanged."""
    flagged = rooms.join(hotel_ids.select("booking_id").distinct()
                         .withColumn("_hit", F.lit(True)), "booking_id", "left")
    return flagged.select(*[F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("active"))
                            .alias("active") if c == "active" else F.col(c)
                            for c in rooms.columns])


def sync_catalog(catalog: DataFrame, best: DataFrame, swept: DataFrame) -> DataFrame:
    """Next catalog after a sweep.

    Rows of hotels not swept pass unchanged. Rows of a swept hotel go
    inactive unless the hotel's sweep has a best offer for the room id; then
    they take its name, price and count (which may fall) and turn active,
    keeping their booking_id. Best offers for room ids the catalog lacks add
    one row each under the swept hotel.
    """
    b = best.select("booking_id", "room_id", F.col("room_type").alias("_t"),
                    F.col("available_rooms").alias("_n"), F.col("price").alias("_p"),
                    F.lit(True).alias("_seen"))
    cat = deactivate_rooms(catalog, swept).join(b, ["booking_id", "room_id"], "left")
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    kept = cat.select(
        "room_id", "booking_id",
        F.when(seen, F.col("_t")).otherwise(F.col("room_type")).alias("room_type"),
        F.when(seen, F.col("_n")).otherwise(F.col("max_available")).alias("max_available"),
        (seen | F.col("active")).alias("active"),
        F.when(seen, F.col("_p")).otherwise(F.col("price")).alias("price"))
    added = (best.join(catalog.select("room_id").distinct(), "room_id", "left_anti")
             .select("room_id", "booking_id", "room_type",
                     F.col("available_rooms").alias("max_available"),
                     F.lit(True).alias("active"), "price"))
    return kept.unionByName(added)


def capacity_by_name(offer_df: DataFrame, price: str) -> DataFrame:
    """Per (booking_id, room_type): largest count and the first or last price."""
    order = F.struct("probe_idx", "row_pos", "capture_id")
    pick = F.min_by if price == "first" else F.max_by
    return (offer_df.where(F.col("room_type").isNotNull())
            .groupBy("booking_id", "room_type")
            .agg(F.max("available_rooms").alias("max_available"),
                 pick("price", order).alias("price")))


def diff_room_types(room_types: DataFrame, found: DataFrame, swept: DataFrame, as_of) -> DataFrame:
    """Next room_types: matched names updated, missing ones inactive, new ones added."""
    f = found.select("booking_id", "room_type", F.col("max_available").alias("_n"),
                     F.col("price").alias("_p"), F.lit(True).alias("_seen"))
    cur = deactivate_rooms(room_types, swept).join(f, ["booking_id", "room_type"], "left")
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    kept = cur.select(
        "id", "booking_id", "room_type",
        F.when(seen, F.col("_n")).otherwise(F.col("max_available")).alias("max_available"),
        (seen | F.col("active")).alias("active"),
        F.when(seen, F.col("_p")).otherwise(F.col("price")).alias("price"),
        "created_at")
    return kept.unionByName(new_room_types(room_types, found, as_of))


def new_room_types(room_types: DataFrame, found: DataFrame, as_of) -> DataFrame:
    """Found (booking_id, room_type) pairs not stored yet, with fresh ids."""
    fresh = found.join(room_types.select("booking_id", "room_type"),
                       ["booking_id", "room_type"], "left_anti")
    rows = fresh.select("booking_id", "room_type", "max_available",
                        F.lit(True).alias("active"), "price",
                        C.to_ts_lit(C.parse_ts(as_of)).alias("created_at"))
    return with_new_ids(rows, room_types, ["booking_id", "room_type"]).select(*ROOM_TYPE_COLUMNS)


def merge_rate_plans(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair rate rows by (booking_id, row_pos): larger counts, the new price.

    Stored copies of a row are identical, so they collapse first.
    """
    o = old.dropDuplicates(["booking_id", "row_pos"]).select(
        "booking_id", "row_pos", *[F.col(c).alias(f"o_{c}") for c in RATE_PLAN_COLUMNS[2:]])
    n = new.select("booking_id", "row_pos",
                   *[F.col(c).alias(f"n_{c}") for c in RATE_PLAN_COLUMNS[2:]],
                   F.lit(True).alias("_new"))
    j = o.join(n, ["booking_id", "row_pos"], "full_outer")
    has_old = F.col("o_checkin").isNotNull()
    has_new = F.coalesce(F.col("_new"), F.lit(False))

    def pick(c):
        return F.when(has_old, F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c)

    return j.select(
        "booking_id", "row_pos", pick("title"),
        F.greatest("o_max_people", "n_max_people").alias("max_people"),
        F.when(has_new, F.col("n_prices")).otherwise(F.col("o_prices")).alias("prices"),
        F.greatest("o_max_available_rooms", "n_max_available_rooms").alias("max_available_rooms"),
        pick("checkin"), pick("checkout"))
