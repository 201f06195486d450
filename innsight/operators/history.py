"""The availability history: statistics, latest rows, gaps, imputation, repair.

History is the largest table by rows, so every operator here filters it
first with plain column predicates on ``checkin``/``created_at`` (pushed
into the Parquet scan and, once the table is partitioned by observation
date, into partition pruning), and aggregates it by fine keys (room, night)
before any join. The catalog is reduced to one row per room id before it is
joined, so a join never multiplies history rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import calendars as C
from innsight.functions.estimates import bounded_estimate, noise_u
from innsight.schemas import AVAILABILITY_COLUMNS

def identified_room():
    """Room id neither NULL nor 0."""
    return F.col("room_id").isNotNull() & (F.col("room_id") != 0)


def catalog_by_room(catalog: DataFrame, with_hotel: bool = False) -> DataFrame:
    """One catalog row per room id.

    When a room id is listed more than once, the row with the largest
    max_available (NULL lowest) wins, then the smallest room_type (NULL
    last), then the largest price (NULL lowest). ``with_hotel`` adds that
    row's booking_id as ``cat_booking_id``.
    """
    rank = F.struct(F.col("max_available").isNull().alias("a0"),
                    (-F.col("max_available")).alias("a1"),
                    F.col("room_type").isNull().alias("b0"),
                    F.col("room_type").alias("b1"),
                    F.col("price").isNull().alias("c0"),
                    (-F.col("price")).alias("c1"))
    return (catalog.groupBy("room_id")
            .agg(F.min_by(F.struct("room_type", "max_available", "price",
                                   F.col("booking_id").alias("cat_booking_id")), rank).alias("c"))
            .select("room_id", "c.room_type", "c.max_available", "c.price",
                    *(["c.cat_booking_id"] if with_hotel else [])))


def month_window(as_of) -> tuple[dt.date, dt.date]:
    """Check-in dates d with as_of - 1 month <= midnight(d) <= as_of."""
    ts = C.parse_ts(as_of)
    lower = C.add_months(ts, -1)
    lo = lower.date() if lower.time() == dt.time(0) else lower.date() + dt.timedelta(days=1)
    return lo, ts.date()


def recent_history(history: DataFrame, as_of) -> DataFrame:
    """Rows of identified rooms with check-in in the month before ``as_of``.

    The bound compares check-in at midnight with the timestamp, so the day
    exactly one month back counts only when ``as_of`` is at midnight. The
    comparison is turned into plain date bounds that reach the scan.
    """
    lo, hi = month_window(as_of)
    return history.where(identified_room() & F.col("checkin").between(F.lit(lo), F.lit(hi)))


def availability_stats(history: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Mean count and spread per catalog room over the last month.

    History is aggregated per room first (partial aggregation combines a hot
    room map-side), and only the per-room result meets the catalog.
    """
    per_room = (recent_history(history, as_of).groupBy("room_id").agg(
        F.min("booking_id").alias("booking_id"),
        F.avg("available_rooms").alias("avg_available"),
        ((F.max("available_rooms") - F.min("available_rooms")) / F.lit(2.0)).alias("variation"),
        F.count("*").alias("n_obs")))
    return per_room.join(catalog_by_room(catalog), "room_id", "inner").select(
        "room_id", "booking_id", "room_type", "max_available", "price", "avg_available",
        "variation", "n_obs")


def latest_room_nights(history: DataFrame) -> DataFrame:
    """The latest observation per (room_id, checkin, checkout).

    Ties on created_at go to the larger count, then the larger price (NULL
    lowest). ``max`` combines map-side, so a room seen very often does not
    load one task, and keeps each observation once.
    """
    observed = F.struct("created_at", "available_rooms", "price", "booking_id", "room_type")
    return (history.where(identified_room())
            .groupBy("room_id", "checkin", "checkout")
            .agg(F.max(observed).alias("r"))
            .select("r.booking_id", "room_id", "r.room_type", "r.available_rooms", "r.price",
                    "checkin", "checkout", "r.created_at"))


def hotel_sellout_days(history: DataFrame, active: DataFrame) -> DataFrame:
    """Nights per hotel and month on which every active room was observed, and
    on how many of them none had availability.

    ``active`` has one row per (booking_id, room_id). Only one-night stays tell
    whether a night is sold out; the latest observation of a room decides.
    """
    nights = (latest_room_nights(history.where(F.col("checkout") == F.date_add("checkin", 1)))
              .select("room_id", "checkin", (F.col("available_rooms") == 0).alias("none_left")))
    rooms = active.groupBy("booking_id").agg(F.count("*").alias("n_rooms"))
    observed = (nights.join(active.select("booking_id", "room_id"), "room_id")
                .groupBy("booking_id", "checkin")
                .agg(F.count("*").alias("n"), F.count_if("none_left").alias("n_none"))
                .join(rooms, "booking_id").where("n = n_rooms"))
    return (observed.groupBy("booking_id", F.trunc("checkin", "month").alias("month"))
            .agg(F.count("*").alias("observed_nights"),
                 F.count_if(F.col("n_none") == F.col("n_rooms")).alias("sellout_nights")))


def dedupe_availability(history: DataFrame) -> DataFrame:
    """One row per distinct history row with its number of copies."""
    return history.groupBy(*AVAILABILITY_COLUMNS).agg(F.count("*").alias("copies"))


def availability_gaps(history: DataFrame, catalog: DataFrame, start, end, as_of) -> DataFrame:
    """Room nights in [start, end] never observed for rooms with statistics.

    Each room's days come from ``explode(sequence(start, end))`` on its own
    row, and the observed nights are an anti join on (room_id, night) against
    the history restricted to that date range.
    """
    s, e = C.parse_date(start), C.parse_date(end)
    rooms = availability_stats(history, catalog, as_of).select("room_id", "booking_id")
    days = rooms.select("room_id", "booking_id",
                        F.explode(C.date_range(F.lit(s), F.lit(e))).alias("stay_date"))
    seen = (history.where(F.col("checkin").between(F.lit(s), F.lit(e))
                          & (F.col("checkout") == F.date_add("checkin", 1))
                          & F.col("room_id").isNotNull())
            .select("room_id", F.col("checkin").alias("stay_date")).distinct())
    return days.join(seen, ["room_id", "stay_date"], "left_anti") \
        .select("room_id", "booking_id", "stay_date")


IMPUTED_COLUMNS = ["booking_id", "room_id", "room_type", "available_rooms", "price",
                   "checkin", "checkout", "is_imputed"]


def impute_availability(history: DataFrame, catalog: DataFrame, start, end, as_of,
                        seed: int = 42) -> DataFrame:
    """One estimated one-night row per room with statistics and day in range.

    available_rooms = mean + (2u - 1) * variation, rounded half to even and
    kept within [0, capacity]; u is seeded noise from (seed, room, day), so a
    rerun gives the same rows.
    """
    s, e = C.parse_date(start), C.parse_date(end)
    stats = availability_stats(history, catalog, as_of).where(F.col("avg_available").isNotNull())
    days = stats.select("*", F.explode(C.date_range(F.lit(s), F.lit(e))).alias("checkin"))
    u = noise_u(seed, F.col("room_id"), F.col("checkin"))
    return days.select(
        "booking_id", "room_id", "room_type",
        bounded_estimate("avg_available", "variation", "max_available", u).alias("available_rooms"),
        "price", "checkin", F.date_add("checkin", 1).alias("checkout"),
        F.lit(True).alias("is_imputed"))


def impute_missing_days(history: DataFrame, catalog: DataFrame, start, end, as_of,
                        seed: int = 42) -> DataFrame:
    """Estimates only for room nights that were never observed."""
    est = impute_availability(history, catalog, start, end, as_of, seed)
    gaps = availability_gaps(history, catalog, start, end, as_of)
    return est.join(gaps.select("room_id", F.col("stay_date").alias("checkin")),
                    ["room_id", "checkin"], "left_semi").select(*IMPUTED_COLUMNS)


UPSERT_COLUMNS = AVAILABILITY_COLUMNS + ["is_imputed"]
IMPUTED_RUN = "imputed"  # run id of rows that only estimates made
KEY = ["room_id", "checkin", "checkout"]


def upsert_availability(history: DataFrame, new_rows: DataFrame, as_of,
                        start=None, end=None) -> DataFrame:
    """Merge estimates into history on (room_id, checkin, checkout).

    Matching history rows take the new count and is_imputed true; all other
    history rows pass unchanged; unmatched new rows are added with
    created_at = as_of. Only history inside the new rows' check-in range
    [start, end] takes part in the join; the rest is a pass-through union
    branch. The bounds are literals (given, or read as two scalars from the
    new rows), so the range split reaches the Parquet scan.
    """
    kept = [c for c in ("capture_id", "run_id") if c in history.columns]
    if "is_imputed" not in history.columns:
        history = history.withColumn("is_imputed", F.lit(False))
    history = history.withColumn("is_imputed", F.coalesce("is_imputed", F.lit(False)))
    new = new_rows.select(*KEY, F.col("available_rooms").alias("new_available"),
                          "booking_id", "room_type", "price")
    if start is not None and end is not None:
        in_range = F.col("checkin").between(F.lit(C.parse_date(start)), F.lit(C.parse_date(end)))
        touched = history.where(in_range)
        untouched = history.where(~in_range | F.col("checkin").isNull())
    else:
        lo, hi = new_rows.agg(F.min("checkin"), F.max("checkin")).first()
        if lo is None:
            touched = history.where(F.lit(False))
            untouched = history
        else:
            in_range = F.col("checkin").between(F.lit(lo), F.lit(hi))
            touched = history.where(in_range)
            untouched = history.where(~in_range | F.col("checkin").isNull())
    matched = touched.join(new.select(*KEY, "new_available"), KEY, "left")
    merged = matched.select(
        "booking_id", "room_id", "room_type",
        F.coalesce("new_available", "available_rooms").alias("available_rooms"),
        "price", "checkin", "checkout", "created_at",
        (F.col("new_available").isNotNull() | F.col("is_imputed")).alias("is_imputed"), *kept)
    added = (new.join(touched.where(F.col("room_id").isNotNull()).select(*KEY), KEY, "left_anti")
             .select("booking_id", "room_id", "room_type",
                     F.col("new_available").alias("available_rooms"), "price", "checkin",
                     "checkout", C.to_ts_lit(C.parse_ts(as_of)).alias("created_at"),
                     F.lit(True).alias("is_imputed"), F.lit(None).cast("bigint").alias("capture_id"),
                     F.lit(IMPUTED_RUN).alias("run_id")))
    columns = UPSERT_COLUMNS + kept
    return (untouched.select(*columns).unionByName(merged.select(*columns))
            .unionByName(added.select(*columns)))


def _total(numbers: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, one: total + one)


def estimate_accuracy(history: DataFrame, catalog: DataFrame, seed: int = 42) -> DataFrame:
    """How far the estimates for missing days would have been off, per catalog room.

    For each observed night the estimate is made again from what was known at noon of
    the day before, and so is a plain repeat of the latest count. Rows of one room and
    check-in that became known for the same night are summed up first; each night then
    looks at the at most 32 such sums of each of the 31 check-ins before it.
    """
    # The first night that a row was known for, at noon of the day before.
    known_from = F.date_add(F.to_date(F.col("created_at") + F.expr("interval 12 hours - interval 1 microsecond")), 1)
    latest = F.struct("checkin", "created_at", "available_rooms")
    sums = (history.where(identified_room())
            .groupBy("room_id", "checkin", F.greatest(F.date_add("checkin", 1), known_from).alias("since"))
            .agg(F.sum("available_rooms").alias("total"), F.count("*").alias("n"),
                 F.min("available_rooms").alias("low"), F.max("available_rooms").alias("high"),
                 F.max(latest).alias("last"))
            .where(F.col("since") <= F.date_add("checkin", 32)))
    targets = (latest_room_nights(history.where(F.col("checkout") == F.date_add("checkin", 1)))
               .select("room_id", F.col("checkin").alias("night"), "available_rooms"))
    days = (sums.select("room_id", F.col("checkin").alias("night"),
                        F.struct("checkin", "since", "total", "n", "low", "high", "last").alias("sums"))
            .unionByName(targets, allowMissingColumns=True))
    month = Window.partitionBy("room_id").orderBy(F.unix_date("night")).rangeBetween(-31, -1)
    first = F.add_months(F.date_sub("night", 1), -1)
    known = (days.withColumn("seen", F.collect_list("sums").over(month))
             .where(F.col("available_rooms").isNotNull()).withColumn("after", first)
             .withColumn("seen", F.filter("seen", lambda s: (s["since"] <= F.col("night"))
                                          & (s["checkin"] > F.col("after"))))
             .where(F.size("seen") > 0)
             .select("room_id", "night", "available_rooms", (_total("seen.total") / _total("seen.n")).alias("mean"),
                     ((F.array_max("seen.high") - F.array_min("seen.low")) / F.lit(2.0)).alias("variation"),
                     F.array_max("seen.last")["available_rooms"].alias("repeat")))
    estimate = bounded_estimate("mean", "variation", "max_available",
                                noise_u(seed, F.col("room_id"), F.col("night")))
    pairs = (known.join(catalog_by_room(catalog), "room_id")
             .select("room_id", (estimate - F.col("available_rooms")).alias("off"),
                     (F.col("repeat") - F.col("available_rooms")).alias("repeat_off")))
    return pairs.groupBy("room_id").agg(
        F.count("*").alias("nights"), F.avg("off").alias("mean_error"),
        F.avg(F.abs("off")).alias("estimate_error"), F.avg(F.abs("repeat_off")).alias("repeat_error"))


def rooms_missing_from_catalog(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observed room ids the catalog does not list, aggregated before the anti join."""
    per_room = (history.where(identified_room()).groupBy("room_id").agg(
        F.min("booking_id").alias("booking_id"), F.count("*").alias("n_obs"),
        F.min("checkin").alias("first_checkin"), F.max("checkin").alias("last_checkin")))
    known = catalog.select("room_id").distinct()
    return per_room.join(known, "room_id", "left_anti").select(
        "room_id", "booking_id", "n_obs", "first_checkin", "last_checkin")


def day_bounds(as_of) -> tuple[dt.datetime, dt.datetime]:
    day = C.parse_ts(as_of).date()
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)


def on_day(as_of):
    lo, hi = day_bounds(as_of)
    return (F.col("created_at") >= C.to_ts_lit(lo)) & (F.col("created_at") < C.to_ts_lit(hi))


def high_water_marks(history: DataFrame, as_of, n: int = 2) -> DataFrame:
    """Per shard (booking_id mod n), the largest hotel id written on the run day."""
    return (history.where(on_day(as_of))
            .groupBy(F.pmod("booking_id", F.lit(n)).cast("int").alias("shard"))
            .agg(F.max("booking_id").alias("mark"), F.count("*").alias("n_rows")))


def drop_partial_hotel(history: DataFrame, as_of, n: int = 2) -> DataFrame:
    """History without the run day's rows of each shard's mark hotel.

    The marks table has at most n rows, a bound fixed by the shard count,
    so it is broadcast.
    """
    marks = high_water_marks(history, as_of, n).select("mark")
    doomed = on_day(as_of) & (F.col("booking_id") == F.col("mark"))
    return (history.join(F.broadcast(marks), doomed, "left_anti"))


def _named(df: DataFrame, collation: str | None) -> DataFrame:
    key = F.collate(F.col("room_type"), collation) if collation else F.col("room_type")
    return df.withColumn("_name", key)


def missing_room_ids(history: DataFrame, catalog: DataFrame, start, end,
                     collation: str | None = None) -> DataFrame:
    """Room id (``new_id``) for each hotel and room name that lacks one.

    A pair is affected when it has a NULL-id row checked in within [start, end] and
    the catalog lists it; its id is the largest catalog room_id of the pair.
    """
    s, e = C.parse_date(start), C.parse_date(end)
    affected = (_named(history.where(F.col("room_id").isNull()
                                     & F.col("checkin").between(F.lit(s), F.lit(e))
                                     & F.col("room_type").isNotNull()), collation)
                .select("booking_id", "_name").distinct())
    return (_named(catalog.where(F.col("room_type").isNotNull()), collation)
            .groupBy("booking_id", "_name").agg(F.max("room_id").alias("new_id"))
            .join(affected, ["booking_id", "_name"], "inner"))


def with_room_ids(history: DataFrame, ids: DataFrame, only_nulls: bool = False,
                  collation: str | None = None) -> DataFrame:
    """History whose rows take the room ids of ``missing_room_ids``, on any date;
    with ``only_nulls`` only where they have none."""
    joined = _named(history, collation).join(ids, ["booking_id", "_name"], "left")
    take = F.col("new_id").isNotNull()
    if only_nulls:
        take = take & F.col("room_id").isNull()
    return joined.withColumn("room_id", F.when(take, F.col("new_id")).otherwise(F.col("room_id"))
                             ).select(*history.columns)


def recover_room_ids(history: DataFrame, catalog: DataFrame, start, end,
                     only_nulls: bool = False, collation: str | None = None) -> DataFrame:
    """Fill room ids from the catalog on (booking_id, room_type).

    Names compare exactly, or under ``collation`` (e.g. 'UNICODE_CI_AI' to ignore
    case and accents). The pair table is small next to history and is joined on
    the pair key; adaptive execution broadcasts it when it is small and splits a
    hot hotel's partition otherwise.
    """
    ids = missing_room_ids(history, catalog, start, end, collation)
    return with_room_ids(history, ids, only_nulls, collation)


def occupancy(history: DataFrame, catalog: DataFrame, start=None, end=None) -> DataFrame:
    """Share of catalog capacity not on offer, per hotel and room name.

    Latest rows per room night are reduced to (room, count, nights) before
    the catalog join, so the join input is as small as the number of
    distinct counts per room.
    """
    latest = latest_room_nights(history)
    if start is not None:
        latest = latest.where(F.col("checkin") >= F.lit(C.parse_date(start)))
    if end is not None:
        latest = latest.where(F.col("checkin") <= F.lit(C.parse_date(end)))
    counts = latest.groupBy("room_id", "available_rooms").agg(F.count("*").alias("n"))
    cap = F.coalesce(F.col("max_available"), F.lit(0)).cast("bigint")
    joined = counts.join(catalog_by_room(catalog, with_hotel=True)
                         .withColumnRenamed("room_type", "cat_type"), "room_id", "inner")
    per_room = (joined.groupBy("room_id", "cat_booking_id", "cat_type").agg(
        F.first(cap).alias("cap"),
        F.sum("n").alias("nights"),
        F.sum(F.least(F.col("available_rooms").cast("bigint"), cap) * F.col("n")).alias("used"),
        F.sum(cap * F.col("n")).alias("cap_nights")))
    grouped = per_room.groupBy(F.col("cat_booking_id").alias("booking_id"),
                               F.col("cat_type").alias("room_type")).agg(
        F.sum("cap").cast("int").alias("max_available"),
        F.sum("used").alias("used"), F.sum("cap_nights").alias("cap_nights"),
        F.sum("nights").alias("nights"))
    rate = F.when(F.col("cap_nights") != 0,
                  F.lit(1.0) - F.col("used").cast("double") / F.col("cap_nights").cast("double"))
    return grouped.select("booking_id", "room_type", "max_available",
                          rate.alias("occupancy_rate"), F.col("nights").cast("bigint"))


def cascade_orphans(hotels: DataFrame, child: DataFrame, name: str) -> DataFrame:
    """Child rows per booking_id whose hotel is gone, counted before the anti join."""
    counts = (child.where(F.col("booking_id").isNotNull())
              .groupBy("booking_id").agg(F.count("*").alias("n_rows")))
    return (counts.join(hotels.select(F.col("id").alias("booking_id")), "booking_id", "left_anti")
            .select(F.lit(name).alias("child"), "booking_id", "n_rows"))


def orphans(hotels: DataFrame, child: DataFrame) -> DataFrame:
    """Child rows whose hotel is gone."""
    ids = hotels.select(F.col("id").alias("booking_id"))
    return child.where(F.col("booking_id").isNotNull()).join(ids, "booking_id", "left_anti")


def without_orphans(hotels: DataFrame, child: DataFrame) -> DataFrame:
    """The child table as a cascading delete would leave it."""
    ids = hotels.select(F.col("id").alias("booking_id"))
    return (child.where(F.col("booking_id").isNull())
            .unionByName(child.join(ids, "booking_id", "left_semi")))


def forward_final_totals(forward: DataFrame) -> DataFrame:
    """One final running total per hotel, name, night and run day."""
    return (forward.groupBy("booking_id", "room_type", "checkin", "checkout",
                            F.to_date("created_at").alias("run_date"))
            .agg(F.max("max_available_rooms").alias("max_available_rooms"),
                 F.count("*").alias("n_rows")))


def room_price_trend(history: DataFrame) -> DataFrame:
    """Weekly price picture per identified room: spread, typical price, sold-out share.

    Weeks start on Monday of the check-in date. The typical price is an
    approximate median (a fixed-size sketch per group, so a room seen very
    often does not grow one task's buffer); NULL prices are ignored.
    """
    week = F.date_trunc("week", F.col("checkin").cast("timestamp")).cast("date")
    return (history.where(identified_room())
            .groupBy("room_id", week.alias("week_start"))
            .agg(F.min("booking_id").alias("booking_id"),
                 F.count("*").alias("n_obs"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.percentile_approx("price", 0.5, 10000).alias("median_price"),
                 F.avg(F.when(F.col("available_rooms") == 0, 1.0).otherwise(0.0))
                 .alias("sold_out_share"))
            .select("room_id", "booking_id", "week_start", "n_obs", "min_price", "max_price",
                    "median_price", "sold_out_share"))
