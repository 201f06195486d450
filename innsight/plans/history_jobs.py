"""Jobs over the availability history and the room catalog.

Each job has a (spark, base_dir) form with default parameters. Where the
result can be stated in plain SQL, a DuckDB-dialect statement of the same
result sits beside the job (``*_SQL``), over tables registered as views
under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import calendars as C
from innsight.operators import history as H
from innsight.plans.common import DAILY, table
from innsight.session import checkpoint_dir
from innsight.sources import sinks
from innsight.sources.tables import read_history, read_partitions

# Defaults: statistics are taken the day before the imputed window starts.
STATS_AS_OF = "2024-10-26 12:00:00"
IMPUTE_START = "2024-10-27"
IMPUTE_END = "2024-11-07"
RECOVER_START = "2024-08-01"
RECOVER_END = "2024-10-10"
RUN_DAY_AS_OF = "2024-10-30 12:00:00"
SHARDS = 2


def _avail(spark, base_dir):
    return table(spark, base_dir, "availability")


def _catalog(spark, base_dir):
    return table(spark, base_dir, "room_catalog")


# -- statistics ----------------------------------------------------------------

def catalog_by_room_sql(cat: str = "room_catalog") -> str:
    return f"""SELECT room_id, booking_id AS cat_booking_id, room_type, max_available, price
FROM (SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY max_available DESC NULLS LAST,
                 room_type ASC NULLS LAST, price DESC NULLS LAST) AS rn FROM {cat})
WHERE rn = 1"""


def recent_history_sql(as_of: str = STATS_AS_OF, avail: str = "availability") -> str:
    return f"""SELECT booking_id, room_id, room_type, available_rooms, price, checkin, checkout,
       created_at
FROM {avail}
WHERE room_id IS NOT NULL AND room_id <> 0
  AND CAST(checkin AS TIMESTAMP) >= TIMESTAMP '{as_of}' - INTERVAL 1 MONTH
  AND CAST(checkin AS TIMESTAMP) <= TIMESTAMP '{as_of}'"""


def availability_stats_sql(as_of: str = STATS_AS_OF, avail: str = "availability",
                           cat: str = "room_catalog") -> str:
    return f"""WITH cat AS ({catalog_by_room_sql(cat)}),
recent AS ({recent_history_sql(as_of, avail)}),
per_room AS (
  SELECT room_id, min(booking_id) AS booking_id, avg(available_rooms) AS avg_available,
         CAST(max(available_rooms) - min(available_rooms) AS DOUBLE) / 2 AS variation,
         count(*) AS n_obs
  FROM recent GROUP BY room_id)
SELECT p.room_id, p.booking_id, c.room_type, c.max_available, c.price, p.avg_available,
       p.variation, p.n_obs
FROM per_room p JOIN cat c ON p.room_id = c.room_id"""


RECENT_HISTORY_SQL = recent_history_sql()
AVAILABILITY_STATS_SQL = availability_stats_sql()


def recent_history(spark: SparkSession, base_dir: str, as_of=STATS_AS_OF) -> DataFrame:
    """History rows of identified rooms checked in during the month before as_of."""
    return H.recent_history(_avail(spark, base_dir), as_of)


def availability_stats(spark: SparkSession, base_dir: str, as_of=STATS_AS_OF) -> DataFrame:
    """Mean and spread of free rooms per catalog room over the last month."""
    return H.availability_stats(_avail(spark, base_dir), _catalog(spark, base_dir), as_of)


LATEST_ROOM_NIGHTS_SQL = """SELECT booking_id, room_id, room_type, available_rooms, price, checkin,
       checkout, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY room_id, checkin, checkout
        ORDER BY created_at DESC, available_rooms DESC, price DESC NULLS LAST,
                 booking_id DESC, room_type DESC NULLS LAST) AS rn
      FROM availability WHERE room_id IS NOT NULL AND room_id <> 0)
WHERE rn = 1"""


def latest_room_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest observation of each identified room and stay."""
    return H.latest_room_nights(_avail(spark, base_dir))


HOTEL_SELLOUT_DAYS_SQL = f"""WITH active AS (SELECT DISTINCT booking_id, room_id FROM room_catalog WHERE active),
rooms AS (SELECT booking_id, count(*) AS n_rooms FROM active GROUP BY 1),
nights AS (SELECT a.booking_id, l.checkin, count(*) AS n,
                  count(*) FILTER (WHERE l.available_rooms = 0) AS n_none
           FROM ({LATEST_ROOM_NIGHTS_SQL}) l JOIN active a USING (room_id)
           WHERE l.checkout = l.checkin + 1 GROUP BY 1, 2)
SELECT booking_id, CAST(date_trunc('month', checkin) AS DATE) AS month, count(*) AS observed_nights,
       count(*) FILTER (WHERE n_none = n_rooms) AS sellout_nights
FROM nights JOIN rooms USING (booking_id) WHERE n = n_rooms GROUP BY 1, 2"""


def hotel_sellout_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and sold-out nights of each hotel per month."""
    from innsight.operators.catalog import active_rooms

    return H.hotel_sellout_days(_avail(spark, base_dir), active_rooms(_catalog(spark, base_dir)))


DEDUPE_AVAILABILITY_SQL = """SELECT booking_id, room_id, room_type, available_rooms, price, checkin,
       checkout, created_at, count(*) AS copies
FROM availability
GROUP BY booking_id, room_id, room_type, available_rooms, price, checkin, checkout, created_at"""


def dedupe_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct history rows with their number of copies."""
    return H.dedupe_availability(_avail(spark, base_dir))


OCCUPANCY_SQL = f"""WITH latest AS ({LATEST_ROOM_NIGHTS_SQL}),
cat AS ({catalog_by_room_sql()}),
j AS (SELECT l.room_id, l.available_rooms, c.cat_booking_id, c.room_type AS cat_type,
             COALESCE(c.max_available, 0) AS cap
      FROM latest l JOIN cat c ON l.room_id = c.room_id),
per_room AS (SELECT room_id, cat_booking_id, cat_type, any_value(cap) AS cap,
                    sum(least(available_rooms, cap)) AS used, sum(cap) AS cap_nights,
                    count(*) AS nights
             FROM j GROUP BY room_id, cat_booking_id, cat_type)
SELECT cat_booking_id AS booking_id, cat_type AS room_type, CAST(sum(cap) AS INTEGER) AS max_available,
       CASE WHEN sum(cap_nights) <> 0
            THEN 1 - CAST(sum(used) AS DOUBLE) / CAST(sum(cap_nights) AS DOUBLE) END
         AS occupancy_rate,
       sum(nights) AS nights
FROM per_room GROUP BY cat_booking_id, cat_type"""


def occupancy(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Share of catalog capacity not on offer per hotel and room name."""
    return H.occupancy(_avail(spark, base_dir), _catalog(spark, base_dir), start, end)


ROOMS_MISSING_FROM_CATALOG_SQL = """SELECT room_id, min(booking_id) AS booking_id, count(*) AS n_obs,
       min(checkin) AS first_checkin, max(checkin) AS last_checkin
FROM availability
WHERE room_id IS NOT NULL AND room_id <> 0
  AND room_id NOT IN (SELECT room_id FROM room_catalog)
GROUP BY room_id"""


def rooms_missing_from_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed room ids the catalog does not know."""
    return H.rooms_missing_from_catalog(_avail(spark, base_dir), _catalog(spark, base_dir))


# -- gaps, imputation and merge ------------------------------------------------

def days_sql(start: str, end: str) -> str:
    return (f"SELECT CAST(d AS DATE) AS stay_date FROM (SELECT unnest(generate_series("
            f"TIMESTAMP '{start}', TIMESTAMP '{end}', INTERVAL 1 DAY)) AS d)")


def availability_gaps_sql(start=IMPUTE_START, end=IMPUTE_END, as_of=STATS_AS_OF) -> str:
    return f"""WITH stats AS ({availability_stats_sql(as_of)}),
days AS ({days_sql(start, end)})
SELECT s.room_id, s.booking_id, d.stay_date
FROM stats s CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM availability a
                  WHERE a.room_id = s.room_id AND a.checkin = d.stay_date
                    AND a.checkout = d.stay_date + 1)"""


def impute_availability_sql(start=IMPUTE_START, end=IMPUTE_END, as_of=STATS_AS_OF,
                            seed: int = 42, avail: str = "availability",
                            cat: str = "room_catalog") -> str:
    return f"""WITH stats AS ({availability_stats_sql(as_of, avail, cat)}),
days AS ({days_sql(start, end)}),
est AS (
  SELECT s.*, d.stay_date,
         CAST(('0x' || substr(md5('{seed}|' || CAST(s.room_id AS VARCHAR) || '|'
               || strftime(d.stay_date, '%Y-%m-%d')), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
  FROM stats s CROSS JOIN days d WHERE s.avg_available IS NOT NULL)
SELECT booking_id, room_id, room_type,
       CAST(least(greatest(round_even(avg_available + (2 * u - 1) * COALESCE(variation, 0), 0), 0),
                  COALESCE(max_available, 0)) AS INTEGER) AS available_rooms,
       price, stay_date AS checkin, stay_date + 1 AS checkout, true AS is_imputed
FROM est"""


AVAILABILITY_GAPS_SQL = availability_gaps_sql()
IMPUTE_AVAILABILITY_SQL = impute_availability_sql()
IMPUTE_MISSING_DAYS_SQL = f"""SELECT e.* FROM ({IMPUTE_AVAILABILITY_SQL}) e
JOIN ({AVAILABILITY_GAPS_SQL}) g ON e.room_id = g.room_id AND e.checkin = g.stay_date"""


def upsert_availability_sql(history: str = "availability", start=IMPUTE_START, end=IMPUTE_END,
                            as_of=STATS_AS_OF, cat: str = "room_catalog") -> str:
    new = impute_availability_sql(start, end, as_of, 42, history, cat)
    return f"""WITH new AS ({new}),
hist AS (SELECT booking_id, room_id, room_type, available_rooms, price, checkin, checkout,
                created_at FROM {history})
SELECT h.booking_id, h.room_id, h.room_type, COALESCE(n.available_rooms, h.available_rooms)
         AS available_rooms, h.price, h.checkin, h.checkout, h.created_at,
       n.room_id IS NOT NULL AS is_imputed
FROM hist h LEFT JOIN new n
  ON h.room_id = n.room_id AND h.checkin = n.checkin AND h.checkout = n.checkout
UNION ALL
SELECT n.booking_id, n.room_id, n.room_type, n.available_rooms, n.price, n.checkin, n.checkout,
       TIMESTAMPTZ '{as_of}+00' AS created_at, true AS is_imputed
FROM new n
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.room_id = n.room_id AND h.checkin = n.checkin
                                        AND h.checkout = n.checkout)"""


UPSERT_AVAILABILITY_SQL = upsert_availability_sql()
ESTIMATE_ACCURACY_SQL = f"""WITH targets AS (
  SELECT l.room_id, l.checkin, l.available_rooms AS seen, c.max_available,
         CAST(l.checkin AS TIMESTAMP) - INTERVAL 12 HOUR AS as_of
  FROM ({LATEST_ROOM_NIGHTS_SQL}) l JOIN ({catalog_by_room_sql()}) c USING (room_id)
  WHERE l.checkout = l.checkin + 1),
stats AS (
  SELECT t.room_id, t.checkin, any_value(seen) AS seen, any_value(max_available) AS max_available,
         avg(a.available_rooms) AS mean, (max(a.available_rooms) - min(a.available_rooms)) / 2.0 AS variation,
         first(a.available_rooms ORDER BY a.checkin DESC, a.created_at DESC, a.available_rooms DESC) AS repeat,
         CAST(('0x' || substr(md5('42|' || CAST(t.room_id AS VARCHAR) || '|'
               || strftime(t.checkin, '%Y-%m-%d')), 1, 8)) AS UBIGINT) / 4294967296.0 AS u
  FROM targets t JOIN availability a
    ON a.room_id = t.room_id AND timezone('UTC', a.created_at) <= t.as_of
   AND CAST(a.checkin AS TIMESTAMP) BETWEEN t.as_of - INTERVAL 1 MONTH AND t.as_of
  GROUP BY t.room_id, t.checkin),
made AS (SELECT *, least(greatest(round_even(mean + (2 * u - 1) * variation, 0), 0),
                         COALESCE(max_available, 0)) AS estimate FROM stats)
SELECT room_id, count(*) AS nights, avg(estimate - seen) AS mean_error,
       avg(abs(estimate - seen)) AS estimate_error, avg(abs(repeat - seen)) AS repeat_error
FROM made GROUP BY room_id"""


def estimate_accuracy(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Errors of the estimates for missing days, replayed for every observed night."""
    return H.estimate_accuracy(_avail(spark, base_dir), _catalog(spark, base_dir), seed)


def availability_gaps(spark: SparkSession, base_dir: str, start=IMPUTE_START, end=IMPUTE_END,
                      as_of=STATS_AS_OF) -> DataFrame:
    """One-night stays in range never observed for rooms with statistics."""
    return H.availability_gaps(_avail(spark, base_dir), _catalog(spark, base_dir), start, end,
                               as_of)


def impute_availability(spark: SparkSession, base_dir: str, start=IMPUTE_START, end=IMPUTE_END,
                        as_of=STATS_AS_OF, seed: int = 42) -> DataFrame:
    """Estimated one-night availability per room with statistics and day."""
    return H.impute_availability(_avail(spark, base_dir), _catalog(spark, base_dir), start, end,
                                 as_of, seed)


def impute_missing_days(spark: SparkSession, base_dir: str, start=IMPUTE_START, end=IMPUTE_END,
                        as_of=STATS_AS_OF, seed: int = 42) -> DataFrame:
    """Estimates for room nights never observed, observed nights untouched."""
    return H.impute_missing_days(_avail(spark, base_dir), _catalog(spark, base_dir), start, end,
                                 as_of, seed)


def upsert_availability(spark: SparkSession, base_dir: str, start=IMPUTE_START, end=IMPUTE_END,
                        as_of=STATS_AS_OF, seed: int = 42) -> DataFrame:
    """History with the estimates merged in on (room_id, checkin, checkout)."""
    hist = _avail(spark, base_dir)
    new = H.impute_availability(hist, _catalog(spark, base_dir), start, end, as_of, seed)
    return H.upsert_availability(hist, new, as_of, start, end)


def write_imputed_history(spark: SparkSession, base_dir: str, start=IMPUTE_START,
                          end=IMPUTE_END, as_of=STATS_AS_OF, seed: int = 42,
                          only_gaps: bool = False) -> str:
    """Impute and merge the estimates into the stored history.

    Only partitions that hold a night with an estimate are rewritten, and the one
    that new estimates go to. Flags of earlier estimates and the runs of observed
    rows are kept.
    """
    sinks.shared_table(spark, base_dir, "availability")
    checkpoint_dir(spark)
    make = H.impute_missing_days if only_gaps else H.impute_availability
    new = make(_avail(spark, base_dir), _catalog(spark, base_dir), start, end, as_of, seed)
    new = new.checkpoint(eager=True)
    nights = F.col("checkin").between(F.lit(C.parse_date(start)), F.lit(C.parse_date(end)))
    matched = (read_partitions(spark, base_dir, "availability").where(nights)
               .join(new.select(*H.KEY), H.KEY, "left_semi"))
    added = new.select(F.lit(C.parse_ts(as_of).date()).alias("obs_date"),
                       F.lit(H.IMPUTED_RUN).alias("run_id"))
    touched = matched.select("obs_date", "run_id").union(added)
    return sinks.rewrite_partitions(spark, base_dir, "availability", touched,
                                    lambda rows: H.upsert_availability(rows, new, as_of, start, end))


# -- resume of a stopped daily run --------------------------------------------

def _pmod(expr: str, n: int) -> str:
    return f"((({expr}) % {n}) + {n}) % {n}"


def day_filter_sql(as_of: str, ts_zone: bool = True) -> str:
    lo, hi = H.day_bounds(as_of)
    kind, zone = ("TIMESTAMPTZ", "+00") if ts_zone else ("TIMESTAMP", "")
    return (f"created_at >= {kind} '{lo:%Y-%m-%d %H:%M:%S}{zone}' "
            f"AND created_at < {kind} '{hi:%Y-%m-%d %H:%M:%S}{zone}'")


def high_water_marks_sql(as_of=RUN_DAY_AS_OF, n: int = SHARDS, avail: str = "availability",
                         ts_zone: bool = True) -> str:
    return f"""SELECT CAST({_pmod('booking_id', n)} AS INTEGER) AS shard, max(booking_id) AS mark,
       count(*) AS n_rows
FROM {avail} WHERE {day_filter_sql(as_of, ts_zone)}
GROUP BY 1"""


HIGH_WATER_MARKS_SQL = high_water_marks_sql()
DROP_PARTIAL_HOTEL_SQL = f"""SELECT booking_id, room_id, room_type, available_rooms, price, checkin,
       checkout, created_at
FROM availability
WHERE NOT ({day_filter_sql(RUN_DAY_AS_OF)}
           AND booking_id IN (SELECT mark FROM ({HIGH_WATER_MARKS_SQL})))"""
def resume_daily_snapshot_sql(as_of=RUN_DAY_AS_OF, n: int = SHARDS, hotels: str = "hotels",
                              avail: str = "availability", ts_zone: bool = True) -> str:
    marks = high_water_marks_sql(as_of, n, avail, ts_zone)
    return f"""SELECT h.id, h.link, CAST({_pmod('h.id', n)} AS INTEGER) AS shard
FROM {hotels} h LEFT JOIN ({marks}) m ON {_pmod('h.id', n)} = m.shard
WHERE m.mark IS NULL OR h.id >= m.mark"""


RESUME_DAILY_SNAPSHOT_SQL = resume_daily_snapshot_sql()


def high_water_marks(spark: SparkSession, base_dir: str, as_of=RUN_DAY_AS_OF,
                     n: int = SHARDS) -> DataFrame:
    """Largest hotel id written on the run day, per shard."""
    return H.high_water_marks(_avail(spark, base_dir), as_of, n)


def drop_partial_hotel(spark: SparkSession, base_dir: str, as_of=RUN_DAY_AS_OF,
                       n: int = SHARDS) -> DataFrame:
    """History without the run day's rows of each shard's last hotel."""
    return H.drop_partial_hotel(_avail(spark, base_dir), as_of, n).select(
        *[c for c in _avail(spark, base_dir).columns])


def resume_hotels(hotels: DataFrame, marks: DataFrame, n: int) -> DataFrame:
    """Hotels still to fetch: the whole shard without a mark, else id >= mark."""
    shard = F.pmod("id", F.lit(n)).cast("int")
    return (hotels.withColumn("shard", shard)
            .join(F.broadcast(marks.select("shard", "mark")), "shard", "left")
            .where(F.col("mark").isNull() | (F.col("id") >= F.col("mark")))
            .select("id", "link", "shard"))


def resume_daily_snapshot(spark: SparkSession, base_dir: str, as_of=RUN_DAY_AS_OF,
                          n: int = SHARDS) -> DataFrame:
    """Hotels still to fetch after a stopped daily run, per shard."""
    marks = H.high_water_marks(_avail(spark, base_dir), as_of, n)
    return resume_hotels(table(spark, base_dir, "hotels", ["id", "link"]), marks, n)


def write_resume(spark: SparkSession, history_dir: str, hotels: DataFrame, as_of,
                 n: int = SHARDS) -> DataFrame:
    """Drop the mark hotels' run-day rows from a date-partitioned history.

    ``history_dir`` is a history partitioned by ``obs_date`` (and ``run_id``
    when the daily snapshot wrote it). Only the run day's partitions are read
    and rewritten (dynamic partition overwrite); they are pinned with a
    reliable checkpoint first, so the rewrite never reads the files it
    replaces. A partition left with no rows (a shard stopped on its first
    hotel) is replaced by an empty file; there are at most as many as runs
    that wrote that day. Returns the hotels still to fetch.
    """
    checkpoint_dir(spark)
    day = C.parse_ts(as_of).date()
    part = spark.read.parquet(history_dir).where(F.col("obs_date") == F.lit(day))
    part_cols = ["obs_date"] + (["run_id"] if "run_id" in part.columns else [])
    marks = H.high_water_marks(part, as_of, n).checkpoint(eager=True)
    kept = (part.join(F.broadcast(marks.select("mark")), F.col("booking_id") == F.col("mark"),
                      "left_anti")
            .checkpoint(eager=True))
    emptied = (part.select(*part_cols).distinct()
               .join(kept.select(*part_cols).distinct(), part_cols, "left_anti").collect())
    data_schema = kept.drop(*part_cols).schema
    sinks.overwrite_partition(kept, history_dir, part_cols)
    for row in emptied:
        sinks.empty_partition(spark, data_schema, history_dir,
                              {c: row[c] for c in part_cols})
    return resume_hotels(hotels, marks, n)


# -- key repair, orphans, 30-night totals --------------------------------------

def recover_room_ids_sql(start=RECOVER_START, end=RECOVER_END, only_nulls: bool = False) -> str:
    cond = "p.new_id IS NOT NULL" + (" AND a.room_id IS NULL" if only_nulls else "")
    return f"""WITH affected AS (
  SELECT DISTINCT booking_id, room_type FROM availability
  WHERE room_id IS NULL AND room_type IS NOT NULL
    AND checkin BETWEEN DATE '{start}' AND DATE '{end}'),
pairs AS (
  SELECT c.booking_id, c.room_type, max(c.room_id) AS new_id
  FROM room_catalog c JOIN affected f ON c.booking_id = f.booking_id AND c.room_type = f.room_type
  GROUP BY c.booking_id, c.room_type)
SELECT a.booking_id, CASE WHEN {cond} THEN p.new_id ELSE a.room_id END AS room_id,
       a.room_type, a.available_rooms, a.price, a.checkin, a.checkout, a.created_at
FROM availability a LEFT JOIN pairs p
  ON a.booking_id = p.booking_id AND a.room_type = p.room_type"""


RECOVER_ROOM_IDS_SQL = recover_room_ids_sql()


def recover_room_ids(spark: SparkSession, base_dir: str, start=RECOVER_START, end=RECOVER_END,
                     only_nulls: bool = False) -> DataFrame:
    """History with missing room ids filled from the catalog by hotel and name."""
    return H.recover_room_ids(_avail(spark, base_dir), _catalog(spark, base_dir), start, end,
                              only_nulls)


def write_recovered_room_ids(spark: SparkSession, base_dir: str, start=RECOVER_START,
                             end=RECOVER_END, only_nulls: bool = False) -> str:
    """Store the missing room ids, rewriting only partitions with a row that changes."""
    sinks.shared_table(spark, base_dir, "availability")
    checkpoint_dir(spark)
    ids = H.missing_room_ids(_avail(spark, base_dir), _catalog(spark, base_dir), start, end)
    ids = ids.checkpoint(eager=True)
    before = read_partitions(spark, base_dir, "availability").withColumn("old_id", F.col("room_id"))
    touched = (H.with_room_ids(before, ids, only_nulls)
               .where(~F.col("room_id").eqNullSafe(F.col("old_id"))))
    return sinks.rewrite_partitions(spark, base_dir, "availability", touched,
                                    lambda rows: H.with_room_ids(rows, ids, only_nulls))


CASCADE_DELETE_SQL = """SELECT 'availability' AS child, booking_id, count(*) AS n_rows
FROM availability WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM hotels)
GROUP BY booking_id
UNION ALL
SELECT 'forward_availability' AS child, booking_id, count(*) AS n_rows
FROM forward_availability
WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT id FROM hotels)
GROUP BY booking_id"""


def cascade_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan child rows per table and hotel id, as a cascading delete removes them."""
    hotels = table(spark, base_dir, "hotels", ["id"])
    return (H.cascade_orphans(hotels, _avail(spark, base_dir), "availability")
            .unionByName(H.cascade_orphans(hotels, table(spark, base_dir, "forward_availability"),
                                           "forward_availability")))


def write_cascade_delete(spark: SparkSession, base_dir: str) -> None:
    """Remove the orphan rows of each child table from the partitions that hold some."""
    hotels = table(spark, base_dir, "hotels", ["id"])
    for name in ("availability", "forward_availability"):
        sinks.shared_table(spark, base_dir, name)
        orphans = H.orphans(hotels, read_partitions(spark, base_dir, name))
        sinks.rewrite_partitions(spark, base_dir, name, orphans,
                                 lambda rows: H.without_orphans(hotels, rows))


FORWARD_FINAL_TOTALS_SQL = """SELECT booking_id, room_type, checkin, checkout,
       CAST(timezone('UTC', created_at) AS DATE) AS run_date,
       max(max_available_rooms) AS max_available_rooms, count(*) AS n_rows
FROM forward_availability
GROUP BY booking_id, room_type, checkin, checkout, CAST(timezone('UTC', created_at) AS DATE)"""


def forward_final_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One final total per hotel, room name, night and run day."""
    return H.forward_final_totals(table(spark, base_dir, "forward_availability"))


DATE_RANGE_SQL = """SELECT CAST(d AS DATE) AS stay_date
FROM (SELECT unnest(generate_series(CAST(min(checkin) AS TIMESTAMP),
                                    CAST(max(checkin) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
      FROM availability)
WHERE d IS NOT NULL"""


def date_range(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Every day from start to end; defaults span the observed check-ins."""
    bounds = _avail(spark, base_dir).agg(F.min("checkin").alias("lo"), F.max("checkin").alias("hi"))
    lo = F.lit(C.parse_date(start)) if start is not None else F.col("lo")
    hi = F.lit(C.parse_date(end)) if end is not None else F.col("hi")
    return bounds.select(F.explode(C.date_range(lo, hi)).alias("stay_date"))


def room_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly price range, typical price and sold-out share per room."""
    return H.room_price_trend(_avail(spark, base_dir))


# -- the whole history in one job ------------------------------------------------

def refresh_history(spark: SparkSession, base_dir: str, start=IMPUTE_START, end=IMPUTE_END,
                    as_of=STATS_AS_OF, seed: int = 42) -> DataFrame:
    """The history with all captured daily runs, room ids filled and days estimated.

    Each step works on the whole result of the one before: rows of daily pages that
    were not added yet, stamped with the time of their fetch; missing room ids from the
    catalog; estimates from ``start`` to ``end``, merged on room and stay.
    """
    from innsight.plans.snapshot_jobs import new_page_rows

    checkpoint_dir(spark)
    catalog = _catalog(spark, base_dir)
    added = new_page_rows(spark, base_dir, DAILY).checkpoint(eager=True)
    history = read_history(spark, base_dir, "availability")
    grown = history.unionByName(added.withColumn("is_imputed", F.lit(False)))
    repaired = H.recover_room_ids(grown, catalog, RECOVER_START, RECOVER_END)
    new = H.impute_availability(repaired, catalog, start, end, as_of, seed)
    return H.upsert_availability(repaired, new, as_of, start, end).select(*H.UPSERT_COLUMNS)


def write_refreshed_history(spark: SparkSession, base_dir: str, start=IMPUTE_START,
                            end=IMPUTE_END, as_of=STATS_AS_OF, seed: int = 42) -> str:
    """``refresh_history`` on the stored table, which all history jobs read.

    Pages are added once, whether this job, the daily snapshot or its stream brings
    them; a second run on the same captures adds nothing. A run over other dates
    keeps the marks of earlier estimates. Each step rewrites only the partitions it
    changes and can be repeated after a failure.
    """
    from innsight.plans.snapshot_jobs import add_new_pages

    add_new_pages(spark, base_dir, DAILY)
    write_recovered_room_ids(spark, base_dir)
    return write_imputed_history(spark, base_dir, start, end, as_of, seed)
