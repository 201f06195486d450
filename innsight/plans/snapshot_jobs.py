"""Daily and 30-night snapshots of room availability from stay pages.

``run_id`` picks one run; left as None, every run of the job (``daily-`` or
``forward-``) is processed, each page on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import text as T
from innsight.operators import catalog as K
from innsight.operators import extract, sweeps
from innsight.operators import requests as R
from innsight.operators.hotels import apply_images
from innsight.plans.common import DAILY, FORWARD, latest_parsed, stay_status, table
from innsight.session import checkpoint_dir
from innsight.sources import sinks
from innsight.sources.tables import read_captures

SNAPSHOT_COLUMNS = ["capture_id", "booking_id", "room_id", "room_type", "available_rooms",
                    "price", "checkin", "checkout"]


def active_by_hotel(catalog: DataFrame) -> DataFrame:
    """Active rooms per hotel as one array row (bounded by the hotel's rooms)."""
    return (K.active_rooms(catalog).groupBy("booking_id")
            .agg(F.array_sort(F.collect_list(F.struct("room_id", "room_type"))).alias("active")))


def snapshot_rows(status: DataFrame, catalog: DataFrame, keep_run: bool = False) -> DataFrame:
    """Availability rows of classified stay pages.

    Offer pages give their offers plus a zero row (catalog name, NULL price)
    for each active room the page does not show. Pages with a body, no
    offers and no header night hint give a zero row with a NULL name for
    every active room. Failed fetches, unreadable pages and header
    minimum-stay pages give nothing. Each page meets its hotel's active-room list once (one row per
    hotel on the right side, broadcast by adaptive execution when small) and
    all rows of the page come from array expressions on that one record, so
    the parsed pages are read once and no offer is shuffled for an anti join.
    """
    typed = F.transform(
        F.filter(F.coalesce("rows", F.array()), lambda r: r["rowspan"].isNotNull()),
        lambda r: F.struct(r["room_id"].try_cast("bigint").alias("room_id"),
                           T.clean_text(r["room_name"]).alias("room_type"),
                           T.to_count(r["count"]).alias("available_rooms"),
                           T.price_digits(r["price_text"]).alias("price")))
    active = F.coalesce(F.col("active"), F.array().cast(
        "array<struct<room_id:bigint,room_type:string>>"))
    seen_ids = F.transform(typed, lambda o: o["room_id"])

    def zero(a, name):
        return F.struct(a["room_id"].alias("room_id"), name.alias("room_type"),
                        F.lit(0).alias("available_rooms"), F.lit(None).cast("int").alias("price"))

    missing = F.transform(F.filter(active, lambda a: ~F.coalesce(
        F.array_contains(seen_ids, a["room_id"]), F.lit(False))), lambda a: zero(a, a["room_type"]))
    sold_out = F.transform(active, lambda a: zero(a, F.lit(None).cast("string")))
    out = (F.when(F.col("status") == "offers", F.concat(typed, missing))
           .when(F.col("has_body") & F.col("header_nights").isNull()
                 & (F.col("status") != "unreadable"), sold_out)
           .otherwise(F.array().cast(
               "array<struct<room_id:bigint,room_type:string,available_rooms:int,price:int>>")))
    run = ["run_id"] if keep_run else []
    pages_ = status.select("capture_id", *run, "booking_id", "checkin", "checkout", "status",
                           "has_body", "header_nights", "rows")
    return (pages_.join(active_by_hotel(catalog), "booking_id", "left")
            .select("capture_id", *run, "booking_id", "checkin", "checkout",
                    F.explode(out).alias("o"))
            .select("capture_id", "booking_id", "o.room_id", "o.room_type", "o.available_rooms",
                    "o.price", "checkin", "checkout", *run))


def daily_snapshot(spark: SparkSession, base_dir: str, run_id: str | None = None,
                   job: str = DAILY) -> DataFrame:
    """Availability rows of one daily run, or of every daily run."""
    status = stay_status(spark, base_dir, None if run_id else job, run_id)
    return snapshot_rows(status, table(spark, base_dir, "room_catalog"))


def write_daily_snapshot(spark: SparkSession, base_dir: str, out_dir: str, created_at,
                         run_id: str | None = None, job: str = DAILY) -> dict[str, DataFrame]:
    """Run the daily snapshot and write every result it produces.

    Adds the rows, stamped with ``created_at``, to the table ``availability``
    that the history jobs read. A rerun of the same runs replaces their rows on
    whatever day it is stamped, so a retried job neither loses nor doubles rows.
    Hotels get the images that their pages show, and the minimum-stay follow-up
    requests go to ``out_dir``. The parsed pages are checkpointed once so that the
    outputs share one parse.
    """
    checkpoint_dir(spark)
    status = stay_status(spark, base_dir, None if run_id else job, run_id).checkpoint(eager=True)
    rows = snapshot_rows(status, table(spark, base_dir, "room_catalog"), keep_run=True)
    sinks.add_run_rows(rows, base_dir, "availability", created_at)
    _note_added(status, base_dir)
    captured = read_captures(spark, base_dir, kinds=("stay",), with_body=False)
    follow = R.min_stay_requests(status, captured, "header")
    follow.write.mode("overwrite").parquet(f"{out_dir}/follow_up_requests")
    images = image_updates(status)
    _store_images(images, base_dir)
    return {"rows": rows, "follow_up": follow, "images": images}


# Pages whose rows are in the history, or that had none to add.
ADDED_PAGES = "added_pages"


def _note_added(status: DataFrame, base_dir: str) -> None:
    sinks.append_rows(status.select("capture_id", "run_id"), base_dir, ADDED_PAGES)


def page_rows(status: DataFrame, catalog: DataFrame) -> DataFrame:
    """Snapshot rows of classified pages, stamped with the time of the page's fetch."""
    stamps = status.select("capture_id", F.col("fetched_at").alias("created_at"))
    return snapshot_rows(status, catalog, keep_run=True).join(stamps, "capture_id")


def _new_pages(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    status = stay_status(spark, base_dir, job)
    if sinks.current_version(base_dir, ADDED_PAGES) is None:
        return status
    added = table(spark, base_dir, ADDED_PAGES).select("capture_id").distinct()
    return status.join(added, "capture_id", "left_anti")


def new_page_rows(spark: SparkSession, base_dir: str, job: str = DAILY) -> DataFrame:
    """Rows of all pages of a job that the history doesn't hold yet."""
    return page_rows(_new_pages(spark, base_dir, job), table(spark, base_dir, "room_catalog"))


def add_pages(status: DataFrame, catalog: DataFrame, base_dir: str) -> None:
    """Add the rows of classified pages to ``availability`` and note the pages.

    Repeating it with the same pages, or with some of them again, adds nothing.
    """
    sinks.add_page_rows(page_rows(status, catalog), base_dir, "availability")
    _note_added(status, base_dir)


def add_new_pages(spark: SparkSession, base_dir: str, job: str = DAILY) -> None:
    """Add every page of a job that the history doesn't hold yet."""
    checkpoint_dir(spark)
    status = _new_pages(spark, base_dir, job).checkpoint(eager=True)
    add_pages(status, table(spark, base_dir, "room_catalog"), base_dir)


def image_updates(status: DataFrame) -> DataFrame:
    """Thumbnails and grid images of each hotel's latest page that shows any."""
    shown = (extract.extract_images(status, "thumbs_grid")
             .where((F.size("images") > 0) & F.col("booking_id").isNotNull()))
    return extract.latest_page(shown).select("booking_id", "images")


def snapshot_image_updates(spark: SparkSession, base_dir: str, run_id: str | None = None,
                           job: str = DAILY) -> DataFrame:
    """Image lists the daily snapshot writes to hotels, per hotel."""
    return image_updates(stay_status(spark, base_dir, None if run_id else job, run_id,
                                     with_rows=False))


def min_stay_requests(spark: SparkSession, base_dir: str, run_id: str | None = None,
                      job: str = DAILY, source: str = "header") -> DataFrame:
    """Follow-up requests with the nights a minimum-stay page demands."""
    status = stay_status(spark, base_dir, None if run_id else job, run_id, with_rows=False)
    captured = read_captures(spark, base_dir, kinds=("stay",), run_prefix=None if run_id else job,
                             run_id=run_id, with_body=False)
    return R.min_stay_requests(status, captured, source)


def remaining_rooms_report(spark: SparkSession, base_dir: str, run_id: str | None = None,
                           job: str = DAILY) -> DataFrame:
    """Rooms left per hotel, name and stay; the first report of a key wins."""
    status = stay_status(spark, base_dir, None if run_id else job, run_id)
    named = extract.offers(status).where(F.col("room_type").isNotNull())
    return (named.groupBy("booking_id", "room_type", "checkin", "checkout")
            .agg(F.min_by("available_rooms", F.struct("capture_id", "row_pos"))
                 .alias("available_rooms"))
            .select("booking_id", "room_type", "available_rooms", "checkin", "checkout"))


def forward_snapshot(spark: SparkSession, base_dir: str, run_id: str | None = None,
                     job: str = FORWARD, keep_run: bool = False) -> DataFrame:
    """Rooms on offer per page and room name over 30-night runs."""
    status = stay_status(spark, base_dir, None if run_id else job, run_id)
    run = ["run_id"] if keep_run else []
    totals = sweeps.availability_by_type(extract.offers(status), tuple(run))
    return totals.select("capture_id", "booking_id", "room_type", "max_available_rooms",
                         "checkin", "checkout", *run)


def running_type_totals(spark: SparkSession, base_dir: str, run_id: str | None = None,
                        job: str = FORWARD) -> DataFrame:
    """The rows the 30-night job stores: running totals after every offer."""
    status = stay_status(spark, base_dir, None if run_id else job, run_id)
    return sweeps.running_type_totals(extract.offers(status))


def refresh_rate_plans(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Rate rows of each hotel's latest stay page merged into rate_plans."""
    new = extract.extract_rate_plans(latest_parsed(spark, base_dir, ("stay",), None, run_id))
    return K.merge_rate_plans(table(spark, base_dir, "rate_plans"), new)


def write_forward_snapshot(spark: SparkSession, base_dir: str, created_at,
                           run_id: str | None = None) -> None:
    """Add the 30-night totals to the table ``forward_availability``, by day and run.

    A rerun of the same runs replaces their partitions (see
    ``sinks.add_run_rows``), so retried jobs never double rows.
    """
    rows = forward_snapshot(spark, base_dir, run_id, keep_run=True).drop("capture_id")
    sinks.add_run_rows(rows, base_dir, "forward_availability", created_at)


def write_remaining_rooms(spark: SparkSession, base_dir: str, created_at,
                          run_id: str | None = None, job: str = DAILY) -> str:
    """Insert report rows whose key is not yet in ``remaining_rooms``.

    The next version of the table holds the stored rows plus the new keys,
    stamped with ``created_at``; keys already stored are left untouched.
    """
    from innsight.functions import calendars as C
    from innsight.sources.tables import table_path

    report = remaining_rooms_report(spark, base_dir, run_id, job)
    key = ["booking_id", "room_type", "checkin", "checkout"]
    if sinks.exists(table_path(base_dir, "remaining_rooms")):
        stored = table(spark, base_dir, "remaining_rooms")
        same = [report[k].eqNullSafe(stored[k]) for k in key]
        new = report.join(stored, same, "left_anti")
    else:
        stored, new = None, report
    new = new.withColumn("created_at", C.to_ts_lit(C.parse_ts(created_at)))
    nxt = new if stored is None else stored.unionByName(new)
    return sinks.write_snapshot(nxt, base_dir, "remaining_rooms")


def _store_images(updates: DataFrame, base_dir: str) -> str:
    hotels = table(updates.sparkSession, base_dir, "hotels")
    nxt = apply_images(hotels, updates.withColumnRenamed("booking_id", "id"), skip_empty=True)
    return sinks.write_snapshot(nxt, base_dir, "hotels")


def write_image_updates(spark: SparkSession, base_dir: str, run_id: str | None = None,
                        job: str = DAILY) -> str:
    """Replace images of hotels with a stay page that lists some, as a new hotels version."""
    return _store_images(snapshot_image_updates(spark, base_dir, run_id, job), base_dir)


def write_rate_plans(spark: SparkSession, base_dir: str, run_id: str | None = None) -> str:
    """Write the merged rate plans as a new snapshot."""
    return sinks.write_snapshot(refresh_rate_plans(spark, base_dir, run_id), base_dir, "rate_plans")
