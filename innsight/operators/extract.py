"""Typed page content from parsed captures.

Input is the output of ``pages.parse_captures`` (or ``parsed_unique``): one
record per page with raw strings. Everything here is native expressions,
``explode`` and, for rate rows, one window per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import text as T

PAGE_KEYS = ["capture_id", "run_id", "booking_id", "link", "url", "checkin", "checkout",
             "probe_idx", "fetched_at"]

TERMINAL_STATUSES = ("not_bookable", "empty", "failed")


def classify(parsed: DataFrame) -> DataFrame:
    """Add status, header_nights, alert_nights and min_nights to stay pages.

    The first that applies: failed (no body), unreadable (reading the page
    failed, so that nothing is known about its offers), offers (the offer table has a
    row), not_bookable, min_stay (a night hint), alert (alert text), empty.
    """
    h = T.header_nights(F.col("header_text"))
    a = T.alert_nights(F.col("alert_text"))
    has_rows = F.coalesce(F.col("n_rows") > 0, F.size("rows") > 0, F.lit(False))
    status = (F.when(~F.col("has_body"), F.lit("failed"))
              .when(F.col("read_error").isNotNull(), F.lit("unreadable"))
              .when(has_rows, F.lit("offers"))
              .when(F.coalesce(F.col("not_bookable"), F.lit(False)), F.lit("not_bookable"))
              .when(h.isNotNull() | a.isNotNull(), F.lit("min_stay"))
              .when(F.col("alert_text").isNotNull(), F.lit("alert"))
              .otherwise(F.lit("empty")))
    return (parsed.withColumn("header_nights", h)
            .withColumn("alert_nights", a)
            .withColumn("status", status)
            .withColumn("min_nights", F.when(F.col("status") == "min_stay",
                                             F.coalesce("header_nights", "alert_nights"))))


def classify_pages(parsed: DataFrame) -> DataFrame:
    """Status and night hints per stay page."""
    return classify(parsed.where(F.col("kind") == "stay")).select(
        "capture_id", "run_id", "booking_id", "checkin", "checkout", "probe_idx", "status",
        "header_nights", "alert_nights", "min_nights")


def page_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every offer-table row of the stay pages, with its page columns."""
    keep = keep or PAGE_KEYS
    return (parsed.where((F.col("kind") == "stay") & F.col("has_body"))
            .select(*keep, F.explode("rows").alias("r"))
            .select(*keep, "r.*"))


def offers_from_rows(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed offers: one per row with a rowspan cell."""
    keep = keep or PAGE_KEYS
    return (rows.where(F.col("rowspan").isNotNull())
            .select(*keep, "row_pos",
                    F.col("room_id").try_cast("bigint").alias("room_id"),
                    T.clean_text("room_name").alias("room_type"),
                    T.to_count("count").alias("available_rooms"),
                    T.price_digits("price_text").alias("price"),
                    F.col("price_text")))


def offers(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed offers of stay pages with the page columns in ``keep``."""
    return offers_from_rows(page_rows(parsed, keep), keep)


def extract_offers(parsed: DataFrame) -> DataFrame:
    return offers(parsed).select("capture_id", "row_pos", "booking_id", "room_id",
                                 "room_type", "available_rooms", "price")


def identified(offer_df: DataFrame) -> DataFrame:
    """Offers with a room id and a non-empty name."""
    return offer_df.where(F.col("room_id").isNotNull() & F.col("room_type").isNotNull()
                          & (F.col("room_type") != ""))


def valid_offers(offer_df: DataFrame, rule: str) -> DataFrame:
    if rule == "identified":
        return identified(offer_df)
    if rule == "in_stock":
        return offer_df.where(F.col("available_rooms") > 0)
    raise ValueError(f"unknown offer rule: {rule}")


def extract_images(parsed: DataFrame, variant: str,
                   image_prefix: str = T.DEFAULT_IMAGE_PREFIX) -> DataFrame:
    """One image list per hotel or stay page with a body."""
    pages = parsed.where(F.col("kind").isin("hotel", "stay") & F.col("has_body"))
    if variant == "gallery":
        raw = F.coalesce("gallery", F.array().cast("array<string>"))
    elif variant == "thumbs":
        raw = F.coalesce("thumbs", F.array().cast("array<string>"))
    elif variant == "thumbs_grid":
        raw = F.concat(F.coalesce("thumbs", F.array().cast("array<string>")),
                       F.coalesce("grid", F.array().cast("array<string>")))
    else:
        raise ValueError(f"unknown image variant: {variant}")
    return pages.select("capture_id", "booking_id", "fetched_at",
                        T.normalize_images(raw, variant, image_prefix).alias("images"))


def extract_links(parsed: DataFrame) -> DataFrame:
    """Result links of search pages in page order, query removed."""
    return (parsed.where((F.col("kind") == "search") & F.col("has_body"))
            .select("capture_id", F.posexplode("hrefs").alias("pos", "href"))
            .select("capture_id", F.col("pos").cast("int").alias("pos"),
                    T.strip_query("href").alias("link")))


def page_records(parsed: DataFrame, image_prefix: str = T.DEFAULT_IMAGE_PREFIX) -> DataFrame:
    """One row for each capture with its status and the lists that its kind of page shows.

    A list is NULL on other kinds of page, and empty where a page has no body or shows
    none. Pages that are no stay pages are "ok" or "failed".
    """
    def none(kind: str):
        return F.array().cast(f"array<{kind}>")

    offer = "struct<row_pos:int,room_id:bigint,room_type:string,available_rooms:int,price:int>"
    offered = F.transform(
        F.filter("rows", lambda r: r["rowspan"].isNotNull()),
        lambda r: F.struct(r["row_pos"].alias("row_pos"),
                           r["room_id"].try_cast("bigint").alias("room_id"),
                           T.clean_text(r["room_name"]).alias("room_type"),
                           T.to_count(r["count"]).alias("available_rooms"),
                           T.price_digits(r["price_text"]).alias("price")))
    images = {"hotel": ("gallery", F.coalesce("gallery", none("string"))),
              "stay": ("thumbs_grid", F.concat(F.coalesce("thumbs", none("string")),
                                               F.coalesce("grid", none("string"))))}
    shown = F.coalesce(*[F.when(F.col("kind") == kind, T.normalize_images(raw, variant, image_prefix))
                         for kind, (variant, raw) in images.items()])
    other = F.when(F.col("has_body"), F.lit("ok")).otherwise(F.lit("failed"))
    return classify(parsed).select(
        "capture_id", "run_id", "kind", "booking_id", "checkin", "checkout", "probe_idx", "fetched_at",
        F.when(F.col("kind") == "stay", F.col("status")).otherwise(other).alias("status"),
        F.when(F.col("kind") == "stay", F.coalesce(offered.cast(f"array<{offer}>"), none(offer)))
        .alias("offers"),
        shown.alias("images"),
        F.when(F.col("kind") == "search", F.coalesce(F.transform("hrefs", T.strip_query), none("string")))
        .alias("links"))


def rate_rows(parsed: DataFrame) -> DataFrame:
    """Every rate row covered by a room's rowspan, titled with its room name.

    A rowspan cell of value r starts a room that covers its row and the
    next r - 1 rows. The latest room start at or before a row is carried
    down with ``last(..., ignorenulls)`` over the page's rows; each window
    partition is one page, so its size is bounded by the page.
    """
    rows = page_rows(parsed)
    start = F.when(F.col("rowspan").isNotNull(), F.struct(
        F.col("row_pos").alias("pos"),
        F.coalesce(T.clean_text("rowspan").try_cast("int"), F.lit(1)).alias("span"),
        T.clean_text("room_name").alias("title")))
    w = (Window.partitionBy("capture_id").orderBy("row_pos")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = rows.withColumn("room", F.last(start, ignorenulls=True).over(w))
    return (carried.where(F.col("room").isNotNull()
                          & (F.col("row_pos") < F.col("room.pos") + F.col("room.span")))
            .select("capture_id", "booking_id", "fetched_at", "row_pos",
                    F.col("room.title").alias("title"),
                    T.max_guests("guests_text").alias("max_people"),
                    T.price_decimal("rate_price_text").alias("prices"),
                    T.to_count("count").alias("max_available_rooms"),
                    T.url_param("url", "checkin").try_cast("date").alias("checkin"),
                    T.url_param("url", "checkout").try_cast("date").alias("checkout")))


RATE_PLAN_COLUMNS = ["booking_id", "row_pos", "title", "max_people", "prices",
                     "max_available_rooms", "checkin", "checkout"]


def extract_rate_plans(parsed: DataFrame) -> DataFrame:
    return rate_rows(parsed).select(*RATE_PLAN_COLUMNS)


def latest_page(pages: DataFrame, key: str = "booking_id") -> DataFrame:
    """The latest page per hotel by (fetched_at, capture_id).

    A ``max_by`` aggregate, so the choice is combined map-side before the
    shuffle and a hotel with many pages does not load a single task.
    """
    cols = [c for c in pages.columns if c != key]
    return (pages.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "capture_id")).alias("p"))
            .select(key, "p.*"))


PROFILE_COLUMNS = ["title", "description", "star", "address", "city", "country", "location",
                   "score", "images", "type", "review_count"]


def profiles(parsed: DataFrame, image_prefix: str = T.DEFAULT_IMAGE_PREFIX) -> DataFrame:
    """Profile fields of each hotel's latest profile page, with a parse_error.

    A page lacking a title, description or address, or lacking the third
    breadcrumb while its title names no type, gets a parse_error and is not
    applied to the hotel table.
    """
    pages = parsed.where((F.col("kind") == "hotel") & F.col("has_body")).select(
        "booking_id", "capture_id", "fetched_at", "title", "description", "address",
        "location", "score", "crumb3", "review_text", "stars", "gallery", "thumbs")
    latest = latest_page(pages)
    address = T.clean_text("address")
    parts = T.split_address(address)
    error = (F.when(F.col("title").isNull(), F.lit("missing title"))
             .when(F.col("description").isNull(), F.lit("missing description"))
             .when(F.col("address").isNull(), F.lit("missing address"))
             .when(~T.title_names_type("title") & F.col("crumb3").isNull(),
                   F.lit("missing breadcrumb")))
    return latest.select(
        F.col("booking_id").alias("id"), "capture_id", "fetched_at", "thumbs",
        F.col("title"),
        T.clean_text("description").alias("description"),
        F.coalesce(F.col("stars"), F.lit(0)).alias("star"),
        address.alias("address"),
        parts["city"].alias("city"),
        parts["country"].alias("country"),
        F.col("location"),
        F.col("score"),
        T.normalize_images(F.coalesce("gallery", F.array().cast("array<string>")), "gallery",
                           image_prefix).alias("images"),
        T.property_type("title", "crumb3").alias("type"),
        T.review_count("review_text").alias("review_count"),
        F.col("crumb3").alias("breadcrumb"),
        error.alias("parse_error"))
