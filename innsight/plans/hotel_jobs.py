"""Hotel discovery, profiles, images, selection and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions import calendars as C
from innsight.functions import urls as U
from innsight.operators import extract
from innsight.operators import hotels as HT
from innsight.operators.catalog import active_rooms as catalog_active_rooms
from innsight.plans.common import latest_parsed, parsed, table
from innsight.sources import api_json, sinks
from innsight.sources.tables import read_captures, read_lines
from innsight.schemas import TABLE_DDL

DEFAULT_COUNTRY = "Spain"
DEFAULT_AS_OF = "2024-12-01 00:00:00"
DEFAULT_CHECKIN = "2024-12-01"
DEFAULT_CHECKOUT = "2024-12-02"

HOTEL_COLUMNS = [c.split(" ")[0] for c in TABLE_DDL["hotels"].split(", ")]


def _hotels(spark, base_dir, columns=None):
    return table(spark, base_dir, "hotels", columns)


# -- discovery -------------------------------------------------------------------

def found_links(parsed_search: DataFrame) -> DataFrame:
    """Links found on search pages, empty ones dropped, with their order."""
    return (extract.extract_links(parsed_search)
            .where(F.col("link").isNotNull() & (F.col("link") != "")))


def discover_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next links table: stored rows, then new links under fresh ids."""
    links = table(spark, base_dir, "links")
    found = found_links(parsed(spark, base_dir, ("search",))) \
        .withColumn("_key", HT.link_key(F.col("link")))
    stored = links.select(HT.link_key(F.col("link")).alias("_key")).distinct()
    new = HT.insert_new(stored, found.select("_key", "link", "capture_id", "pos"), "_key",
                        ["capture_id", "pos"])
    numbered = HT.with_new_ids(new, links, ["capture_id", "pos"])
    return links.unionByName(numbered.select("id", "link"))


def write_discovered_links(spark: SparkSession, base_dir: str) -> str:
    """Write the next links table as a new version."""
    return sinks.write_snapshot(discover_links(spark, base_dir), base_dir, "links")


def new_api_hotels(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Hotels from captured search-API responses that are not stored yet."""
    caps = read_captures(spark, base_dir, kinds=("api_hotels",)).dropDuplicates(["capture_id"])
    items = api_json.hotels_from_json(caps).where(F.col("link").isNotNull()) \
        .withColumn("_key", HT.link_key(F.col("link")))
    hotels = _hotels(spark, base_dir)
    stored = (hotels.where(F.col("link").isNotNull())
              .select(HT.link_key(F.col("link")).alias("_key")).distinct())
    new = HT.insert_new(stored, items.select("_key", "title", "link", "capture_id", "pos"), "_key",
                        ["capture_id", "pos"])
    return (HT.with_new_ids(new, hotels, ["capture_id", "pos"])
            .select("id", "title", "link", F.lit(country).alias("country")))


def discover_api_hotels(spark: SparkSession, base_dir: str,
                        country: str = DEFAULT_COUNTRY) -> DataFrame:
    """New hotel rows with localized links from captured API responses."""
    return new_api_hotels(spark, base_dir, country)


def as_hotel_rows(new: DataFrame, as_of) -> DataFrame:
    """New hotels as full rows: stamped, unprocessed, images empty, rest NULL."""
    ddl = dict(c.split(" ", 1) for c in TABLE_DDL["hotels"].split(", "))
    cols = []
    for name in HOTEL_COLUMNS:
        if name in new.columns:
            cols.append(F.col(name).cast(ddl[name]).alias(name))
        elif name == "created_at":
            cols.append(C.to_ts_lit(C.parse_ts(as_of)).alias(name))
        elif name == "processed":
            cols.append(F.lit(False).alias(name))
        elif name == "images":
            cols.append(F.array().cast("array<string>").alias(name))
        else:
            cols.append(F.lit(None).cast(ddl[name]).alias(name))
    return new.select(*cols)


PROMOTE_LINKS_SQL = """WITH found AS (
  SELECT id, replace(split_part(link, '#', 1), '.en-gb', '') AS address FROM links),
known AS (SELECT DISTINCT left(replace(split_part(link, '#', 1), '.en-gb', ''), 255) AS name
          FROM hotels WHERE link IS NOT NULL),
new AS (SELECT min(id) AS link_id, arg_min(address, id) AS address FROM found
        WHERE address <> '' AND left(address, 255) NOT IN (SELECT name FROM known)
        GROUP BY left(address, 255))
SELECT (SELECT COALESCE(max(id), 0) FROM hotels) + row_number() OVER (ORDER BY link_id) AS id, link_id,
       replace(address, '.html', '.en-gb.html') AS link
FROM new"""


def promote_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """New hotel rows for discovered links to hotels that are not stored yet."""
    return HT.unknown_links(table(spark, base_dir, "links"), _hotels(spark, base_dir, ["id", "link"]))


def write_promoted_links(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> str:
    """Add the hotels behind new links, unprocessed, as the next hotels version."""
    new = as_hotel_rows(promote_links(spark, base_dir), as_of)
    return sinks.write_snapshot(_hotels(spark, base_dir).unionByName(new), base_dir, "hotels")


# -- profiles and images ---------------------------------------------------------

def _profiles(spark, base_dir):
    return extract.profiles(latest_parsed(spark, base_dir, ("hotel",)))


def refresh_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed profile columns per stored hotel with a usable latest page."""
    prof = _profiles(spark, base_dir).where(F.col("parse_error").isNull())
    return (prof.join(_hotels(spark, base_dir, ["id"]), "id", "left_semi")
            .select("id", *extract.PROFILE_COLUMNS))


def profile_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest profile pages that were skipped, with the reason."""
    return (_profiles(spark, base_dir).where(F.col("parse_error").isNotNull())
            .select("id", "capture_id", "parse_error"))


def refresh_hotels(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """The next hotels table: API hotels added, then profiles overwritten."""
    hotels = _hotels(spark, base_dir)
    grown = hotels.unionByName(as_hotel_rows(new_api_hotels(spark, base_dir, country), as_of))
    return HT.apply_profiles(grown, _profiles(spark, base_dir)).select(*HOTEL_COLUMNS)


def write_refreshed_hotels(spark: SparkSession, base_dir: str, out_errors: str,
                           country: str = DEFAULT_COUNTRY, as_of=DEFAULT_AS_OF) -> str:
    """Write the next hotels snapshot, switch to it, and record skipped pages."""
    profile_errors(spark, base_dir).write.mode("overwrite").parquet(out_errors)
    return sinks.write_snapshot(refresh_hotels(spark, base_dir, country, as_of), base_dir, "hotels")


def repair_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thumbnail lists for hotels whose stored image list is empty."""
    missing = HT.hotels_missing_images(_hotels(spark, base_dir, ["id", "link", "images"]))
    thumbs = latest_parsed(spark, base_dir, ("hotel",)).select(
        "booking_id", F.coalesce("thumbs", F.array().cast("array<string>")).alias("images"))
    return (thumbs.withColumnRenamed("booking_id", "id")
            .join(missing.select("id"), "id", "left_semi").select("id", "images"))


def export_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region ids listed by captured region API responses."""
    caps = read_captures(spark, base_dir, kinds=("api_regions",)).dropDuplicates(["capture_id"])
    return api_json.regions_from_json(caps)


def write_regions(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Overwrite a text folder with one region id per line, in page order."""
    regions = export_regions(spark, base_dir).orderBy("capture_id", "pos")
    sinks.export_lines(regions, "region_id", out_dir)


# -- selection and exports -------------------------------------------------------

def select_hotels(spark: SparkSession, base_dir: str, mode="priority") -> DataFrame:
    """Hotels a run fetches: positive priority, one id, or all."""
    return HT.select_hotels(_hotels(spark, base_dir, ["id", "link", "priority"]), mode)


SELECT_HOTELS_SQL = "SELECT id, link FROM hotels WHERE priority > 0"


def hotels_missing_images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotels whose stored image list is empty."""
    return HT.hotels_missing_images(_hotels(spark, base_dir, ["id", "link", "images"]))


HOTELS_MISSING_IMAGES_SQL = "SELECT id, link FROM hotels WHERE len(images) = 0"


def shard_hotels(spark: SparkSession, base_dir: str, n: int = 2, k: int = 0) -> DataFrame:
    """Hotels of shard k out of n (id mod n)."""
    return HT.shard_hotels(_hotels(spark, base_dir, ["id", "link"]), n, k)


SHARD_HOTELS_SQL = "SELECT id, link FROM hotels WHERE ((id % 2) + 2) % 2 = 0"


def reset_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hotel with the processed flag cleared."""
    return HT.reset_processed(_hotels(spark, base_dir, ["id", "processed"]))


RESET_PROCESSED_SQL = "SELECT id, false AS processed FROM hotels"


def write_reset_processed(spark: SparkSession, base_dir: str) -> str:
    return sinks.write_snapshot(HT.reset_processed(_hotels(spark, base_dir)), base_dir, "hotels")


def export_hotel_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 'id, link' line per hotel."""
    return HT.hotel_link_lines(_hotels(spark, base_dir, ["id", "link"]))


EXPORT_HOTEL_LINKS_SQL = ("SELECT id, CAST(id AS VARCHAR) || ', ' || COALESCE(link, 'None') AS line "
                          "FROM hotels")


def write_hotel_links(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    sinks.export_lines(export_hotel_links(spark, base_dir).orderBy("id"), "line", out_dir)


def split_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street, city and country of every hotel address."""
    return HT.split_address_of(_hotels(spark, base_dir, ["id", "address"]))


SPLIT_ADDRESS_SQL = """WITH p AS (SELECT id, address, string_split(address, ', ') AS parts FROM hotels)
SELECT id,
  CASE WHEN address IS NULL THEN NULL WHEN len(parts) >= 3
       THEN array_to_string(list_slice(parts, 1, len(parts) - 2), ', ') ELSE '' END AS street,
  CASE WHEN address IS NULL THEN NULL WHEN len(parts) >= 3
       THEN regexp_replace(parts[len(parts) - 1], '^[^ ]* ', '') ELSE '' END AS city,
  CASE WHEN address IS NULL THEN NULL WHEN len(parts) >= 3 THEN parts[len(parts)] ELSE '' END
    AS country
FROM p"""


def stay_url(spark: SparkSession, base_dir: str, checkin=DEFAULT_CHECKIN,
             checkout=DEFAULT_CHECKOUT) -> DataFrame:
    """Stay-page URL of every hotel for the given dates."""
    return _hotels(spark, base_dir, ["id", "link"]).select(
        "id", U.stay_url("link", C.to_date_lit(C.parse_date(checkin)),
                         C.to_date_lit(C.parse_date(checkout))).alias("url"))


def active_rooms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active rooms per hotel, one row per room id."""
    return catalog_active_rooms(table(spark, base_dir, "room_catalog"))


ACTIVE_ROOMS_SQL = """SELECT booking_id, room_id, min(room_type) AS room_type
FROM room_catalog WHERE active GROUP BY booking_id, room_id"""


def read_search_filters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean search filter and region id lines, one row per non-blank line."""
    return (read_lines(table(spark, base_dir, "search_filters"), "filter")
            .unionByName(read_lines(table(spark, base_dir, "region_codes"), "region")))



def write_repaired_images(spark: SparkSession, base_dir: str) -> str:
    """Store the repaired image lists, empty ones included, as a new hotels version."""
    nxt = HT.apply_images(_hotels(spark, base_dir), repair_images(spark, base_dir), skip_empty=False)
    return sinks.write_snapshot(nxt, base_dir, "hotels")


def write_api_hotels(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
                     as_of=DEFAULT_AS_OF) -> str:
    """Append the new API hotels (created_at stamped) as the next hotels version."""
    hotels = _hotels(spark, base_dir)
    nxt = hotels.unionByName(as_hotel_rows(new_api_hotels(spark, base_dir, country), as_of))
    return sinks.write_snapshot(nxt, base_dir, "hotels")
