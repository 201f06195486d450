"""Hotel table maintenance and selection, plus sequential id assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions import text as T
from innsight.session import checkpoint_dir

KEY_CHARS = 255  # links and hotels are unique on this many leading characters


def select_hotels(hotels: DataFrame, mode) -> DataFrame:
    """'priority': priority > 0; ASCII digits: that id; anything else: all."""
    if mode == "priority":
        picked = hotels.where(F.col("priority") > 0)
    elif isinstance(mode, str) and mode != "" and mode.isascii() and mode.isdigit():
        picked = hotels.where(F.col("id") == F.lit(int(mode)))
    else:
        picked = hotels
    return picked.select("id", "link")


def shard_hotels(hotels: DataFrame, n: int = 2, k: int = 0) -> DataFrame:
    """Hotels with id mod n = k (remainder taken non-negative)."""
    return hotels.where(F.pmod("id", F.lit(n)) == k).select("id", "link")


def hotels_missing_images(hotels: DataFrame) -> DataFrame:
    """Hotels whose image list is an empty array (NULL lists are not listed)."""
    return hotels.where(F.col("images").isNotNull() & (F.size("images") == 0)).select("id", "link")


def reset_processed(hotels: DataFrame) -> DataFrame:
    """Every hotel with processed = false."""
    return hotels.withColumn("processed", F.lit(False))


def hotel_link_lines(hotels: DataFrame) -> DataFrame:
    """'id, link' per hotel; a NULL link is written as 'None'."""
    return hotels.select("id", F.concat(F.col("id").cast("string"), F.lit(", "),
                                        F.coalesce("link", F.lit("None"))).alias("line"))


def number_rows(df: DataFrame, order: list, base) -> DataFrame:
    """Add ``id`` = base + 1, base + 2, ... following ``order``.

    The rows are range-partitioned and sorted on ``order`` and pinned with a
    reliable checkpoint (so both passes below see the same partitions, even
    after an executor is lost). Per-partition counts (one row per partition)
    give each partition its offset; row ids are offset + position within the
    partition. No window spans all rows and no row reaches the driver.
    ``base`` is a Column holding the id below the first new one.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")
                                                     .rowsBetween(Window.unboundedPreceding, -1)))
                           .alias("_before"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn("id", base + F.coalesce("_before", F.lit(0)) + within + 1)
            .drop("_pid", "_mid", "_before"))


def max_id(table: DataFrame, column: str = "id") -> int:
    """The table's largest id (0 when empty): one aggregate, one value back."""
    return int(table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).first()[0])


def insert_new(existing_keys: DataFrame, found: DataFrame, key_col: str, order: list) -> DataFrame:
    """Found rows whose key is new, first occurrence by ``order`` winning.

    ``existing_keys`` has one column ``key_col``. The first-occurrence pick
    is a ``min_by`` aggregate per key, combined map-side.
    """
    first = (found.groupBy(key_col)
             .agg(F.min_by(F.struct(*[c for c in found.columns if c != key_col]),
                           F.struct(*order)).alias("f"))
             .select(key_col, "f.*"))
    return first.join(existing_keys, key_col, "left_anti")


def with_new_ids(rows: DataFrame, table: DataFrame, order: list, id_col: str = "id") -> DataFrame:
    """Give ``rows`` ids above the table's current maximum, in ``order``."""
    return number_rows(rows, order, F.lit(max_id(table, id_col)).cast("bigint"))


def link_key(c) -> object:
    return F.substring(c, 1, KEY_CHARS)


def link_address(link) -> Column:
    """A hotel link without its fragment and locale marks."""
    return F.replace(F.substring_index(link, "#", 1), F.lit(".en-gb"), F.lit(""))


def unknown_links(links: DataFrame, hotels: DataFrame) -> DataFrame:
    """Links to hotels that are not stored: ``link_id``, ``link`` (localized) and a fresh ``id``.

    Links that differ only in fragment or locale name one hotel; the smallest id counts.
    """
    address = link_address(F.col("link"))
    found = links.select(F.col("id").alias("link_id"), address.alias("link")).where("link != ''")
    stored = hotels.select(link_key(address).alias("_key")).where("_key is not null").distinct()
    new = insert_new(stored, found.withColumn("_key", link_key(F.col("link"))), "_key", ["link_id"])
    return with_new_ids(new, hotels, ["link_id"]).select("id", "link_id", T.localize_link("link").alias("link"))


def apply_profiles(hotels: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Overwrite the profile columns by id, NULLs included, for usable pages."""
    usable = profile_df.where(F.col("parse_error").isNull()).select(
        "id", *[F.col(c).alias(f"_new_{c}") for c in _PROFILE])
    joined = hotels.join(usable.withColumn("_hit", F.lit(True)), "id", "left")
    cols = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in _PROFILE else F.col(c) for c in hotels.columns]
    return joined.select(*cols)


_PROFILE = ["title", "description", "star", "address", "city", "country", "location",
            "score", "images", "type", "review_count"]


def apply_images(hotels: DataFrame, images: DataFrame, skip_empty: bool) -> DataFrame:
    """Replace images by id; with ``skip_empty`` an empty new list is ignored."""
    new = images.select(F.col("id"), F.col("images").alias("_new_images"))
    if skip_empty:
        new = new.where(F.size("_new_images") > 0)
    joined = hotels.join(new.withColumn("_hit", F.lit(True)), "id", "left")
    cols = [F.when(F.col("_hit"), F.col("_new_images")).otherwise(F.col("images")).alias("images")
            if c == "images" else F.col(c) for c in hotels.columns]
    return joined.select(*cols)


def split_address_of(hotels: DataFrame) -> DataFrame:
    parts = T.split_address("address")
    return hotels.select("id", parts["street"].alias("street"), parts["city"].alias("city"),
                         parts["country"].alias("country"))
