"""Declared schemas of the stored tables and of the intermediate tables.

Tables are always read against these schemas, never inferred, so that a
file with a missing or retyped column fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "links": "id BIGINT, link STRING",
    "hotels": (
        "id BIGINT, title STRING, description STRING, star INT, link STRING, "
        "address STRING, city STRING, country STRING, location STRING, score STRING, "
        "images ARRAY<STRING>, type STRING, review_count INT, priority INT, "
        "processed BOOLEAN, created_at TIMESTAMP"
    ),
    "room_catalog": (
        "room_id BIGINT, booking_id BIGINT, room_type STRING, max_available INT, "
        "active BOOLEAN, price INT"
    ),
    "room_types": (
        "id BIGINT, booking_id BIGINT, room_type STRING, max_available INT, "
        "active BOOLEAN, price INT, created_at TIMESTAMP"
    ),
    "rate_plans": (
        "booking_id BIGINT, row_pos INT, title STRING, max_people INT, "
        "prices DECIMAL(12,2), max_available_rooms INT, checkin DATE, checkout DATE"
    ),
    "availability": (
        "booking_id BIGINT, room_id BIGINT, room_type STRING, available_rooms INT, "
        "price INT, checkin DATE, checkout DATE, created_at TIMESTAMP"
    ),
    "forward_availability": (
        "booking_id BIGINT, room_type STRING, max_available_rooms INT, "
        "checkin DATE, checkout DATE, created_at TIMESTAMP"
    ),
    "remaining_rooms": (
        "booking_id BIGINT, room_type STRING, available_rooms INT, "
        "checkin DATE, checkout DATE, created_at TIMESTAMP"
    ),
    "captures": (
        "capture_id BIGINT, run_id STRING, kind STRING, booking_id BIGINT, "
        "link STRING, url STRING, checkin DATE, checkout DATE, probe_idx INT, "
        "fetched_at TIMESTAMP, fetch_error STRING, body STRING"
    ),
    "search_filters": "value STRING",
    "region_codes": "value STRING",
}

AVAILABILITY_COLUMNS = [
    "booking_id", "room_id", "room_type", "available_rooms", "price",
    "checkin", "checkout", "created_at",
]


def schema(name: str) -> StructType:
    """The declared ``StructType`` of a stored table."""
    return StructType.fromDDL(TABLE_DDL[name])


def history_schema(name: str) -> StructType:
    """An observation table with its bookkeeping columns: ``is_imputed`` (the count is
    an estimate), ``capture_id`` (the page it was read from, where rows were added page
    by page) and ``run_id`` (the run that wrote it)."""
    return (schema(name).add("is_imputed", "boolean").add("capture_id", "long")
            .add("run_id", "string"))
