"""Table-writing steps on a scratch copy of the small tables: versions, idempotence."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from innsight.plans import common, history_jobs, hotel_jobs, page_jobs, snapshot_jobs
from innsight.sources import sinks
from innsight.sources.tables import read_history, read_table


@pytest.fixture()
def scratch(data_dir):
    work = tempfile.mkdtemp(prefix="innsight-writes-")
    src = os.path.join(data_dir, "sf0.001")
    for name in ("captures", "availability", "hotels", "links", "room_catalog", "room_types",
                 "rate_plans", "forward_availability"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(work, f"{name}.parquet"))
    yield work
    shutil.rmtree(work, ignore_errors=True)


def test_links_second_run_adds_nothing(spark, scratch):
    before = read_table(spark, scratch, "links").count()
    path = hotel_jobs.write_discovered_links(spark, scratch)
    assert sinks.current_version(scratch, "links") == path
    once = read_table(spark, scratch, "links").count()
    hotel_jobs.write_discovered_links(spark, scratch)
    assert read_table(spark, scratch, "links").count() == once >= before


def test_remaining_rooms_insert_only_new_keys(spark, scratch):
    snapshot_jobs.write_remaining_rooms(spark, scratch, "2024-12-01 00:00:00")
    first = read_table(spark, scratch, "remaining_rooms").count()
    snapshot_jobs.write_remaining_rooms(spark, scratch, "2024-12-02 00:00:00")
    again = read_table(spark, scratch, "remaining_rooms")
    assert again.count() == first
    assert again.where(F.col("created_at") > F.lit("2024-12-01 12:00:00")).count() == 0


def test_history_versions_never_overwrite_the_read(spark, scratch):
    old = read_table(spark, scratch, "availability").count()
    want = history_jobs.upsert_availability(spark, scratch).count()
    path = history_jobs.write_imputed_history(spark, scratch, as_of="2024-10-26 12:00:00")
    assert os.path.exists(os.path.join(scratch, "availability.parquet"))
    assert read_table(spark, scratch, "availability").count() == want
    merged = spark.read.parquet(path)
    assert merged.count() >= old
    assert read_table(spark, scratch, "availability").count() == merged.count()


def test_resume_rewrites_only_the_run_day(spark, scratch):
    hist_dir = os.path.join(scratch, "history")
    hist = read_table(spark, scratch, "availability").withColumn("obs_date", F.to_date("created_at"))
    hist.write.partitionBy("obs_date").parquet(hist_dir)
    want = history_jobs.drop_partial_hotel(spark, scratch).count()
    hotels = read_table(spark, scratch, "hotels").select("id", "link")
    todo = history_jobs.write_resume(spark, hist_dir, hotels, "2024-10-30 12:00:00")
    assert spark.read.parquet(hist_dir).count() == want
    assert todo.count() == history_jobs.resume_daily_snapshot(spark, scratch).count()


def test_jobs_share_one_availability_table(spark, scratch):
    out, when = os.path.join(scratch, "out"), "2024-10-05 06:00:00"
    count = lambda: read_table(spark, scratch, "availability").count()
    old = count()
    added = snapshot_jobs.write_daily_snapshot(spark, scratch, out, when)["rows"].count()
    assert added > 0 and count() == old + added
    assert spark.read.parquet(os.path.join(out, "follow_up_requests")).columns[0] == "capture_id"
    flagged = lambda: read_history(spark, scratch, "availability").where("is_imputed").count()
    history_jobs.write_imputed_history(spark, scratch, "2024-10-27", "2024-10-30")
    first, total = flagged(), count()
    history_jobs.write_imputed_history(spark, scratch, "2024-11-02", "2024-11-05")
    assert 0 < first < flagged() and count() >= total
    total = count()
    snapshot_jobs.write_daily_snapshot(spark, scratch, out, when)
    assert count() == total


def test_forward_totals_are_added_once(spark, scratch):
    old = read_table(spark, scratch, "forward_availability").count()
    added = snapshot_jobs.forward_snapshot(spark, scratch).count()
    for _ in range(2):
        snapshot_jobs.write_forward_snapshot(spark, scratch, "2024-12-05 06:00:00")
        assert read_table(spark, scratch, "forward_availability").count() == old + added > old


def test_later_captures_count_at_once(spark, scratch):
    """A new run's pages show up in the jobs without any preparation."""
    whole = snapshot_jobs.daily_snapshot(spark, scratch).count()
    caps = spark.read.parquet(os.path.join(scratch, "captures.parquet"))
    first = caps.where("run_id < 'daily-2024-10-15' or kind != 'stay'")
    sinks.write_snapshot(first, scratch, "captures")
    part = snapshot_jobs.daily_snapshot(spark, scratch).count()
    sinks.write_snapshot(caps, scratch, "captures")
    assert part < whole == snapshot_jobs.daily_snapshot(spark, scratch).count()


def test_remaining_rooms_adds_no_key_twice(spark, odd_dir, tmp_path):
    for name in ("captures", "room_catalog"):
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    base = tmp_path.as_uri()  # table folders may be URIs
    first = spark.read.parquet(snapshot_jobs.write_remaining_rooms(spark, base, "2024-12-01"))
    again = spark.read.parquet(snapshot_jobs.write_remaining_rooms(spark, base, "2024-12-02"))
    assert again.count() == first.count() > 0


def test_resume_empties_a_partition_of_only_the_mark_hotel(spark, scratch):
    import datetime as dt

    hist_dir = os.path.join(scratch, "history2")
    rows = [(5, 501, "A", 1, None, dt.date(2024, 10, 30), dt.date(2024, 10, 31),
             dt.datetime(2024, 10, 30, 9), dt.date(2024, 10, 30), "daily-x-s1"),
            (4, 401, "A", 1, None, dt.date(2024, 10, 30), dt.date(2024, 10, 31),
             dt.datetime(2024, 10, 30, 9), dt.date(2024, 10, 30), "daily-x-s0"),
            (2, 201, "A", 1, None, dt.date(2024, 10, 30), dt.date(2024, 10, 31),
             dt.datetime(2024, 10, 30, 8), dt.date(2024, 10, 30), "daily-x-s0"),
            (3, 301, "A", 1, None, dt.date(2024, 10, 29), dt.date(2024, 10, 30),
             dt.datetime(2024, 10, 29, 9), dt.date(2024, 10, 29), "daily-y-s1")]
    ddl = ("booking_id BIGINT, room_id BIGINT, room_type STRING, available_rooms INT, price INT, "
           "checkin DATE, checkout DATE, created_at TIMESTAMP, obs_date DATE, run_id STRING")
    spark.createDataFrame(rows, ddl).write.partitionBy("obs_date", "run_id").parquet(hist_dir)
    hotels = spark.createDataFrame([(i, f"https://stay.test/{i}") for i in range(1, 8)],
                                   "id BIGINT, link STRING")
    todo = history_jobs.write_resume(spark, hist_dir, hotels, "2024-10-30 12:00:00")
    left = sorted(r.booking_id for r in spark.read.parquet(hist_dir).collect())
    assert left == [2, 3]
    assert sorted(r.id for r in todo.collect()) == [4, 5, 6, 7]


def test_recovered_room_ids_are_stored(spark, scratch):
    want = history_jobs.recover_room_ids(spark, scratch).groupBy("room_id").count().collect()
    missing = read_table(spark, scratch, "availability").where("room_id is null").count()
    history_jobs.write_recovered_room_ids(spark, scratch)
    stored = read_table(spark, scratch, "availability")
    assert sorted(stored.groupBy("room_id").count().collect(), key=repr) == sorted(want, key=repr)
    assert stored.where("room_id is null").count() < missing


def test_no_job_loses_flags_or_doubles_rows(spark, scratch):
    """Daily run, estimates, orphans removed, then the same run again after midnight."""
    out = os.path.join(scratch, "out")
    hotels = read_table(spark, scratch, "hotels")
    gone = hotels.agg(F.min("id")).first()[0]
    state = lambda: read_history(spark, scratch, "availability")
    kept = lambda: state().where(F.col("booking_id") != gone)
    snapshot_jobs.write_daily_snapshot(spark, scratch, out, "2024-10-05 23:00:00")
    history_jobs.write_imputed_history(spark, scratch)
    total, flagged = kept().count(), kept().where("is_imputed").count()
    sinks.write_snapshot(hotels.where(F.col("id") != gone), scratch, "hotels")
    orphans = history_jobs.cascade_delete(spark, scratch).where("child = 'availability'")
    removed, before = orphans.agg(F.sum("n_rows")).first()[0], state().count()
    history_jobs.write_cascade_delete(spark, scratch)
    assert state().count() == before - removed and removed > 0 < flagged
    assert history_jobs.cascade_delete(spark, scratch).count() == 0
    after = state().count(), state().where("is_imputed").count()
    by_run = lambda: {r.run_id: r["count"] for r in state().where("run_id like 'daily-%'")
                      .groupBy("run_id").count().collect()}
    runs = by_run()
    snapshot_jobs.write_daily_snapshot(spark, scratch, out, "2024-10-06 01:00:00")
    again = by_run()
    assert set(again) >= set(runs) and all(again[k] >= n for k, n in runs.items())
    fresh = snapshot_jobs.daily_snapshot(spark, scratch).count()
    assert sum(again.values()) == fresh
    assert state().count() == after[0] - sum(runs.values()) + fresh


def test_merges_leave_other_partitions_alone(spark, scratch):
    path = sinks.shared_table(spark, scratch, "availability")

    def files():
        found = {}
        for folder, _, names in os.walk(path):
            for name in names:
                if name.startswith("part-"):
                    found[os.path.join(folder, name)] = os.stat(os.path.join(folder, name)).st_mtime_ns
        return found
    before = files()
    nights = F.col("checkin").between("2024-10-27", "2024-11-07")
    days = read_table(spark, scratch, "availability").withColumn("day", F.to_date("created_at"))
    may_change = {str(r.day) for r in days.where(nights).select("day").distinct().collect()}
    history_jobs.write_imputed_history(spark, scratch)
    after = files()
    for name, stamp in before.items():
        day = name.split("obs_date=")[1][:10]
        assert after.get(name) == stamp or day in may_change
    assert any(after.get(name) == stamp for name, stamp in before.items())


def test_refreshed_history_is_stored_once(spark, scratch):
    stored = read_table(spark, scratch, "availability").count()
    pages = snapshot_jobs.daily_snapshot(spark, scratch).count()
    want = history_jobs.refresh_history(spark, scratch)
    rows = sorted(map(tuple, want.collect()), key=repr)
    new = sum(r[-1] and str(r[7]) == "2024-10-26 12:00:00" for r in rows)
    assert len(rows) == stored + pages + new
    history_jobs.write_refreshed_history(spark, scratch)
    state = lambda: read_history(spark, scratch, "availability").select(*want.columns)
    flags = lambda r: (*r[:-1], bool(r[-1]))
    assert sorted((flags(r) for r in state().collect()), key=repr) == rows
    history_jobs.write_refreshed_history(spark, scratch)
    assert state().count() == len(rows)
    marked = state().where("is_imputed").count()
    history_jobs.write_refreshed_history(spark, scratch, "2024-11-10", "2024-11-11")
    assert state().where("is_imputed").count() > marked


def test_pages_without_images_hide_no_earlier_ones(spark, scratch):
    """Two invented pages of one hotel: the later one shows no image."""
    hotel = read_table(spark, scratch, "hotels").agg(F.min("id")).first()[0]
    caps = spark.read.parquet(os.path.join(scratch, "captures.parquet"))
    shown = "<a data-thumb-url='https://img.test/max300/1.jpg'></a>"
    page = caps.where("kind = 'stay' and run_id like 'daily-%' and body is not null").limit(1)
    two = page.withColumn("booking_id", F.lit(hotel)).select(*caps.columns).crossJoin(
        spark.createDataFrame([(1, shown), (2, "<p>none</p>")], "n int, b string"))
    two = (two.withColumn("capture_id", F.lit(-10) + F.col("n")).withColumn("body", F.col("b"))
           .withColumn("fetched_at", F.expr("timestamp'2030-01-01 00:00:00' + make_interval(0,0,0,n)"))
           .select(*caps.columns))
    sinks.write_snapshot(caps.union(two), scratch, "captures")
    images = lambda df, key: df.where(F.col(key) == hotel).first().images
    want = ["https://img.test/max500/1.jpg"]
    assert images(snapshot_jobs.snapshot_image_updates(spark, scratch), "booking_id") == want
    snapshot_jobs.write_daily_snapshot(spark, scratch, os.path.join(scratch, "out"), "2024-10-05")
    assert images(read_table(spark, scratch, "hotels"), "id") == want


def test_page_records_hold_what_other_jobs_extract(spark, sf001):
    pages = page_jobs.page_records(spark, sf001)
    offers = pages.select("capture_id", "booking_id", F.explode("offers").alias("o")).select(
        "capture_id", "o.row_pos", "booking_id", "o.room_id", "o.room_type", "o.available_rooms", "o.price")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(offers) == rows(page_jobs.extract_offers(spark, sf001))
    links = pages.select("capture_id", F.posexplode("links").alias("pos", "link"))
    assert rows(links) == rows(page_jobs.extract_links(spark, sf001))
    images = pages.where("kind = 'hotel' and status = 'ok'").select("capture_id", "booking_id", "images")
    assert rows(images) == rows(page_jobs.extract_images(spark, sf001).join(
        images.select("capture_id"), "capture_id", "left_semi"))
    assert pages.where("(kind = 'stay') != (offers is not null)").count() == 0
