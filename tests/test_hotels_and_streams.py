"""Link discovery, id assignment, and the snapshot stream across a restart."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from innsight import schemas
from innsight.operators import hotels as HT
from innsight.plans import hotel_jobs, snapshot_jobs
from innsight.sources.tables import read_history, read_table
from innsight.streaming import changes
from innsight.streaming import snapshots as S

from oracle import assert_same, duck


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k")).repartition(5)
    out = HT.number_rows(df, ["k"], F.lit(100)).orderBy("k").collect()
    assert [r.id for r in out] == list(range(101, 601))


def test_discover_links_adds_new_links_once(spark, sf001):
    links = spark.read.parquet(f"{sf001}/links.parquet")
    nxt = hotel_jobs.discover_links(spark, sf001)
    stored = links.count()
    assert nxt.count() >= stored
    assert nxt.select("id").distinct().count() == nxt.count()
    repeated = lambda df: df.groupBy(F.substring("link", 1, 255)).count().where("count > 1").count()
    assert repeated(nxt) == repeated(links)
    new_ids = [r.id for r in nxt.join(links, "id", "left_anti").orderBy("id").collect()]
    top = links.agg(F.max("id")).first()[0]
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))


def test_api_hotels_are_new_and_localized(spark, sf001):
    got = hotel_jobs.discover_api_hotels(spark, sf001).collect()
    assert got and all(".en-gb.html" in r.link for r in got)
    stored = {r.link[:255] for r in spark.read.parquet(f"{sf001}/hotels.parquet").collect() if r.link}
    assert not {r.link[:255] for r in got} & stored
    assert len({r.link[:255] for r in got}) == len(got)


def test_stream_survives_a_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="innsight-stream-test-")
    try:
        src = os.path.join(work, "tables")
        os.makedirs(os.path.join(src, "captures.parquet"))
        table = pq.read_table(f"{sf001}/captures.parquet")
        n = table.num_rows
        cuts = [0, n // 3, 2 * n // 3, n]
        parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(3)]
        # a redelivered batch: the first part again under another file name
        parts.append(table.slice(0, cuts[1]))

        def land(i):
            pq.write_table(parts[i], os.path.join(src, "captures.parquet", f"part-{i}.parquet"))

        land(0)
        land(1)
        for name in ("room_catalog", "availability"):
            shutil.copy(f"{sf001}/{name}.parquet", os.path.join(src, f"{name}.parquet"))
        ckpt = os.path.join(work, "ckpt")
        stored = read_table(spark, src, "availability").count()
        S.start_snapshot_stream(spark, src, ckpt, max_files=1).awaitTermination()
        assert read_table(spark, src, "availability").count() > stored
        # the query stopped; more captures land, and it is started again
        land(2)
        land(3)
        S.start_snapshot_stream(spark, src, ckpt, max_files=2).awaitTermination()
        want = snapshot_jobs.daily_snapshot(spark, sf001)

        def added():
            rows = read_history(spark, src, "availability").where("capture_id is not null")
            return sorted(rows.select(*want.columns).collect(), key=repr)
        assert added() == sorted(want.collect(), key=repr)
        # a lost checkpoint replays everything, and the batch job finds nothing new
        S.start_snapshot_stream(spark, src, os.path.join(work, "other")).awaitTermination()
        snapshot_jobs.add_new_pages(spark, src)
        assert len(added()) == want.count()
        assert read_table(spark, src, "availability").count() == stored + want.count()
    finally:
        shutil.rmtree(work, ignore_errors=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_count_changes_match_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert_same(changes.stream_count_changes(spark, base), duck(base), changes.STREAM_COUNT_CHANGES_SQL)


def test_late_rows_correct_earlier_changes(spark, tmp_path):
    """Counts 5, 5, 3, 4 of one room arrive out of order, some twice, over three runs."""
    out, rows = tmp_path / "availability.parquet", {}
    night, moment = dt.date(2024, 10, 9), lambda i: dt.datetime(2024, 10, i, 8)
    for i, count in enumerate([5, 5, 3, 4], 1):
        rows[i] = (1, 11, "Suite", count, 80, night, night + dt.timedelta(1), moment(i))
    found = []
    for batch in ([1, 4, 4], [3], [2, 1]):
        spark.createDataFrame([rows[i] for i in batch] + [(*rows[1][:1], 0, *rows[1][2:])],
                              schemas.schema("availability")).write.mode("append").parquet(str(out))
        got = changes.stream_count_changes(spark, str(tmp_path), str(tmp_path / "work")).collect()
        found.append(sorted((r.created_at.day, r.previous_at.day, r.change) for r in got))
    assert found == [[(4, 1, -1)], [(3, 1, -2), (4, 3, 1)], [(3, 2, -2), (4, 3, 1)]]
