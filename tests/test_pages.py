"""Render pages, parse them with the Spark jobs and compare with the source values."""

import re
import time

import pytest

from innsight.operators import extract, pages
from innsight.operators.html_tree import parse_html
from innsight.plans import page_jobs, snapshot_jobs
from innsight.sources.tables import read_captures

from pagekit import (ALERT, EMPTY, MIN_STAY_ALERT, MIN_STAY_HEADER, NOT_BOOKABLE, OFFER_PAGE,
                     PROFILE, SEARCH, TRUNCATED, capture, captures_df, offer_row, offers_page)


def parsed(spark, rows):
    return pages.parsed_unique(captures_df(spark, rows))


def test_offer_page_gives_one_offer_and_two_rates(spark):
    p = parsed(spark, [capture(1, OFFER_PAGE)])
    offers = extract.extract_offers(p).collect()
    assert [(o.room_id, o.room_type, o.available_rooms, o.price) for o in offers] == [
        (101, "Double Room", 3, 1250)]
    rates = extract.extract_rate_plans(p).orderBy("row_pos").collect()
    assert [(r.title, r.max_people, str(r.prices), r.max_available_rooms) for r in rates] == [
        ("Double Room", 2, "1250.00", 3), ("Double Room", 1, "990.00", 1)]
    assert str(rates[0].checkin) == "2024-10-01" and str(rates[0].checkout) == "2024-10-02"


def test_rendered_offers_round_trip(spark):
    source = [(11, "Suite", 2, "1,234.50"), (None, "Twin Room", 0, "99"), (12, "Suite", 5, "7")]
    body = offers_page([offer_row(*s) for s in source])
    got = extract.extract_offers(parsed(spark, [capture(1, body)])).orderBy("row_pos").collect()
    assert [(g.room_id, g.room_type, g.available_rooms, g.price) for g in got] == [
        (11, "Suite", 2, 123450), (None, "Twin Room", 0, 99), (12, "Suite", 5, 7)]


def test_statuses(spark):
    rows = [capture(1, OFFER_PAGE), capture(2, NOT_BOOKABLE), capture(3, MIN_STAY_ALERT),
            capture(4, MIN_STAY_HEADER), capture(5, ALERT), capture(6, EMPTY),
            capture(7, None, fetch_error="timeout"), capture(8, TRUNCATED),
            capture(8, TRUNCATED)]
    got = {r.capture_id: r for r in extract.classify_pages(parsed(spark, rows)).collect()}
    assert len(got) == 8
    assert {k: v.status for k, v in got.items()} == {
        1: "offers", 2: "not_bookable", 3: "min_stay", 4: "min_stay", 5: "alert", 6: "empty",
        7: "failed", 8: "offers"}
    assert (got[3].alert_nights, got[3].header_nights, got[3].min_nights) == (3, None, 3)
    assert (got[4].alert_nights, got[4].header_nights, got[4].min_nights) == (None, 2, 2)
    assert got[1].header_nights == 1 and got[1].min_nights is None


def test_truncated_row_is_an_offer_without_fields(spark):
    got = extract.extract_offers(parsed(spark, [capture(8, TRUNCATED)])).collect()
    assert [(g.room_id, g.room_type, g.available_rooms, g.price) for g in got] == [
        (None, None, 0, None)]


def test_links(spark):
    got = extract.extract_links(parsed(spark, [capture(5, SEARCH, kind="search", booking_id=None,
                                                       checkin=None)])).orderBy("pos").collect()
    assert [(g.pos, g.link) for g in got] == [
        (0, "https://stay.test/h/a.html"), (1, "https://stay.test/h/b.html#top"), (2, None),
        (3, "https://stay.test/h/a.html")]


def test_images_and_profile(spark):
    p = parsed(spark, [capture(9, PROFILE, kind="hotel", booking_id=7, checkin=None)])
    gallery = extract.extract_images(p, "gallery").first().images
    assert gallery == ["https://img.stay.test/xdata/images/hotel/max500/1.jpg",
                       "https://img.stay.test/xdata/images/hotel/max500/3.jpg"]
    grid = extract.extract_images(p, "thumbs_grid").first().images
    assert grid == ["https://img.stay.test/xdata/images/hotel/max500/t1.jpg",
                    "https://img.stay.test/g/max500/g1.jpg"]
    prof = extract.profiles(p).first()
    assert prof.title == "\n  Sunny Place  "
    assert prof.description == "A quiet place."
    assert (prof.star, prof.city, prof.country) == (3, "Nusa Dua", "Indonesia")
    assert prof.location == "-8.1,115.2" and prof.score == "Scored 8.6"
    assert prof.type == "Bed and breakfasts" and prof.review_count == 1204
    assert prof.parse_error is None


def test_profile_without_address_is_skipped(spark):
    body = PROFILE.replace('class="a53cbfa6de f17adf7576"', 'class="other"')
    prof = extract.profiles(parsed(spark, [capture(9, body, kind="hotel", checkin=None)])).first()
    assert prof.parse_error == "missing address"


def test_tree_handles_unclosed_and_void_tags():
    root = parse_html("<div><p>a<br>b<img src=x><span>c</div><tr><td>1<td>2</tr>")
    div = root.elements()[0]
    assert div.text() == "abc"
    tds = [n for n in root.iter() if n.tag == "td"]
    assert [t.text() for t in tds] == ["1", "2"] and tds[1].parent.tag == "tr"


def test_results_do_not_depend_on_partitioning(spark):
    rows = [capture(i, offers_page([offer_row(i, "Room", i % 4, "10")])) for i in range(1, 40)]
    a = extract.extract_offers(parsed(spark, rows)).orderBy("capture_id").collect()
    b = extract.extract_offers(pages.parsed_unique(captures_df(spark, rows).repartition(7))) \
        .orderBy("capture_id").collect()
    assert a == b and len(a) == 39


def test_bad_captures_reasons(spark):
    from innsight.sources.tables import load_captures

    rows = [capture(1, OFFER_PAGE), capture(1, OFFER_PAGE),
            capture(2, OFFER_PAGE, kind="weird"),
            capture(3, OFFER_PAGE, booking_id=None),
            capture(4, OFFER_PAGE, checkin=None),
            capture(5, OFFER_PAGE, nights=0),
            capture(6, None),
            capture(7, None, fetch_error="timeout")]
    good, bad = load_captures(captures_df(spark, rows))
    assert sorted(r.capture_id for r in good.collect()) == [1, 7]
    reasons = {r.capture_id: r.reason for r in bad.collect()}
    assert reasons == {2: "unknown kind", 3: "missing hotel id", 4: "missing stay dates",
                       5: "checkout not after checkin", 6: "no body and no fetch error"}


def test_an_apostrophe_in_a_plain_value_hides_nothing(spark):
    row = offer_row(11, "Suite", 2, "80").replace("<tr", "<tr title=Kid's", 1)
    body = offers_page([row, offer_row(12, "Villa", 1, "90"), offer_row(13, "Den's", 1, "70")])
    got = extract.extract_offers(parsed(spark, [capture(1, body)])).orderBy("row_pos").collect()
    assert [(g.room_id, g.room_type) for g in got] == [(11, "Suite"), (12, "Villa"), (13, "Den's")]
    tag = parse_html("""<a x=it's y = 'a>b' z="c'd" data-w=1"2 q="open>text</a>""").kids[0]
    assert tag.attrs == {"x": "it's", "y": "a>b", "z": "c'd", "data-w": '1"2', "q": '"open'}


def test_mixed_unclosed_tags_take_linear_time():
    """A megabyte of invented, never closed markup."""
    start = time.process_time()
    for part in ("<div>", "<tr>", "<div><tr>", "<table><div><td>", "<select><option><div>"):
        parse_html("<div>" * 100_000 + part * (500_000 // len(part)))
    assert time.process_time() - start < 30


def test_wanted_pages_alone_are_parsed(spark, sf001):
    caps = read_captures(spark, sf001, kinds=("stay",))
    every = extract.classify_pages(pages.parsed_unique(caps))
    some = extract.classify_pages(pages.parsed_unique(caps, caps.where("capture_id % 7 = 0")))
    want = every.where("capture_id % 7 = 0").collect()
    assert sorted(some.collect(), key=repr) == sorted(want, key=repr)
    assert len(want) == len({r.capture_id for r in want}) > 0


def test_a_failing_page_keeps_its_record(monkeypatch):
    from innsight.operators import pages as P

    def boom(kind, body, with_rows=True):
        raise ValueError("made-up failure for the test")

    monkeypatch.setattr(P, "parse_page", boom)
    rec = P._safe_parse("stay", "<html></html>")
    assert rec["has_body"] and rec["read_error"].startswith("ValueError")


# Made up: markup as damaged or careless as captured pages can be.
OFFER = ("<tr><td rowspan='1'><a class='hprt-roomtype-link' data-room-id='{0}'></a>"
         "<span class='hprt-roomtype-icon-link'>Room {0}</span>")


def _rows(body):
    from innsight.operators.pages import parse_page

    return [r["room_id"] for r in parse_page("stay", body)["rows"]]


def test_scripts_do_not_swallow_the_page():
    table = f"<table id='hprt-table'><tbody>{OFFER.format(1)}</td></tr>{OFFER.format(2)}</td></tr></tbody></table>"
    assert _rows("<script>if (a <b) { s = 'it' + \"'\" }</script>" + table) == ["1", "2"]


def test_rows_without_end_tags():
    body = f"<table id='hprt-table'><thead><tr><th>x<tbody>{OFFER.format(1)}{OFFER.format(2)}</table>"
    assert _rows(body) == ["1", "2"]


def test_damaged_pages_take_time_in_proportion():
    import time

    from innsight.operators.html_tree import parse_html

    start = time.time()
    for part in ("<a b='", "<", "<!", "</x ", '<a "', "<td>", "<b></i>"):
        parse_html(part * (1_000_000 // len(part)))
    assert time.time() - start < 30


def test_unreadable_pages_are_reported_and_sell_nothing_out(spark, sf001, monkeypatch):
    from innsight.operators import pages
    from innsight.plans import page_jobs, snapshot_jobs

    def fail(*_):
        raise ValueError("made to fail")
    monkeypatch.setattr(pages, "parse_page", fail)
    assert page_jobs.unreadable_pages(spark, sf001).count() > 0
    assert snapshot_jobs.daily_snapshot(spark, sf001).count() == 0


@pytest.mark.parametrize("body", [
    "a<!-- b -->c<p>d</q>e<b>f</b>g</p><br/>h<i/>j",
    "<form><table id=x><thead><tr><th>1<th>2<td>3<tbody><tr><td>4</form>5<tr><td>6</table>7",
    "<a href='x' title=\"b>c\">1</a><select><option value=1>1<option value=2>2</select>&amp;<P CLASS=y>z",
    "a</p>b<i>c</i></b>d<td>e</td></td>f</i>", "a\0b<p>c\0p>d</p>", "<option>1</option><td>2</td>3<b/>4</b>",
    "<script>a<b</script><p>a < b</p>", "<p title=it's>a</p><p title='>'>b</p>", "<!DOCTYPE html>x", "", "x"])
def test_lists_of_a_page_equal_its_tree(body):
    from innsight.operators import html_tree as H

    def fields(page):
        return page.tags, page.attrs, page.parents, page.texts, page.owners, page.before

    page, tree = H.read_page(body), H._listed(H.parse_html(body))
    assert fields(page) == fields(tree)
    assert page.ends == tree.ends
    below = [[n for n in range(len(page.tags)) if of in _above(page, n)] for of in range(len(page.tags))]
    assert [list(range(of + 1, end)) for of, end in enumerate(page.ends)] == below


def test_equal_elements_are_read_once(monkeypatch):
    from innsight.operators import html_tree as H

    read, plain = [], H._plain_piece
    monkeypatch.setattr(H, "_PIECE_CACHE", {})
    monkeypatch.setattr(H, "_plain_piece", lambda piece: read.append(piece) or plain(piece))
    body = "<ul>" + "<li>made up</li>" * 500 + "</ul>"
    page, tree = H.read_page(body), H._listed(H.parse_html(body))
    assert (page.tags, page.ends, page.texts, page.owners) == (tree.tags, tree.ends, tree.texts, tree.owners)
    assert len(read) == 3  # the list, an entry, and the last entry with the end of the list


def _above(page, element):
    while (element := page.parents[element]) >= 0:
        yield element


def test_few_pages_are_held_at_once(spark):
    import pyarrow as pa

    from innsight.operators import pages

    batch = pa.record_batch({"kind": ["stay"] * 1000, "body": ["<p></p>"] * 1000})
    out = list(pages._parse_batches([batch], pa.schema([("kind", pa.string()), ("n_rows", pa.int32())])))
    assert sum(b.num_rows for b in out) == 1000 and max(b.num_rows for b in out) <= pages.PAGES_AT_ONCE


def test_workers_get_few_bytes_of_pages_at_once(spark, monkeypatch):
    import pyarrow as pa

    from innsight import schemas
    from innsight.operators import pages

    def sizes(batches, out_schema, *_):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"n_rows": batch.nbytes}], out_schema)
    monkeypatch.setattr(pages, "_parse_batches", sizes)
    empty = {f.name: f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.schema("captures")}
    captures = spark.range(0, 400, 1, 1).selectExpr(*(empty | {"body": "repeat('x', 100000) AS body"}).values())
    got = [row.n_rows for row in pages.parse_captures(captures).collect()]
    assert sum(got) >= 400 * 100_000
    assert max(got) < 2 * pages.BATCH_BYTES
