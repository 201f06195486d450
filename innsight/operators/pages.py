"""One parse per captured page, run as an Arrow-batched ``mapInArrow`` task.

The HTML of a page is read once into a small element tree and every field
any job needs is pulled out as raw strings: the offer-table rows, status
hints, image lists, result links and profile fields. Cleaning and typing of
those strings happens afterwards in native Spark expressions, so the Python
part stays a thin per-page helper while joins, aggregation and windows run
on the JVM. The body column never leaves this step; downstream plans carry
only the small parsed record.
"""

from __future__ import annotations

import sys
from bisect import bisect
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innsight.operators.html_tree import Page, read_page

PASS_THROUGH = ["capture_id", "run_id", "kind", "booking_id", "link", "url", "checkin",
                "checkout", "probe_idx", "fetched_at", "fetch_error"]

PARSED_DDL = (
    "has_body BOOLEAN, "
    "rows ARRAY<STRUCT<row_pos: INT, rowspan: STRING, room_id: STRING, room_name: STRING, "
    "count: STRING, price_text: STRING, guests_text: STRING, rate_price_text: STRING>>, "
    "not_bookable BOOLEAN, header_text STRING, alert_text STRING, "
    "thumbs ARRAY<STRING>, grid ARRAY<STRING>, gallery ARRAY<STRING>, hrefs ARRAY<STRING>, "
    "title STRING, description STRING, address STRING, location STRING, score STRING, "
    "crumb3 STRING, review_text STRING, stars INT, n_rows INT, read_error STRING"
)

HTML_KINDS = ("search", "hotel", "stay")

# Relative path of the price span inside the third cell of an offer row.
PRICE_PATH = [("div", None), ("div", None), ("div", 1), ("div", 2),
              ("div", None), ("span", None)]
# Relative path of the review text under the score card.
REVIEW_PATH = [("a", None), ("div", None), ("div", None), ("div", None), ("div", 2),
               ("div", 2)]


def _first_text_of(page: Page, elements) -> str | None:
    """First direct text across the elements, in order."""
    return next((t for n in elements for t in page.own_texts(n)), None)


def _offer_row(page: Page, tr: int, row_pos: int, named: list[int]) -> dict:
    """Raw fields of one offer-table row, read in a single pass over its elements
    with a class; ``named`` lists those of the page."""
    tags, attrs = page.tags, page.attrs
    link = span = select = guests = rate_price = None
    cells = page.children(tr, "td")
    rowspan = next((attrs[td]["rowspan"] for td in cells if "rowspan" in attrs[td]), None)
    for n in named[bisect(named, tr):bisect(named, page.ends[tr] - 1)]:
        cls, tag = attrs[n]["class"], tags[n]
        if tag == "a":
            if link is None and cls == "hprt-roomtype-link":
                link = n
        elif tag == "span":
            if span is None and "hprt-roomtype-icon-link" in cls:
                span = n
            if guests is None and cls == "bui-u-sr-only":
                guests = n
            if rate_price is None and cls == "prco-valign-middle-helper":
                rate_price = n
        elif tag == "select" and select is None and cls == "hprt-nos-select js-hprt-nos-select":
            select = n
    count = None
    if select is not None:
        last = next((n for n in range(page.ends[select] - 1, select, -1) if tags[n] == "option"), None)
        if last is not None:
            count = attrs[last].get("value")
    price_nodes = page.child_path(cells[2], PRICE_PATH) if len(cells) > 2 else None
    return {"row_pos": row_pos, "rowspan": rowspan,
            "room_id": None if link is None else attrs[link].get("data-room-id"),
            "room_name": None if span is None else "".join(page.own_texts(span)),
            "count": count,
            "price_text": page.text(price_nodes[0]) if price_nodes else None,
            "guests_text": None if guests is None else page.text(guests),
            "rate_price_text": None if rate_price is None else page.text(rate_price)}


def _in_form(page: Page, element: int) -> bool:
    while element >= 0 and page.tags[element] != "form":
        element = page.parents[element]
    return element >= 0


def _header_text(page: Page) -> str | None:
    for thead in page.named("thead"):
        for row in [thead, *page.children(thead, "tr")]:
            ths = page.children(row, "th")
            if len(ths) >= 3 and _in_form(page, thead):
                return page.text(ths[2])
    return None


def parse_page(kind: str | None, body: str | None, with_rows: bool = True) -> dict:
    """Every raw field of one page; unknown or JSON kinds give an empty record.

    ``n_rows`` counts the offer-table rows; with ``with_rows`` False their
    fields are not read (jobs that only need a page's status or images).
    """
    rec: dict = {"has_body": body is not None}
    if body is None or kind not in HTML_KINDS:
        return rec
    page = read_page(body)
    tags, attrs = page.tags, page.attrs
    anchors = page.named("a")

    def classed(elements, *names):
        return [n for n in elements if names[0] in attrs[n].get("class", "") and page.has_classes(n, *names)]

    if kind == "search":
        rec["hrefs"] = [attrs[a].get("href") for a in anchors
                        if attrs[a].get("data-testid") == "title-link"]
        return rec
    rec["thumbs"] = [attrs[a]["data-thumb-url"] for a in anchors if "data-thumb-url" in attrs[a]]
    rec["grid"] = [attrs[img]["src"]
                   for a in classed(anchors, "bh-photo-grid-item", "bh-photo-grid-thumb")
                   for img in page.children(a, "img") if "src" in attrs[img]]
    rec["gallery"] = [attrs[img]["src"]
                      for pic in page.named("picture")
                      for img in page.children(pic, "img") if "src" in attrs[img]]
    marked = [n for n, values in enumerate(attrs) if values]
    if kind == "stay":
        trs = [tr for table in marked if attrs[table].get("id") == "hprt-table"
               for tr in page.child_path(table, [("tbody", None), ("tr", None)])]
        rec["n_rows"] = len(trs)
        if with_rows:
            named = [n for n in marked if "class" in attrs[n]]
            rec["rows"] = [_offer_row(page, tr, i, named) for i, tr in enumerate(trs)]
        rec["not_bookable"] = any(attrs[n].get("rel") == "this_hotel_is_not_bookable"
                                  and page.has_classes(n, "error") for n in page.named("p"))
        rec["header_text"] = _header_text(page)
        rec["alert_text"] = _first_text_of(page, classed(marked, "bui-alert__title"))
        return rec
    # profile page
    divs = [n for n in marked if tags[n] == "div"]
    rec["title"] = _first_text_of(page, classed(marked, "d2fee87262", "pp-header__title"))
    rec["description"] = _first_text_of(page, classed(marked, "a53cbfa6de", "b3efd73f69"))
    rec["address"] = _first_text_of(page, classed(divs, "a53cbfa6de", "f17adf7576"))
    rec["score"] = _first_text_of(page, classed(divs, "a3b8729ab1", "d86cee9b25"))
    rec["stars"] = sum(len(page.children(n, "span")) for n in marked
                       if tags[n] == "span" and attrs[n].get("data-testid") == "rating-stars")
    rec["location"] = next((attrs[a]["data-atlas-latlng"] for a in anchors
                            if "data-atlas-latlng" in attrs[a]), None)
    links = {a: None for holder in classed(marked, "bui-breadcrumb__text")
             for a in classed(range(holder + 1, page.ends[holder]), "bui_breadcrumb__link") if tags[a] == "a"}
    crumbs = [text for a in links for text in page.own_texts(a)]
    rec["crumb3"] = crumbs[2] if len(crumbs) >= 3 else None
    rec["review_text"] = next(
        (text for card in marked if attrs[card].get("id") == "js--hp-gallery-scorecard"
         for text in [_first_text_of(page, page.child_path(card, REVIEW_PATH))] if text is not None), None)
    return rec


def _safe_parse(kind, body, with_rows: bool = True) -> dict:
    """``parse_page`` that turns an unexpected failure into a ``read_error``
    on the page's record instead of failing the whole task."""
    try:
        return parse_page(kind, body, with_rows)
    except Exception as exc:  # one bad page must not stop the batch
        return {"has_body": body is not None, "read_error": f"{type(exc).__name__}: {exc}"}


# Page records held as Python objects at once, however many pages come in one batch.
PAGES_AT_ONCE = 128
# Bytes of pages that Spark hands to a Python worker at once. A worker holds a few such
# batches, so this bounds its memory however long the log of captures is.
BATCH_BYTES = 4 << 20


def _parse_batches(batches, out_schema: pa.Schema, marks=None, with_rows: bool = True):
    """Parse the pages of the batches, with ``marks`` only those that it marks."""
    names = [f.name for f in out_schema]
    for batch in (part for whole in batches for part in _parts(whole)):
        if marks is not None:
            places = batch.column("mark").to_numpy()
            batch = batch.filter(pa.array((marks.value[places >> 5] >> (places & 31) & 1) == 1))
        parsed = [_safe_parse(kind.as_py(), body.as_py(), with_rows)
                  for kind, body in zip(batch.column("kind"), batch.column("body"))]
        arrays = []
        for field in out_schema:
            if field.name in batch.schema.names and field.name != "body":
                arrays.append(batch.column(field.name))
            else:
                arrays.append(pa.array([p.get(field.name) for p in parsed], type=field.type))
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _parts(batch: pa.RecordBatch):
    return (batch.slice(at, PAGES_AT_ONCE) for at in range(0, batch.num_rows, PAGES_AT_ONCE))


def _ship_package() -> None:
    """Send this package's code with the task so workers need no install."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["innsight"])


# Places for the marks of wanted pages: 8 MB, whatever the number of pages.
MARKS = 1 << 26


def _mark() -> Column:
    return F.pmod(F.xxhash64("capture_id"), F.lit(MARKS)).cast("int")


def _marks(wanted: DataFrame) -> np.ndarray:
    """A bit at the place of each wanted capture_id, 32 to a number.

    Other pages may share a place; marks save work but decide nothing.
    """
    bits = (wanted.select(_mark().alias("m"))
            .groupBy(F.shiftright("m", 5).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, m & 31)")).alias("bits")).toArrow())
    found = np.zeros(MARKS >> 5, np.uint32)
    found[bits.column("at").to_numpy()] = bits.column("bits").to_numpy().astype(np.uint32)
    return found


def _dealt(captures: DataFrame) -> DataFrame:
    """The same captures, read by at least two tasks per core.

    A log in few large files would leave most cores idle while pages are parsed.
    Such files are read by several tasks, each of which takes its share of the rows;
    no page body travels. A large log has enough files and is read as it is.
    """
    splits = captures.rdd.getNumPartitions()
    readers = -(-2 * captures.sparkSession.sparkContext.defaultParallelism // max(splits, 1))
    if readers < 2:
        return captures
    row = F.col("_metadata.row_index")
    try:
        return reduce(DataFrame.union, [captures.where(row % readers == i).select(*captures.columns)
                                        for i in range(readers)])
    except AnalysisException:  # not read from files
        return captures


def parse_captures(captures: DataFrame, marks=None, with_rows: bool = True) -> DataFrame:
    """Parsed record per capture row: pass-through columns plus raw fields.

    Filter ``captures`` (kind, run) before calling, so that the scan prunes
    rows and only the needed bodies reach Python.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    _ship_package()
    captures.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    src = captures.select(*PASS_THROUGH, "body", *[_mark().alias("mark")] * (marks is not None))
    out_struct = StructType(captures.select(*PASS_THROUGH).schema.fields
                            + StructType.fromDDL(PARSED_DDL).fields)
    arrow_schema = to_arrow_schema(out_struct, timestamp_utc=True)

    def run(batches):
        return _parse_batches(batches, arrow_schema, marks, with_rows)

    return src.mapInArrow(run, out_struct)


def parsed_unique(captures: DataFrame, wanted: DataFrame | None = None,
                  with_rows: bool = True) -> DataFrame:
    """Parsed pages with one row per capture_id, of all captures or the ``wanted`` ids.

    Pages are parsed where they are read. What is joined or dropped afterwards are
    the small parsed records: redelivered captures are identical rows, of which any
    one stays.
    """
    marks = None
    if wanted is not None:
        marks = captures.sparkSession.sparkContext.broadcast(_marks(wanted))
    records = parse_captures(_dealt(captures), marks, with_rows)
    if wanted is not None:
        records = records.join(wanted.select("capture_id").distinct(), "capture_id", "left_semi")
    return records.dropDuplicates(["capture_id"])
