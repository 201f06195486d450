"""Small invented pages and capture rows for the page-extraction tests.

All hosts, hotels, rooms and prices below are made up for the tests.
"""

import datetime as dt

from innsight import schemas

OFFER_PAGE = """<html><body><form><table id="hprt-table">
<thead><tr><th>Room</th><th>Guests</th><th>Price for 1 night</th><th>Select</th></tr></thead>
<tbody>
  <tr>
    <td rowspan="2"><a class="hprt-roomtype-link" data-room-id="101">
      <span class="hprt-roomtype-icon-link"> Double Room </span></a></td>
    <td><span class="bui-u-sr-only">Max. people: 2</span></td>
    <td><div><div><div><div></div><div><div>
      <span class="prco-valign-middle-helper">US$1,250</span>
    </div></div></div></div></div></td>
    <td><select class="hprt-nos-select js-hprt-nos-select">
      <option value="0">0</option><option value="3">3</option></select></td>
  </tr>
  <tr>
    <td><span class="bui-u-sr-only">Max. people: 1</span></td>
    <td><span class="prco-valign-middle-helper">US$990</span></td>
    <td><select class="hprt-nos-select js-hprt-nos-select">
      <option value="0">0</option><option value="1">1</option></select></td>
  </tr>
</tbody></table></form></body></html>"""


def offer_row(room_id, name, count, price, rowspan=1):
    rid = "" if room_id is None else f' data-room-id="{room_id}"'
    opts = "".join(f'<option value="{i}">{i}</option>' for i in range(count + 1))
    return (f'<tr><td rowspan="{rowspan}"><a class="hprt-roomtype-link"{rid}>'
            f'<span class="hprt-roomtype-icon-link">\n {name} </span></a></td>'
            f'<td><span class="bui-u-sr-only">Max. people: 2</span></td>'
            f'<td><div><div><div><div></div><div><div>'
            f'<span class="prco-valign-middle-helper">US${price}</span></div></div></div></div></div></td>'
            f'<td><select class="hprt-nos-select js-hprt-nos-select">{opts}</select></td></tr>')


def offers_page(rows, nights=1):
    return ('<html><body><form><table id="hprt-table"><thead><tr><th>Room</th><th>Guests</th>'
            f'<th>Price for {nights} night</th></tr></thead><tbody>' + "".join(rows)
            + '</tbody></table></form></body></html>')


NOT_BOOKABLE = '<html><body><p class="error" rel="this_hotel_is_not_bookable">Closed</p></body></html>'
MIN_STAY_ALERT = ('<html><body><span class="bui-alert__title">There is a minimum length of stay '
                  'of 3 nights</span></body></html>')
MIN_STAY_HEADER = ('<html><body><form><table><thead><tr><th>Room</th><th>Guests</th>'
                   '<th>Price for 2 nights</th></tr></thead></table></form></body></html>')
ALERT = '<html><body><span class="bui-alert__title">No availability</span></body></html>'
EMPTY = "<html></html>"
TRUNCATED = '<html><body><table id="hprt-table"><tbody><tr><td rowspan="2"><a class="hprt-roomtype-link"'

PROFILE = """<html><body><div class="bui-breadcrumb__text"><a class="bui_breadcrumb__link">Home</a>
<a class="bui_breadcrumb__link">Land</a><a class="bui_breadcrumb__link">All Bed and Breakfasts</a></div>
<h2 class="d2fee87262 pp-header__title">
  Sunny Place  </h2>
<span data-testid="rating-stars"><span></span><span></span><span></span></span>
<div class="a53cbfa6de f17adf7576"> 1 Beach Rd, Block B, 80361 Nusa Dua, Indonesia </div>
<a data-atlas-latlng="-8.1,115.2">map</a><a data-atlas-latlng="0,0">other</a>
<div class="a3b8729ab1 d86cee9b25">Scored 8.6</div>
<div id="js--hp-gallery-scorecard"><a><div><div><div><div></div><div><div></div>
<div>Superb 1,204 reviews</div></div></div></div></div></a></div>
<p class="a53cbfa6de b3efd73f69">  A quiet place.  </p>
<picture><img src="https://img.stay.test/xdata/images/hotel/max1024x768/1.jpg"></picture>
<picture><img src="https://other.test/x/max300/2.jpg"></picture>
<picture><img src="https://img.stay.test/xdata/images/hotel/max300/3.jpg"></picture>
<a data-thumb-url="https://img.stay.test/xdata/images/hotel/max300/t1.jpg"></a>
<a class="bh-photo-grid-item bh-photo-grid-thumb"><img src="https://img.stay.test/g/max300/g1.jpg"></a>
</body></html>"""

SEARCH = """<html><body>
<a data-testid="title-link" href="https://stay.test/h/a.html?aid=1#top">A</a>
<a data-testid="title-link" href="https://stay.test/h/b.html#top">B</a>
<a data-testid="title-link">no href</a>
<a href="https://stay.test/h/ignored.html">x</a>
<a data-testid="title-link" href="https://stay.test/h/a.html?aid=2">A again</a>
</body></html>"""

T0 = dt.datetime(2024, 10, 1, 8, 0, 0)


def capture(capture_id, body, kind="stay", booking_id=1, run_id="daily-2024-10-01-s1",
            checkin=dt.date(2024, 10, 1), nights=1, probe_idx=0, fetched_at=None,
            fetch_error=None, link="https://stay.test/h/x.html"):
    checkout = checkin + dt.timedelta(days=nights) if checkin else None
    url = (f"{link}?checkin={checkin}&checkout={checkout}" if checkin else link)
    return (capture_id, run_id, kind, booking_id, link, url, checkin, checkout, probe_idx,
            fetched_at or T0 + dt.timedelta(seconds=capture_id), fetch_error, body)


def captures_df(spark, rows):
    return spark.createDataFrame(rows, schemas.schema("captures"))
