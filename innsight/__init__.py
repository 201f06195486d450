"""innsight: hotel listings and room availability as Spark jobs.

The library turns captured web pages and API responses into hotel, room and
availability tables, builds the request tables an external fetcher needs, keeps
a room catalog in step with what the pages show, and derives statistics,
imputed days and occupancy from the availability history.

Layout:

* ``sources``   reading tables with declared schemas, captured pages, JSON
                API bodies; writing snapshots, appends and text exports.
* ``functions`` native ``Column`` expressions: text, URL, price, calendar and
                estimate helpers.
* ``operators`` DataFrame -> DataFrame building blocks (page extraction,
                sweeps, history, catalog and hotel maintenance, requests).
* ``plans``     end-to-end jobs over a folder of tables, one function each.
* ``streaming`` the daily snapshot as a restartable Structured Streaming job.
"""

__all__ = ["session"]
