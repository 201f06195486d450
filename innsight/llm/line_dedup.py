"""Drop lines that a site repeats over a large share of its pages.

Native column expressions only. Copies of a page count as one page, so that a
page published many times does not turn its own text into boilerplate. Each
different page counts once for each of its lines; the counts are summed before
they are shuffled, so that a site with a third of all pages needs no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.storage import stored

# Boilerplate often stands on only a tenth of a site's pages, so the limit lies well below.
MAX_RATIO = 0.05
# Every line of a site's only page stands on all its pages; two pages can share one by chance.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _mark(line: Column) -> Column:
    """What makes two lines equal: their text without white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\f")))


def site_boilerplate(docs: DataFrame, site: Column, max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and ``boilerplate``: the lines that more than ``max_ratio`` of
    the site's different pages hold, as 64-bit hashes.

    Pages with the same lines in the same order are copies and count as one. A
    line has to stand on ``min_pages`` pages at least. A site has no more such
    lines than its pages have on average, divided by ``max_ratio``.
    """
    marks = F.array_remove(F.array_distinct(F.transform(_lines(F.col("text")), _mark)),
                           F.xxhash64(F.lit("")))
    pages = docs.select(site.alias("site"), marks.alias("marks")).distinct()
    totals = pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    counts = (pages.select("site", F.explode("marks").alias("mark"))
              .groupBy("site", "mark").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    return (counts.join(totals, counts["site"].eqNullSafe(totals["site"]))
            .where(F.col("n") > F.col("n_pages") * max_ratio)
            .groupBy(counts["site"]).agg(F.collect_list("mark").alias("boilerplate")))


def without_boilerplate(docs: DataFrame, site: Column | None = None, max_ratio: float = MAX_RATIO,
                        min_pages: int = MIN_PAGES) -> DataFrame:
    """Every row of ``docs`` with boilerplate lines cut from ``text``.

    Adds ``n_lines`` and ``n_dropped``, in place of columns of those names.
    ``site`` defaults to the column ``source``; rows without one form a site of
    their own. Blank lines stay, NULL texts stay NULL, and a text of nothing but
    boilerplate becomes empty. Copies of a page lose the same lines.
    """
    site = F.col("source") if site is None else site
    docs = docs.drop("n_lines", "n_dropped")
    found = stored(site_boilerplate(docs, site, max_ratio, min_pages), "boilerplate")
    own = docs.columns
    rows = docs.select(F.struct("*").alias("row"), "text", site.alias("of"))
    rows = rows.join(found, rows["of"].eqNullSafe(found["site"]), "left")
    # A site without boilerplate has no row in ``found``.
    kept = F.when(F.col("boilerplate").isNull(), _lines(F.col("text"))).otherwise(
        F.filter(_lines(F.col("text")), lambda x: ~F.array_contains("boilerplate", _mark(x))))
    rows = (rows.withColumn("kept", kept)
            .withColumn("n_lines", F.when(F.col("text").isNull(), 0)
                        .otherwise(F.size(_lines(F.col("text")))).cast("long"))
            .withColumn("n_dropped", F.when(F.col("text").isNull(), 0)
                        .otherwise(F.col("n_lines") - F.size("kept")).cast("long"))
            .withColumn("text", F.when(F.col("n_dropped") > 0, F.array_join("kept", "\n"))
                        .otherwise(F.col("text"))))
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in own],
                       "n_lines", "n_dropped")
