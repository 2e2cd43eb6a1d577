"""Boilerplate lines: those that stand on a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a site's pages above which a line is boilerplate, and the fewest such pages.
RATIO = 0.01
PAGES = 5


def _line_hash(line: Column) -> Column:
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def boilerplate(docs: DataFrame, site: str = "source", ratio: float = RATIO, pages: int = PAGES) -> DataFrame:
    """Hashes of each site's boilerplate lines, as (site, lines).

    Pages of a site with equal texts count once, so that many copies of a page
    don't make boilerplate of it.  A site has at most 1 / ratio times as many
    boilerplate lines as an average page of it has lines.
    """
    texts = docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), "text")
    totals = texts.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    # First distinct by page, then counted: a line of very many pages is spread over all tasks.
    counts = (texts.select("site", "page", F.explode(F.array_compact(F.array_distinct(
                  F.transform(_lines(F.col("text")), _line_hash)))).alias("line"))
              .distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= pages))
    return (counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
            .where(F.col("n") > ratio * F.col("total"))
            .groupBy("c.site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: str = "source", **how) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``.

    Lines are compared without blanks at their ends; empty lines stay.  Documents
    without a site form a site of their own.  No row is dropped: a text of
    nothing but boilerplate becomes empty, and null stays null.
    """
    found = boilerplate(docs, site, **how)
    rows = docs.select(F.struct("*").alias("doc")).join(found, F.col(f"doc.{site}").eqNullSafe(F.col("site")), "left")
    left = F.array_join(F.filter(_lines(F.col("doc.text")), lambda line: ~F.coalesce(
        F.array_contains("lines", _line_hash(line)), F.lit(False))), "\n")
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).when(F.col("doc.text").isNotNull(), left)
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
