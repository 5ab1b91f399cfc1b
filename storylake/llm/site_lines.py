"""Removing a site's boilerplate: lines that stand on a large part of its pages.

A line's share is the number of the site's pages that have it, divided by all pages of the site. Lines with
a share over ``RATIO`` go, on every page of the site. A line has to stand on ``LEAST_PAGES`` pages at
least: what a single page has is its own text, though on a site of up to three pages its share is over ``RATIO``.

Lines are counted by site and hash with partial counts before the shuffle, so a site with any share of all
pages is no hot group. What a site loses is a short list: a page's mean number of lines divided by ``RATIO`` at most.

Null HTML has no lines. Pages without a host are one site. Repeated rows count as pages of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from storylake.llm.url_filter import url_host_path
from storylake.session import read_table

RATIO = 0.3
LEAST_PAGES = 2
UNSEEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
LINE_ENDS = r"(?i)</?(address|article|aside|blockquote|body|br|div|footer|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """The visible lines of a page: text between block elements, without tags, empty lines left out."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, "")
    text = F.regexp_replace(F.regexp_replace(text, LINE_ENDS, "\n"), "<[^>]*>", "")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def without_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` (host, lines, ...) with kept_lines. A column of that name is replaced."""
    pages = pages.drop("kept_lines")
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    counts = (pages.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("line_pages")).where(F.col("line_pages") >= least_pages))
    frequent = (counts.join(totals, "host").where(F.col("line_pages") > ratio * F.col("host_pages"))
                .groupBy("host").agg(F.collect_list("line").alias("frequent_lines")))
    kept = F.filter("lines", lambda line: ~F.array_contains("frequent_lines", F.xxhash64(line)))
    return pages.join(frequent, "host", "left").withColumn(
        "kept_lines", F.when(F.col("frequent_lines").isNull(), F.col("lines")).otherwise(kept)).drop("frequent_lines")


def page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's text without its site's boilerplate, and how many lines it had and lost."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", url_host_path(F.col("url"))[0].alias("host"), html_lines(F.col("html")).alias("lines"))
    return without_boilerplate(pages).select(
        "page_id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept_lines")).alias("n_removed"),
        F.array_join("kept_lines", "\n").alias("text"))
