"""Removal of lines that a site repeats on many of its pages.

A line's frequency is the number of a host's pages that have it, divided by the
number of the host's pages. Menus, banners and footers are far above the rest.
Only digests of lines are grouped and joined; the texts of pages meet the list
of places to cut once, by page. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import cut_lineage
from .urls import host_of

_BLOCK = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
_ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def visible_lines(html: Column) -> Column:
    """The non-empty lines of a page's text: each block element begins a new one."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", " ")
    text = F.regexp_replace(F.regexp_replace(text, _BLOCK, "\n"), "<[^>]*>", "")
    for entity, character in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    lines = F.split(F.regexp_replace(text, r"[ \t\r\f\x0B]+", " "), r" ?\n ?")
    return F.filter(F.transform(lines, lambda line: F.trim(line)), lambda line: line != "")


def drop_boilerplate(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", ratio: float = 0.1, least_pages: int = 3
) -> DataFrame:
    """One row per page: id, host, text, n_lines and n_dropped.

    A line is dropped if more than ``ratio`` of its host's pages have it, and at
    least ``least_pages`` of them. A page without html has an empty text; pages
    without a host are kept as they are. Rows that repeat an id count as one
    page if they are equal. Other columns of ``pages`` are not read.
    """
    read = pages.select(F.col(id_column).alias("page"), host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html"))
    read = read.select("page", "host", F.coalesce(visible_lines(F.col("html")), F.array().cast("array<string>")).alias("lines"))
    digest = F.transform("lines", lambda line: F.unhex(F.md5(line.cast("binary"))))
    marked = cut_lineage(read.where("host is not null").select("page", "host", F.array_distinct(digest).alias("digests"))).distinct()
    totals = marked.groupBy("host").agg(F.count("*").alias("n_pages"))
    spread = marked.select("host", F.explode("digests").alias("digest")).groupBy("host", "digest").agg(F.count("*").alias("n"))
    common = spread.where(F.col("n") >= least_pages).join(totals, "host").where(F.col("n") > ratio * F.col("n_pages")).select("host", "digest")
    held = marked.select("page", "host", F.explode("digests").alias("digest")).join(common, ["host", "digest"])
    cuts = held.groupBy("page", "host").agg(F.collect_set("digest").alias("cut")).select(F.col("page").alias("cut_page"), F.col("host").alias("cut_host"), "cut")
    joined = read.join(cuts, F.col("page").eqNullSafe(F.col("cut_page")) & (F.col("host") == F.col("cut_host")), "left")
    kept = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("cut", F.unhex(F.md5(line.cast("binary")))), F.lit(False)))
    return joined.select("page", "host", "lines", kept.alias("kept")).select(
        F.col("page").alias(id_column),
        "host",
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"),
    )
