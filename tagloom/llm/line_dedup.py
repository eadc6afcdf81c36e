"""Removal of boilerplate lines: those that recur on many pages of one site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.session import stored


def drop_boilerplate(
    pages: DataFrame, site_col: str, text_col: str,
    ratio: float = 0.02, min_pages: int = 5,
) -> DataFrame:
    """The pages, in all their columns, without the boilerplate lines of their text.

    A line is boilerplate on a site if more than ``ratio`` of the site's distinct
    texts, and at least ``min_pages`` of them, contain it; white space around a
    line does not matter and blank lines always stay. Pages of one site with the
    same text count once, so copies of a page do not make its lines boilerplate.
    Boilerplate goes from every page, also where nothing else is left.

    A null text stays null and an empty one empty. Pages without a site are left
    as they are. Other columns are not read, whatever their names.

    Lines are counted as 64-bit hashes with partial sums before the shuffle, so
    a site that holds much of the data costs no task more than others. What
    comes back to the pages is one short list per site: as each of its lines
    is in more than ``ratio`` of the texts, it has at most (mean lines of a
    text) / ``ratio`` entries.
    """
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
        F.col(site_col).alias("site"), F.col(text_col).alias("text"),
    )
    # Stored on its own, the list leaves Spark free to split a large site in the join.
    boilerplate = stored(boilerplate_lines(rows, ratio, min_pages), "boilerplate")
    return (
        rows.join(boilerplate, "site", "left")
        .withColumn("text", _without(F.col("text"), F.col("boilerplate")))
        .select(*[F.col("text").alias(c) if c == text_col else F.col("page")[c].alias(c) for c in pages.columns])
    )


def boilerplate_lines(rows: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """``(site, boilerplate)``: the line hashes of each site of ``rows(site, text)``
    that has any."""
    lines = F.filter(F.split("text", "\n"), lambda line: bare(line) != "")
    # The null entry stands for the text itself, so one pass counts both.
    entries = F.concat(F.array_distinct(F.transform(lines, line_hash)), F.array(F.lit(None).cast("bigint")))
    texts = (
        rows.where("site IS NOT NULL AND text IS NOT NULL")
        .select("site", F.xxhash64("text").alias("text_hash"), entries.alias("entries")).distinct()
    )
    counts = (
        texts.select("site", F.explode("entries").alias("line"))
        .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n_pages"))
    )
    totals = counts.where("line IS NULL").select("site", F.col("n_pages").alias("total"))
    return (
        counts.where(F.col("line").isNotNull() & (F.col("n_pages") >= min_pages))
        .join(totals, "site")
        .where(F.col("n_pages") > F.col("total") * F.lit(ratio))
        .groupBy("site").agg(F.collect_set("line").alias("boilerplate"))
    )


def bare(line: Column) -> Column:
    """A line without the ASCII white space around it."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def line_hash(line: Column) -> Column:
    return F.xxhash64(bare(line))


def _without(text: Column, boilerplate: Column) -> Column:
    kept = F.array_join(
        F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(boilerplate, line_hash(line)) | (bare(line) == "")),
        "\n",
    )
    return F.when(boilerplate.isNotNull(), kept).otherwise(text)


def html_lines(html: Column) -> Column:
    """The text of a web page, one line for each block element: scripts, styles,
    comments and tags are left out and the common character references are read."""
    for pattern, by in (
        (r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", ""),
        (r"(?i)</?(?:p|div|li|ul|ol|h[1-6]|br|hr|tr|table|article|section|nav|header|footer|title|head|body|html"
         r"|main|aside|blockquote|pre|form)\b[^>]*>", "\n"),
        (r"<[^>]*>", ""),
        (r"\s*\n\s*", "\n"), (r"^\s+|\s+$", ""),
        (r"&lt;", "<"), (r"&gt;", ">"), (r"&quot;", '"'), (r"&#39;", "'"), (r"&nbsp;", " "), (r"&amp;", "&"),
    ):
        html = F.regexp_replace(html, pattern, by)
    return html


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, null where it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)
