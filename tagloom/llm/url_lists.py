"""Filtering of web captures by the lists that held when each was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagloom.llm.line_dedup import url_host


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(entry, valid_from, valid_to)`` from ``changes(entry, listed, changed_at)``.

    A listed entry holds from its change until the next change to it, the end
    excluded; ``valid_to`` is null where there is none. Of changes to an entry at
    one time, a listing wins. Entries are compared in lower case; changes without
    an entry, a time or a state are ignored.
    """
    clean = (
        changes.select(F.lower(F.trim("entry")).alias("entry"), "listed", F.col("changed_at").alias("valid_from"))
        .dropna().groupBy("entry", "valid_from").agg(F.max("listed").alias("listed"))
    )
    following = F.lead("valid_from").over(W.partitionBy("entry").orderBy("valid_from"))
    return clean.withColumn("valid_to", following).where("listed").select("entry", "valid_from", "valid_to")


def url_entries(url: Column) -> Column:
    """All list entries that would match a URL: its host and each parent domain,
    and the host followed by each beginning of the path that ends at a slash."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^/?#]*//[^/?#]*/([^?#]*)", 1)
    folders = F.filter(F.split(F.regexp_replace(F.lower(path), r"[^/]*$", ""), "/"), lambda part: part != "")
    paths = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i + 1), "/"), F.lit("/")))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, paths)))


def apply_lists(captures: DataFrame, url_col: str, time_col: str, changes: DataFrame) -> DataFrame:
    """The captures with ``blocked_by``, the sorted entries that matched the URL and
    held at the time it was fetched (in place of a column so named).

    An entry is a domain, which covers its subdomains, or a host with the
    beginning of a path that ends in a slash. Captures without a URL, a host or a
    time match nothing and get an empty list. Repeated rows stay.

    A URL's entries depend on nothing but the URL and the time, so each distinct
    pair is looked up once: it meets the intervals of its entries by equality,
    and the time picks the one that held. Page contents take no part in that.
    """
    asked = captures.select(F.col(url_col).alias("url"), F.col(time_col).alias("time")).dropna().distinct()
    matched = (
        asked.select("url", "time", F.explode(url_entries(F.col("url"))).alias("entry"))
        .join(validity_intervals(changes), "entry")
        .where((F.col("time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to"))))
        .groupBy("url", "time").agg(F.sort_array(F.collect_set("entry")).alias("entries"))
    )
    rows = captures.select(
        F.struct(*[F.col(f"`{c}`") for c in captures.columns]).alias("capture"),
        F.col(url_col).alias("url"), F.col(time_col).alias("time"),
    )
    return rows.join(matched, ["url", "time"], "left").select(
        *[F.col("capture")[c].alias(c) for c in captures.columns if c != "blocked_by"],
        F.coalesce("entries", F.array().cast("array<string>")).alias("blocked_by"),
    )
