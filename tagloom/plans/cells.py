"""Key-value cell export of the published tables, and its inverse.

The export reproduces the legacy wide-column layout: a row key, a
``family:qualifier`` cell address and a text value. Lists of names are stored
as JSON arrays so names containing commas survive the round trip; per-user tag
lists keep the comma-after-each-tag text form. Both directions are plain
projections and unpivots, so they scale with the tables and need no shuffle
except the final regrouping of cells into rows on import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legacy table names of the six published tables.
LEGACY_NAMES = {
    "user_activity": "tweets_by_user",
    "language_activity": "tweets_by_lang",
    "user_hashtags": "users_hashtags",
    "hashtag_users": "users_by_hashtag",
    "top_hashtags": "topK_hashtags",
    "daily_top_hashtags": "topK_hashtags_by_day",
}


def _cells(df: DataFrame, table: str, row_key: Column, cells: list[tuple[str, str, Column]]) -> DataFrame:
    packed = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), value.cast("string").alias("value"))
        for fam, qual, value in cells
    ])
    return df.select(
        F.lit(table).alias("table_name"), row_key.cast("string").alias("row_key"), F.inline(packed)
    )


def tag_list_text(tags: Column) -> Column:
    """Tags joined with a comma after each one."""
    return F.array_join(F.transform(tags, lambda t: F.concat(t, F.lit(","))), "")


def export_cells(tables: dict[str, DataFrame], as_bytes: bool = False) -> DataFrame:
    """All six tables as ``(table_name, row_key, family, qualifier, value)`` cells.

    With ``as_bytes`` the row key and value are UTF-8 encoded binary, as a
    wide-column store client sends them.
    """
    ua, la = tables["user_activity"], tables["language_activity"]
    uh, hu = tables["user_hashtags"], tables["hashtag_users"]
    th, dt = tables["top_hashtags"], tables["daily_top_hashtags"]
    parts = [
        _cells(ua, LEGACY_NAMES["user_activity"], F.col("user_id"),
               [("name", "", F.col("user_name")), ("numberTweets", "", F.col("n_tweets"))]),
        _cells(la, LEGACY_NAMES["language_activity"], F.col("lang"), [("numberTweets", "", F.col("n_tweets"))]),
        _cells(uh, LEGACY_NAMES["user_hashtags"], F.col("user_id"), [("hashtags", "", tag_list_text(F.col("hashtags")))]),
        _cells(hu, LEGACY_NAMES["hashtag_users"], F.col("hashtag"),
               [("count", "", F.col("n_uses")), ("users", "", F.to_json(F.col("user_names")))]),
        _cells(th, LEGACY_NAMES["top_hashtags"], F.col("rank"),
               [("count", "", F.col("n_uses")), ("hashtag", "", F.col("hashtag"))]),
        _cells(dt, LEGACY_NAMES["daily_top_hashtags"],
               F.concat_ws("-", F.date_format("day", "yyyy-MM-dd"), F.col("rank").cast("string")),
               [("hashtag", "count", F.col("n_uses")), ("hashtag", "name", F.col("hashtag"))]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if as_bytes:
        out = out.select(
            "table_name", F.encode("row_key", "UTF-8").alias("row_key"), "family", "qualifier",
            F.encode("value", "UTF-8").alias("value"),
        )
    return out


def _row_cells(cells: DataFrame, table: str) -> DataFrame:
    """One row per row key with a map from ``family:qualifier`` to value."""
    mine = cells.where(F.col("table_name") == F.lit(table))
    return mine.groupBy("row_key").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v")))
        ).alias("c")
    )


def _split_tags(text: Column) -> Column:
    parts = F.split(text, ",")
    return F.filter(parts, lambda p: p != F.lit(""))


def import_cells(cells: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the six typed tables from exported cells.

    ``last_day`` of user activity is not part of the legacy layout and comes
    back null. Numbers are read with ``try_cast`` so a damaged cell gives null
    rather than failing the whole import.
    """
    ua = _row_cells(cells, LEGACY_NAMES["user_activity"]).select(
        F.col("row_key").alias("user_id"),
        F.col("c")["name:"].alias("user_name"),
        F.lit(None).cast("date").alias("last_day"),
        F.col("c")["numberTweets:"].try_cast("bigint").alias("n_tweets"),
    )
    la = _row_cells(cells, LEGACY_NAMES["language_activity"]).select(
        F.col("row_key").alias("lang"), F.col("c")["numberTweets:"].try_cast("bigint").alias("n_tweets")
    )
    uh = _row_cells(cells, LEGACY_NAMES["user_hashtags"]).select(
        F.col("row_key").alias("user_id"), _split_tags(F.col("c")["hashtags:"]).alias("hashtags")
    )
    hu = _row_cells(cells, LEGACY_NAMES["hashtag_users"]).select(
        F.col("row_key").alias("hashtag"),
        F.col("c")["count:"].try_cast("bigint").alias("n_uses"),
        F.from_json(F.col("c")["users:"], "array<string>").alias("user_names"),
    )
    th = _row_cells(cells, LEGACY_NAMES["top_hashtags"]).select(
        F.col("row_key").try_cast("bigint").alias("rank"),
        F.col("c")["hashtag:"].alias("hashtag"),
        F.col("c")["count:"].try_cast("bigint").alias("n_uses"),
    )
    key = F.col("row_key")
    dt = _row_cells(cells, LEGACY_NAMES["daily_top_hashtags"]).select(
        F.try_to_date(F.substring(key, 1, 10), "yyyy-MM-dd").alias("day"),
        F.substring(key, 12, 20).try_cast("bigint").alias("rank"),
        F.col("c")["hashtag:name"].alias("hashtag"),
        F.col("c")["hashtag:count"].try_cast("bigint").alias("n_uses"),
    )
    return {
        "user_activity": ua,
        "language_activity": la,
        "user_hashtags": uh,
        "hashtag_users": hu,
        "top_hashtags": th,
        "daily_top_hashtags": dt,
    }
