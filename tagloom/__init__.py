"""tagloom: analytics over archives of daily social-media post files, on Spark.

The library turns raw newline-delimited JSON posts into a canonical ``tweets``
table and derives per-user, per-language and per-hashtag results, rankings,
reports and incremental merges from it, all as DataFrame plans.
"""

__all__ = ["schemas"]
