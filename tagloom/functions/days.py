"""Day handling: file names carry the day of every line in them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily files are named tweet_DD_MM_YYYY.nljson.
FILE_NAME_PATTERN = r"^tweet_(\d{2}_\d{2}_\d{4})\.nljson\z"
FILE_NAME_FORMAT = "tweet_%d_%m_%Y.nljson"


def day_from_file_name(file_name: Column) -> Column:
    """The date a daily file name carries, or null when it carries none."""
    digits = F.regexp_extract(file_name, FILE_NAME_PATTERN, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "dd_MM_yyyy")


def file_name_for_day(day: dt.date) -> str:
    """The daily file name of a date."""
    return day.strftime(FILE_NAME_FORMAT)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def file_name_of_day(day: Column) -> Column:
    """The daily file name of a date column."""
    return F.concat(F.lit("tweet_"), F.date_format(day, "dd_MM_yyyy"), F.lit(".nljson"))
