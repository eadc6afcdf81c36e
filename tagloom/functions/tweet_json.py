"""Strict, single-pass reading of one raw line as a post record.

A line is wrapped as ``[[line],hash]`` and parsed once into a variant. Only a line that
is exactly one complete JSON value leaves an array of one element followed by the
line's hash; trailing junk or a second value, which a plain parse would silently
ignore, makes the wrapped text invalid or longer. Everything else (kinds of fields, texts,
hashtags) is read from that single variant, so no line is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Casting a variant object to a struct picks fields by name and yields null when
# the value is not an object; these casts double as "is an object" tests.
_OBJECT = "struct<id:variant>"
_USER = "struct<id:variant,name:variant,followers_count:variant>"
_ENTITIES = "struct<hashtags:variant>"
_HASHTAG = "struct<text:variant>"
# The fields whose numbers become text with every digit kept.
_AS_WRITTEN = "struct<id:string,lang:string,user:struct<id:string,name:string>>"

# Reasons for dropping a line, in the order they are tested.
BLANK = "blank"
UNPARSED = "unparsed"
NOT_OBJECT = "not_object"
NO_USER = "no_user"
BAD_TYPE = "bad_type"

# A blank line is empty or only white space.
BLANK_PATTERN = r"(?U)^\s*\z"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_text_or_number(v: Column) -> Column:
    """True when a field is absent, JSON null, a string or a number."""
    return _is_text_or_number_kind(_kind(v))


def _is_text_or_number_kind(k: Column) -> Column:
    return k.isNull() | ~((k == F.lit("BOOLEAN")) | k.startswith("OBJECT") | k.startswith("ARRAY"))


def _is_null_or_missing(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _as_text(v: Column, kind: Column, written: Column) -> Column:
    """A scalar field as text: strings unchanged, numbers as their digits, else ''.

    A variant rounds numbers that are very long or hold a decimal point, so
    those are taken as ``written`` in the line.
    """
    inexact = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return F.coalesce(F.when(inexact, written).otherwise(F.try_variant_get(v, "$", "string")), F.lit(""))


def _count(v: Column) -> Column:
    """A JSON integer from 0 to 2147483647, else null."""
    number = F.when(_kind(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint"))
    return F.when(number.between(0, 2**31 - 1), number)


def _once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns in a generator step, which the optimizer never merges into
    later projections, so each expression is evaluated once per row however
    many later expressions read it.

    Wide columns, such as variants, must be read for the last time in such a step too.
    Where a projection drops them, Spark takes the rows for hundreds of times smaller
    than they are, and then sends whole tables to every task of a join."""
    keep = [F.col(c) for c in df.columns]
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _parse_steps(line: str) -> tuple[list[dict], Column]:
    """The column expressions of each parse step for a line column.

    They refer to columns by name only, so one set serves every DataFrame of
    the session; building them costs several hundred calls into the JVM, which
    is why they are kept per session (see ``_steps_for``).
    """
    raw = F.col(line)
    # The line stands in a list of its own, followed by its hash: a line that closes
    # the list itself cannot also place its hash where it belongs.
    seal = F.xxhash64(raw)
    first = {"_wrapped": F.try_parse_json(F.concat(F.lit("[["), raw, F.lit("],"), seal.cast("string"), F.lit("]")))}
    wrapped = F.col("_wrapped")

    def at(path: str, kind: str = "variant") -> Column:
        return F.try_variant_get(wrapped, path, kind)

    # Every piece is read from the variant once; later expressions refer to it.
    pieces = {
        "_single": F.coalesce(at("$[1]", "bigint") == seal, F.lit(False)) & at("$[0][0]").isNotNull() & at("$[0][1]").isNull() & at("$[2]").isNull(),
        "_is_object": at("$[0][0]", _OBJECT).isNotNull(),
        "_id": at("$[0][0].id"),
        "_lang": at("$[0][0].lang"),
        "_created": at("$[0][0].created_at"),
        "_user": at("$[0][0].user", _USER),
        "_entities_v": at("$[0][0].entities"),
        "_entities": at("$[0][0].entities", _ENTITIES),
    }
    user, entities = F.col("_user"), F.col("_entities")
    scalars = {"id": F.col("_id"), "lang": F.col("_lang"), "created": F.col("_created"), "user_id": user["id"], "user_name": user["name"]}
    kinds = {f"_{name}_kind": _kind(v) for name, v in scalars.items()}
    lists = {"_hashtags": F.try_variant_get(entities["hashtags"], "$", "array<variant>")} | kinds
    hashtags = F.col("_hashtags")

    entities_ok = _is_null_or_missing(F.col("_entities_v")) | entities.isNotNull()
    hashtags_ok = _is_null_or_missing(entities["hashtags"]) | (
        hashtags.isNotNull()
        & F.forall(
            hashtags,
            lambda h: F.is_variant_null(h) | F.try_variant_get(h, "$", _HASHTAG).isNotNull(),
        )
    )
    kinds_ok = entities_ok & hashtags_ok
    for kind in kinds:
        kinds_ok &= _is_text_or_number_kind(F.col(kind))
    # A blank line is no JSON value, so only lines that are none need the look.
    unparsed = F.when(F.regexp_like(raw, F.lit(BLANK_PATTERN)), F.lit(BLANK)).otherwise(F.lit(UNPARSED))
    reason = (
        F.when(~F.col("_single"), unparsed)
        .when(~F.col("_is_object"), F.lit(NOT_OBJECT))
        .when(user.isNull(), F.lit(NO_USER))
        .when(~kinds_ok, F.lit(BAD_TYPE))
    )
    texts = F.filter(
        F.transform(F.coalesce(hashtags, F.array()), lambda h: F.try_variant_get(h, "$.text", "string")),
        lambda t: t.isNotNull() & (t != F.lit("")),
    )
    written = F.from_json(raw, _AS_WRITTEN)
    as_text = lambda name, as_written: _as_text(scalars[name], F.col(f"_{name}_kind"), as_written)
    fields = {
        "_reason": reason,
        "_tweet_id_text": as_text("id", written["id"]),
        "_lang_text": as_text("lang", written["lang"]),
        "_user_id_text": as_text("user_id", written["user"]["id"]),
        "_user_name_text": as_text("user_name", written["user"]["name"]),
        "_followers": _count(user["followers_count"]),
        "_created_at": F.try_variant_get(F.col("_created"), "$", "string"),
        "_texts": texts,
    }
    valid = F.col("_reason").isNull()
    names = ("reason", "tweet_id", "lang", "user_id", "user_name", "followers", "created_at", "hashtags")
    values = [F.when(valid, F.col(field)).alias(name) for name, field in list(zip(names, fields, strict=True))[1:]]
    return [first, pieces, lists, fields], F.struct(F.col("_reason").alias("reason"), *values).alias("rec")


_STEPS: dict = {}


def _steps_for(df: DataFrame, line: str):
    # A repeated key is valid JSON; its last value holds.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    key = (id(df.sparkSession.sparkContext._jsc), line)
    if key not in _STEPS:
        _STEPS.clear()
        _STEPS[key] = _parse_steps(line)
    return _STEPS[key]


def parse_records(df: DataFrame, line: str = "line") -> DataFrame:
    """Add a ``rec`` struct describing each raw line of column ``line``.

    Fields: ``reason`` (null for a valid record, else why it is dropped),
    ``tweet_id``, ``lang``, ``user_id``, ``user_name``, ``followers`` (null when
    unknown), ``created_at`` (text, null when absent) and ``hashtags`` (texts in list order, null and empty
    texts removed). Text fields of dropped lines are null.

    The parse runs in a step of its own, once per line; the fields are then
    read from the parsed variant, each once, and checked.
    """
    steps, rec = _steps_for(df, line)
    step = df
    for columns in steps:
        step = _once(step, **columns)
    return step.select(*[F.col(c) for c in df.columns], rec)
