"""Secrets in a corpus, told apart by how widely each is shared.

A key that stands in many repositories of many owners is an example that people
copy; one that only its owner has looks live. Candidates are found in each text
and then judged by counts over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.session import shared_dir

# Kind, pattern, the group that holds the secret, its least length. The order is
# that of spans that start together.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)
# Long mixed strings without a telling context count only if their owner alone has them.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0, 24)
MIXED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"


def scan_secrets(
    docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str,
    max_repositories: int = 3, max_owners: int = 1,
) -> DataFrame:
    """One row per document with the secrets of its whole text.

    ``doc_id``; ``found``, an array of ``(start, rank, kind, stop, value_hash,
    shared)`` by start, then kind, in code points with the end exclusive. A
    candidate is ``shared`` if more than ``max_repositories`` repositories or
    more than ``max_owners`` owners have the same value. Those of kind 'opaque'
    are left out where shared. A null text counts as empty; null owners and
    repositories are not counted. Repeated rows stay and count once. Other
    columns are not read.

    Only hashes and places leave the scan. Counts are reduced to distinct
    (value, repository, owner) first, so a value copied everywhere costs no
    task more than its distinct places.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*[_candidates(text, rank, *kind) for rank, kind in enumerate((*KINDS, OPAQUE))])
    scanned = docs.select(
        F.col(id_col).alias("doc_id"), F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
        found.alias("found"), F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    places = scanned.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("place"))
    uses = places.select(F.col("place.value_hash").alias("value_hash"), "repository", "owner").distinct()
    spread = (
        _distinct_per_value(uses, "repository").join(_distinct_per_value(uses, "owner"), "value_hash", "full")
        .where((F.col("n_repository") > max_repositories) | (F.col("n_owner") > max_owners))
        .select("value_hash", F.lit(True).alias("shared"))
    )
    judged = (
        places.select("row", "place", F.col("place.value_hash").alias("value_hash"))
        .join(spread, "value_hash", "left")
        .withColumn("shared", F.coalesce("shared", F.lit(False)))
        .where((F.col("place.kind") != OPAQUE[0]) | ~F.col("shared"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place.*", "shared"))).alias("found"))
    )
    empty = F.array().cast(judged.schema["found"].dataType)
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("found", empty).alias("found")
    )


def _distinct_per_value(uses: DataFrame, what: str) -> DataFrame:
    return (
        uses.where(F.col(what).isNotNull()).select("value_hash", what).distinct()
        .groupBy("value_hash").agg(F.count(F.lit(1)).alias(f"n_{what}"))
    )


def _candidates(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The leftmost non-overlapping matches of one kind whose secret is long enough.

    The pieces between matches give the places: a match ends where all pieces and
    matches up to it do.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    steps = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("match"), secrets.alias("secret"))

    def place(step: Column, stop: Column) -> Column:
        good = F.length(step["secret"]) >= least
        if kind == OPAQUE[0]:
            good &= step["secret"].rlike(MIXED)
        return F.when(good, F.struct(
            (stop - F.length(step["match"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            stop.alias("stop"), F.xxhash64(step["secret"]).alias("value_hash"),
        ))

    def places(steps: Column) -> Column:
        lengths = F.transform(steps, lambda s: (F.length(s["gap"]) + F.coalesce(F.length(s["match"]), F.lit(0))).cast("bigint"))
        return F.filter(F.zip_with(steps, running_totals(lengths), place), lambda p: p.isNotNull())

    # Within an array, the pieces are made once and then used twice.
    found = F.flatten(F.transform(F.array(steps), places))
    return F.when(text.rlike(pattern), found).otherwise(F.array())


def running_totals(lengths: Column) -> Column:
    """Each number plus all before it. Sums of one number become sums of two, of four and
    so on, so a long array is gone through a few times rather than copied at every entry."""
    spans = F.filter(F.array(*[F.lit(1 << i) for i in range(31)]), lambda span: span < F.size(lengths))
    return F.aggregate(spans, lengths, lambda sums, span: F.transform(
        sums, lambda total, i: total + F.when(i >= span, F.get(sums, i - span)).otherwise(F.lit(0))))


def span_text(found: Column, keep=lambda place: F.lit(True)) -> Column:
    """The places as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(F.filter(found, keep), lambda p: F.concat_ws(":", p["kind"], p["start"], p["stop"])), ","
    )
