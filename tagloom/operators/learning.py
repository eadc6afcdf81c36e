"""Models learned from hashtags, fitted with distributed aggregations.

- ``language_from_hashtags``: independent-evidence classifier from hashtags
  (and the writing systems they use) to language codes, with m-estimate
  smoothing; only languages with evidence for a row, and the two most common
  ones, are scored.
- ``hashtag_embeddings``: random-indexing vectors. Each hashtag's vector is the
  sum of fixed pseudo-random sign vectors of the tags it co-occurs with,
  weighted by positive pointwise mutual information, then normalised. Cosine
  similarity of these vectors approximates cosine similarity of the tags' PPMI
  rows (a Johnson-Lindenstrauss projection), and the sum is a plain keyed
  reduction, so nothing is collected anywhere.
- ``hashtag_topic_clusters``: k-means (Spark ML) over the co-use embedding
  concatenated with a second random-indexing vector of the tag's users.
- ``hashtag_volume_forecast``: per leading hashtag, a least-squares line
  through its daily counts, evaluated at the next day.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.rankings import top_k
from tagloom.session import shared_dir

# Language codes that mean "unknown" and are predicted rather than learned.
UNKNOWN_LANGS = ["und", ""]

# Writing systems recognised in hashtags, as extra evidence beside the tag itself.
SCRIPTS = {
    "latin": r"\p{IsLatin}",
    "han": r"\p{IsHan}",
    "kana": r"[\p{IsHiragana}\p{IsKatakana}]",
    "arabic": r"\p{IsArabic}",
    "cyrillic": r"\p{IsCyrillic}",
    "hangul": r"\p{IsHangul}",
    "greek": r"\p{IsGreek}",
    "thai": r"\p{IsThai}",
    "hebrew": r"\p{IsHebrew}",
    "devanagari": r"\p{IsDevanagari}",
}


def _features(hashtags: Column, author: Column | None = None) -> Column:
    """Evidence tokens of a tweet: each tag, the writing systems its tags use,
    and optionally its author."""
    scripts = F.array_distinct(F.flatten(F.transform(
        hashtags,
        lambda t: F.filter(
            F.array(*[F.when(F.regexp_like(t, F.lit(rx)), F.lit("script:" + name)) for name, rx in SCRIPTS.items()]),
            lambda x: x.isNotNull(),
        ),
    )))
    tokens = F.concat(F.transform(hashtags, lambda t: F.concat(F.lit("tag:"), t)), scripts)
    if author is not None:
        tokens = F.concat(tokens, F.array(F.concat(F.lit("user:"), author)))
    return tokens


def language_from_hashtags(tweets: DataFrame, shrinkage: float = 5.0, use_author: bool = True) -> DataFrame:
    """Predict a language code for tweets marked 'und' or empty.

    Evidence is the tweet's hashtags, the writing systems they use and, with
    ``use_author``, the codes of the author's other tweets (authors mostly post
    in one language, while a hashtag is often shared across languages).

    Returns ``tweet_id, day, user_id, hashtags, predicted_lang, log_odds`` where
    ``log_odds`` is the margin of the best code over the runner-up. Equal rows
    get equal predictions.
    """
    known = tweets.where(~F.col("lang").isin(UNKNOWN_LANGS))
    unknown = tweets.where(F.col("lang").isin(UNKNOWN_LANGS))
    return predict_language(fit_language_model(known, shrinkage, use_author), unknown)


def fit_language_model(known: DataFrame, shrinkage: float = 5.0, use_author: bool = True) -> dict:
    """Language priors and per-(feature, language) evidence weights.

    The posterior of a language given one feature is estimated with an
    m-estimate, ``(c + m P(l)) / (c_f + m)``, which pulls rarely seen tags
    toward the prior. Combining features as independent evidence gives
    ``score(l) = log P(l) + sum over features of log(1 + c(l, f) / (m P(l)))``
    up to a term equal for every language; unseen pairs contribute nothing.
    """
    shared_dir(known.sparkSession)
    per_lang = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n_tweets")).checkpoint()
    total = per_lang.agg(F.sum("n_tweets")).first()[0] or 1
    priors = per_lang.select("lang", (F.col("n_tweets") / F.lit(total)).alias("prior"))
    author = F.col("user_id") if use_author else None
    occ = known.select("lang", F.explode(_features(F.col("hashtags"), author)).alias("feature"))
    pair = occ.groupBy("feature", "lang").agg(F.count(F.lit(1)).alias("c"))
    weights = pair.join(priors, "lang").select(
        "feature", "lang", F.log("prior").alias("log_prior"),
        F.log1p(F.col("c") / (F.lit(shrinkage) * F.col("prior"))).alias("w"),
    )
    common = priors.orderBy(F.desc("prior"), F.desc("lang")).limit(2).collect()
    return {"common": [(math.log(r["prior"]), r["lang"]) for r in common], "weights": weights, "use_author": use_author}


def predict_language(model: dict, rows: DataFrame) -> DataFrame:
    """Most likely language per row under the fitted model.

    Evidence never counts against a language, so the best two are among those
    with evidence for the row and the two most common overall.
    """
    author = F.col("user_id") if model["use_author"] else None
    evidence = (
        rows.select("user_id", "hashtags").distinct()
        .select("user_id", "hashtags", F.explode(_features(F.col("hashtags"), author)).alias("feature"))
        .join(model["weights"], "feature")
        .groupBy("user_id", "hashtags", "lang")
        .agg((F.first("log_prior") + F.sum("w")).alias("score"))
        .groupBy("user_id", "hashtags")
        .agg(F.sort_array(F.collect_list(F.struct("score", "lang")), asc=False).alias("seen"))
    )
    kind = "array<struct<score:double,lang:string>>"
    common = F.array(*[F.struct(F.lit(p).alias("score"), F.lit(code).alias("lang")) for p, code in model["common"]]).cast(kind)
    seen = F.coalesce("seen", F.array().cast(kind))
    unseen = F.filter(common, lambda c: ~F.exists(seen, lambda e: e["lang"] == c["lang"]))
    ranked = F.sort_array(F.concat(seen, unseen), asc=False)
    best, second = F.get(ranked, F.lit(0)), F.get(ranked, F.lit(1))
    return rows.join(evidence, ["user_id", "hashtags"], "left").select(
        "tweet_id", "day", "user_id", "hashtags",
        best["lang"].alias("predicted_lang"),
        F.when(best.isNotNull(), F.coalesce(best["score"] - second["score"], F.lit(0.0))).alias("log_odds"),
    )


def _sum_signs(rows: DataFrame, key: str, token: str, weight: Column, dim: int, seed: int) -> DataFrame:
    """Per key, the unit vector of the weighted sum of its tokens' sign vectors.

    A token's fixed pseudo-random signs are the bits of its hashes, 64 to a hash.
    All entries are summed in one aggregation with a single row for each token.
    """
    hashes = [F.xxhash64(F.lit(seed + i), F.col(token)).alias(f"bits{i}") for i in range((dim + 63) // 64)]
    bit = lambda i: F.getbit(F.col(f"bits{i // 64}"), F.lit(i % 64))
    signed = rows.select(key, weight.alias("weight"), *hashes)
    sums = [F.sum(F.when(bit(i) == 1, F.col("weight")).otherwise(-F.col("weight"))) for i in range(dim)]
    summed = signed.groupBy(key).agg(F.array(*sums).alias("vec"))
    norm = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda acc, x: acc + x * x))
    return summed.select(key, F.when(norm > 0, F.transform("vec", lambda x: x / norm)).otherwise(F.col("vec")).alias("vector"))


def ppmi(cooccurrence: DataFrame) -> DataFrame:
    """Positive pointwise mutual information of co-used tag pairs, both directions."""
    both = cooccurrence.select(F.col("tag_a").alias("tag"), F.col("tag_b").alias("ctx"), "n_tweets").unionByName(
        cooccurrence.select(F.col("tag_b").alias("tag"), F.col("tag_a").alias("ctx"), "n_tweets")
    )
    row = both.groupBy("tag").agg(F.sum("n_tweets").alias("row_n"))
    # The grand total is one number: computed by a small aggregate, not a global window.
    total = float(both.agg(F.sum("n_tweets")).first()[0] or 0)
    scored = both.join(row, "tag").join(row.select(F.col("tag").alias("ctx"), F.col("row_n").alias("ctx_n")), "ctx")
    pmi = F.log(F.col("n_tweets") * F.lit(total) / (F.col("row_n") * F.col("ctx_n")))
    return scored.select("tag", "ctx", pmi.alias("pmi")).where(F.col("pmi") > 0)


def hashtag_embeddings(cooccurrence: DataFrame, dim: int = 64, seed: int = 17) -> DataFrame:
    """One unit vector per co-used hashtag: ``hashtag, vector array<double>``."""
    weights = ppmi(cooccurrence).withColumnRenamed("tag", "hashtag")
    return _sum_signs(weights, "hashtag", "ctx", F.col("pmi"), dim, seed)


def user_overlap_vectors(user_hashtag_counts: DataFrame, dim: int = 32, seed: int = 29) -> DataFrame:
    """Per hashtag, the normalised random-indexing vector of its users."""
    return _sum_signs(user_hashtag_counts, "hashtag", "user_id", F.log1p("n_uses"), dim, seed)


def hashtag_topic_clusters(
    cooccurrence: DataFrame, hashtag_counts: DataFrame, user_hashtag_counts: DataFrame,
    k: int = 20, seed: int = 7, use_dim: int = 64, user_dim: int = 32,
) -> DataFrame:
    """Topic number of every hashtag, by k-means over co-use and user-overlap
    vectors. A tag that is never used with another has zeros for co-use."""
    none = lambda size: F.array_repeat(F.lit(0.0), size)
    co = hashtag_embeddings(cooccurrence, dim=use_dim)
    users = user_overlap_vectors(user_hashtag_counts, dim=user_dim).withColumnRenamed("vector", "uvec")
    feats = hashtag_counts.select("hashtag").join(co, "hashtag", "left").join(users, "hashtag", "left").select(
        "hashtag", array_to_vector(F.concat(F.coalesce("vector", none(use_dim)), F.coalesce("uvec", none(user_dim)))).alias("features")
    )
    # k-means passes over its input once per iteration: materialise the features
    # once (reliably, in the shared checkpoint folder) instead of re-deriving them.
    shared_dir(feats.sparkSession)
    feats = feats.checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic").fit(feats)
    return model.transform(feats).select("hashtag", F.col("topic").cast("bigint").alias("topic"))


def hashtag_volume_forecast(daily_counts: DataFrame, first_day: dt.date, last_day: dt.date, top_n: int = 100) -> DataFrame:
    """Next-day forecast for the ``top_n`` most used hashtags.

    Each tag's series covers every day from ``first_day`` to ``last_day`` (zero
    where unused). A least-squares line through it is evaluated one day past
    ``last_day`` and floored at zero. The fit uses five sums per tag, so it is a
    single keyed aggregation.
    """
    totals = daily_counts.groupBy("hashtag").agg(F.sum("n_uses").alias("n_uses"))
    leaders = top_k(totals, top_n, "n_uses", "hashtag").select("hashtag")
    n_days = (last_day - first_day).days + 1
    series = leaders.select("hashtag", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")).join(
        daily_counts.select("day", "hashtag", "n_uses"), ["hashtag", "day"], "left"
    ).select("hashtag", F.date_diff("day", F.lit(first_day)).cast("double").alias("x"),
             F.coalesce("n_uses", F.lit(0)).cast("double").alias("y"))
    fit = series.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max_by("y", "x").alias("last_n_uses"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    forecast = F.greatest(intercept + slope * F.lit(float(n_days)), F.lit(0.0))
    return fit.select(
        "hashtag",
        F.lit(last_day + dt.timedelta(days=1)).alias("forecast_day"),
        F.col("last_n_uses").cast("bigint").alias("last_n_uses"),
        slope.alias("trend_per_day"),
        forecast.alias("forecast_n_uses"),
    )
