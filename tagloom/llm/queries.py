"""Ready-to-run jobs of this package over a data folder, each taking
``(spark, data_dir)`` and returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import (
    backoff_lm, filter_audit, line_dedup, merkle, nearest, packing, secret_scan, simhash, source_mix, token_counts, toxicity, winnowing,
)
from tagloom.session import stored

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def id_remainder(divisor: int) -> Column:
    """A document's part of a fixed division of the corpus."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's text without the lines that recur on its host."""
    pages = table(spark, data_dir, "pages").select(
        "page_id", line_dedup.url_host(F.col("url")).alias("host"), line_dedup.html_lines(F.col("html")).alias("text"))
    return line_dedup.drop_boilerplate(stored(pages, "page-text"), "host", "text")  # the HTML is parsed once


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document. Each document counts as a repository and its
    source as the owner."""
    documents = table(spark, data_dir, "documents")
    found = F.col("found")
    count = lambda kind: F.size(F.filter(found, lambda p: p["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = secret_scan.span_text(found, lambda p: p["kind"] != secret_scan.OPAQUE[0])
    return secret_scan.scan_secrets(documents, "doc_id", "text", "doc_id", "source").select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"),
        secret_scan.span_text(found).alias("spans"),
        secret_scan.span_text(found, lambda p: ~p["shared"]).alias("live_spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of at most 1024 tokens, with a checksum
    of each piece's ids."""
    return pack(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack(documents: DataFrame) -> DataFrame:
    return packing.pack_documents(documents, "doc_id", "text", tokenizer_file())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is longer than a training sequence."""
    return table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer_file()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited text and the next document."""
    return winnowing.fingerprint_edits(table(spark, data_dir, "documents"), "doc_id", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    grammar = toxicity.learn_grammar(documents, labels.where(id_remainder(5) != 0))
    return documents.select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), grammar).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability, learned from six sevenths of them."""
    return backoff_lm.score_texts(table(spark, data_dir, "documents"), "doc_id", "text", id_remainder(7) == 2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the least id of its group."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, whole, with its slot in an order that holds the sources by weight throughout."""
    return source_mix.mix_sources(table(spark, data_dir, "documents"), "source", "doc_id")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest of all vectors to each whose id is divisible by 50."""
    return nearest.nearest_neighbours(table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def filter_interplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in all orders of application.

    A: under 50 words; B: under 65% of the words are different; C: over 5% of the characters
    are capitals A-Z; D: a sign of code or markup; E: a copy of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    words, different = filter_audit.word_counts(text)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    judged = stored(table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"),
        (words < 50).alias("A"), (100 * different < 65 * words).alias("B"), (100 * capitals > 5 * F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
    ), "judged-documents")
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    verdicts = filter_audit.mark_repeats(judged, "doc_id", "content", "E").join(labels, "doc_id", "left")
    return filter_audit.audit_filters(verdicts, "part", list("ABCDE"), ("good", "toxic")).withColumnsRenamed(
        {"good_removed": "good_lost", "toxic_removed": "toxic_lost"})


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for every document, checked against a delivery in which half of the
    documents have lost their line breaks."""
    delivered = F.when(id_remainder(2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = merkle.prove_rows(
        table(spark, data_dir, "documents"), "source", "doc_id", ["doc_id", "source", "lang", "n_chars", "text"], {"text": delivered})
    siblings = F.translate("proof", "*,/", "")
    return proofs.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
