"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.bpe import encode_decode
from switchyard.llm.decontaminate import contamination
from switchyard.llm.importance import quality_rules
from switchyard.llm.licenses import license_labels
from switchyard.llm.ngram_join import near_duplicate_groups
from switchyard.llm.periodic_runs import periodic_runs
from switchyard.llm.personal_data import personal_data
from switchyard.llm.quality_classifier import fit, quality
from switchyard.llm.repeats import remove_repeats
from switchyard.llm.sharding import ring_shards
from switchyard.llm.tables import read

LEAST_QUALITY = 0.3


def held_out() -> Column:
    """Marks the fifth of all ``doc_id`` that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learned outside the held-out fifth."""
    docs = read(spark, folder, "documents")
    model = fit(docs, read(spark, folder, "labels"), ~held_out())
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read(spark, folder, "documents"), size=3, percent=90)


def corpus_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts, importance score and verdict of every document."""
    trusted = read(spark, folder, "labels").where("quality = 1")
    return quality_rules(read(spark, folder, "documents"), trusted)


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and a digest of the items found."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        digest(F.array_join(F.array_sort("items"), ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 20 words seen earlier are gone."""
    kept = remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) as long) AS n_{k}") for k in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, digest(listed("base_spans")).alias("base_sha256"), listed("spans").alias("spans"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with the size and checksum to copy it by."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = ring_shards(docs, shards, [F.col("doc_id"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def word_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and the text that they decode to, as digests.

    The vocabulary is ``word_bpe_49k.json`` in ``tokenizers``, by default the
    folder that the environment variable TOKENIZER_DIR names.
    """
    coded = encode_decode(read(spark, folder, "documents"), vocabulary(tokenizers))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def vocabulary(tokenizers: str | None = None) -> str:
    """The content of the word vocabulary's file."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: how many, the longest one (the first of
    equally long ones), and digests of all runs and of the text without repeats."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    length, start, period = (F.col("longest")[name] for name in ("length", "col2", "col3"))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        digest(F.array_join(listed, "")).alias("runs_sha256"),
        digest(F.col("text")).alias("collapsed_sha256"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names, and where their phrases stand."""
    found = license_labels(read(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
