"""Ready-to-run corpus jobs: each takes a SparkSession and the folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrade.config import new_work_dir
from snapgrade.llm import (
    alignment,
    decontamination,
    licenses,
    near_dedup,
    packing,
    quality,
    resampling,
    secrets,
    substring_dedup,
    token_count,
    toxicity,
    url_filter,
    warc,
)
from snapgrade.sinks.tables import write_table
from snapgrade.sources.tables import read_table

#: Listed verdicts on addresses by host and path.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, also with some words changed."""
    found = decontamination.find_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_key")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    judged = quality.judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select(F.col("row.doc_id").alias("doc_id"), *quality.MEASURES)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates and whether it is the one to keep."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts of credentials and the places of all their parts."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("row.doc_id").alias("doc_id"), *map(count, secrets.STRONG_KINDS),
        F.sha2(secrets.listed("strong"), 256).alias("base_sha256"), secrets.listed("spans").alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    The tokenizer's folder is the one that TOKENIZER_DIR names, unless given.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how many words lie in repeated passages, and a digest of the words left."""
    left = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the verdict of the rules or of its path's template."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in a document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every page to seekable WARC bundles, then return what the bundles hold."""
    folder = output_dir or new_work_dir(spark, "archives")
    return warc.read_bundles(warc.write_bundles(read_table(spark, data_dir, "pages"), folder), folder)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with its words and its tokens under a unigram vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_count.count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's groups and links between the tokens of two tokenizers, and how usual its links are."""
    folder, written = tokenizer_dir or os.environ["TOKENIZER_DIR"], new_work_dir(spark, "alignment")
    aligned = alignment.align_documents(
        read_table(spark, data_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    aligned = aligned.select(
        F.monotonically_increasing_id().alias("row"), "*",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")).drop("groups")
    write_table(aligned, written)
    aligned = spark.read.schema(aligned.schema).parquet(written)
    known = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.join(alignment.link_strengths(aligned, "row"), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", known("n_best"), known("count_sum"), "groups_sha256",
        "n_overlaps", "n_group_links")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic and its toxic sentences, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark's texts, and the ranks of those drawn by it."""
    drawn = resampling.resample(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
        new_work_dir(spark, "resampling"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
