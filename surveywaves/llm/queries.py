"""Predefined corpus queries over a directory of Parquet tables. Large output values are reported as SHA-256 hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.llm import bpe
from surveywaves.llm.credentials import CREDENTIAL_RULES, scan_credentials
from surveywaves.llm.decontamination import contamination_report, split_items
from surveywaves.llm.licenses import LICENSE_NAMES, scan_licenses
from surveywaves.llm.near_duplicates import near_duplicate_groups
from surveywaves.llm.quality_classifier import classify_quality, train_quality_model
from surveywaves.llm.quality_rules import apply_quality_rules
from surveywaves.llm.substrings import remove_repeats
from surveywaves.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    assign_seed_labels,
    train_url_model,
)
from surveywaves.llm.vocabulary import Vocabulary

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all passages of 35 or more words repeated in the corpus, and hash each document's remaining text."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), min_words=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document. Token ids are hashed as little-endian 32-bit integers."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), Vocabulary(spark)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "n_reused_chunks",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated by an item from the `benchmark` table."""
    items = split_items(read_table(spark, data_dir, "benchmark"))
    return contamination_report(read_table(spark, data_dir, "documents"), items)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a tree ensemble trained on seed-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, train_url_model(assign_seed_labels(pages, URL_RULES))
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as `kind:start:end`, and count and hash the `strong` matches."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scan_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.name) for rule in CREDENTIAL_RULES if rule.strong),
        F.sha2(format_spans(F.filter("spans", lambda span: span.strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (five-word shingles, Jaccard similarity >= 85%) and mark each group's smallest id `kept`."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, restriction score, and first and last mention of a common licence."""

    def format_labels(notices_column: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(F.flatten(f"{notices_column}.labels"))), ","
        )

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice.phrase.isin(*LICENSE_NAMES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        "score",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a weakly supervised classifier trained on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(docs, train_quality_model(docs))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are short, repetitive, or outliers for their language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))
