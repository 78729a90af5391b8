"""Pipeline stages from raw documents to token ids. Each takes the previous stage's output and the input directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.llm import bpe
from surveywaves.llm.credentials import redact_credentials
from surveywaves.llm.decontamination import drop_contaminated, split_items
from surveywaves.llm.frames import materialize_to_path
from surveywaves.llm.near_duplicates import drop_near_duplicates
from surveywaves.llm.quality_classifier import drop_low_quality, train_quality_model
from surveywaves.llm.queries import read_table
from surveywaves.llm.vocabulary import Vocabulary
from surveywaves.session import new_scratch_path
from surveywaves.sources.filesystem import resolve_path, list_completed_folders

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and drop those it rejects, such as null and empty texts."""
    return drop_low_quality(docs, train_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (five-word shingles, Jaccard >= 80%), keeping each group's smallest id."""
    return drop_near_duplicates(docs, percent=80, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, split_items(read_table(spark, data_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact all credentials and recompute `n_chars`, which is null for a null text. No rows are dropped."""
    return redact_credentials(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """BPE-encode each row and return `doc_id`, `n_tokens` and `ids`. Null and empty texts produce no token ids."""
    return bpe.encode(docs, Vocabulary(spark)).select("doc_id", "n_tokens", "ids")


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str | None = None,
) -> DataFrame:
    """Run the named stages on `documents`, checkpointing each output under `work_dir` for the next stage to read.

    `work_dir` defaults to a new path in the shared scratch directory. Pass the `work_dir` of an interrupted run to
    resume after its last completed stage. Changes to the input tables or stage code do not invalidate checkpoints,
    so they require a new `work_dir`.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    dataset_id = resolve_path(spark, data_dir)
    for name, stage in stages:
        # Checkpoints are keyed by stage name and input dataset, and each attempt writes to its own directory.
        prefix = f"{name}-{xxhash.xxh3_64_hexdigest(dataset_id.encode())}"
        checkpoints = list_completed_folders(spark, f"{work_dir}/{prefix}-*")
        dataset_id = min(checkpoints, default=f"{prefix}-{uuid.uuid4().hex}")
        path = f"{work_dir}/{dataset_id}"
        docs = (
            spark.read.parquet(path)
            if checkpoints
            else materialize_to_path(stage(spark, docs, data_dir), path)
        )
    return docs
