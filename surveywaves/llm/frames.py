"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.llm.arrays import SLICE_BYTES, iter_text_slices
from surveywaves.session import new_scratch_path

DOC_JOIN_KEYS = ["doc_key", "text_key"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def doc_key_columns() -> list[Column]:
    """Return the document join keys. A text hash distinguishes rows with a duplicate or null `doc_id`."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return [doc_key.alias("doc_key"), F.hash("text").alias("text_key")]


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Select each document's join keys, `doc_id` and sanitized, non-null `text`."""
    return docs.select(
        *doc_key_columns(), F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )


def nest_with_doc_keys(docs: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct alongside the join keys, to avoid column name collisions in joins."""
    return docs.select(*doc_key_columns(), F.struct("*").alias("row"))


def materialize_to_path(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to the new directory `path`, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in the shared scratch directory so that it survives executor loss."""
    return materialize_to_path(df, new_scratch_path(df.sparkSession, purpose))


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to record batches that each contain about `batch_bytes` bytes of `text`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], batch_bytes):
                yield batch_fn(batch[row_slice])

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from `batch_fn`, which takes a bounded batch of texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply, return_type)


def sample_training_rows(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Deterministically sample up to roughly `max_rows` distinct keys, keeping one row per key."""
    is_sampled = F.pmod(F.xxhash64(*keys), F.lit(max(df.count(), 1))) < max_rows
    return df.filter(is_sampled).dropDuplicates(list(keys))
