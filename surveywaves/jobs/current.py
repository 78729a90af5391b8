"""Maintain a Silver table with the latest version of each response by applying edits and uploaded corrections."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.columns import column
from surveywaves.functions.compaction import pack_columns, unpack_columns
from surveywaves.names import DELIVERY_COLUMNS, RECEIVED_AT, RESPONSE_ID, WAVE
from surveywaves.operators.counts import answered
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.layout import Layout
from surveywaves.operators.survey import Survey
from surveywaves.operators.uploads import (
    PROVENANCE_COLUMNS,
    get_accepted_records,
    with_status,
)
from surveywaves.operators.versions import get_latest_records
from surveywaves.session import materialize
from surveywaves.sources.keyed_table import KeyedTable

# Rows inserted by an upload have no response ID, so they are keyed by wave and token instead.
INSERTED_AS = "inserted_as"


def open_current_silver(spark: SparkSession, path: str) -> KeyedTable:
    """Open the current-state table: the Silver columns plus each row's IDs, timestamps and last applied upload."""
    return KeyedTable(spark, path, [RESPONSE_ID, INSERTED_AS])


def upsert(table: KeyedTable, batch: Survey) -> None:
    """Insert new responses and replace older versions, ignoring duplicates and late-arriving stale versions.

    Only buckets containing the batch's IDs are read, and only changed buckets are rewritten.
    """
    metadata_cols = list(dict.fromkeys([RESPONSE_ID, RECEIVED_AT, *DELIVERY_COLUMNS]))
    updates_df = batch.silver(keep=metadata_cols).withColumns(
        {
            "upload_id": F.lit(None).cast("bigint"),
            INSERTED_AS: F.lit(None).cast("string"),
        }
    )
    table.put(updates_df, newest_by=RECEIVED_AT)


def upsert_backlog(table: KeyedTable, backlog: Survey, batch_count: int) -> None:
    """Upsert a backlog in roughly equal batches by arrival time, so an interruption loses at most one batch of work."""
    if batch_count < 1:
        raise ValueError("a backlog needs at least one batch")
    received_at = F.col(RECEIVED_AT)
    quantiles = [index / batch_count for index in range(batch_count)]
    batch_starts = (
        backlog.records.agg(
            F.percentile_approx(F.unix_micros(received_at), quantiles)
        ).first()[0]
        or []
    )
    boundary_filters = [
        F.lit(True),
        *[
            received_at >= F.timestamp_micros(F.lit(start))
            for start in batch_starts[1:]
        ],
        F.lit(False),
    ]
    for at_or_after_start, at_or_after_end in pairwise(boundary_filters):
        upsert(
            table,
            Survey(
                backlog.records.filter(at_or_after_start & ~at_or_after_end),
                backlog.layout,
            ),
        )


def merge_uploads(
    table: KeyedTable, uploads_df: DataFrame, layout: Layout, token_col: str
) -> None:
    """Merge valid uploads into the table, joining on the wave and `token_col`.

    The latest uploaded record for each wave and token overwrites all answers in every matching row,
    or is inserted if no row matches. Records with a null token are skipped.
    """
    join_keys = [WAVE, token_col]
    answer_cols = layout.without(token_col)
    valid_df = answered(
        get_accepted_records(with_status(uploads_df, layout.waves), layout), token_col
    )
    latest_df = materialize(
        get_latest_records(
            pack_columns(valid_df, answer_cols), join_keys, PROVENANCE_COLUMNS
        ).drop("uploaded_at", "record_no")
    )
    target_df = table.read().select(
        *DELIVERY_COLUMNS, INSERTED_AS, *map(column, join_keys)
    )
    matched_df = materialize(
        join_lookup(
            answered(target_df, token_col),
            latest_df.select(*map(column, join_keys)),
            join_keys,
            "left_semi",
        )
    )

    unmatched_df = join_lookup(
        latest_df,
        matched_df.select(*map(column, join_keys)).distinct(),
        join_keys,
        "left_anti",
    )
    inserts_df = unmatched_df.withColumn(
        INSERTED_AS, F.to_json(F.array(*map(column, join_keys)))
    )
    table.put(
        unpack_columns(
            join_lookup(matched_df, latest_df, join_keys).unionByName(
                inserts_df, allowMissingColumns=True
            ),
            answer_cols,
        )
    )


def with_outcome(df: DataFrame) -> DataFrame:
    """Add an `outcome` column showing how uploads affected each row: `inserted`, `updated` or `kept` (unchanged)."""
    change_type = F.when(F.col(RESPONSE_ID).isNull(), "inserted").otherwise("updated")
    return df.withColumn(
        "outcome", F.when(F.col("upload_id").isNull(), "kept").otherwise(change_type)
    )
