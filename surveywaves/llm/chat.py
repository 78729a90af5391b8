"""Convert conversations to training examples: the rendered text, its token ids, and a loss mask over the replies.

A turn is rendered as `<turn>role<says>text</turn>` plus a newline. The markers are special tokens, so no token crosses
a reply boundary. The whole conversation is encoded once; the byte spans of its replies are then intersected with
those of its tokens by binary search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from surveywaves.llm.arrays import range_mask, offsets, iter_list_rows
from surveywaves.llm.frames import stored, sanitized_text
from surveywaves.llm.vocabulary import Vocabulary
from surveywaves.operators.joins import join_lookup

Item = TypeVar("Item")

OPEN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
PART_CHARS = 2**20

_PARTS_PER_SECTION = 2**32
_ROW_OVERHEAD_CHARS = 32
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){SAYS}(.*?){CLOSE}\n", re.DOTALL)


class ChatTemplate:
    """Renders and parses conversation turns. `path` is the tokenizer file, as in `Vocabulary`."""

    def __init__(self, spark: SparkSession, path: str | None = None, trained_role: str = "assistant") -> None:
        self.vocabulary = Vocabulary(spark, path, markers=[OPEN, SAYS, CLOSE])
        self.trained_role = trained_role
        self._control = re.compile("|".join(map(re.escape, ["\\", *self.vocabulary.special])))

    def escape(self, text: str) -> str:
        """Escape backslashes by doubling them, and special tokens by adding a backslash after their first character."""
        return self._control.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text)

    def render(self, turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, token ids and per-token loss mask for the (role, text) turns."""
        segments = [
            segment
            for role, text in turns
            for segment in (f"{OPEN}{self.escape(role)}{SAYS}", self.escape(text), f"{CLOSE}\n")
        ]
        text, segment_bounds = "".join(segments), offsets([len(segment.encode()) for segment in segments])
        reply_indices = 3 * np.flatnonzero([role == self.trained_role for role, _ in turns]) + 1
        ids = self.vocabulary.encode(text)
        token_bounds = self.vocabulary.byte_bounds(ids)
        starts = np.searchsorted(token_bounds[1:], segment_bounds[reply_indices], "right")
        ends = np.searchsorted(token_bounds[:-1], segment_bounds[reply_indices + 1], "left")
        return text, ids.view(np.int32), range_mask(starts, ends, len(ids))

    def parse(self, text: str) -> list[tuple[str, str]]:
        return [(self.unescape(role), self.unescape(content)) for role, content in _TURN_PATTERN.findall(text)]


def _batch_by_weight(items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int) -> Iterator[list[Item]]:
    """Group items into batches, yielding each batch as soon as its total weight exceeds `limit`."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item) + _ROW_OVERHEAD_CHARS
        if weight > limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _count_text_chars(row: tuple) -> int:
    return sum(len(value) for value in row if isinstance(value, str))


def _stream_rows(df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Stream each partition's rows through `transform` in order, keeping only a bounded batch in memory."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def get_values(column: pa.Array) -> Iterable:
            return iter_list_rows(column) if pa.types.is_list(column.type) else column.to_pylist()

        rows = (row for batch in batches for row in zip(*map(get_values, batch.columns)))
        for output_rows in _batch_by_weight(transform(rows), _count_text_chars, PART_CHARS):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, schema)


def _partition_conversations(turns: DataFrame, part_chars: int) -> DataFrame:
    """Sort each conversation within one partition, or across several (numbered by `section`) if it is oversized.

    Range partitioning uses the actual distribution of turn numbers, so gaps and outliers do not cause skew.
    """
    total_chars = F.sum(F.length(F.concat_ws("", "role", "text")) + _ROW_OVERHEAD_CHARS)
    sizes = turns.groupBy("conv_id").agg((total_chars > part_chars).alias("oversized"))
    flagged_turns = join_lookup(turns, stored(sizes.where("oversized"), "long-conversations"), ["conv_id"], "left")
    return (
        flagged_turns.repartitionByRange("conv_id", F.when(F.col("oversized"), F.col("turn")).asc_nulls_last())
        .sortWithinPartitions("conv_id", *map(F.asc_nulls_last, ("turn", "role", "text")))
        .withColumn("section", F.when(F.col("oversized"), F.spark_partition_id()).otherwise(0))
    )


def format_conversations(turns: DataFrame, template: ChatTemplate, part_chars: int = PART_CHARS) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `part`, `text`, `ids` and `loss_mask`.

    Each conversation becomes one row; only those over `part_chars` characters are split, at turn boundaries. Split
    points may vary between runs, but concatenating the rows in `part` order always yields the same text, ids and mask.
    Turns are sorted by `turn`, then role and text, with null turns and roles last. A null role or text is treated as
    empty, duplicate rows are kept, and rows with a null `conv_id` form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """

    def render(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
            for index, part in enumerate(_batch_by_weight(map(itemgetter(2, 3), section_rows), _count_text_chars, 2 * part_chars)):
                yield conv_id, section * _PARTS_PER_SECTION + index, *template.render(part)

    sanitized = turns.select(F.col("conv_id").cast("long"), "turn", "role", sanitized_text().alias("text"))
    ordered = _partition_conversations(sanitized, part_chars).select("conv_id", "section", F.coalesce("role", F.lit("")), "text")
    schema = "conv_id long, part long, text string, ids array<int>, loss_mask array<boolean>"
    return _stream_rows(ordered, render, schema)


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute counts and checksums for verifying that turns are unchanged and the loss mask covers only the replies.

    Returns, per `conv_id`: `n_turns` and `turns_sha256` (each parsed turn's role and text, both newline-terminated),
    `loss_chars` and `loss_sha256` (tokens in the loss mask, decoded and unescaped), `formatted_chars` and `n_tokens`.
    """

    def parse_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, text, ids, loss_mask in rows:
            turns = template.parse(text)
            transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
            loss_text = template.unescape(template.vocabulary.decode(ids[loss_mask]))
            yield conv_id, part, transcript, loss_text, len(turns), len(text), len(ids)

    def aggregate_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash, loss_hash, totals = hashlib.sha256(), hashlib.sha256(), np.zeros(4, np.int64)
            for _, _, transcript, loss_text, *counts in parts:
                turns_hash.update(transcript.encode())
                loss_hash.update(loss_text.encode())
                totals += len(loss_text), *counts
            loss_chars, n_turns, n_chars, n_tokens = totals.tolist()
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars, n_tokens

    parts = _stream_rows(
        formatted.select("conv_id", "part", "text", "ids", "loss_mask"),
        parse_parts,
        "conv_id long, part long, transcript string, learned string, n_turns long, n_chars long, n_tokens long",
    )
    return _stream_rows(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        aggregate_parts,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long, n_tokens long",
    )
