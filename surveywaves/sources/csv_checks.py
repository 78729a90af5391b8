"""Validate CSV files for errors that Spark's CSV reader silently ignores.

Spark maps answers to the wrong questions when a file's headers are reordered, merges records when LF and CRLF endings
are mixed, and reads the rest of the file into one field after an unclosed quote. These checks reduce each file split to
one summary row, so no data record is parsed, sorted or shuffled. A task cannot know whether its split starts inside a
quoted field, so it computes statistics for both cases, and the preceding splits then determine which one applies.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from surveywaves.session import shipped
from surveywaves.sources.csv_pieces import (
    SPLIT_BOUNDARY_TYPE,
    SPLIT_BYTES,
    read_split_lines,
)

# A quote opens a quoted field only if it is the field's first character.
_QUOTED_TEXT_PATTERN = '(?:[^"]|"")*'
_UNCLOSED_FIELD_PATTERN = (
    f'(?:(?:"{_QUOTED_TEXT_PATTERN}")?(?:[^",][^,]*)?,)*"{_QUOTED_TEXT_PATTERN}'
)
# Match lines that end inside a quoted field. The first pattern is for lines starting outside quotes, the second inside.
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_FIELD_PATTERN}$",
    f'^{_QUOTED_TEXT_PATTERN}(?:"(?:[^",][^,]*)?,{_UNCLOSED_FIELD_PATTERN})?$',
)
_HEADERS_TYPE = pa.list_(pa.string())
_RECORD_ENDS_TYPE = pa.struct(
    {"open": pa.bool_()}
    | dict.fromkeys(["lf", "crlf", "after_first", "after_last"], pa.int64())
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {"file": pa.string(), "headers": _HEADERS_TYPE, "ends": pa.list_(_RECORD_ENDS_TYPE)}
    | dict.fromkeys(
        ["file_size", "start", "size", "first_line", "next_line"], pa.int64()
    )
)
_INSPECTION_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": _HEADERS_TYPE,
        "record_end": pa.string(),
        "fault": pa.string(),
        "cuts": pa.list_(SPLIT_BOUNDARY_TYPE),
    }
)
_BYTE_ORDER_MARK_SIZE = 3


@dataclass
class _RecordEndStats:
    """Counts of a split's unquoted line endings, and the line numbers that follow the first and last of them."""

    open: bool
    lf: int = 0
    crlf: int = 0
    after_first: int = 0
    after_last: int = 0

    def add(
        self,
        quote_transitions: list[tuple[bool, bool]],
        ends_with_cr: np.ndarray,
        line_nos: np.ndarray,
    ) -> None:
        in_quotes = np.array(
            list(
                accumulate(
                    quote_transitions,
                    lambda state, transition: transition[state],
                    initial=self.open,
                )
            )
        )[1:]
        self.lf += int((~in_quotes & ~ends_with_cr).sum())
        self.crlf += int((~in_quotes & ends_with_cr).sum())
        self.open = bool(in_quotes[-1])
        record_starts = line_nos[~in_quotes] + 1
        if record_starts.size:
            self.after_first, self.after_last = self.after_first or int(
                record_starts[0]
            ), int(record_starts[-1])


class _SplitStats:
    """A split's byte size, line range and record-ending statistics for both initial states: outside and inside quotes."""

    def __init__(self) -> None:
        self.size = self.first_line = self.next_line = 0
        self.ends = _RecordEndStats(open=False), _RecordEndStats(open=True)

    def add(self, batch: pa.RecordBatch) -> pa.Array:
        lines = batch["line"]
        line_nos = batch["line_no"].to_numpy()
        quote_transitions = list(
            zip(
                *(
                    np.array(pc.match_substring_regex(lines, pattern)).tolist()
                    for pattern in _ENDS_IN_QUOTES_PATTERNS
                )
            )
        )
        ends_with_cr = np.array(pc.ends_with(lines, "\r"))
        for end_stats in self.ends:
            end_stats.add(quote_transitions, ends_with_cr, line_nos)
        self.first_line, self.next_line = (
            self.first_line if self.size else int(line_nos[0])
        ), int(line_nos[-1]) + 1
        self.size += pc.sum(pc.binary_length(lines)).as_py() + len(lines)
        return lines


def _parse_first_record(batches: Iterable[pa.Array]) -> tuple[list[str] | None, int]:
    """Return the first non-empty record (None if missing or malformed) and the number of lines up to its end."""
    lines = (
        line.as_py().decode(errors="replace") + "\n"
        for batch in batches
        for line in batch
    )
    csv.field_size_limit(sys.maxsize)
    reader = csv.reader(lines, strict=True)
    try:
        return next(filter(None, reader), None), reader.line_num
    except csv.Error:
        return None, 0


def _summarise_split(batches: Iterator[pa.RecordBatch], start_offset: int) -> dict:
    stats = _SplitStats()
    headers, header_line_count = (
        _parse_first_record(map(stats.add, batches)) if start_offset == 0 else (None, 0)
    )
    for batch in batches:
        stats.add(batch)
    stats.first_line += header_line_count
    return vars(stats) | {"headers": headers, "ends": list(map(vars, stats.ends))}


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        run_ends = {
            end
            for name in ("file", "start")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield {
                name: batch[name][start].as_py()
                for name in ("file", "file_size", "start")
            }, batch[start:end]


@shipped
def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split_metadata, slices in groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        summary = _summarise_split(map(itemgetter(1), slices), split_metadata["start"])
        yield pa.RecordBatch.from_pylist(
            [split_metadata | summary], _SPLIT_SUMMARY_SCHEMA
        )


@shipped
def _inspect_file(summaries: pa.Table) -> pa.Table:
    splits = summaries.sort_by("start").to_pylist()
    file = splits[0]["file"]
    headers = splits[0]["headers"]
    error = None
    boundaries = []
    in_quotes = False
    lf_count = 0
    crlf_count = 0
    record_split_start = 0
    for split in splits:
        end_stats = _RecordEndStats(**split["ends"][in_quotes])
        first_record_line = (
            (end_stats.after_first or split["next_line"])
            if in_quotes
            else split["first_line"]
        )
        boundaries.append(
            split
            | {
                "begun_at": record_split_start,
                "whole_from": first_record_line,
                "whole_until": end_stats.after_last,
            }
        )
        if first_record_line < split["next_line"]:
            record_split_start = split["start"]
        in_quotes = end_stats.open
        lf_count = lf_count + end_stats.lf
        crlf_count = crlf_count + end_stats.crlf

    unread_bytes = splits[0]["file_size"] - sum(split["size"] for split in splits)
    unterminated_lines = int(unread_bytes not in (0, _BYTE_ORDER_MARK_SIZE))
    if headers is None:
        error = "lacks a whole header record"
    elif in_quotes:
        error = "is cut off inside a quoted field"
    elif crlf_count and lf_count > unterminated_lines:
        error = "mixes LF and CRLF record ends"
    elif crlf_count and (lf_count or unread_bytes + 1 in (0, _BYTE_ORDER_MARK_SIZE)):
        boundaries[-1]["unended"] = splits[-1]["next_line"] - 1
    result = {
        "file": file,
        "headers": headers,
        "record_end": "\r\n" if crlf_count else "\n",
        "fault": error,
    }
    return pa.Table.from_pylist(
        [result | {"cuts": boundaries if len(boundaries) > 1 else None}],
        _INSPECTION_SCHEMA,
    )


def inspect_files(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per `file` under `path` with its `headers`, `record_end` and `fault` (null if the file is valid).

    Headers are parsed from the first split only. Multi-split files also get `cuts`, the boundaries for `write_chunks`.
    """
    lines_df = read_split_lines(spark, path, split_bytes).withColumn(
        "line", F.col("line").cast("binary")
    )
    summaries_df = lines_df.mapInArrow(
        _summarise_splits, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    )
    return summaries_df.groupBy("file").applyInArrow(
        _inspect_file, from_arrow_schema(_INSPECTION_SCHEMA)
    )
