"""Split large CSV files into chunks at record boundaries, since Spark reads each multiline CSV file in a single task.

Each file split is copied by its own task. Only the lines of records that span splits are shuffled. No fields are
parsed here, so small and large files go through the same CSV reader.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from surveywaves.session import create_local_dataframe, new_scratch_path, side_session

SPLIT_BYTES = 128 * 2**20

# In the split at byte offset `start`, lines in [`whole_from`, `whole_until`) form complete records. Earlier lines are
# the header or continue a record from the split at `begun_at`; later lines start a record that spans splits.
# `unended` is the number of a final line that is missing its CRLF.
SPLIT_BOUNDARY_TYPE = pa.struct(
    {"file": pa.string()}
    | dict.fromkeys(
        ["start", "begun_at", "whole_from", "whole_until", "unended"], pa.int64()
    )
)

_IDS_PER_PARTITION = 2**33
_PLACEHOLDER_HEADER = "c0"


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION


def read_split_lines(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Read each `line` with its `file`, its split's `start` offset, and a `line_no` that is stable across scans."""
    split_settings = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes,
        "maxPartitionNum": 2**31 - 1,
    }
    session = side_session(
        spark,
        {
            f"spark.sql.files.{name}": str(value)
            for name, value in split_settings.items()
        },
    )
    lines_df = session.read.text(
        path, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_size",
        "_metadata.file_block_start AS start",
        "value AS line",
    )
    return lines_df.withColumn("line_no", _row_index_in_partition())


def write_chunks(
    spark: SparkSession,
    path: str,
    split_bytes: int,
    cuts: Sequence[Row],
    record_end: str,
) -> str:
    """Copy the files in `cuts` into roughly split-sized chunks with placeholder headers, and return their directory."""
    lines_df = read_split_lines(spark, path, split_bytes)
    # Broadcast the boundaries: there is one small row per split, and any other join strategy would reorder the lines.
    boundaries_df = F.broadcast(
        create_local_dataframe(
            lines_df.sparkSession,
            cuts,
            from_arrow_type(SPLIT_BOUNDARY_TYPE).simpleString(),
        )
    )
    line, line_no = F.col("line"), F.col("line_no")
    record_split_start = F.when(line_no < F.col("whole_from"), F.col("begun_at"))
    tagged_lines_df = (
        lines_df.join(boundaries_df, ["file", "start"])
        .where((F.col("start") > 0) | (line_no >= F.col("whole_from")))
        .withColumn(
            "line",
            F.when(line_no == F.col("unended"), F.concat(line, F.lit("\r"))).otherwise(
                line
            ),
        )
        .withColumn(
            "seam",
            record_split_start.when(line_no >= F.col("whole_until"), F.col("start")),
        )
    )
    within_split_df = tagged_lines_df.where(F.col("seam").isNull()).select(line)
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", line_no, line)))[
        "line"
    ]
    cross_split_df = (
        tagged_lines_df.where(F.col("seam").isNotNull())
        .groupBy("file", "seam")
        .agg(sorted_lines.alias("lines"))
    )
    output_df = within_split_df.union(
        cross_split_df.select(F.array_join("lines", "\n"))
    )

    header = F.when(
        _row_index_in_partition() == 0,
        _PLACEHOLDER_HEADER + record_end.removesuffix("\n"),
    )
    output_dir = new_scratch_path(spark, "csv-pieces")
    output_df.select(F.concat_ws("\n", header, line)).write.option(
        "maxRecordsPerFile", 0
    ).text(output_dir)
    return output_dir
