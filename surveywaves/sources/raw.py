"""Read one wave's raw export as its header record and a DataFrame of positional string columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from surveywaves.names import WAVE
from surveywaves.operators.alignment import union_tables
from surveywaves.operators.survey import cell_sql
from surveywaves.session import new_scratch_path
from surveywaves.sources.csv_checks import inspect_files
from surveywaves.sources.csv_pieces import SPLIT_BYTES, write_chunks
from surveywaves.sources.scans import rebind_to_session, create_scan_session
from surveywaves.sources.storage import write_table
from surveywaves.spec import Wave, WaveFolder


@dataclass(frozen=True)
class RawWave:
    """A wave with its records. Headers make poor column names, so the columns are `c0`, `c1` and so on."""

    wave: Wave
    rows: DataFrame


def _to_positional_columns(records: DataFrame, width: int) -> DataFrame:
    return records.selectExpr(
        *[f"{cell_sql(column_no)} AS c{column_no}" for column_no in range(width)]
    )


def wave_from_records(records: DataFrame, wave: Wave) -> RawWave:
    """Extract one wave from a DataFrame of records that are already parsed into `cells`."""
    return RawWave(
        wave,
        _to_positional_columns(
            records.filter(F.col(WAVE) == wave.label), len(wave.headers)
        ),
    )


def _inspect_and_group_files(
    spark: SparkSession, path: str, split_bytes: int
) -> tuple[DataFrame, list[Row], int]:
    """Return the inspection results, file groups and split size used, retrying with larger splits until headers fit."""
    files_df = inspect_files(spark, path, split_bytes)
    example_file = F.min("file").alias("example")
    boundaries = F.flatten(F.collect_list("cuts")).alias("cuts")
    # A valid directory has at most two file groups (LF and CRLF), so any three are enough to report an error.
    file_groups = (
        files_df.groupBy("headers", "record_end", "fault")
        .agg(example_file, boundaries)
        .take(3)
    )
    if any(
        boundary.start >= split_bytes
        for group in file_groups
        if group.headers is None
        for boundary in group.cuts
    ):
        return _inspect_and_group_files(spark, path, 4 * split_bytes)
    return files_df, file_groups, split_bytes


def _validate_common_headers(
    file_groups: list[Row], folder: WaveFolder
) -> tuple[str, ...]:
    """Check that all files are valid and have the same headers, and return those headers."""
    if not file_groups:
        raise ValueError(
            f"wave {folder.label!r} has no file with a whole header record in {folder.path}"
        )
    for group in sorted(file_groups, key=lambda group: not group.fault):
        if group.fault:
            raise ValueError(f"{group.example} {group.fault}")
        if group.headers != file_groups[0].headers:
            raise ValueError(
                f"{file_groups[0].example} and {group.example} have different headers"
            )
    return tuple(file_groups[0].headers)


def read_csv_wave(spark: SparkSession, folder: WaveFolder) -> RawWave:
    """Read a directory of CSV files with identical headers, or raise a ValueError that identifies an invalid file.

    Empty and missing fields become null, extra fields are dropped, and values are neither trimmed nor cast.
    Spark cannot split multiline CSV files, so large files are first copied in chunks to the shared directory.
    Each task then parses one file or chunk, or as many small ones as `create_scan_session` allows.
    """
    files_df, file_groups, split_bytes = _inspect_and_group_files(
        spark, folder.path, SPLIT_BYTES
    )
    wave = Wave(
        folder.label, folder.header_style, _validate_common_headers(file_groups, folder)
    )
    file_path = F.col("_metadata.file_path")
    large_files = sorted(
        {boundary.file for group in file_groups for boundary in group.cuts}
    )
    scan_session = create_scan_session(spark)

    def read_csv(path: str, record_end: str) -> DataFrame:
        schema = ", ".join(
            f"c{column_no} string" for column_no in range(len(wave.headers))
        )
        csv_options = {
            "header": True,
            "multiLine": True,
            "escape": '"',
            "lineSep": record_end,
        }
        return scan_session.read.csv(
            path, schema, recursiveFileLookup=True, **csv_options
        )

    def read_small_files(group: Row) -> DataFrame:
        records_df = read_csv(folder.path, group.record_end)
        # Spark pushes this filter down to the file listing, so the large files are not opened.
        return (
            records_df.filter(~file_path.isin(large_files))
            if large_files
            else records_df
        )

    chunk_dfs = [
        read_csv(
            write_chunks(spark, folder.path, split_bytes, group.cuts, group.record_end),
            group.record_end,
        )
        for group in file_groups
        if group.cuts
    ]
    if len(file_groups) == 1:
        return RawWave(
            wave,
            rebind_to_session(
                spark, union_tables([read_small_files(file_groups[0]), *chunk_dfs])
            ),
        )

    # Writing the lookup table gives it size statistics, so Spark can join against it without shuffling the records.
    record_ends_df = write_table(
        files_df.select("file", "record_end"), new_scratch_path(spark, "record-ends")
    ).rows

    def read_group_files(group: Row) -> DataFrame:
        records_df = read_small_files(group).withColumn("file", file_path)
        return records_df.join(
            record_ends_df.filter(F.col("record_end") == group.record_end),
            "file",
            "left_semi",
        ).drop("file")

    return RawWave(
        wave,
        rebind_to_session(
            spark, union_tables([*map(read_group_files, file_groups), *chunk_dfs])
        ),
    )
