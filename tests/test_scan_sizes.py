"""Tests that batch job input per task stays bounded as the survey grows, regardless of file partition settings."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves import SurveySpec, WaveFolder
from surveywaves.jobs import analyses, gold
from surveywaves.jobs.bronze import open_bronze
from surveywaves.jobs.end_to_end import run_survey
from surveywaves.jobs.silver import run_silver
from surveywaves.labour import questions as q
from surveywaves.sources import scans
from surveywaves.sources.storage import Folders
from tests.compare import rows
from tests.made_up import csv_text

FILES, RECORDS_PER_FILE = 24, 100
MAX_ROWS_PER_TASK = 4 * RECORDS_PER_FILE
# Synthetic responses with incompressible tokens.
RECORDS = [
    [
        hashlib.sha256(b"%d" % i).hexdigest(),
        q.WOMEN,
        q.LEVELS[0],
        q.SALARY_BANDS[0].label,
    ]
    for i in range(FILES * RECORDS_PER_FILE)
]


@pytest.fixture(autouse=True)
def packing_session(settings, monkeypatch) -> Iterator[None]:
    """Configure the session for one partition per scan and lower MAX_SCAN_BYTES to suit the small test files."""
    monkeypatch.setattr(scans, "MAX_SCAN_BYTES", 2**15)
    partition_conf = {
        "maxPartitionBytes": "1g",
        "openCostInBytes": "1",
        "minPartitionNum": "1",
        "maxPartitionNum": "1",
    }
    with settings(
        {f"spark.sql.files.{name}": value for name, value in partition_conf.items()}
    ):
        yield


@pytest.fixture
def spec(tmp_path_factory) -> SurveySpec:
    raw_dir = tmp_path_factory.mktemp("raw")
    header = ["1_id", "2_genero", "3_nivel", "4_faixa_salarial"]
    for i in range(FILES):
        (raw_dir / f"{i}.csv").write_bytes(
            csv_text([header, *RECORDS[i::FILES]]).encode()
        )
    return SurveySpec((WaveFolder("x", "prefixed", str(raw_dir)),))


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders(str(tmp_path))


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        row_count for _, row_count in rows(df.groupBy(F.spark_partition_id()).count())
    )


def test_silver_is_written_and_read_in_bounded_partitions(spark, spec, folders):
    silver = run_silver(spark, spec, folders.root)
    assert rows(silver.rows) == sorted((*record, "x") for record in RECORDS)
    for path in (folders.bronze("x"), folders.silver):
        rows_per_file_df = (
            spark.read.parquet(path).groupBy("_metadata.file_name").count()
        )
        assert (
            max(row_count for _, row_count in rows(rows_per_file_df))
            <= MAX_ROWS_PER_TASK
        )
    assert get_max_partition_rows(silver.rows) <= MAX_ROWS_PER_TASK
    assert (
        get_max_partition_rows(open_bronze(spark, folders, ["x"])["x"].rows)
        <= MAX_ROWS_PER_TASK
    )


def test_scan_table_respects_session_config_without_modifying_it(
    spark, tmp_path, settings
):
    path = str(tmp_path / "table")
    spark.range(8, numPartitions=8).selectExpr("id", "id AS `a.b c`").write.parquet(
        path
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "table" / "broken.parquet").write_text("not Parquet")
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.ignoreCorruptFiles": "true",
        }
    ):
        df = scans.scan_table(
            spark, path, spark.range(0).selectExpr("id", "id AS `a.b c`").schema
        )
        assert rows(df) == [(i, i) for i in range(8)]
        assert get_max_partition_rows(df) == 1
    assert (
        df.sparkSession is spark
        and spark.conf.get("spark.sql.files.maxPartitionNum") == "1"
    )
    plan = (
        df.filter("id = 3").select("id")._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "EqualTo(id,3)" in plan and "struct<id:bigint>" in plan and "Union" not in plan
    )


def test_end_to_end_run_builds_gold_from_bounded_partitions(
    spark, spec, folders, monkeypatch
):
    partition_sizes = []
    original_with_salary = gold.with_salary

    def record_partition_size(silver_df: DataFrame, bands) -> DataFrame:
        partition_sizes.append(get_max_partition_rows(silver_df))
        return original_with_salary(silver_df, bands)

    monkeypatch.setattr(gold, "with_salary", record_partition_size)
    reports = run_survey(spark, spec, folders.root, f"test_{uuid.uuid4().hex}")
    assert rows(reports["report_gender_share"].select(q.GENDER, "n")) == [
        (q.WOMEN, len(RECORDS))
    ]
    assert max(partition_sizes) <= MAX_ROWS_PER_TASK


def test_analyses_read_silver_in_bounded_partitions(spark, spec, folders, monkeypatch):
    partition_sizes = {}

    def track_partition_size(analysis: analyses.Analysis) -> analyses.Analysis:
        def build(source_df: DataFrame, waves) -> DataFrame:
            partition_sizes[analysis.name] = get_max_partition_rows(source_df)
            return analysis.build(source_df, waves)

        return analysis._replace(build=build)

    monkeypatch.setattr(
        analyses, "ANALYSES", tuple(map(track_partition_size, analyses.ANALYSES))
    )
    run_silver(spark, spec, folders.root)
    gold.run_gold(spark, folders.silver, folders.root)
    analysis_tables = analyses.run_analyses(
        spark, folders.root, ["x"], folders.analyses
    )
    assert (
        rows(analysis_tables["label_consistency"].rows.select("n"))
        == [(len(RECORDS),)] * 3
    )
    assert (
        max(
            partition_sizes["gender_share_by_wave"],
            partition_sizes["label_consistency"],
        )
        <= MAX_ROWS_PER_TASK
    )
