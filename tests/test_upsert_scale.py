"""Tests that the number of rows per upsert task stays bounded as the batch grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveywaves import session
from surveywaves.jobs.current import open_current_silver, upsert
from surveywaves.operators.versions import deduplicate_hot_keys
from surveywaves.sources.keyed_table import KeyedTable
from tests.compare import rows
from tests.made_up import make_small_survey


def test_batch_is_split_into_bounded_partitions_before_sorting(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 10)
    table = open_current_silver(spark, str(tmp_path))
    upsert(table, make_small_survey(spark, ["a"], [("x",)] * 70))
    _, pre_shuffle_plan = written_plans[f"{tmp_path}/version-0"].split("Exchange")
    assert (
        ", 7), REPARTITION_BY_NUM" in pre_shuffle_plan
        and "Sort" not in pre_shuffle_plan
    )
    assert table.read().count() == 70


def test_hot_key_is_deduplicated_before_shuffle(spark, tmp_path):
    versions_df = spark.range(5_000).selectExpr(
        "IF(id < 4, id % 2, NULL) AS k", "id AS version"
    )
    assert deduplicate_hot_keys(versions_df, ["k"], ["version"]).count() == 5
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.put(versions_df.withColumn("answer", F.lit("first")), newest_by="version")
    files_before = sorted(table.read().inputFiles())
    table.put(versions_df.withColumn("answer", F.lit("replayed")), newest_by="version")
    assert set(rows(table.read())) == {
        (0, 2, "first"),
        (1, 3, "first"),
        (None, 4_999, "first"),
    }
    assert sorted(table.read().inputFiles()) == files_before


@pytest.mark.parametrize(
    "first_key", ["id", "shiftleft(id, 33)", "IF(id % 10 = 0, id * 1000, NULL)"]
)
def test_oversized_bucket_is_split_across_tasks_by_row_count(
    spark, tmp_path, monkeypatch, first_key
):
    monkeypatch.setattr(session, "MAX_ROWS_PER_TASK", 200)
    keys_df = spark.range(10_000).selectExpr(f"{first_key} AS k", "id")
    table = KeyedTable(spark, str(tmp_path), ["k", "id"])
    for version in range(2):
        batch_df = keys_df.withColumn("version", F.lit(version))
        table.put(batch_df, newest_by="version")
        rows_per_task_df = (
            table.read()
            .groupBy(F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1))
            .count()
        )
        assert rows_per_task_df.agg(F.max("count")).first()[0] < 300
        assert rows(table.read()) == rows(batch_df)
