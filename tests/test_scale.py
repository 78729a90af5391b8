"""Tests for physical plan properties that keep queries fast and reliable on a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves import Survey, WaveFolder
from surveywaves.labour import marts
from surveywaves.operators.counts import with_total
from surveywaves.plans.index import discover_queries
from surveywaves.plans.statements import statement
from surveywaves.session import collect_bounded, get_shared_dir
from surveywaves.sources.csv_checks import inspect_files
from surveywaves.sources.keyed_table import KeyedTable
from surveywaves.sources.raw import read_csv_wave
from surveywaves.sources.storage import write_table
from surveywaves.sources.tables import read_survey
from tests.compare import assert_matches_sql

SHUFFLE_FREE_QUERIES = ["stack_waves", "manual_alias", "band_midpoint"]
SINGLE_SCAN_QUERIES = [
    "gold_salary_by_level",
    "gold_tech_adoption",
    "gender_share_by_wave",
    "region_share",
    "work_model_shift",
    "question_profile",
    "incomplete_question_counts",
    "option_adoption_trend",
    "repeated_responses",
    "salary_cube",
    "salary_peer_percentile",
    "panel_level_transitions",
    "submission_bursts",
]


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )
    subquery_initial_plan_pattern = r"(?s)== Initial Plan ==.*?FileScan"
    return re.sub(subquery_initial_plan_pattern, "", plan)


@pytest.mark.parametrize("name", SHUFFLE_FREE_QUERIES + SINGLE_SCAN_QUERIES)
def test_query_scans_once_and_runs_entirely_in_jvm(spark, awkward_dir, name):
    plan = get_executed_plan(discover_queries()[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
    assert ("Exchange" not in plan) == (name in SHUFFLE_FREE_QUERIES)


def test_gold_and_analyses_prune_unused_silver_columns(spark, awkward_dir, tmp_path):
    survey = read_survey(spark, awkward_dir)
    silver_df = write_table(survey.silver(), str(tmp_path / "silver")).rows
    plan = get_executed_plan(marts.WORK_MODEL.build(marts.with_salary(silver_df)))
    assert "PushedFilters: [IsNotNull(modelo_trabalho)]" in plan
    assert "ReadSchema: struct<modelo_trabalho:string,ano_pesquisa:string>" in plan
    stored_survey = Survey.from_silver(silver_df, survey.layout.labels)
    assert "ReadSchema: struct<nivel:string,ano_pesquisa:string>" in get_executed_plan(
        stored_survey.silver(["nivel"])
    )


@pytest.mark.parametrize("other_end", ["\n", "\r\n"])
def test_csv_records_are_not_sorted_or_shuffled(spark, tmp_path, other_end):
    for name, line_ending in {"a.csv": "\n", "b.csv": other_end}.items():
        (tmp_path / name).write_bytes(f"a,b{line_ending}1,2{line_ending}".encode())
    inspection_input_plan = get_executed_plan(
        inspect_files(spark, str(tmp_path))
    ).split("MapInArrow")[1]
    parsing_plan = get_executed_plan(
        read_csv_wave(spark, WaveFolder("x", "prefixed", str(tmp_path))).rows
    )
    assert not re.search(
        r"\b(Sort|Exchange|Window)", inspection_input_plan + parsing_plan
    )


def test_keyed_table_reads_with_plain_scan_and_upserts_only_affected_buckets(
    spark, tmp_path, settings
):
    def get_bucket_dirs(df: DataFrame) -> set[str]:
        return {path.rpartition("/")[0] for path in df.inputFiles()}

    table = KeyedTable(spark, str(tmp_path), ["id"], ids_per_run=10)
    update_and_insert_df = spark.range(5, 106, 100)
    table.put(spark.range(103))
    buckets_before = get_bucket_dirs(table.read())
    assert (
        len(buckets_before) == 11
        and len(get_bucket_dirs(table.read(near=update_and_insert_df))) == 2
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.put(update_and_insert_df)
        assert not re.search("Exchange|Join|Sort", get_executed_plan(table.read()))
    assert len(get_bucket_dirs(table.read()) - buckets_before) == 2
    assert table.read().count() == 104 and table.read(near=spark.range(0)).isEmpty()


def test_skewed_group_is_split_across_tasks(spark, settings):
    skewed_df = spark.range(0, 300_000, numPartitions=8).withColumn(
        "g", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(skew_join_conf):
        joined_df = with_total(skewed_df, "id", ["g"], "total")
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum(F.col("id") + F.col("total")))
        )


@pytest.mark.parametrize("name", ["questions_safe", "role_frequency_vs_pay"])
def test_intermediate_results_survive_executor_loss(spark, awkward_dir, name):
    result = discover_queries()[name](spark, awkward_dir)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_matches_sql(result, awkward_dir, statement(name))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 bands"):
        collect_bounded(spark.range(4), 3, "bands")


def _session_without_checkpoints(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_falls_back_to_local_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_session_without_checkpoints("yarn", {}))
    cluster_session = _session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        get_shared_dir(cluster_session)
        == cluster_session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )
    assert "surveywaves-" in get_shared_dir(
        _session_without_checkpoints("local[2]", {})
    )
