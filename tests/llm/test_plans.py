"""Test the query plans, skew handling and fault tolerance that corpus operators need on a large cluster."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from surveywaves.llm import credentials, robust_covariance
from surveywaves.llm.frames import stored
from surveywaves.llm.near_duplicates import near_duplicate_groups
from surveywaves.llm.substrings import remove_repeats
from tests.llm.corpus import assert_rows, documents, generate_text


def test_credential_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(credentials, "stored", lambda df, purpose: df)
    for operator in (credentials.scan_credentials, credentials.redact_credentials):
        operator(documents(spark, [(1, "text")])).explain()
        plan = capsys.readouterr().out
        assert "Join" in plan and not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", plan
        )


def test_covariance_step_uses_skew_join_for_hot_key(
    spark, settings, monkeypatch, capsys
):
    def explain_and_store(df, purpose):
        df.collect()
        df.explain()
        return stored(df, purpose)

    monkeypatch.setattr(robust_covariance, "stored", explain_and_store)
    group = F.expr("IF(id % 3 = 0, -1, id % 200)")
    point = F.array(F.randn(1), F.randn(2))
    points_df = spark.range(0, 60_000, numPartitions=8).select(
        group.alias("group"), point.alias("point")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(skew_join_conf):
        robust_covariance.fit_robust_covariance(points_df, 2, max_steps=1)
    assert capsys.readouterr().out.count("skew=true") == 2


@pytest.mark.parametrize("operator", [remove_repeats, near_duplicate_groups])
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(spark, operator):
    result = operator(
        documents(
            spark,
            [
                (doc_id, generate_text(random.Random(doc_id % 7), 60))
                for doc_id in range(10)
            ],
        )
    )
    expected = result.collect()
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_rows(result, expected)
