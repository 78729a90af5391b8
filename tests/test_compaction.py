"""Tests that wide rows are packed, shuffled once and unpacked losslessly."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from surveywaves.functions.compaction import pack_columns, unpack_columns
from surveywaves.session import create_local_dataframe
from surveywaves.sources.keyed_table import KeyedTable
from tests.compare import rows


def test_pack_unpack_round_trips_arbitrary_text(spark):
    # Synthetic edge cases: the separator character and, below, invalid UTF-8 bytes.
    texts = [None, "", " ", "\x1f", "a\x1fb", 'é\n"']
    column_names = ["a b", "c.d"]
    records = [(row_id, *pair) for row_id, pair in enumerate(product(texts, texts))]
    df = create_local_dataframe(spark, records, "id int, `a b` string, `c.d` string")
    assert rows(unpack_columns(pack_columns(df, column_names), column_names)) == records
    assert rows(unpack_columns(pack_columns(df, []), [])) == records
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("a")
    )
    assert rows(
        unpack_columns(pack_columns(invalid_utf8_df, ["a"]), ["a"]).select(F.hex("a"))
    ) == [("61FF",)]


def test_upsert_shuffles_and_sorts_existing_rows_once(
    spark, tmp_path, settings, written_plans
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.put(spark.range(3).withColumn("answer", F.lit("old")))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.put(spark.range(2, 4).withColumn("answer", F.lit("new")))
    plan = written_plans[f"{tmp_path}/version-1"]
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    assert rows(table.read()) == [(0, "old"), (1, "old"), (2, "new"), (3, "new")]
