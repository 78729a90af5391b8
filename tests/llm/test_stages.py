"""Test the pipeline stages on a synthetic corpus with one injected case per stage."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from surveywaves.llm.frames import stored
from surveywaves.llm.stages import run_stages
from surveywaves.session import create_local_dataframe
from tests.llm.corpus import (
    assert_rows,
    documents,
    make_edge_case_documents,
    generate_text,
    words,
)


def write_tables(spark, data_dir, rows: list, benchmark_text: str) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    clean_rows = list(enumerate(generate_text(rng, 150) for _ in range(80)))
    benchmark_text = generate_text(rng, 30)
    prefix = generate_text(rng, 90)
    low_quality_rows = [(100 + i, "### ".join(words(rng, 60))) for i in range(12)]
    injected_rows = [
        (200, f"{clean_rows[7][1]} more"),
        (201, f"{generate_text(rng, 90)} {benchmark_text}"),
        (202, f"{prefix} token=made-up-value"),
    ]
    edge_case_rows = make_edge_case_documents()[:-3]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + injected_rows + edge_case_rows,
        benchmark_text,
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids_by_stage = [
        [*range(100, 112), -1, -2, -3, None],
        [200, -5, None],
        [201],
        [],
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = stored(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        assert_rows(
            docs.select("doc_id").exceptAll(output_df.select("doc_id")),
            zip(dropped_ids),
        )
        docs = output_df
    redacted = f"{prefix} token=[REDACTED]"
    assert_rows(
        docs.filter("doc_id = 202").select("text", "n_chars"),
        [(redacted, len(redacted))],
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).drop("n_tokens")
    assert_rows(
        encoded_df,
        [(row.doc_id, tokenizer.encode(row.text).ids) for row in docs.collect()],
    )


@pytest.mark.parametrize("rows", [[], [(1, "Hello there")]], ids=["empty", "single"])
def test_pipeline_runs_end_to_end_on_minimal_input(spark, tmp_path, tokenizer, rows):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, "a b c d"))
    assert_rows(
        result, [(doc_id, 2, tokenizer.encode(text).ids) for doc_id, text in rows]
    )


def make_drop_stage(doc_id: int, calls: list[int]) -> tuple:
    def stage(spark, docs, data_dir):
        calls.append(doc_id)
        return docs.filter(F.col("doc_id") != doc_id)

    return f"without_{doc_id}", stage


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")], "a b c d")
    calls = []
    stages = [make_drop_stage(1, calls), make_drop_stage(2, calls)]
    work_dir = f"{tmp_path}/work"

    def failing_stage(spark, docs, data_dir):
        return docs.withColumn(
            "text",
            F.when(F.col("doc_id") == 3, F.raise_error("stopped")).otherwise(
                F.col("text")
            ),
        )

    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_stages(spark, data_dir, [stages[0], ("without_2", failing_stage)], work_dir)
    for _ in range(2):
        assert_rows(
            run_stages(spark, data_dir, stages, work_dir).select("doc_id", "text"),
            [(3, "c")],
        )
        assert calls == [1, 2]


def test_checkpoint_is_not_reused_when_input_or_upstream_stages_differ(spark, tmp_path):
    first_dir = write_tables(
        spark, tmp_path / "one", [(1, "a"), (2, "b"), (3, "c")], "a b c d"
    )
    second_dir = write_tables(
        spark, tmp_path / "other", [(2, "b"), (4, "d")], "a b c d"
    )
    for data_dir, dropped_ids, remaining_id in [
        (first_dir, [1, 2], 3),
        (first_dir, [3, 2], 1),
        (second_dir, [1, 2], 4),
    ]:
        result = run_stages(
            spark,
            data_dir,
            [make_drop_stage(doc_id, []) for doc_id in dropped_ids],
            f"{tmp_path}/work",
        )
        assert_rows(result.select("doc_id"), [(remaining_id,)])
