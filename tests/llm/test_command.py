"""Test the corpus pipeline CLI on a synthetic document."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import assert_rows
from tests.llm.test_stages import write_tables


def test_resumed_run_writes_same_tokens_without_rerunning_stages(
    spark, tmp_path, tokenizer
):
    data_dir = write_tables(spark, tmp_path, [(1, "Hello there")], "a b c d")
    work_dir = tmp_path / "work"
    for output_dir in (f"{tmp_path}/first", f"{tmp_path}/second"):
        corpus_pipeline.main(
            ["--data", data_dir, "--work", str(work_dir), "--out", output_dir]
        )
        assert_rows(
            spark.read.parquet(output_dir),
            [(1, 2, tokenizer.encode("Hello there").ids)],
        )
        assert len(list(work_dir.iterdir())) == len(corpus_pipeline.STAGES)


def test_fails_fast_if_output_exists(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--data", f"{tmp_path}/unread", "--out", str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
