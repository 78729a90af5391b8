"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import json
import os
from dataclasses import asdict, replace

import pytest

from surveywaves.cli import main
from surveywaves.jobs.current import open_current_silver
from surveywaves.plans.statements import statement
from surveywaves.sources.batches import BatchStore
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.made_up import make_dirty_tables, write_csv_folders


def run(command: str, **options) -> None:
    main([command, *(f"--{name}={value}" for name, value in options.items())])


def test_csv_to_reports_pipeline_with_relative_root(spark, tmp_path, capsys):
    spec = write_csv_folders(tmp_path / "raw", make_dirty_tables())
    root = os.path.relpath(tmp_path / "team's output")
    for name, waves in {
        "earlier.json": spec.waves[:-1],
        "all.json": spec.waves,
    }.items():
        (tmp_path / name).write_text(json.dumps(asdict(replace(spec, waves=waves))))

    run("silver", spec=tmp_path / "earlier.json", root=root)
    assert "perguntas_seguras" in capsys.readouterr().out
    run("append", spec=tmp_path / "all.json", root=root)
    assert "dropped_ambiguous" in capsys.readouterr().out
    run("gold", spec=tmp_path / "all.json", root=root)
    assert "010, 2025-2026, verão/9" in capsys.readouterr().out
    run("publish", root=root, namespace="from_the_shell")
    assert "regiao onde mora" in capsys.readouterr().out
    for namespace in ("from_the_shell", "lost_with_its_session"):
        run(
            "run",
            spec=tmp_path / "all.json",
            root=root,
            namespace=namespace,
            start="reports",
        )
        assert capsys.readouterr().out.count("report_") == 8
    run("views", root=root, namespace="from_the_shell")
    assert capsys.readouterr().out.count("report_") == 8
    for command, extra_options, expected_output in [
        ("audit", {"source": "bronze"}, "modelo atual"),
        ("backfill", {"namespace": "from_the_shell"}, "anos_presentes"),
        ("analyses", {}, "work_model_shift"),
        ("validate", {}, "balanced"),
    ]:
        run(command, spec=tmp_path / "all.json", root=root, **extra_options)
        assert expected_output in capsys.readouterr().out


def test_jobs_run_on_input_tables(spark, awkward_dir, tmp_path, capsys):
    run("crosswalk", data=awkward_dir, root=tmp_path / "crosswalk")
    run("uploads", data=awkward_dir, root=tmp_path / "uploads")
    assert "files quarantined" in capsys.readouterr().out
    for command in ("upsert", "merge"):
        run(command, data=awkward_dir, root=tmp_path / "current")
    merged_df = open_current_silver(spark, str(tmp_path / "current")).read()
    assert merged_df.count() == len(
        fetch_sql_rows(awkward_dir, statement("upload_merge"))
    )
    run("refresh", data=awkward_dir, root=tmp_path / "roles", number=7)
    assert BatchStore(spark, str(tmp_path / "roles" / "published")).numbers() == [7]


def test_batch_query_and_stream_write_same_results(spark, awkward_dir, tmp_path):
    run("query", name="gold_salary_by_level", data=awkward_dir, out=tmp_path / "batch")
    run("stream", table="salaries", data=awkward_dir, root=tmp_path / "live")
    stream_output_df = BatchStore(spark, str(tmp_path / "live" / "published")).last()
    for output_df in (spark.read.parquet(str(tmp_path / "batch")), stream_output_df):
        assert_matches_sql(output_df, awkward_dir, statement("gold_salary_by_level"))


def test_unknown_query_error_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        run("query", name="nonsense", data=".")
    assert "gold_salary_by_level" in capsys.readouterr().err
