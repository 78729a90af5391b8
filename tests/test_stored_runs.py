"""Tests for the audit, analysis, backfill and validation jobs on a run built from CSV directories."""

from __future__ import annotations

import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from surveywaves import SurveySpec
from surveywaves.jobs import backfill
from surveywaves.jobs.analyses import run_analyses
from surveywaves.jobs.audit import audit_csv, audit_run
from surveywaves.jobs.gold import publish_gold, run_gold
from surveywaves.jobs.silver import run_silver
from surveywaves.jobs.validation import GoldReconciliationError, validate_gold
from surveywaves.jobs.views import publish_report_views
from surveywaves.labour import questions as q
from surveywaves.plans.statements import statement
from surveywaves.session import run_concurrently
from surveywaves.sources.storage import RUN_SUMMARY, Folders, read_summary, write_table
from surveywaves.sources.tables import read_survey
from tests.compare import assert_matches_sql, rows
from tests.made_up import make_dirty_tables, write_csv_folders


@pytest.fixture(scope="module")
def spec(tmp_path_factory) -> SurveySpec:
    return write_csv_folders(tmp_path_factory.mktemp("raw"), make_dirty_tables())


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders(str(tmp_path / "out"))


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid.uuid4().hex}"


def files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def test_audit_detects_reworded_question_in_csv_and_bronze(spark, spec, folders):
    spec_without_aliases = SurveySpec(spec.waves[:3])
    csv_audit = audit_csv(spark, spec_without_aliases, f"{folders.root}/first")
    lost_question = csv_audit.lost_questions.rows.orderBy("ordem").first()
    assert lost_question[:4] == (1, "modelo atual", "verão/9", ["010", "unfielded"])
    assert [column.coluna_original for column in lost_question.colunas_originais] == [
        "22.a_modelo_atual"
    ] * 2

    silver_df = run_silver(spark, spec_without_aliases, folders.root).rows
    bronze_audit = audit_run(
        spark,
        folders.root,
        spec_without_aliases.styles,
        {"wrong": {"010": "no such header"}},
        folders.audit,
    )
    assert [rows(table.rows) for table in bronze_audit] == [
        rows(table.rows) for table in csv_audit
    ]
    assert csv_audit.safe_questions.row_count == 3 * (len(silver_df.columns) - 1)


def test_analyses_read_stored_run_and_are_skipped_when_gold_table_is_missing(
    spark, spec, folders, awkward_dir
):
    silver_df = run_silver(spark, spec, folders.root).rows
    run_gold(spark, folders.silver, folders.root)
    analysis_tables = run_analyses(
        spark, folders.root, list(spec.styles), folders.analyses
    )
    assert len(analysis_tables) == 7
    for name, table in analysis_tables.items():
        assert_matches_sql(table.rows, awkward_dir, statement(name))

    write_table(silver_df.drop(q.REGION), f"{folders.root}/narrow")
    run_gold(spark, f"{folders.root}/narrow", folders.root)
    assert (
        len(run_analyses(spark, folders.root, list(spec.styles), folders.analyses)) == 5
    )
    skipped_df = read_summary(spark, f"{folders.analyses}/{RUN_SUMMARY}").filter(
        "nota LIKE '%regiao_por_nivel%'"
    )
    assert rows(skipped_df.select("item")) == [
        ("region_seniority_mix",),
        ("region_share",),
    ]


def test_views_reflect_gold_changes_and_their_ddl_runs_standalone(
    spark, awkward_dir, folders, namespace
):
    def build_and_publish_gold(silver_df) -> list[str]:
        write_table(silver_df, folders.silver)
        run_gold(spark, folders.silver, folders.root)
        return publish_gold(spark, folders.root, namespace)

    full_silver_df = read_survey(spark, awkward_dir).silver()
    build_and_publish_gold(full_silver_df.filter("ano_pesquisa = '010'"))
    views = publish_report_views(spark, namespace, folders.report_statements)
    (script,) = files(folders.report_statements)
    for name, ddl in zip(
        views, script.read_text(encoding="utf-8").split(";")[:-1], strict=True
    ):
        spark.sql(f"DROP VIEW {namespace}.{name}")
        spark.sql(ddl)

    assert len(build_and_publish_gold(full_silver_df)) == 8
    run_concurrently(
        spark,
        lambda name: assert_matches_sql(
            spark.table(f"{namespace}.{name}"), awkward_dir, statement(name)
        ),
        views,
    )
    build_and_publish_gold(full_silver_df.drop(q.ROLE))
    assert set(views) - set(publish_report_views(spark, namespace)) == {
        "report_top_roles"
    }
    assert not spark.catalog.tableExists(f"{namespace}.report_top_roles")


def test_backfill_rejects_invalid_alias_recovers_from_interruption_and_skips_unaffected_tables(
    spark, spec, folders, namespace, awkward_dir, monkeypatch
):
    run_silver(spark, replace(spec, aliases={}), folders.root)
    run_gold(spark, folders.silver, folders.root)
    files_before = files(folders.root)
    unaffected_files = files(folders.gold("cargo_salario"))
    with pytest.raises(ValueError, match="lacks"):
        backfill.backfill_aliases(
            spark,
            folders.root,
            spec.styles,
            {q.WORK_MODEL: {"010": "absent"}},
            namespace,
        )
    assert files(folders.root) == files_before

    def simulate_interruption(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "run_gold", simulate_interruption)
        backfill.backfill_aliases(
            spark, folders.root, spec.styles, spec.aliases, namespace
        )
    silver_df = backfill.backfill_aliases(
        spark, folders.root, spec.styles, spec.aliases, namespace
    ).rows
    assert rows(silver_df) == rows(
        read_survey(spark, awkward_dir).silver(silver_df.columns[:-1])
    )
    assert_matches_sql(
        spark.table(f"{namespace}.modelo_trabalho"),
        awkward_dir,
        statement("gold_work_model"),
    )
    assert files(folders.gold("cargo_salario")) == unaffected_files
    column_counts_df = read_summary(
        spark, folders.silver_summary, folders.gold_summary
    ).filter("item || medida = 'silvercolunas'")
    assert rows(column_counts_df.select("valor")) == [(len(silver_df.columns),)] * 2


def test_validation_reports_rows_missing_from_gold_without_modifying_tables(
    spark, spec, folders
):
    silver_df = run_silver(spark, spec, folders.root).rows
    write_table(silver_df.filter("ano_pesquisa <> '010'"), f"{folders.root}/lossy")
    run_gold(spark, f"{folders.root}/lossy", folders.root)
    files_before = files(folders.root)
    with pytest.raises(
        GoldReconciliationError,
        match="adocao_ia 010, cargo_salario, .*salario_por_nivel 010, tecnologia",
    ):
        validate_gold(spark, folders.root, spec.styles, spec.aliases)
    reconciliation_df = spark.read.parquet(folders.validation).filter(
        "tabela = 'adocao_ia'"
    )
    assert dict(rows(reconciliation_df.select("parte", "balanced"))) == {
        label: label != "010" for label in spec.styles
    }
    assert files(folders.root) == files_before | files(folders.validation)
