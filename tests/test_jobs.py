"""Tests for the batch jobs from CSV ingestion to reports: outputs, input validation and idempotency."""

from __future__ import annotations

import random
import shutil
import uuid
from collections import Counter
from dataclasses import replace
from itertools import product
from pathlib import Path

import pytest

from surveywaves import SurveySpec, WaveFolder
from surveywaves.jobs import end_to_end
from surveywaves.jobs.append import append_wave
from surveywaves.jobs.bronze import read_landed_headers
from surveywaves.jobs.crosswalk import run_crosswalk
from surveywaves.jobs.gold import describe_namespace, publish_gold, run_gold
from surveywaves.jobs.silver import run_silver
from surveywaves.jobs.uploads import ingest_uploads
from surveywaves.labour import questions as q
from surveywaves.labour.reports import REPORTS
from surveywaves.plans.common import normalize_column_names
from surveywaves.plans.statements import statement
from surveywaves.sources.raw import read_csv_wave
from surveywaves.sources.storage import Folders, read_summary, write_table
from surveywaves.sources.tables import (
    read_archive,
    read_layout,
    read_survey,
    read_uploads,
)
from tests.compare import assert_matches_sql, rows, fetch_sql_rows
from tests.made_up import make_dirty_tables, csv_text, write_csv_folders


@pytest.fixture(scope="module")
def spec(tmp_path_factory) -> SurveySpec:
    return write_csv_folders(tmp_path_factory.mktemp("raw"), make_dirty_tables())


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders(str(tmp_path / "out"))


@pytest.fixture
def namespace() -> str:
    return f"test_{uuid.uuid4().hex}"


def write_wave_folder(parent: Path, label: str, *files: list[list]) -> WaveFolder:
    path = parent / label
    path.mkdir(parents=True)
    for i, records in enumerate(files):
        (path / f"{i}.csv").write_bytes(csv_text(records).encode())
    return WaveFolder(label, "prefixed", str(path))


def test_silver_job_preserves_all_answers_and_is_idempotent(
    spark, spec, folders, awkward_dir
):
    survey = read_survey(spark, awkward_dir)
    for _ in range(2):
        silver = run_silver(spark, spec, folders.root)
    assert silver.rows.columns == [
        *survey.layout.safe_keys,
        *spec.aliases,
        "ano_pesquisa",
    ]
    assert {
        data_type for _, data_type in spark.read.parquet(folders.silver).dtypes
    } == {"string"}
    assert rows(silver.rows) == rows(survey.silver(silver.rows.columns[:-1]))

    assert read_landed_headers(spark, folders) == {
        wave.label: wave.headers for wave in survey.layout.waves
    }
    summary = {
        (row.item, row.medida): row.valor
        for row in read_summary(spark, folders.silver_summary).collect()
    }
    for wave in survey.layout.waves:
        bronze_df = spark.read.parquet(folders.bronze(wave.label))
        assert bronze_df.columns == [f"c{i}" for i in range(len(wave.headers))]
        assert bronze_df.count() == summary[f"bronze/{wave.label}", "linhas"]
    assert len(list(Path(folders.silver_summary).glob("*.txt"))) == 1


def test_silver_values_are_independent_of_wave_column_order(spark, tmp_path):
    first = [["1_a", "2_b", "3_c"], ["1", "2", "3"]]
    second = [["7_A", "8_C", "9_B"], ["4", "6", "5"]]
    for name, records in {
        "as is": second,
        "reversed": [record[::-1] for record in second],
    }.items():
        waves = (
            write_wave_folder(tmp_path / name, "x", first),
            write_wave_folder(tmp_path / name, "y", records),
        )
        silver_df = run_silver(spark, SurveySpec(waves), str(tmp_path / "out")).rows
        assert rows(silver_df) == [("1", "2", "3", "x"), ("4", "5", "6", "y")]


@pytest.mark.parametrize(
    ("header", "other"),
    [("a,b", "b,a"), ("a,b", "a,b,c"), ("a,a,b", "a,b,a"), ("a,", "a,,")],
)
def test_rejects_files_with_mismatched_headers(spark, tmp_path, header, other):
    folder = write_wave_folder(
        tmp_path, "x", [header.split(","), ["1", "2"]], [other.split(","), ["3", "4"]]
    )
    with pytest.raises(ValueError, match="different headers"):
        read_csv_wave(spark, folder)


@pytest.mark.parametrize("text", ["", "\r\n", 'a,"b\n1,2\n'])
def test_rejects_file_with_missing_or_incomplete_header(spark, tmp_path, text):
    (tmp_path / "export.csv").write_bytes(text.encode())
    with pytest.raises(ValueError, match="whole header record"):
        read_csv_wave(spark, WaveFolder("x", "prefixed", str(tmp_path)))


@pytest.mark.parametrize("split_size", ["128m", "8k"])
def test_special_characters_round_trip_across_line_endings_and_quoting(
    spark, tmp_path, settings, split_size
):
    rng, header, chars = (
        random.Random(9),
        ["two\nlines", "", "b", "B"],
        'aaa ,"\n\r\\#é\t',
    )
    records = [
        ["".join(rng.choices(chars, k=rng.randrange(9))) or None for _ in header]
        for _ in range(40_000)
    ]
    records.append(["longer than\n\na split" * 1_000, None, "x", None])
    for i, (line_ending, quote_all) in enumerate(
        product(["\n", "\r\n"], [False, True])
    ):
        text = csv_text([header, *records[i::4]], line_ending, quote_all)
        (tmp_path / f"part {i}.csv").write_bytes(
            f"{line_ending}{text}{line_ending}".encode("utf-8-sig")
        )

    with settings({"spark.sql.files.maxPartitionBytes": split_size}):
        raw = read_csv_wave(spark, WaveFolder("x", "prefixed", str(tmp_path)))
        assert raw.wave.headers == tuple(header)
        assert Counter(map(tuple, raw.rows.collect())) == Counter(map(tuple, records))


# Synthetic exports: malformed files, plus valid edge cases that look malformed.
@pytest.mark.parametrize("split_size", ["128m", "8b"])
@pytest.mark.parametrize(
    ("text", "outcome"),
    [
        ('a,b\n1,2\n3,"four\n', "export.csv is cut off"),
        ('a,b\n1,2\n3,"four\n5,6\n', "export.csv is cut off"),
        ("a,b\r\n1,2\n3,4\n5,6\n", "export.csv mixes LF and CRLF"),
        ("a,b\n1,2\r\n3,4\r\n", "export.csv mixes LF and CRLF"),
        ("a,b\r\n1,2\n", "export.csv mixes LF and CRLF"),
        ('a,b\n1,tela 15"\n2,x\n3,tela 27"\n4,y\n', ['tela 15"', "x", 'tela 27"', "y"]),
        ('a,b\r\n1,15"\r\n2,"x\ny"\r\n3,z', ['15"', "x\ny", "z"]),
    ],
)
def test_parses_valid_edge_cases_and_rejects_malformed_csv(
    spark, tmp_path, settings, split_size, text, outcome
):
    (tmp_path / "export.csv").write_bytes(text.encode())
    folder = WaveFolder("x", "prefixed", str(tmp_path))
    with settings({"spark.sql.files.maxPartitionBytes": split_size}):
        if isinstance(outcome, str):
            with pytest.raises(ValueError, match=outcome):
                read_csv_wave(spark, folder)
        else:
            assert rows(read_csv_wave(spark, folder).rows) == [
                (str(n), cell) for n, cell in enumerate(outcome, 1)
            ]


def test_reads_header_spanning_many_lines(spark, tmp_path, settings):
    header = [f"question\n{i}" for i in range(250)]
    record = list(map(str, range(250)))
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        raw = read_csv_wave(spark, write_wave_folder(tmp_path, "x", [header, record]))
    assert (raw.wave.headers, rows(raw.rows)) == (tuple(header), [tuple(record)])


def test_reads_header_larger_than_input_split_and_arrow_batch(
    spark, tmp_path, settings
):
    header = ["a", "a long question\n" * 12_000, "b"]
    record = ["1", "2", "3"]
    with settings({"spark.sql.files.maxPartitionBytes": "8k"}):
        raw = read_csv_wave(spark, write_wave_folder(tmp_path, "x", [header, record]))
        assert (raw.wave.headers, rows(raw.rows)) == (tuple(header), [tuple(record)])


def test_rerun_fails_until_undeclared_wave_is_removed_from_bronze(
    spark, tmp_path, folders
):
    retained_wave, removed_wave = (
        write_wave_folder(tmp_path, label, [["a"], [label]]) for label in "xy"
    )
    run_silver(spark, SurveySpec((retained_wave, removed_wave)), folders.root)
    with pytest.raises(ValueError, match="bronze/y.*no longer declared"):
        run_silver(spark, SurveySpec((retained_wave,)), folders.root)
    assert spark.read.parquet(folders.silver).count() == 2

    shutil.rmtree(folders.bronze("y"))
    assert rows(run_silver(spark, SurveySpec((retained_wave,)), folders.root).rows) == [
        ("x", "x")
    ]
    assert list(read_landed_headers(spark, folders)) == ["x"]


def test_invalid_alias_fails_before_writing_output(spark, spec, folders):
    with pytest.raises(ValueError, match="lacks"):
        run_silver(
            spark,
            replace(spec, aliases={"modelo_trabalho": {"010": "no such header"}}),
            folders.root,
        )
    assert not Path(folders.root).exists()


def test_bronze_paths_prevent_traversal_and_collisions():
    labels = ["2025-2026", "..", "a/b", "a~2f~b", "", "_mapeamento_colunas"]
    paths = [Path(Folders("/out").bronze(label)) for label in labels]
    assert paths[0].name == "2025-2026" and {
        path.resolve().parent for path in paths
    } == {Path("/out/bronze")}
    assert len({*paths, Path(Folders("/out").column_catalog)}) == len(paths) + 1


def test_gold_job_fails_on_missing_required_questions(spark, awkward_dir, folders):
    write_table(
        read_survey(spark, awkward_dir).silver([q.LEVEL, q.SALARY_BAND]), folders.silver
    )
    with pytest.raises(ValueError, match="genero"):
        run_gold(spark, folders.silver, folders.root)


def test_skipped_table_is_reported_and_dropped_from_catalog(
    spark, awkward_dir, folders, namespace
):
    silver_df = read_survey(spark, awkward_dir).silver()
    for df in (silver_df, silver_df.drop(q.ROLE, "python")):
        write_table(df, folders.silver)
        gold_tables = run_gold(spark, folders.silver, folders.root)
        assert publish_gold(spark, folders.root, namespace) == sorted(gold_tables)
        row_counts_df = describe_namespace(spark, namespace).select("tabela", "linhas")
        assert dict(row_counts_df.collect()) == {
            name: table.row_count for name, table in gold_tables.items()
        }

    assert len(gold_tables) == 7 and Path(folders.gold("cargo_salario")).exists()
    skipped_df = read_summary(spark, folders.gold_summary).filter("valor IS NULL")
    assert rows(skipped_df) == [
        ("gold/cargo_salario", "linhas", None, "skipped: Silver lacks 'cargo atual'")
    ]
    assert (
        spark.sql(f"SELECT sum(n) FROM {namespace}.genero_por_nivel").first()[0]
        == silver_df.count()
    )
    assert spark.sql(
        f"SELECT * FROM {namespace}.tecnologia WHERE tecnologia = 'python'"
    ).isEmpty()


def test_publishing_never_drops_a_managed_table(spark, sparse_dir, folders, namespace):
    write_table(read_survey(spark, sparse_dir).silver(), folders.silver)
    run_gold(spark, folders.silver, folders.root)
    publish_gold(spark, folders.root, namespace)
    spark.range(3).write.saveAsTable(f"{namespace}.cargo_salario")
    with pytest.raises(ValueError, match="not an external table"):
        publish_gold(spark, folders.root, namespace)
    assert spark.table(f"{namespace}.cargo_salario").count() == 3


def test_pipeline_resumed_after_each_stage_produces_correct_reports(
    spark, spec, folders, namespace, awkward_dir, monkeypatch
):
    for stage, name in zip(
        end_to_end.STAGES, ["run_silver", "run_gold", "publish_gold"]
    ):

        def run_then_interrupt(*args, stage_fn=getattr(end_to_end, name)):
            stage_fn(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(end_to_end, name, run_then_interrupt)
            end_to_end.run_survey(spark, spec, folders.root, namespace, start=stage)

    for start_stage in ("reports", "silver"):
        reports = end_to_end.run_survey(
            spark, spec, folders.root, namespace, start_stage
        )
        assert list(reports) == [report.name for report in REPORTS]
        for name, report_df in reports.items():
            assert_matches_sql(
                normalize_column_names(report_df), awkward_dir, statement(name)
            )
            assert [row.ordem for row in report_df.collect()] == list(
                range(1, report_df.count() + 1)
            )


def test_append_preserves_existing_files_unless_questions_are_dropped(
    spark, tmp_path, folders
):
    first = write_wave_folder(
        tmp_path, "one", [["a", "b", "c"], ["1", "2", ""], ["3", "", "4"]]
    )
    second = write_wave_folder(
        tmp_path, "two", [["c", "b", "a", "d"], ["5", "6", "7", "8"]]
    )
    third = write_wave_folder(tmp_path, "three", [["a", "1_b", "2_B"], ["9", "x", "y"]])
    aliases = {"also_b": {"one": "b", "three": "2_B"}}

    def append_and_verify(*waves: WaveFolder) -> list[tuple]:
        header_styles = {wave.label: wave.header_style for wave in waves[:-1]}
        report = rows(
            append_wave(
                spark,
                read_csv_wave(spark, waves[-1]),
                header_styles,
                aliases,
                folders.root,
            )
        )
        rebuilt_df = run_silver(
            spark, SurveySpec(waves, aliases), str(tmp_path / "rebuilt")
        ).rows
        appended_df = spark.read.parquet(folders.silver)
        assert (appended_df.columns, rows(appended_df)) == (
            rebuilt_df.columns,
            rows(rebuilt_df),
        )
        assert set(read_landed_headers(spark, folders)) == {
            wave.label for wave in waves
        }
        return report

    original_files = run_silver(
        spark, SurveySpec((first,), aliases), folders.root
    ).rows.inputFiles()
    assert append_and_verify(first, second) == [
        ("a", "kept", 2, 3),
        ("also_b", "kept", 1, 1),
        ("b", "kept", 1, 2),
        ("c", "kept", 1, 2),
    ]
    assert set(original_files) < set(spark.read.parquet(folders.silver).inputFiles())
    for _ in range(2):
        assert append_and_verify(first, second, third) == [
            ("a", "kept", 3, 4),
            ("also_b", "kept", 1, 2),
            ("b", "dropped_ambiguous", 2, None),
            ("c", "dropped_missing", 2, None),
        ]
    with pytest.raises(ValueError, match="holds the waves"):
        append_and_verify(first, third)


def test_append_without_schema_change_does_not_scan_existing_data(
    spark, tmp_path, folders
):
    first = write_wave_folder(
        tmp_path, "one", [["a", "b"], ["long " * 2000, ""], ["3", "4"]]
    )
    run_silver(spark, SurveySpec((first,)), folders.root)
    # Zero out the Parquet data but keep the footers, and delete the checksums that would detect the corruption.
    for path in [
        *Path(folders.silver).glob("*.parquet"),
        *Path(folders.bronze("one")).glob("*.parquet"),
    ]:
        content = path.read_bytes()
        footer_start = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4].ljust(footer_start, b"\0") + content[footer_start:]
        )
        path.with_name(f".{path.name}.crc").unlink()
    second = read_csv_wave(
        spark, write_wave_folder(tmp_path, "two", [["b", "a"], ["5", "6"]])
    )
    report_df = append_wave(spark, second, {"one": "prefixed"}, {}, folders.root)
    assert rows(report_df) == [("a", "kept", 2, 3), ("b", "kept", 1, 2)]


def test_crosswalk_job_writes_complete_and_safe_questions(spark, awkward_dir, folders):
    result = run_crosswalk(read_archive(spark, awkward_dir), folders.root)
    assert_matches_sql(
        result.complete_questions.rows, awkward_dir, statement("questions_complete")
    )
    assert_matches_sql(
        result.safe_questions.rows, awkward_dir, statement("questions_safe")
    )


def test_ingestion_quarantines_rejected_uploads_intact_and_is_idempotent(
    spark, awkward_dir, folders
):
    layout = read_layout(spark, awkward_dir)
    for _ in range(2):
        result = ingest_uploads(read_uploads(spark, awkward_dir), layout, folders.root)
    body = """SELECT upload_id, status, csv_text FROM upload_header_check JOIN csv_uploads USING (upload_id)
              WHERE status NOT IN ('ok', 'reordered') ORDER BY upload_id"""
    rejected = fetch_sql_rows(awkward_dir, statement("upload_header_check", body=body))
    assert (
        rows(result.quarantine.rows.select("upload_id", "status", "csv_text"))
        == rejected
    )
    assert result.records.row_count == len(
        fetch_sql_rows(awkward_dir, statement("upload_ingest_job"))
    )
    assert set(layout.questions) < set(result.records.rows.columns)
