"""Tests that batch jobs avoid redundant table scans without changing their output."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import cycle, islice
from urllib.parse import urlparse

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from surveywaves import Survey, SurveySpec, Wave, WaveFolder, resolve_layout
from surveywaves.jobs.gold import run_gold
from surveywaves.jobs.silver import run_silver
from surveywaves.labour import questions as q
from surveywaves.labour.marts import MARTS, TECH_ADOPTION, with_salary
from surveywaves.names import CELLS, WAVE
from surveywaves.operators.counts import counts, count_by_groupings
from surveywaves.sources.storage import Folders, read_summary, write_table
from tests.compare import rows
from tests.made_up import csv_text

NUM_RESPONSES = 600
# Synthetic answers, including null, empty, misspelled and invalid values.
FLAGS = ["1", "0.0", None, "True", " 1", "", "0.5", "2", "0"]
ANSWERS = {
    q.GENDER: [q.WOMEN, q.MEN, None, ""],
    q.LEVEL: [q.LEVELS[0], None, "junior"],
    q.SALARY_BAND: [*[band.label for band in q.SALARY_BANDS[:3]], None, "a lot"],
    q.REGION: ["Sul", None],
    q.ROLE: ["Analista", None, "Analista"],
    q.EDUCATION: [None],
    q.USES_LLM: FLAGS,
    "python": FLAGS,
    "sql": FLAGS[:4],
    "rust": [None],
    q.WORK_MODEL: ["Remoto", None, "Presencial", ""],
    WAVE: ["x", "y", None],
}
# Synthetic exports with a duplicate record, a blank record, a truncated record and a wave with no responses.
HEADER = ["1_genero", "2_nivel", "3_faixa_salarial", "4_onde"]
RECORD = [q.WOMEN, q.LEVELS[0], q.SALARY_BANDS[0].label, "Remoto"]
EXPORTS = {
    "x": [RECORD, RECORD, ["", "", "", ""]],
    "X.y": [RECORD, [q.MEN]],
    "unfielded": [],
}
EXPECTED_ROW_COUNTS = {
    "bronze/x": 3,
    "bronze/X.y": 2,
    "bronze/unfielded": 0,
    "bronze/_mapeamento_colunas": 12,
    "silver": 5,
}


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders(str(tmp_path / "out"))


@pytest.fixture
def silver(spark) -> DataFrame:
    records = list(islice(zip(*map(cycle, ANSWERS.values())), NUM_RESPONSES))
    return spark.createDataFrame(
        records, ", ".join(f"`{name}` string" for name in ANSWERS)
    )


@pytest.fixture
def spec(tmp_path) -> SurveySpec:
    for label, records in EXPORTS.items():
        (tmp_path / label).mkdir()
        (tmp_path / label / "export.csv").write_bytes(
            csv_text([HEADER, *records]).encode()
        )
    return SurveySpec(
        tuple(WaveFolder(label, "prefixed", str(tmp_path / label)) for label in EXPORTS)
    )


@pytest.fixture
def scanned(spark, monkeypatch) -> list[str]:
    """Record the directories the test scans, once per action whose plan references them."""
    scanned_dirs = []

    def track_inputs(action: Callable) -> Callable:
        def wrapper(target: DataFrame | DataFrameWriter, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            scanned_dirs.extend(
                {urlparse(file).path.rpartition("/")[0] for file in df.inputFiles()}
            )
            return action(target, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    for cls, name in (
        (dataframe_cls, "count"),
        (dataframe_cls, "collect"),
        (dataframe_cls, "checkpoint"),
        (DataFrameWriter, "parquet"),
    ):
        monkeypatch.setattr(cls, name, track_inputs(getattr(cls, name)))
    return scanned_dirs


def read_summary_row_counts(spark: SparkSession, path: str) -> dict[str, int]:
    return dict(
        rows(
            read_summary(spark, path)
            .filter("medida = 'linhas'")
            .select("item", "valor")
        )
    )


def test_gold_reads_silver_once(spark, silver, folders, scanned):
    silver.write.parquet(folders.silver)
    assert len(run_gold(spark, folders.silver, folders.root)) == len(MARTS)
    assert scanned.count(folders.silver) == 1


@pytest.mark.parametrize(
    "size, lacking",
    [(NUM_RESPONSES, ()), (0, ()), (50, (*q.TECHNOLOGIES, q.USES_LLM, q.REGION))],
)
def test_stored_gold_matches_marts_built_directly_from_silver(
    spark, silver, folders, size, lacking
):
    salaries_df = with_salary(
        write_table(silver.limit(size).drop(*lacking), folders.silver).rows
    )
    gold_tables = run_gold(spark, folders.silver, folders.root)
    expected = {
        mart.name: mart.build(salaries_df)
        for mart in MARTS
        if mart.can_be_built_from(salaries_df.columns)
    }
    assert list(gold_tables) == list(expected)
    for name, expected_df in expected.items():
        assert (gold_tables[name].rows.dtypes, rows(gold_tables[name].rows)) == (
            expected_df.dtypes,
            rows(expected_df),
        )
    assert read_summary_row_counts(spark, folders.gold_summary)["silver"] == size


@pytest.mark.parametrize("stale", [(), (TECH_ADOPTION,)])
def test_gold_counts_silver_rows_when_no_mart_needs_its_columns(
    spark, silver, folders, stale
):
    write_table(silver.drop(*q.TECHNOLOGIES), folders.silver)
    run_gold(spark, folders.silver, folders.root)
    counts_before = read_summary_row_counts(spark, folders.gold_summary)
    run_gold(spark, folders.silver, folders.root, unchanged=set(MARTS) - set(stale))
    assert read_summary_row_counts(spark, folders.gold_summary) == counts_before


def test_count_by_groupings_distinguishes_nulls_from_rollups_and_allows_duplicate_groupings(
    silver,
):
    groupings = [[q.LEVEL], [q.LEVEL, q.REGION], [q.REGION, q.LEVEL], []]
    assert list(map(rows, count_by_groupings(silver, groupings))) == [
        rows(counts(silver, group_cols)) for group_cols in groupings
    ]


def test_silver_summary_does_not_rescan_written_tables(spark, spec, folders, scanned):
    run_silver(spark, spec, folders.root)
    assert sorted(path for path in scanned if path.startswith(folders.root)) == sorted(
        map(folders.bronze, EXPORTS)
    )
    assert read_summary_row_counts(spark, folders.silver_summary) == EXPECTED_ROW_COUNTS


def test_write_table_reports_exact_row_count_after_overwrite_and_append(
    spark, silver, folders
):
    sorted_df = silver.orderBy(q.LEVEL)
    empty_df = silver.filter("false")
    writes = [
        (sorted_df, "overwrite", NUM_RESPONSES),
        (silver, "append", 2 * NUM_RESPONSES),
        (empty_df, "overwrite", 0),
    ]
    for df, mode, expected in writes:
        table = write_table(df, folders.silver, mode)
        assert table.row_count == table.rows.count() == expected
        assert table.rows.sparkSession is spark


def test_write_table_respects_session_config_and_does_not_break_ml_training(
    spark, tmp_path, settings
):
    examples = [(float(i > 1), Vectors.dense(i)) for i in range(4)]
    with settings({"spark.sql.parquet.compression.codec": "gzip"}):
        stored_df = write_table(
            spark.createDataFrame(examples, ["label", "features"]),
            str(tmp_path / "table"),
        ).rows
    assert list(tmp_path.glob("table/*.gz.parquet"))
    model = LogisticRegression(maxIter=5).fit(stored_df)
    assert model.transform(stored_df).filter("prediction = label").count() == len(
        examples
    )


def test_answer_counts_prunes_silver_columns_for_few_questions(silver, folders):
    survey = Survey.from_silver(write_table(silver, folders.silver).rows, ["x", "y"])
    plan = (
        survey.answer_counts([q.WORK_MODEL, q.LEVEL], with_nulls=True)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert (
        "ReadSchema: struct<nivel:string,modelo_trabalho:string,ano_pesquisa:string>"
        in plan.toString()
    )


@pytest.mark.parametrize("with_nulls", [True, False])
@pytest.mark.parametrize(
    "questions",
    [[], ["never asked"], [q.WORK_MODEL, "never asked", q.LEVEL], list(ANSWERS)[:-1]],
)
def test_answer_counts_on_stored_silver_are_correct_for_few_and_many_questions(
    silver, folders, questions, with_nulls
):
    survey = Survey.from_silver(write_table(silver, folders.silver).rows, ["x", "y"])
    records_with_wave = [record.asDict() for record in silver.collect() if record[WAVE]]
    answer_counts = Counter(
        (record[WAVE], name, record.get(name) or None)
        for record in records_with_wave
        for name in questions
    )
    expected = Counter(
        (*key, n) for key, n in answer_counts.items() if with_nulls or key[-1]
    )
    assert (
        Counter(rows(survey.answer_counts(questions, with_nulls=with_nulls)))
        == expected
    )


def test_answer_counts_treats_missing_cells_as_null(spark):
    # Synthetic records: one complete, one truncated and two without cells.
    records = [("x", RECORD), ("x", RECORD[:1]), ("x", []), ("x", None)]
    layout = resolve_layout(spark, [Wave("x", "prefixed", tuple(HEADER))])
    survey = Survey(
        spark.createDataFrame(records, f"{WAVE} string, {CELLS} array<string>"), layout
    )
    counts_df = survey.answer_counts(["onde"], with_nulls=True)
    assert set(rows(counts_df)) == {("x", "onde", "Remoto", 1), ("x", "onde", None, 3)}
