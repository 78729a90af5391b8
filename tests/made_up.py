"""Small input tables for the tests. All respondents, comments and corrupted files are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from surveywaves import Survey, SurveySpec, Wave, WaveFolder, resolve_layout
from surveywaves.labour import questions as q
from surveywaves.session import create_local_dataframe
from surveywaves.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=timezone.utc)
BAND_LABELS = [band.label for band in q.SALARY_BANDS]
RAW_FLAG_VALUES = ["1", "0"] * 6 + [
    "1.0",
    "0.0",
    " 1",
    "1\t",
    "+1e0",
    "-0",
    "2",
    ".5",
    "True",
    "1,0",
    "NaN",
    "1d",
    "١",
]

ANSWERS = {
    "Gênero": ["Feminino", "Masculino"] * 6 + ["Outro", "feminino", "Feminino ", " "],
    "Nível": ["Júnior", "Pleno", "Pleno", "Sênior"] * 4
    + ["Especialista/Staff+", "Ju\u0301nior", "PLENO"],
    "Faixa salarial": BAND_LABELS
    + BAND_LABELS[3:8] * 2
    + [BAND_LABELS[0] + " ", "sem faixa"],
    "Região onde mora": ["Sul", "Norte", "Sudeste"] * 3 + ["sul"],
    "Cargo atual": [
        "Análise",
        "Engenharia",
        "Ciência",
        "Gestão",
        "😀",
        "～",
        "Zeladoria",
    ]
    * 3
    + ["raro"],
    "Nível de ensino": [*q.DEGREES, "mestrado"],
    "Título no crachá": [
        "Analista",
        "analista!",
        "Engenheira de dados",
        "???",
        "Gestor ½",
    ],
    "Idade": ["31", "27.0", " 40", "4e1", "vinte", "-1"],
    "Horas por semana": ["40", "37.5", "37,5"],
    "Duração em segundos": [str(seconds) for seconds in range(100, 400)],
    "Linguagens em uso": [
        "SQL, Python",
        "python,PYTHON , R",
        ",",
        "Go,,C/C++/C#",
        " sql，r",
    ],
    "Python": RAW_FLAG_VALUES,
    "SQL": RAW_FLAG_VALUES,
    "R": ["0"] * 5 + ["1"],
    "Julia": ["True", "False", "sim", "1"],
    "Rust": [None],
    "C/C++/C#": RAW_FLAG_VALUES,
    "SQL Server": RAW_FLAG_VALUES,
    "Utilizo LLM's para solucionar problemas de negócio.": RAW_FLAG_VALUES,
    'Ouço um "obrigado",\nàs vezes': ["1", "2", "3", "4", "5"],
    "Comentário livre": [
        'disse "não", e saiu',
        "linha\numa\r\nduas\r",
        "c:\\pasta\\",
        '"',
        '""x',
        "NULL",
        "#1",
        "👍",
    ],
}
OTHER_ANSWERS = ["Remoto", "Presencial", "Híbrido", "remoto"]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    temp_path.rename(path)


def write_tables(data_dir: Path, tables: Tables, part: str = "first") -> str:
    """Write one Parquet part file to each table's directory."""
    for table_name, rows in tables.items():
        write_table(
            data_dir / f"{table_name}.parquet" / f"{part}.parquet", table_name, rows
        )
    return str(data_dir)


def csv_text(
    records: list[list], line_terminator: str = "\n", quote_all: bool = False
) -> str:
    def format_field(value: str | None) -> str:
        needs_quotes = quote_all or any(char in (value or "") for char in ',"\r\n')
        return (
            '"' + (value or "").replace('"', '""') + '"'
            if needs_quotes
            else value or ""
        )

    return "".join(
        (",".join(map(format_field, record)) or '""') + line_terminator
        for record in records
    )


def _make_waves() -> dict[str, tuple[int, str, dict]]:
    """Build waves with header-to-question mappings. Label sort order deliberately differs from wave order."""
    common_questions = ["id", *ANSWERS]
    first = [
        *common_questions,
        "Qual a sua forma de trabalho?",
        "Onde queria trabalhar?",
        "Bônus",
        "Setor",
        "?",
    ]
    second = [
        *common_questions,
        "modelo_atual",
        "local preferido",
        "bonus",
        "setor",
        "sql_server",
        "Plantão",
        "plantao",
    ]
    third = [*common_questions, "modelo_atual", "BONUS", "Setor"]
    last = [*reversed(common_questions), "modelo_atual", "Setor", "setor!", "Plantão"]

    def make_prefixed_headers(questions: list[str]) -> dict:
        return {
            f"{position}.a_{question}": question
            for position, question in enumerate(questions)
        }

    return {
        "verão/9": (
            1,
            "tuple",
            {
                f"('P{position}_a ', '{question}')": question
                for position, question in enumerate(first)
            },
        ),
        "010": (4, "prefixed", {**make_prefixed_headers(second), None: "nameless"}),
        "unfielded": (5, "prefixed", make_prefixed_headers(third)),
        "2025-2026": (9, "other", make_prefixed_headers(last)),
    }


def _make_record(rng: random.Random, questions: list[str]) -> list:
    def sample_answer(question: str) -> str | None:
        if rng.random() < 0.08:
            return rng.choice([None, ""])
        return (
            f"t{rng.randrange(150)}"
            if question == "id"
            else rng.choice(ANSWERS.get(question, OTHER_ANSWERS))
        )

    cells = list(map(sample_answer, questions))
    return rng.choices(
        [cells, cells[: rng.randrange(len(cells))], [*cells, "surplus"]], [20, 1, 1]
    )[0]


def _make_responses(
    rng: random.Random, questions_by_wave: dict[str, list[str]]
) -> list[tuple]:
    """Generate responses with duplicates, copies under new IDs, and updates that may move to another or undeclared wave."""
    labels = ["verão/9", "010", "2025-2026"] * 8 + ["piloto"]
    rows = []
    for response_id in range(-5, 520):
        for version in range(rng.choice([1, 1, 1, 2, 3])):
            label = rng.choice(labels)
            invite_id = rng.choice(
                [None, 1, 1, rng.randrange(2, 150), rng.randrange(2, 150)]
            )
            submitted_at = BASE_TIMESTAMP + timedelta(
                seconds=30 * rng.randrange(-80, 80), microseconds=rng.choice([0, 0, 1])
            )
            received_at = submitted_at + timedelta(
                days=200 * version + rng.choice([0, 0, 1, 2])
            )
            submitted_at = rng.choices(
                [submitted_at, None, submitted_at.replace(year=1969)], [20, 1, 1]
            )[0]
            row = (
                response_id,
                label,
                invite_id,
                submitted_at,
                received_at,
                _make_record(rng, questions_by_wave.get(label, ["id"])),
            )
            rows += [row] * rng.choice([1] * 9 + [2])
        if rng.random() < 0.03:
            rows.append(
                (response_id + 1000, *row[1:5], [cell or None for cell in row[5]])
            )
    rows += [
        (2000 + i, "010", None, None, BASE_TIMESTAMP, cells)
        for i, cells in enumerate([[], [""], [None] * 3])
    ]
    rng.shuffle(rows)
    return rows


def _uploads(rng: random.Random, waves: dict) -> list[tuple]:
    files = []
    for label, (_, _, columns) in waves.items():
        header = list(columns)

        def make_records(
            count: int = 6, questions: tuple = tuple(columns.values())
        ) -> list[list]:
            return [_make_record(rng, questions) for _ in range(count)]

        base_csv = csv_text([header, *make_records()])
        csv_variants = [
            base_csv,
            base_csv,
            "\N{BYTE ORDER MARK}\r\n"
            + csv_text([header, *make_records()], "\r\n\r\n", quote_all=True),
            "\N{BYTE ORDER MARK}"
            + csv_text([header, *make_records()]).removesuffix("\n"),
            csv_text([record[::-1] for record in [header, *make_records()]]),
            csv_text([header]),
            csv_text([header]) + " \n,\nlone\rreturn,x\r\r\n",
            csv_text([header[1:], *make_records(1)]),
            csv_text([[*header, header[0]], *make_records(1)]),
            csv_text([[header[0].upper() + " ", *header[1:]], *make_records(1)]),
            base_csv + 'x,"broken',
            '"',
            "",
            "\N{BYTE ORDER MARK}\n\r\n",
            None,
        ]
        files += [(label, text) for text in csv_variants] + [
            ("piloto", base_csv),
            ("piloto", None),
        ]
    return [
        (
            upload_id,
            label,
            "export.csv",
            BASE_TIMESTAMP + timedelta(days=rng.randrange(3)),
            text,
        )
        for upload_id, (label, text) in enumerate(files)
    ]


def _make_archive(rng: random.Random) -> list[tuple]:
    questions = [
        "Outros",
        "outros!",
        "Idade",
        "Nº de filhos",
        "Nota do curso",
        "Nota do dia",
        "Nota",
        "Curso ½",
        "?",
    ]
    codes = ["1", "1.a", "1.a.1", "1.a.2", "1.b", "1.b.1", "2", "", ".x"]
    edge_case_headers = [
        None,
        "",
        "plain",
        "_",
        "('P1', \"text\")",
        "('P1',\xa0'\u2003it's\nfine\t')",
        "('', '')",
        "('a', 'b')\n",
    ]
    waves = [
        (
            1,
            1,
            "prefixed",
            [
                "1.a_Bancos",
                "1.a.1_Outros",
                "1.b_Nuvens",
                "1.b.1_Outros",
                "id",
                "1.c_?",
                "1.c.1_Outros",
            ],
        ),
        (
            1,
            7,
            "tuple",
            [
                "('P2_b ', 'Bancos')",
                "('P2_b_1','Outros ')",
                "('P2_a', 'Nuvens')",
                "('P2_a_9', 'outros')",
            ],
        ),
        (2, 3, "prefixed", []),
        (3, -2, "prefixed", ["1_a", "2_a", "3_b"]),
        (3, 70_000, "prefixed", []),
        (3, 200_000, "prefixed", ["1_a", "3_c"]),
        (4, 1, "tuple", edge_case_headers),
        *[
            (5, wave_no, "prefixed", [f"1_versão {wave_no * 7 % 40}"])
            for wave_no in range(40)
        ],
    ]
    for survey_id in range(6, 30):
        for wave_no in rng.sample(range(10), rng.randint(1, 4)):
            style = rng.choice(["tuple", "prefixed"])
            header_template = "('{} ', '{}')" if style == "tuple" else "{}_{}"
            headers = [
                header_template.format(rng.choice(codes), rng.choice(questions))
                for _ in range(rng.randint(4, 10))
            ]
            waves.append(
                (survey_id, wave_no, style, [*headers, rng.choice(edge_case_headers)])
            )
    return [(wave_id, *wave) for wave_id, wave in enumerate(waves)]


def _make_reviews(rng: random.Random, archive: list[tuple]) -> list[tuple]:
    """Generate alias reviews chaining all waves of survey 5, plus duplicate, conflicting, reversed and dangling pairs."""
    pairs = [(wave_id, 0, wave_id + 1, 0, True) for wave_id in range(7, 46)]
    for _ in range(300):
        wave_id = rng.randrange(47, len(archive))
        left = (wave_id, rng.randint(-1, 8))
        right = (wave_id + rng.choice([0, 1]), rng.randint(0, 8))
        for _ in range(rng.choice([1, 1, 3])):
            left, right = right, left
            pairs.append((*left, *right, rng.choice([True, False, False, None])))
    return [
        (review_id, *pair, BASE_TIMESTAMP + timedelta(days=rng.randrange(2)))
        for review_id, pair in enumerate(pairs)
    ]


def make_dirty_tables() -> Tables:
    """Build tables covering every data quality issue the library is meant to handle."""
    rng, waves = random.Random(7), _make_waves()
    alias_by_question = {
        "Qual a sua forma de trabalho?": "modelo_trabalho",
        "modelo_atual": "modelo_trabalho",
        "Onde queria trabalhar?": "modelo_desejado",
        "local preferido": "modelo_desejado",
    }
    aliases = [
        (alias_by_question[question], label, header)
        for label, (_, _, columns) in waves.items()
        for header, question in columns.items()
        if question in alias_by_question
    ]
    archive = _make_archive(rng)
    return {
        "wave_headers": [
            (label, wave_no, style, list(columns))
            for label, (wave_no, style, columns) in reversed(waves.items())
        ],
        "column_aliases": [
            *aliases,
            ("so_no_piloto", "piloto", "x"),
            ("genero_de_novo", "010", "1.a_Gênero"),
        ],
        "salary_bands": [
            (band.label, band.value, band.floor, band.top)
            for band in reversed(q.SALARY_BANDS)
        ],
        "weight_targets": [
            (q.GENDER, "Feminino", 0.5),
            (q.GENDER, "Masculino", 0.4),
            (q.GENDER, "Nunca dado", 0.1),
            (q.REGION, "Sul", 0.2),
            (q.REGION, "Norte", 0.1),
            (q.REGION, "Sudeste", 0.7),
        ],
        "responses": _make_responses(
            rng,
            {label: list(columns.values()) for label, (_, _, columns) in waves.items()},
        ),
        "csv_uploads": _uploads(rng, waves),
        "archive_waves": archive,
        "alias_reviews": _make_reviews(rng, archive),
    }


def make_minimal_tables() -> Tables:
    """Build tables for one wave with only the questions the Gold layer requires, and no aliases or weight targets."""
    rng = random.Random(8)
    questions = ["Gênero", "Nível", "Faixa salarial"]
    return {
        **make_dirty_tables(),
        "wave_headers": [("2023", 1, "prefixed", questions)],
        "column_aliases": [],
        "weight_targets": [],
        "responses": [
            (
                response_id,
                "2023",
                None,
                None,
                BASE_TIMESTAMP,
                _make_record(rng, questions),
            )
            for response_id in range(60)
        ],
        "csv_uploads": [
            (
                1,
                "2023",
                "export.csv",
                BASE_TIMESTAMP,
                csv_text([questions, _make_record(rng, questions)]),
            )
        ],
        "archive_waves": [(1, 1, 1, "prefixed", questions)],
    }


def make_empty_tables() -> Tables:
    """Build tables with wave definitions and configuration but no ingested data."""
    return {
        **make_dirty_tables(),
        "responses": [],
        "csv_uploads": [],
        "archive_waves": [],
        "alias_reviews": [],
    }


def make_small_survey(
    spark: SparkSession,
    questions: list[str],
    answers: list[tuple],
    waves: tuple = ("w",),
) -> Survey:
    """Build a survey with one response per answer tuple. IDs start at 0 and waves are assigned round-robin."""
    records = [
        (
            response_id,
            waves[response_id % len(waves)],
            None,
            None,
            BASE_TIMESTAMP.isoformat(),
            list(cells),
        )
        for response_id, cells in enumerate(answers)
    ]
    layout = resolve_layout(
        spark, [Wave(label, "prefixed", tuple(questions)) for label in waves]
    )
    return Survey(create_local_dataframe(spark, records, SCHEMAS["responses"]), layout)


def write_csv_folders(data_dir: Path, tables: Tables) -> SurveySpec:
    """Write each declared wave as two CSV files, one with LF and one with CRLF line endings."""
    waves = []
    for label, wave_no, style, headers in sorted(
        tables["wave_headers"], key=lambda wave: wave[1]
    ):
        records = [row[5] for row in tables["responses"] if row[1] == label]
        path = data_dir / f"wave-{wave_no}"
        path.mkdir(parents=True)
        (path / "a.csv").write_bytes(csv_text([headers, *records[::2]]).encode())
        (path / "b.csv").write_bytes(
            csv_text([headers, *records[1::2]], "\r\n").encode("utf-8-sig")
        )
        waves.append(WaveFolder(label, style, str(path)))
    aliases: dict = {}
    for name, label, header in tables["column_aliases"]:
        aliases.setdefault(name, {})[label] = header
    return SurveySpec(tuple(waves), aliases)
