"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_same_table

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "doc_key",
    "text_key",
    "row",
    "node",
    "group",
    "bucket",
    "start",
    "rank",
    "kept",
    "ids",
    "tail",
    "features",
]

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo", "en", "ar", "bü", "çi"]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    random_words = words(rng, n_words)
    sentences = (
        " ".join(random_words[start : start + 12]).capitalize()
        for start in range(0, n_words, 12)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[Document]:
    """Build edge cases: null and empty texts, null and duplicate ids, duplicate rows, unusual whitespace, huge words and texts."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 50)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-6, generate_text(rng, 40)),
        (-6, generate_text(rng, 45)),
        (None, null_id_text),
        (-7, null_id_text),
        (None, generate_text(rng, 38)),
        (None, None),
        (-8, "no\xa0break \u3000wide\x00null\x1cfield 😀 İß\u2028 end \n\n"),
        (-9, f"{'x' * 30_000} {'x' * 30_000}y"),
        (-(2**63), generate_text(rng, 200_000)),
    ]


def documents(
    spark: SparkSession, rows: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with null `lang` and `source` and extra columns to expose name collisions."""
    table = pa.table(
        pa.record_batch(
            pa.array(rows, pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
        )
    )
    extra_columns = dict.fromkeys(
        ["lang", "source"], F.lit(None).cast("string")
    ) | dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    actual_counts = Counter(map(to_hashable, df.collect()))
    expected_counts = Counter(map(to_hashable, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)!r:.1500}\nmissing: {list(expected_counts - actual_counts)!r:.1500}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result matches the DuckDB query, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)
