"""Layer paths under an output root, and helpers to read and write tables and run summaries."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveywaves.functions.columns import quoted
from surveywaves.session import create_local_dataframe, side_session
from surveywaves.sources.scans import rebind_to_session, create_scan_session, scan_table

COLUMN_CATALOG = "_mapeamento_colunas"
RUN_SUMMARY = "_resumo_execucao"

_SUMMARY_SCHEMA = "item string, medida string, valor bigint, nota string"
_SUMMARY_FORMAT = {
    "sep": "\t",
    "header": True,
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "extension": "txt",
}


@dataclass(frozen=True)
class Folders:
    """Paths of one survey's Bronze, Silver and Gold layers."""

    root: str

    def bronze(self, label: str) -> str:
        """Return a wave's Bronze path, escaping the label to prevent path traversal or a column catalog collision."""
        escaped_label = re.sub(
            "[^A-Za-z0-9-]", lambda match: f"~{ord(match[0]):x}~", label
        )
        return f"{self.root}/bronze/{escaped_label or '~'}"

    @property
    def column_catalog(self) -> str:
        return f"{self.root}/bronze/{COLUMN_CATALOG}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/unificado"

    @property
    def silver_summary(self) -> str:
        return f"{self.root}/silver/{RUN_SUMMARY}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    @property
    def gold_summary(self) -> str:
        return self.gold(RUN_SUMMARY)

    @property
    def audit(self) -> str:
        return f"{self.root}/auditoria"

    @property
    def analyses(self) -> str:
        return f"{self.root}/analises"

    @property
    def report_statements(self) -> str:
        return f"{self.root}/relatorios_sql"

    @property
    def validation(self) -> str:
        return f"{self.root}/validacao"

    @property
    def namespace(self) -> str:
        return f"{self.root}/namespace"


class StoredTable(NamedTuple):
    """A DataFrame that scans a stored table, and the table's row count."""

    rows: DataFrame
    row_count: int


def open_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    large: bool = False,
    row_count: int | None = None,
) -> StoredTable:
    """Open a Parquet table, with a bounded partition size if `large` is set.

    Unless `row_count` is provided, this triggers a count job that reads every file's footer.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = scan_table(spark, path, schema) if large else reader.parquet(path)
    return StoredTable(df, df.count() if row_count is None else row_count)


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", large: bool = False
) -> StoredTable:
    """Overwrite or append to the Parquet table at `path`, then open it. An overwrite counts rows during the write."""
    # In Spark 4.1.2, a session that has observed a query can no longer send a fitted logistic model to its tasks.
    session = create_scan_session(df.sparkSession)
    observation = Observation()
    observed_df = rebind_to_session(session, df).observe(
        observation, F.count("*").alias("rows")
    )
    # Truncate min/max statistics; otherwise a column with a long answer gets no statistics in the footer.
    observed_df.write.mode(mode).option(
        "parquet.statistics.truncate.length", 64
    ).parquet(path)
    return open_table(
        df.sparkSession,
        path,
        df.schema,
        large,
        observation.get["rows"] if mode == "overwrite" else None,
    )


def read_non_null_counts(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> list[int]:
    """Count the non-null values per column of a table written by `write_table`, reading only the Parquet footers."""
    if not columns:
        return []
    pushdown_settings = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    df = side_session(spark, pushdown_settings).read.parquet(path)
    counts = df.selectExpr(*[f"count({quoted(name)})" for name in columns]).first()
    # Pushed-down counts are null for an empty table.
    return [count or 0 for count in counts]


class RunMetric(NamedTuple):
    """One row of a run summary. The value is None for a table that was skipped."""

    item: str
    measure: str
    value: int | None
    note: str | None = None


def build_size_metrics(item: str, table: StoredTable) -> list[RunMetric]:
    return [
        RunMetric(item, "linhas", table.row_count),
        RunMetric(item, "colunas", len(table.rows.columns)),
    ]


def write_summary(spark: SparkSession, metrics: Sequence[RunMetric], path: str) -> None:
    """Overwrite the run summary at `path` with a single tab-separated text file."""
    create_local_dataframe(spark, metrics, _SUMMARY_SCHEMA).write.mode(
        "overwrite"
    ).options(**_SUMMARY_FORMAT).csv(path)


def read_summary(spark: SparkSession, *paths: str) -> DataFrame:
    return (
        spark.read.schema(_SUMMARY_SCHEMA).options(**_SUMMARY_FORMAT).csv(list(paths))
    )
