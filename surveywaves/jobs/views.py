"""Publish the reports as SQL views over the registered Gold tables, so SQL users always query current data."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import SparkSession

from surveywaves import labour
from surveywaves.functions.columns import quoted
from surveywaves.labour.reports import REPORTS
from surveywaves.session import run_concurrently, create_local_dataframe
from surveywaves.sources.catalog import list_tables, qualify_table_name


def build_view_statements(namespace: str) -> dict[str, str]:
    """Return the Spark SQL DDL for each report view in `namespace`, keyed by report name."""
    sql_template = (
        files(labour).joinpath("report_views.sql").read_text(encoding="utf-8")
    )
    matches = re.finditer(
        r"CREATE OR REPLACE VIEW \$\{gold}\.(\w+) [^;]+", sql_template
    )
    return {
        match[1]: match[0].replace("${gold}", quoted(namespace)) for match in matches
    }


def publish_report_views(
    spark: SparkSession, namespace: str, script_dir: str | None = None
) -> list[str]:
    """Create or replace the report views whose Gold table is registered and return their names. Drop the rest.

    If `script_dir` is set, also write the DDL for all eight views there as one script that runs without this library.
    """
    registered_tables = list_tables(spark, namespace)
    statements = build_view_statements(namespace)
    publishable_views = [
        report.name for report in REPORTS if report.mart.name in registered_tables
    ]
    commands = [
        (
            statement
            if name in publishable_views
            else f"DROP VIEW IF EXISTS {qualify_table_name(namespace, name)}"
        )
        for name, statement in statements.items()
    ]
    run_concurrently(spark, lambda command: spark.sql(command), commands)
    if script_dir:
        script_df = create_local_dataframe(
            spark,
            [(f"{statement};\n",) for statement in statements.values()],
            "statement string",
        )
        script_df.write.mode("overwrite").text(script_dir)
    return publishable_views
