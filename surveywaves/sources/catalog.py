"""Register Parquet directories as external tables in the session catalog, and inspect registered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveywaves.functions.columns import typed_literal, quoted
from surveywaves.sources.filesystem import resolve_path


def qualify_table_name(namespace: str, table: str) -> str:
    return f"{quoted(namespace)}.{quoted(table)}"


def has_namespace(spark: SparkSession, namespace: str) -> bool:
    return spark.catalog.databaseExists(quoted(namespace))


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION :path",
        {"path": resolve_path(spark, location)},
    )


def unregister_table(spark: SparkSession, namespace: str, table: str) -> None:
    """Drop an external table, keeping its files. Managed tables are rejected because Spark would delete their data."""
    qualified_name = qualify_table_name(namespace, table)
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {qualified_name}")


def register_table(spark: SparkSession, namespace: str, table: str, path: str) -> None:
    """Register a Parquet directory as an external table, re-inferring the schema from its files."""
    unregister_table(spark, namespace, table)
    spark.catalog.createTable(
        qualify_table_name(namespace, table),
        path=resolve_path(spark, path),
        source="parquet",
    )


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Return the sorted table names in a namespace, excluding views."""
    tables, views = (
        spark.sql(f"SHOW {object_type} IN {quoted(namespace)}").collect()
        for object_type in ("TABLES", "VIEWS")
    )
    permanent_views = {row.viewName for row in views if not row.isTemporary}
    return sorted(
        row.tableName
        for row in tables
        if not row.isTemporary and row.tableName not in permanent_views
    )


def describe_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Return each column's 1-based position, name and type from the catalog, with the registered table's row count."""
    qualified_name = qualify_table_name(namespace, table)
    columns = [
        {"column_no": column_no, "coluna": row.col_name, "tipo": row.data_type}
        for column_no, row in enumerate(
            spark.sql(f"DESCRIBE TABLE {qualified_name}").collect(), start=1
        )
    ]
    column_metadata = F.inline(
        typed_literal(columns, "array<struct<column_no:int,coluna:string,tipo:string>>")
    )
    return (
        spark.table(qualified_name)
        .agg(F.count("*").alias("linhas"))
        .select(F.lit(table).alias("tabela"), column_metadata, "linhas")
    )
