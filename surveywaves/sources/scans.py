"""Scan response-level files with a bounded partition size, regardless of the size of the survey.

Spark bin-packs small files until there is one partition per core, within the session's limits on partition size and
count, so small files alone do not bound the partition size. A scan uses the limits of the session that created it, so
these scans are created in a dedicated session and then rebound to the caller's session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from surveywaves.session import side_session

# Answers compress about 10x, so this much Parquet is a few hundred megabytes of uncompressed text.
MAX_SCAN_BYTES = 32 * 2**20


def create_scan_session(spark: SparkSession) -> SparkSession:
    """Create a session with the settings of `spark`, but with any number of partitions of at most `MAX_SCAN_BYTES`.

    Unsplittable input (a multiline CSV file or a Parquet row group) is read by one task even if it exceeds the limit.
    """
    configured_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    limits = {
        "maxPartitionBytes": min(configured_max_bytes, MAX_SCAN_BYTES),
        "maxPartitionNum": 2**31 - 1,
    }
    return side_session(
        spark,
        inherited_settings
        | {f"spark.sql.files.{name}": str(limit) for name, limit in limits.items()},
    )


def rebind_to_session(spark: SparkSession, scan: DataFrame) -> DataFrame:
    """Rebind `scan` to `spark`, so that session's settings and catalog apply to all downstream operations."""
    # A union uses the session of its first DataFrame, and the optimizer prunes the empty relation.
    return spark.createDataFrame([], scan.schema).limit(0).union(scan)


def scan_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table with a bounded partition size."""
    reader = create_scan_session(spark).read
    return rebind_to_session(
        spark, (reader.schema(schema) if schema else reader).parquet(path)
    )
