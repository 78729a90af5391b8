"""Spark session configuration, the shared checkpoint directory, and execution helpers used by operators."""

from __future__ import annotations

import json
import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")
Function = TypeVar("Function", bound=Callable)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MIN_ROWS_PER_TASK = 2**12
MAX_ROWS_PER_TASK = 2**16

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Answers compress about 10x, so even a small file is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Survey tables are wide: the JVM never JIT-compiles a generated method over 8,000 bytes, and codegen is slow.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works in any other session."""
    builder = SparkSession.builder.appName("surveywaves").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def side_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session on the same cluster and file systems, so `settings` do not affect other queries."""
    session = spark.newSession()
    file_system_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    }
    for key, value in {**file_system_settings, **settings}.items():
        session.conf.set(key, value)
    return session


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors and use it for checkpoints. Local mode defaults to a temp dir."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="surveywaves-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions. This triggers no job for a scan or a materialized DataFrame."""
    return df.rdd.getNumPartitions()


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with few partitions to use all cores. A large input is never shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * get_partition_count(df) <= cores else df


def compute_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that bounds the rows per task and, given enough rows, uses all cores."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(rows / MAX_ROWS_PER_TASK),
        min(cores, math.ceil(rows / MIN_ROWS_PER_TASK)),
    )


def repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the row count. `df` should be cheap to count.

    Spark sizes partitions by compressed bytes, which is a poor estimate for rows that are much larger in memory.
    """
    return df.repartition(
        compute_shuffle_partitions(df.sparkSession, df.count()), *keys
    )


def collect_bounded(df: DataFrame, bound: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ValueError instead of truncating if it has more than `bound` rows."""
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from small driver-side data without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so short jobs do not leave cores idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def shipped(function: Function) -> Function:
    """Register the decorated function's module for pickling by value, so executors need not install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
