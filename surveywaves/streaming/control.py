"""Start streaming queries and await their termination."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from surveywaves.session import is_local_mode

# For unbounded state: store it on disk with RocksDB and checkpoint only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MIN_CLUSTER_STATE_PARTITIONS = 200


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query. Trigger every `interval` (e.g. "1 minute"), or if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def state_settings(
    spark: SparkSession, further: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily configure stateful queries with one state partition per core, plus any `further` settings.

    Adaptive query execution cannot repartition state: the partition count is fixed when a query first starts.
    Settings already set on the session take precedence, and the session config is restored on exit.
    """
    min_partitions = 1 if is_local_mode(spark) else MIN_CLUSTER_STATE_PARTITIONS
    defaults = {
        "spark.sql.shuffle.partitions": max(
            min_partitions, spark.sparkContext.defaultParallelism
        ),
        **(further or {}),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
