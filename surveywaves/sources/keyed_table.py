"""A copy-on-write Parquet table that supports upserts by key and is always read with a plain scan.

Rows are bucketed by the first key column, which must be numeric. An upsert writes new versions of only the affected
buckets, then commits a small manifest with the current version of every bucket. Until that commit, readers see the
previous snapshot. Files are immutable. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveywaves.functions.columns import column, typed_literal, quoted
from surveywaves.functions.compaction import pack_columns, unpack_columns
from surveywaves.operators.joins import join_lookup
from surveywaves.operators.versions import deduplicate_hot_keys
from surveywaves.session import compute_shuffle_partitions, create_local_dataframe
from surveywaves.sources.batches import BatchStore
from surveywaves.sources.filesystem import list_matching_names

BUCKET_COLUMN = "bucket_no"


class _Manifest(NamedTuple):
    number: int
    bucket_count: int
    ids_per_run: int
    schema: str
    versions: dict[str, int]


_MANIFEST_SCHEMA = "number int, bucket_count int, ids_per_run long, schema string, versions map<string,int>"


class KeyedTable:
    """A table that assigns ranges of `ids_per_run` consecutive IDs round-robin to `bucket_count` buckets.

    Both values are fixed by the first write. A batch of new IDs affects few buckets, and updating an existing ID
    affects just one more. Null IDs have their own bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        bucket_count: int = 1024,
        ids_per_run: int = 2**16,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = keys
        self._manifests = BatchStore(spark, f"{path}/manifests")
        self._known = _Manifest(-1, bucket_count, ids_per_run, "", {})

    def _manifest(self) -> _Manifest:
        """Refresh and return the latest manifest. Versions are consecutive, so only the first call lists them all."""
        version = (
            self._known.number
            if self._known.number >= 0
            else max(self._manifests.numbers(), default=-1)
        )
        while self._manifests.has(version + 1):
            version += 1
        if version != self._known.number:
            self._known = _Manifest(
                *self._manifests.read([version]).select(*_Manifest._fields).first()
            )
        return self._known

    def _bucket(self) -> Column:
        range_index = F.call_function(
            "div", column(self._keys[0]), F.lit(self._known.ids_per_run)
        )
        return F.coalesce(
            F.pmod(range_index, F.lit(self._known.bucket_count)).cast("string"),
            F.lit("none"),
        )

    def _buckets_of(self, df: DataFrame) -> list[str]:
        return df.agg(F.collect_set(self._bucket())).first()[0]

    def _scan(self, buckets: Collection[str]) -> DataFrame:
        bucket_versions = self._known.versions
        schema = StructType.fromJson(json.loads(self._known.schema))
        paths = [
            f"{self._path}/version-{bucket_versions[bucket]}/{BUCKET_COLUMN}={bucket}"
            for bucket in buckets
            if bucket in bucket_versions
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def exists(self) -> bool:
        return self._manifest().number >= 0

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the buckets that the IDs in `near` map to."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        return self._scan(
            self._known.versions if near is None else self._buckets_of(near)
        )

    def _newer_keys(self, updates_df: DataFrame, newest_by: str) -> DataFrame:
        incoming_df = updates_df.groupBy(*self._keys).agg(
            F.max(newest_by).alias("_arrived")
        )
        existing_df = self.read(near=updates_df).select(
            *self._keys, column(newest_by).alias("_known")
        )
        is_up_to_date = (F.col("_known") >= F.col("_arrived")).eqNullSafe(True)
        return join_lookup(incoming_df, existing_df, self._keys, "left").filter(
            ~is_up_to_date
        )

    def _in_even_tasks(self, df: DataFrame) -> DataFrame:
        """Repartition into evenly sized `_task` ranges in bucket order, so a skewed bucket spans multiple tasks."""
        bucket_index = F.coalesce(F.col(BUCKET_COLUMN).try_cast("int") + 1, F.lit(0))
        row_counts = dict(df.groupBy(bucket_index).count().collect())
        bucket_sizes = [
            row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
        ]
        *bucket_offsets, total_rows = accumulate(bucket_sizes, initial=0)
        offset, size = (
            F.get(typed_literal(values, "array<bigint>"), bucket_index)
            for values in (bucket_offsets, bucket_sizes)
        )
        position = offset + F.pmod(F.xxhash64(*self._keys), size)
        num_partitions = compute_shuffle_partitions(self._spark, total_rows)
        partition_id = F.call_function(
            "div", position, F.lit(total_rows // num_partitions + 1)
        ).cast("int")
        return df.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )

    def _first_per_key(
        self, df: DataFrame, order_by: Sequence[Column], string_columns: Sequence[str]
    ) -> DataFrame:
        """Keep the first row per key. One shuffle and sort of packed rows also orders them by bucket for the write."""
        partitioned_df = self._in_even_tasks(
            pack_columns(df, string_columns).withColumn(BUCKET_COLUMN, self._bucket())
        )
        rank = F.row_number().over(
            Window.partitionBy(BUCKET_COLUMN, "_task", *self._keys).orderBy(*order_by)
        )
        return unpack_columns(
            partitioned_df.withColumn("_rank", rank).filter("_rank = 1"), string_columns
        )

    def put(self, updates_df: DataFrame, newest_by: str | None = None) -> None:
        """Atomically upsert `updates_df`, which must be deterministic, have unique keys and match the table's columns.

        With `newest_by`, duplicate keys are allowed: the row with the greatest value in that column is kept, and ties
        keep the existing row.
        """
        if newest_by:
            updates_df = deduplicate_hot_keys(updates_df, self._keys, [newest_by])
        candidates_df = updates_df.withColumn("_stored", F.lit(False))
        if self.exists():
            mismatched_columns = set(updates_df.columns) ^ set(self._scan([]).columns)
            if mismatched_columns:
                raise ValueError(
                    f"the rows and the stored table differ in the columns {sorted(mismatched_columns)}"
                )
            affected_buckets = self._buckets_of(
                self._newer_keys(updates_df, newest_by) if newest_by else updates_df
            )
            existing_df = self._scan(affected_buckets).withColumn(
                "_stored", F.lit(True)
            )
            candidates_df = existing_df.unionByName(
                candidates_df.filter(self._bucket().isin(affected_buckets))
            )

        version = self._known.number + 1
        schema = candidates_df.drop("_stored").schema
        version_dir = f"{self._path}/version-{version}"
        order_by = (
            [column(newest_by).desc(), F.desc("_stored")]
            if newest_by
            else [F.asc("_stored")]
        )
        string_columns = [
            name
            for name, dtype in candidates_df.dtypes
            if dtype == "string" and name not in (*self._keys, newest_by)
        ]
        merged_df = self._first_per_key(
            candidates_df, order_by, string_columns
        ).selectExpr(*map(quoted, schema.names), BUCKET_COLUMN)
        merged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(BUCKET_COLUMN).parquet(version_dir)
        new_versions = {
            name.split("=")[1]: version
            for name in list_matching_names(
                self._spark, f"{version_dir}/{BUCKET_COLUMN}=*"
            )
        }
        bucket_versions = self._known.versions | new_versions
        manifest = self._known._replace(
            number=version, schema=schema.json(), versions=bucket_versions
        )
        self._manifests.write(
            version, create_local_dataframe(self._spark, [manifest], _MANIFEST_SCHEMA)
        )
        self._known = manifest
