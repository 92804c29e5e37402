"""Idempotent upserts into partitioned Parquet, for incremental loads and ``foreachBatch`` sinks."""

from collections.abc import Callable, Iterable
from datetime import timedelta
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cairnwatch.functions.times import period_index
from cairnwatch.operators.rows import rebalance_by
from cairnwatch.sources.storage import generate_unique_name
from cairnwatch.sources.versions import VersionedFolder
from cairnwatch.sources.workspace import stage, stage_with_aggregate, staging_scope

CombineFn = Callable[[DataFrame], DataFrame]

# A period should roughly span one load: a micro-batch of a live stream, or months of an archive.
LIVE_PERIOD = timedelta(hours=1)
ARCHIVE_PERIOD = timedelta(days=28)
NUM_BUCKETS = 16


class Partitioning(NamedTuple):
    """Partition spec: ``number`` is each row's partition ID. A table's ``rule`` cannot change."""

    rule: str
    number: Column


def partition_by_period(time_col: str, period: timedelta) -> Partitioning:
    """Partition by fixed-length time periods."""
    return Partitioning(f"{time_col} by {period}", period_index(time_col, period))


def partition_by_hash(key: str, num_buckets: int = NUM_BUCKETS) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for tables without a time column."""
    return Partitioning(
        f"{key} in {num_buckets}", F.pmod(F.xxhash64(key), F.lit(num_buckets))
    )


class MergeTable:
    """A copy-on-write Parquet table for incremental loads.

    ``combine`` reduces rows to one per key (e.g. keeping the latest or summing counts) and must
    give the same result however the rows are split into loads. All rows for a key must be in the
    same partition. A load rewrites only the affected partitions, and reads are plain scans.
    Without ``combine``, the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        combine: CombineFn | None = None,
        partitioning: Partitioning | None = None,
    ) -> None:
        self._spark = spark
        self._output = VersionedFolder(spark, root)
        self._schema = schema
        self._combine = combine
        self._rule, self._number = partitioning or Partitioning("none", F.lit(0))
        self._staged_partitions: WeakKeyDictionary[DataFrame, list[int]] = (
            WeakKeyDictionary()
        )

    def read(self, predicate: Callable[[int], bool] | None = None) -> DataFrame:
        """Read the current version, optionally only partitions whose ID satisfies ``predicate``."""
        partitions = self._output.current().content.get("partitions", {})
        selected_ids = (
            partition_id
            for partition_id in partitions
            if predicate is None or predicate(int(partition_id))
        )
        return self._scan(
            folder
            for partition_id in selected_ids
            for folder in partitions[partition_id]
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` maps to."""
        return self.read(self.partitions_of(df).__contains__)

    def read_last_written(self) -> DataFrame:
        """Read the rows appended or the partitions rewritten by the latest load."""
        version = self._output.current()
        previous_folders = set(
            self._output.version(max(version.number - 1, 0)).folders()
        )
        return self._scan(
            folder for folder in version.folders() if folder not in previous_folders
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the IDs of the partitions that ``df`` maps to."""
        if df in self._staged_partitions:
            return set(self._staged_partitions[df])
        return set(df.agg(F.collect_set(self._number)).first()[0])

    def stage_load(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` and cache its partition IDs in one pass, saving a scan in ``read_near``."""
        with_partition = df.withColumn("_partition", self._number)
        with_partition, partition_ids = stage_with_aggregate(
            with_partition, F.collect_set("_partition")
        )
        staged = with_partition.drop("_partition")
        self._staged_partitions[staged] = partition_ids
        return staged

    def merge(self, df: DataFrame, load_id: int | None = None) -> None:
        """Atomically merge a load into the table.

        ``load_id`` must be strictly increasing. IDs up to the last committed one are skipped, so a
        replayed micro-batch is not counted twice.
        """
        version = self._output.current()
        manifest = {
            "rule": self._rule,
            "load_id": -1,
            "partitions": {},
        } | version.content
        if manifest["rule"] != self._rule:
            raise ValueError(
                f"The table is partitioned as {manifest['rule']}, not {self._rule}."
            )
        if load_id is not None:
            if load_id <= manifest["load_id"]:
                return
            manifest["load_id"] = load_id

        load_dir = generate_unique_name("rows")
        partitions = manifest["partitions"]
        with staging_scope():
            df = self._conformed(df)
            if self._combine and partitions:
                df = stage(self._combined(df))
                df = df.unionByName(self.read_near(df))
            with_partition = self._combined(df).withColumn("partition", self._number)
            writer = rebalance_by(with_partition, "partition").write.partitionBy(
                "partition"
            )
            writer.parquet(self._output.path(load_dir))
        for folder in self._output.subfolders(load_dir):
            partition_id = folder.removeprefix("partition=")
            retained_folders = [] if self._combine else partitions.get(partition_id, [])
            partitions[partition_id] = [*retained_folders, f"{load_dir}/{folder}"]
        self._output.commit(version, manifest)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(self._schema.names).to(self._schema)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(self._schema.names) if self._combine else df

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._output.path, folders)
        )
