"""Read a landing folder as a stream and run it until all available files are processed."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.columns import by_name
from tallyhouse.sources import folders
from tallyhouse.sources.versioned import VersionedTable

MOST_BATCHES_IN_A_LOG = 100

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Inbox:
    """A landing folder of Parquet files and the checkpoint that tracks which have been processed."""

    landing_path: str
    checkpoint_path: str
    files_per_batch: int = 10_000

    def stream(
        self,
        spark: SparkSession,
        schema: StructType,
        repeats_are_harmless: bool = False,
    ) -> DataFrame:
        """Read the landing folder as a streaming DataFrame with a fixed schema.

        If the folder is a versioned table, only committed writes are read. Rewriting such a table, for example by
        compaction, redelivers rows, so a rewritten table is rejected unless ``repeats_are_harmless`` is set.
        """
        table = VersionedTable(spark, self.landing_path, schema)
        if not table.is_versioned():
            return self._files(spark, schema, self.landing_path)
        if not (repeats_are_harmless or table.only_grew()):
            raise ValueError(
                f"{self.landing_path} was rewritten, but this stream needs each row only once"
            )
        streams = (
            self._files(spark, schema, path)
            for path in table.locations_of_finished_writes()
        )
        return reduce(lambda left, right: left.union(right), streams)

    def drain(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> None:
        """Call ``write_batch(batch_df, label)`` for each micro-batch of new data, then stop.

        On restart, Spark replays the uncommitted batch with the same label, so labelled table writes happen
        exactly once. Labels are scoped to the checkpoint and never collide with those of an earlier checkpoint.
        """
        spark = stream_df.sparkSession
        prefix_path = f"{self.checkpoint_path}/label"
        if not folders.is_file(spark, prefix_path):
            folders.write_text_file(
                spark, prefix_path, f"stream-{uuid.uuid4().hex[:12]}"
            )
        prefix = folders.read_text_file(spark, prefix_path)
        query = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"{prefix}-{batch_id}")
            )
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def drain_aggregate(
        self, aggregate_df: DataFrame, table: VersionedTable, mode: str
    ) -> None:
        """Write a stateful aggregate: 'update' appends changed rows (large results), 'complete' overwrites (small ones)."""
        write_fn = {"update": table.append, "complete": table.replace}[mode]

        def write_batch(batch_df: DataFrame, label: str) -> None:
            if table.has(label):
                # Spark only commits state when a batch is consumed, so a replayed batch must still be evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_fn(batch_df, label)

        with (
            _use_rocksdb_state_store(aggregate_df.sparkSession)
            if mode == "update"
            else nullcontext()
        ):
            self.drain(aggregate_df, write_batch, mode)

    def _files(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        if folders.is_file(spark, path):
            # The file source rejects a single file path, but accepts a glob that matches only that file.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default Spark ignores files a week older than the newest, which could skip restored or moved files.
        return by_name(reader.option("maxFileAge", "36500d").parquet(path), schema)


def compact_log(
    changelog: VersionedTable, compact_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Compact a changelog table to its net changes once it has too many batches to read efficiently."""
    changelog = changelog.pinned()
    if len(changelog.current_versions()) > MOST_BATCHES_IN_A_LOG:
        changelog.replace(compact_fn(changelog.read()))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured, since the default store must fit in the executor heap."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)
