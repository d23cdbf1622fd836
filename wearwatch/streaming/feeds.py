"""Helpers for reading tables as streams and running streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wearwatch.operators.frames import with_columns
from wearwatch.sources.folders import short_lived_scratch
from wearwatch.sources.scratch import cached
from wearwatch.sources.tables import SCHEMAS
from wearwatch.sources.upserts import UpsertTable

BATCH_BYTES_PER_CORE = 128 * 2**20

# Late data is never dropped, so state is retained for every key and would outgrow the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    If ``every`` is unset, the query processes the available files and stops, which suits scheduled
    jobs. With an interval such as ``"1 minute"``, it runs until stopped. ``batch_bytes`` limits the
    input per micro-batch so that a backlog is processed incrementally; the default scales with the
    cluster size.
    """

    every: str | None = None
    batch_bytes: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a file stream, using its declared schema."""
        max_bytes = (
            self.batch_bytes
            or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxBytesPerTrigger", max_bytes
        )
        # The braces make the path a glob, which can match either a single file or a directory.
        return reader.parquet(f"{data_dir}/{{{table_name}}}.parquet")

    def run(self, spark: SparkSession, writer: DataStreamWriter, out_dir: str) -> None:
        """Run a streaming query with its checkpoint under ``out_dir`` and its state in RocksDB."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _use_rocksdb_state_store(spark):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{out_dir}/progress"
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(
        self,
        table: UpsertTable,
        stream: DataFrame,
        out_dir: str,
        process_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> DataFrame:
        """Run a stream that commits one version of ``table`` per micro-batch, and return the table.

        ``process_batch(batch, batch_no)`` must finish by writing version ``batch_no``. By default,
        the batch is upserted unchanged. A batch replayed after a restart is applied only if its
        version was not committed, which gives exactly-once semantics.
        """

        def process_batch_once(batch: DataFrame, batch_no: int) -> None:
            # Every branch must evaluate the full batch, or the streaming state is not committed.
            if batch_no <= table.last_version():
                batch.write.format("noop").mode("append").save()
            elif process_batch is None:
                table.write(batch, version=batch_no)
            else:
                with cached(batch), short_lived_scratch(table.spark):
                    batch.count()
                    process_batch(batch, batch_no)

        self.run(
            table.spark,
            stream.writeStream.outputMode("update").foreachBatch(process_batch_once),
            out_dir,
        )
        return table.read()


AVAILABLE_NOW = Pace()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all duplicates of a key to one task. Each input partition
    is therefore deduplicated first, to limit skew if a producer floods the stream with one row.
    """
    partition_deduped = with_columns(
        stream, _source="spark_partition_id()"
    ).dropDuplicates([*keys, "_source"])
    return partition_deduped.drop("_source").dropDuplicates(list(keys))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default unset session options to ``STATE_STORE_CONFIG`` for queries started in this block."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONFIG[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
