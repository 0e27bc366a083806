"""Helpers for running streaming queries and deduplicating streams."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jobweave.operators.kernels import first_of_each_key

# Limits the work lost on failure and the shuffle size per micro-batch when a stream starts with a large backlog.
FILES_PER_BATCH = 2_000

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = Lock()


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None = None,
) -> None:
    """Process all available files and stop, or run indefinitely if `every` is a trigger interval such as '5 minutes'.

    Without a watermark, state grows with the data. Unless the session overrides it, state is therefore stored in
    RocksDB on executor disks rather than on the heap, with changelog checkpointing enabled.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _apply_state_store_settings(spark):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    query.awaitTermination()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column `key`, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side combine. Dropping duplicates within each task before the shuffle
    prevents a repeatedly redelivered message from skewing one partition.
    """
    return stream.mapInArrow(
        partial(first_of_each_key, key), stream.schema
    ).dropDuplicates([key])


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset `STATE_STORE_SETTINGS`. A query copies the session config when it starts."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
