"""A streaming file source and an exactly-once micro-batch sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.summary import star_change
from starmart.storage.scratch import temporary_copies
from starmart.storage.warehouse import Transaction, Warehouse
from starmart.tables import Table

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_STREAM_SETTINGS = {
    # A small cached batch would otherwise be written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # State is never evicted, so keep it in RocksDB on executor disks rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in `input_dir`, using the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(table.ddl).options(**options).parquet(input_dir)


def write_to_warehouse(
    stream: DataFrame,
    warehouse: Warehouse,
    target: Table,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start the query that maintains `target`, applying each micro-batch in one transaction.

    The batch id is committed with the batch's changes, and Spark's checkpoint is stored in the same
    warehouse. Writes are therefore idempotent: a batch replayed after a restart is not reapplied.
    """

    @temporary_copies()
    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        with star_change(warehouse) as transaction:
            if batch_id <= transaction.last_batch(target.name):
                # Stateful operators rebuild their state only if the batch is computed.
                batch.write.format("noop").mode("append").save()
                return
            apply_batch(transaction, batch)
            transaction.record_batch(target.name, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_batch_once)
        .option("checkpointLocation", f"{warehouse.location}/checkpoints/{target.name}")
        .trigger(**trigger)
    )
    with _apply_default_settings(stream.sparkSession, _STREAM_SETTINGS):
        return writer.start()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block, so that multiple writes can reuse them."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set. Queries started in the block retain them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
