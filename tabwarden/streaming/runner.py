"""Helpers for running checkpointed streaming queries and deduplicating redelivered rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    state_dir: str,
    interval: str | None = None,
) -> None:
    """Process all available data and return, or keep running if a trigger ``interval`` is set.

    The checkpoint is stored under ``state_dir``, so the next call resumes where this one stopped.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(
        **trigger
    )
    with _default_to_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    state_dir: str,
    interval: str | None = None,
    mode: str = "append",
) -> None:
    """Run a streaming query with ``write_batch`` as its ``foreachBatch`` sink.

    Delivery is at least once: the last micro-batch may be replayed after a restart.
    """
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df)
    )
    run(stream_df.sparkSession, writer, state_dir, interval)


def deduplicate_stream(
    stream_df: DataFrame, key: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a stream by ``key`` without a watermark. Only the keys are stored in state.

    Streaming deduplication has no map-side step, so duplicates are first dropped within each Arrow
    batch. Otherwise, millions of redelivered copies of a row would all be shuffled to one task.
    Each batch is then sorted by ``cluster_by``, which should name low-cardinality columns, because
    shuffle compression improves when similar rows are adjacent.
    """
    sort_keys = [(name, "ascending") for name in cluster_by]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            unique_rows = batch.take(first_indices)
            yield unique_rows.sort_by(sort_keys) if sort_keys else unique_rows

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable().toDDL()
    ).dropDuplicates([key])


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    State grows without bound when there is no watermark, so it is best kept off the JVM heap.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
