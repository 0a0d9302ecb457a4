"""Run a streaming query that writes each micro-batch to stored tables exactly once.

Watermarks are not used, because a bank must not drop late-arriving rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.session import configure, apply_default_settings
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import TableStore

# Applied unless the session overrides them: keep state on disk in RocksDB and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    source: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Call `process_batch` on each micro-batch until the available data is consumed.

    If `trigger_interval` is set, the query instead triggers at that interval until stopped.

    Everything `process_batch` commits is published atomically with the batch ID, so a batch replayed after a
    restart either has written nothing or is recognized and skipped. Tables are compacted as the stream runs.
    """
    apply_default_settings(store.spark, STATE_DEFAULTS)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.mark(name, default=-1):
            # Micro-batches run in the stream's own session, which needs our settings to handle skewed joins.
            configure(batch_df.sparkSession)
            with store.transaction():
                process_batch(batch_df)
                store.compact()
                store.commit(marks={name: batch_id})

    checkpoint_path = store.files.path(f"_streams/{name}")
    writer = (
        source.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    query = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if store.mark(name, default=-1) < 0:
        # No files have arrived yet. Process an empty batch so readers find empty tables rather than missing ones.
        process_batch(create_small_dataframe(store.spark, [], source.schema))
