"""Run streaming queries that write to a store.

Late data can correct a result at any time, so no watermarks are used. State is kept in the store's
tables, and each micro-batch is committed as one transaction. All handlers are idempotent, so Spark
can replay the last batch after a restart without losing or duplicating data.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendspark.sources.store import Store

MIN_REFRESH_SECONDS = 5
MAX_REFRESH_SECONDS = 60

BatchHandler = Callable[[Store, DataFrame], None]


@dataclass(frozen=True)
class Schedule:
    """Streaming trigger settings. Unless ``follow`` is set, the query processes the available data and stops."""

    refresh_seconds: int = 15
    follow: bool = False
    files_per_batch: int = 1_000

    def __post_init__(self) -> None:
        if not MIN_REFRESH_SECONDS <= self.refresh_seconds <= MAX_REFRESH_SECONDS:
            raise ValueError(
                f"refresh_seconds must be from {MIN_REFRESH_SECONDS} to {MAX_REFRESH_SECONDS}"
            )


def start(
    stream: DataFrame,
    store: Store,
    handler: BatchHandler,
    trigger_config: Schedule = Schedule(),
) -> StreamingQuery:
    """Start a query that calls ``handler(store, batch)`` on each micro-batch, checkpointing under the store's root."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction():
            handler(store, batch)
            store.notes["batch_id"] = batch_id

    trigger = (
        {"processingTime": f"{trigger_config.refresh_seconds} seconds"}
        if trigger_config.follow
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    return writer.trigger(**trigger).start()


def run_stream(
    stream: DataFrame,
    output_dir: str | None,
    handler: BatchHandler,
    trigger_config: Schedule = Schedule(),
) -> Store:
    """Run a streaming query until it terminates and return its store."""
    store = Store(stream.sparkSession, output_dir)
    start(stream, store, handler, trigger_config).awaitTermination()
    if store.revision == 0:
        # No data has arrived yet. Process an empty batch so that the tables exist for readers.
        with store.transaction():
            handler(store, stream.sparkSession.createDataFrame([], stream.schema))
    return store
