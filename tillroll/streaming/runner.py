"""Runs streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.ledger import TableStore, Load

BatchWriter = Callable[[TableStore, DataFrame], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    By default the query processes all available files and then stops. Setting ``every`` to an
    interval such as ``"1 minute"`` keeps it running and polls for new files at that interval.
    """

    files_per_batch: int | None = 1000
    every: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def run_append_stream(
    stream_df: DataFrame,
    table_store: TableStore,
    write_batch: BatchWriter,
    pace: TriggerConfig,
) -> None:
    """Apply each micro-batch as a single load by calling ``write_batch(table_store, batch_df)``.

    The checkpoint is kept in the table store's directory, so a new run resumes where the last one
    stopped. If Spark replays the final batch, the table store recognises its id and skips it.
    """
    _await_termination(
        _start_query(stream_df, "append", table_store, write_batch, pace)
    )


def run_update_stream(
    aggregated_df: DataFrame,
    table_store: TableStore,
    write_batch: BatchWriter,
    pace: TriggerConfig,
) -> None:
    """Like ``run_append_stream``, but in update mode: each batch holds the changed aggregates.

    ``write_batch`` must consume the whole batch, since Spark updates its state while computing it.
    """
    _await_termination(
        _start_query(aggregated_df, "update", table_store, write_batch, pace)
    )


def _start_query(
    stream_df: DataFrame,
    output_mode: str,
    table_store: TableStore,
    write_batch: BatchWriter,
    pace: TriggerConfig,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if not table_store.apply(Load("stream", batch_id), write_batch, batch_df):
                # A replayed batch must still be computed so that Spark updates its state store.
                batch_df.count()
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{table_store.folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
