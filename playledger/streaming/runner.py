"""Helpers for writing streams to stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playledger.sources.tables import StoredTable

_BATCH_METADATA_KEY = "batch_id"


def consume_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    every_seconds: int | None = None,
    output_mode: str = "append",
) -> None:
    """Run the streaming query, calling ``process_batch`` for each micro-batch.

    Stops after processing the files available at startup, unless ``every_seconds`` sets a trigger interval.
    The checkpoint is stored next to the job's tables so that they are always moved or deleted together.
    """
    trigger = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    writer.foreachBatch(process_batch).trigger(**trigger).start().awaitTermination()


def build_batch_metadata(batch_id: int) -> dict:
    """Return the metadata to commit with a micro-batch's output."""
    return {_BATCH_METADATA_KEY: batch_id}


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether a micro-batch is already committed. Spark may replay the last batch after a restart."""
    return table.notes.get(_BATCH_METADATA_KEY, -1) >= batch_id
