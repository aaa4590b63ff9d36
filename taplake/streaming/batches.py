"""Shared streaming helpers for deduplication and `foreachBatch` sinks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taplake.storage.workspace import discarding_steps


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, however late duplicates arrive. Rows with the same key must be identical.

    On a stream, `dropDuplicates` shuffles every row to the task that holds the state for its key.
    Each task therefore deduplicates within its Arrow batches first, which reduces skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to `batch_handler`, which must be idempotent.

    The query processes the available data and stops, unless `trigger_interval` (e.g. "5 minutes") is set.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with discarding_steps(stream_df.sparkSession):
            batch_handler(batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()
