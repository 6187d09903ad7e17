"""Run a streaming query until all available input has been processed."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventmill.scratch import scratch_scope
from eventmill.sources.versioned import KeyedTable


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass all data that has arrived since the last checkpoint to ``handle_batch``, then stop.

    After a failure, the same batch is replayed with the same id, so the handler must be idempotent. Intermediate
    results are cleaned up at the end of each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handle_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(run_batch).trigger(availableNow=True).start().awaitTermination()


class StreamingTable(ABC):
    """A keyed table under ``folder`` that is incrementally updated from an event stream.

    The table and its checkpoint must stay in sync: keep, copy or delete the folder as a whole.
    A batch reads only its users' buckets, so set ``num_buckets`` to give about a gigabyte per bucket.
    """

    columns: tuple[str, ...]
    keys: tuple[str, ...]
    default_buckets = 1

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int | None = None
    ):
        self.table = KeyedTable(
            spark, f"{folder}/table", self.keys, num_buckets or self.default_buckets
        )
        self.progress = f"{folder}/progress"

    def update(self, events: DataFrame) -> None:
        """Process all new events from a stream, which must include ``columns``."""
        process_available_batches(
            self.prepare(events.select(*self.columns)),
            self.progress,
            self._merge,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.table.read()

    @abstractmethod
    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply the streaming transformation. For aggregations, Spark manages the state and emits updated groups."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to merge into the table for one prepared micro-batch."""
        return batch_df

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.versions():
            # The batch was committed just before a failure, but must be re-executed for Spark to persist its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.merge(self.changes(batch_df, batch_id), batch_id)
