"""Parse landed lines into an event table, deduplicating across resends and reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmill.operators.joins import null_safe_join
from eventmill.plans.ingest.event_store import prune_to_incoming_days, parse_for_storage
from eventmill.scratch import materialize, create_scratch_folder
from eventmill.sources.landing import stream_lines
from eventmill.sources.ndjson import IDENTITY, IDENTITY_COLUMNS_SQL, VALID_LINES_SQL
from eventmill.sources.tables import read_export_lines
from eventmill.sources.versioned import AppendTable
from eventmill.streaming.replay import replay_runs
from eventmill.streaming.runner import process_available_batches


class EventIngest:
    """Ingestion job that maintains an ``events`` table and a ``quarantine`` of invalid lines under ``folder``.

    Duplicates can arrive months apart. To avoid unbounded streaming state, each batch is deduplicated against the
    stored events in the affected day partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.events = AppendTable(spark, f"{folder}/events", partition_by=["event_day"])
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.progress = f"{folder}/progress"

    def update(self, lines: DataFrame) -> None:
        """Ingest all unprocessed data from a stream of landed lines."""
        process_available_batches(lines, self.progress, self._ingest)

    def read(self) -> DataFrame:
        """Read all ingested events with their properties."""
        return self.events.read()

    def _ingest(self, lines: DataFrame, batch_id: int) -> None:
        rejected_text = F.when(~F.col("valid"), F.col("line_text"))
        parsed = materialize(
            parse_for_storage(lines).withColumn("line_text", rejected_text)
        )
        self.quarantine.commit(
            parsed.filter(~F.col("valid")).select("export_day", "run_id", "line_text"),
            batch_id,
        )

        incoming_events = parsed.filter("valid")
        new_events = (
            incoming_events.groupBy("event_day", *IDENTITY)
            .agg(
                F.min_by(
                    F.struct("export_day", "run_id", "properties"), "run_id"
                ).alias("first")
            )
            .select("event_day", *IDENTITY, "first.*")
        )
        if self.events.versions():
            existing_keys = prune_to_incoming_days(
                self.events.read(), incoming_events
            ).select(*IDENTITY)
            new_events = null_safe_join(
                new_events, existing_keys, IDENTITY, "left_anti"
            )
        self.events.commit(new_events, batch_id)


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all downloads into the event table and return its ``IDENTITY`` columns."""
    workspace = create_scratch_folder(spark, "ingest")
    ingest = EventIngest(spark, workspace)
    for _ in replay_runs(read_export_lines(spark, data_dir), f"{workspace}/landing"):
        ingest.update(stream_lines(spark, f"{workspace}/landing"))
    return ingest.read().select(*IDENTITY)


DISTINCT_EVENTS_SQL = f"SELECT DISTINCT {IDENTITY_COLUMNS_SQL} FROM ({VALID_LINES_SQL})"
