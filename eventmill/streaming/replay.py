"""Replay a stored table as batches of files to bootstrap a streaming job from historical data.

Each row is delivered exactly once, unchanged. The job runs after each batch, restarting from its checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmill.scratch import create_scratch_folder
from eventmill.sources import files
from eventmill.sources.landing import list_landed_runs, stage_lines
from eventmill.sources.tables import parquet_writer
from eventmill.streaming.runner import StreamingTable

NUM_REPLAY_BATCHES = 3


def replay_events(
    events: DataFrame,
    job_class: type[StreamingTable],
    arrivals: int = NUM_REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``events`` through ``job_class`` and return its table. Rows are batched by hash, not in time order."""
    spark = events.sparkSession
    workspace = create_scratch_folder(spark, "replay")
    staging_dir = f"{workspace}/waiting"
    input_dir = f"{workspace}/inbox"
    events = events.select(*job_class.columns)
    replay_batch = F.pmod(F.xxhash64(*job_class.columns), F.lit(arrivals))
    parquet_writer(events.withColumn("arrival", replay_batch)).partitionBy(
        "arrival"
    ).save(staging_dir)
    folders = list(files.glob(spark, f"{staging_dir}/arrival=*"))
    if not folders:
        # An empty file still triggers a micro-batch, which initializes the table schema.
        folders = [f"{workspace}/empty"]
        events.write.parquet(folders[0])

    job = job_class(spark, workspace)
    for index, folder in enumerate(folders):
        files.move(spark, folder, f"{input_dir}/{index}")
        job.update(
            spark.readStream.schema(events.schema).parquet(
                input_dir, recursiveFileLookup=True
            )
        )
    return job.read()


def replay_runs(
    lines: DataFrame, landing: str, arrivals: int = NUM_REPLAY_BATCHES
) -> Iterator[None]:
    """Move runs into ``landing`` in batches, in download order, yielding after each batch."""
    spark = lines.sparkSession
    staging_dir = create_scratch_folder(spark, "replay")
    stage_lines(lines, staging_dir, compressed=True)
    runs = sorted(list_landed_runs(spark, staging_dir), key=lambda run: run.run_id)
    for index in range(arrivals):
        if batch_runs := runs[
            index * len(runs) // arrivals : (index + 1) * len(runs) // arrivals
        ]:
            for run in batch_runs:
                files.move(spark, run.folder(staging_dir), run.folder(landing))
            yield
