"""Scratch space for intermediate results, kept on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from eventmill.sources import files
from eventmill.sources.tables import write_table

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a unique folder under the scratch root, deleted when its ``scratch_scope`` or the application exits."""
    folder, cleanup = files.make_temporary_folder(
        spark, get_scratch_root(spark), f"eventmill-{purpose}"
    )
    if scope := _scope.get():
        scope.callback(cleanup)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit. DataFrames backed by them are unusable afterwards."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using the ``read_in`` session if given and its own otherwise.

    This truncates the lineage like a checkpoint, while downstream steps still get column pruning, predicate
    pushdown and accurate size statistics.
    """
    folder = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    materialized_df = write_table(df, folder)
    return (
        read_in.read.schema(df.schema).parquet(folder) if read_in else materialized_df
    )
