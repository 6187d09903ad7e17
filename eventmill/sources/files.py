"""Helpers for folder listings and small marker files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession

from eventmill.errors import JobError

_OUTPUT_MARKER = "_eventmill"


@cache
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``target`` equals, contains or is inside ``source``, since writing to it could overwrite the source."""
    source_uri, target_uri = (
        f"{qualify_path(spark, path).rstrip('/')}/" for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise JobError(f"{target} overlaps {source}.")


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths matching ``pattern`` in sorted order, fetched lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_data(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` contains anything other than the marker and hidden files that Spark ignores."""
    return any(glob(spark, f"{folder}/[^_.]*"))


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is safe to overwrite, so that a mistyped path cannot cause data loss.

    The folder must be absent, empty, or marked as output of this package.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.isFile(hadoop_path) or (
        has_data(spark, folder) and not exists(spark, f"{folder}/{_OUTPUT_MARKER}")
    ):
        raise JobError(
            f"{folder} holds something other than earlier output, and is left alone."
        )


def mark_as_output(spark: SparkSession, folder: str) -> None:
    """Create the marker file that allows later jobs to overwrite ``folder``."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{_OUTPUT_MARKER}")
    if not fs.exists(marker_path):
        fs.create(marker_path).close()


def sibling_path(folder: str, name: str) -> str:
    """Return a path for working files that belong to ``folder`` but must not be read with it."""
    parent, separator, basename = folder.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{basename}.work/{name}"


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``folder`` if the block succeeds.

    The previous output stays readable until then and is archived afterwards (see ``list_output_versions``).
    """
    require_safe_to_overwrite(spark, folder)
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    staging_folder, cleanup = make_temporary_folder(spark, parent, f"_{name}.draft")
    try:
        yield f"{staging_folder}/output"
        mark_as_output(spark, f"{staging_folder}/output")
        if exists(spark, folder):
            move(
                spark,
                folder,
                sibling_path(folder, f"superseded-{datetime.now(UTC):%Y%m%d%H%M%S%f}"),
            )
        move(spark, f"{staging_folder}/output", folder)
    finally:
        cleanup()


def list_output_versions(spark: SparkSession, folder: str) -> list[str]:
    """List ``folder`` and its previous versions archived by ``replacing``."""
    return [folder, *glob(spark, sibling_path(folder, "superseded-*"))]


def partition_value(path: str, column: str) -> str:
    """Extract the partition value from the last ``column=value`` segment of ``path``."""
    return path.rsplit(f"/{column}=", 1)[1].split("/")[0]


def make_temporary_folder(
    spark: SparkSession, parent: str, prefix: str
) -> tuple[str, Callable[[], None]]:
    """Create a unique folder that is deleted on application exit. Return its path and a callback to delete it sooner."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return folder, cleanup


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing to a staging path and renaming it."""
    staging_path = f"{path}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, staging_path, path)


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Open a UTF-8 file as a lazy iterator of lines. Intended for headers and markers, not bulk data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream_reader = _java_class(spark._jvm, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    reader = _java_class(spark._jvm, "java.io.BufferedReader")(stream_reader)
    try:
        yield (f"{line}\n" for line in iter(reader.readLine, None))
    finally:
        reader.close()
