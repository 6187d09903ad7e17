"""Spark data source for the provider's export endpoint. Executors fetch days in parallel."""

import base64
import json
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from eventmill.sources.landing import downloaded_bytes

_LINES_PER_BATCH = 4096
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class ExportRequest:
    """A request for one day's events, filtered by event name."""

    credential: str = field(repr=False)
    day: date
    events: tuple[str, ...]


class Transport(Protocol):
    """Interface for fetching data from the export endpoint."""

    def parts(self, request: ExportRequest) -> Sequence[object]:
        """Split the request into parts that can be fetched independently, one per Spark task."""

    def fetch(self, request: ExportRequest, part: object) -> Iterable[bytes]:
        """Fetch the JSON lines of one part, without line terminators."""


@dataclass(frozen=True)
class HttpTransport:
    """Sends a form-encoded POST with basic authentication and streams the response. Spark retries failed tasks.

    The endpoint has no pagination within a day. With ``per_event``, each event name is fetched in a separate task.
    """

    url: str
    per_event: bool = False
    timeout_s: float = 600

    def parts(self, request: ExportRequest) -> Sequence[object]:
        return (
            [(name,) for name in request.events] if self.per_event else [request.events]
        )

    def fetch(self, request: ExportRequest, part: object) -> Iterator[bytes]:
        form = {
            "from_date": request.day,
            "to_date": request.day,
            "event": json.dumps(part),
        }
        user, _, password = request.credential.partition(":")
        http_request = urllib.request.Request(
            self.url, urllib.parse.urlencode(form).encode()
        )
        token = base64.b64encode(f"{user}:{password}".encode()).decode()
        http_request.add_unredirected_header("Authorization", f"Basic {token}")
        with urllib.request.urlopen(http_request, timeout=self.timeout_s) as response:
            for line in response:
                yield line.removesuffix(b"\n")


@dataclass(frozen=True)
class FileTransport:
    """Replays earlier downloads offline from JSON-lines files stored in one folder per day.

    Like the endpoint, it returns only well-formed events with a requested name.
    """

    folders: dict[date, str]

    def parts(self, request: ExportRequest) -> Sequence[object]:
        if request.day not in self.folders:
            return []
        filesystem, folder = fs.FileSystem.from_uri(self.folders[request.day])
        listing = filesystem.get_file_info(fs.FileSelector(folder))
        return sorted(
            file.path
            for file in listing
            if file.is_file and not file.base_name.startswith((".", "_"))
        )

    def fetch(self, request: ExportRequest, part: object) -> Iterator[bytes]:
        filesystem, _ = fs.FileSystem.from_uri(self.folders[request.day])
        with filesystem.open_input_stream(part) as stream:
            lines = map(downloaded_bytes, _split_lines(stream))
            yield from (line for line in lines if _event_name(line) in request.events)


def _split_lines(stream: pa.NativeFile) -> Iterator[bytes]:
    remainder = b""
    while chunk := stream.read(_READ_BYTES):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _event_name(line: bytes) -> object:
    try:
        record = json.loads(line)
    except ValueError:
        return None
    return (
        record.get("event")
        if isinstance(record, dict) and isinstance(record.get("properties"), dict)
        else None
    )


@dataclass
class _ExportReader(DataSourceReader):
    transport: Transport
    requests: Sequence[ExportRequest]

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition((request, part))
            for request in self.requests
            for part in self.transport.parts(request)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        request, part = partition.value
        lines = iter(self.transport.fetch(request, part))
        while batch := list(islice(lines, _LINES_PER_BATCH)):
            yield pa.record_batch(
                {
                    "export_day": pa.repeat(request.day, len(batch)),
                    "line": pa.array(batch, pa.binary()),
                }
            )


def fetch_lines(
    spark: SparkSession,
    transport: Transport,
    credential: str,
    from_date: date,
    to_date: date,
    events: Iterable[str],
) -> DataFrame:
    """Fetch raw response lines for an inclusive date range, as ``export_day`` and ``line_text`` columns."""
    event_names = tuple(dict.fromkeys(events))
    days = (
        from_date + timedelta(days=n) for n in range((to_date - from_date).days + 1)
    )
    export_reader = _ExportReader(
        transport, [ExportRequest(credential, day, event_names) for day in days]
    )
    source_name = f"event_export_{uuid.uuid4().hex}"

    # Capture the reader in a closure, because data source options would expose the credential in query plans.
    class EventExport(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return "export_day date, line binary"

        def reader(self, schema) -> DataSourceReader:
            return export_reader

    spark.dataSource.register(EventExport)
    return (
        spark.read.format(source_name)
        .load()
        .selectExpr("export_day", "CAST(line AS STRING) AS line_text")
    )
