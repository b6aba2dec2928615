"""A listing table as a stream, in spans of the time at which its rows were listed.

Spark's file source hands out whole files, so a table in one large file arrives in one batch. This
source hands out the rows listed up to a time, whatever files hold them. The time is the stream's
offset. Tasks find the rows: each takes some row groups and leaves out those of other times.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as pads
import pyarrow.fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from folio.schemas import SOURCE_NODES

NAME = "listing_by_time"
# Bytes of Parquet that one task looks through.
PART_BYTES = 128 << 20

_TYPES = {"string": pa.string(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}
_SCHEMA = pa.schema([(f.name, _TYPES[f.dataType.simpleString()]) for f in SOURCE_NODES.fields])


@dataclass
class Part(InputPartition):
    """One of `parts` shares of the row groups of some files, for rows listed after `start` up to `end`."""

    files: list[str]
    part: int
    parts: int
    start: int | None
    end: int


class ListingByTime(DataSource):
    """Options: `path` of the table; `progress`, a folder of this stream's own; `first` and `last`, the
    times between which rows were listed; `span`, the time that a batch covers. Times are in microseconds."""

    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self) -> StructType:
        return SOURCE_NODES

    def streamReader(self, schema: StructType) -> ListingReader:
        return ListingReader(dict(self.options))


class ListingReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.progress = options["path"], options["progress"]
        self.first, self.last, self.span = (int(options[k]) for k in ("first", "last", "span"))

    def initialOffset(self) -> dict:
        return {"until": None}

    def latestOffset(self) -> dict:
        """The end of the next span.

        Spark doesn't say where a restarted stream stands, so each end is recorded before it is handed
        out. If the stream stops before Spark has noted it too, the next batch covers both spans.
        """
        store, folder = pafs.FileSystem.from_uri(self.progress)
        handed_out = store.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
        until = max((int(f.base_name) for f in handed_out), default=None)
        if until is None or until < self.last:
            until = min((self.first if until is None else until) + self.span, self.last)
            store.create_dir(folder)
            store.open_output_stream(f"{folder}/{until}").close()
        return {"until": until}

    def partitions(self, start: dict, end: dict) -> Sequence[Part]:
        store, path = pafs.FileSystem.from_uri(self.path)
        found = store.get_file_info(path)
        if found.type == pafs.FileType.Directory:
            inside = store.get_file_info(pafs.FileSelector(path, recursive=True))
            files = [f for f in inside if f.is_file and not f.base_name.startswith(("_", "."))]
        else:
            files = [found]
        parts, small, held = [], [], 0
        span = (start["until"], end["until"])
        for f in files:
            if f.size > PART_BYTES:
                shares = -(-f.size // PART_BYTES)
                parts += [Part([f.path], i, shares, *span) for i in range(shares)]
                continue
            if small and held + f.size > PART_BYTES:
                parts.append(Part(small, 0, 1, *span))
                small, held = [], 0
            small, held = [*small, f.path], held + f.size
        return parts + ([Part(small, 0, 1, *span)] if small else [])

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(self.path)
        at, kind = pads.field("listed_at"), _TYPES["timestamp"]
        wanted = at <= pa.scalar(partition.end, kind)
        # Rows without a time come first.
        wanted = wanted | at.is_null() if partition.start is None else wanted & (at > pa.scalar(partition.start, kind))
        table = pads.dataset(partition.files, schema=_SCHEMA, filesystem=store, format="parquet")
        for file in table.get_fragments():
            for group in file.split_by_row_group(schema=_SCHEMA)[partition.part::partition.parts]:
                yield from group.to_batches(schema=_SCHEMA, filter=wanted)

    def commit(self, end: dict) -> None:
        """Nothing to do: what was handed out is recorded already."""
