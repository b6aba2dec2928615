"""Structured Streaming forms of discovery and of applying copy results.

Both run as `foreachBatch` sinks with a checkpoint, so a stopped query
resumes at the first batch not committed. Each batch writes the next
version of its tables to the workspace under the batch id; a replayed batch
finds its outputs committed and writes nothing twice.

Deduplication is against the staging table, never against stream state:
a key purged from staging can come back. There is no watermark: listing
rows may arrive late, and children may arrive before their parents. A folder
that arrives, or turns out to have been captured earlier under another name or
parent, gives new paths to everything below it, and only to that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import fs
from folio.config import UTC
from folio.functions.mime import detect_mime
from folio.operators.listing import first_rows
from folio.operators.staging import apply_copy_outcomes, outcome_of, staged_file_rows, staged_folder_rows
from folio.operators.tree import checkpointed, union_all, walk
from folio.plans.workspace import Workspace
from folio.schemas import SOURCE_BLOBS, SOURCE_NODES, STAGED_FILES, STAGED_FOLDERS
from folio.sources.listing_by_time import ListingByTime

ITEM = SOURCE_NODES.names
# An item as of one batch: its first capture, its path if the root reaches it, and when it was staged.
CHANGES = T.StructType([
    *SOURCE_NODES.fields, T.StructField("path", T.StringType()), T.StructField("staged_at", T.TimestampType()),
    T.StructField("batch", T.IntegerType()),
])
# The changes of this many batches are merged into one table.
MERGE_AFTER = 50


def _version(b: int) -> str:
    return f"{b:012d}"


class ListingStager:
    """foreachBatch handler staging files and folders from arriving listing rows.

    What is known of the listing is kept as changes: each batch adds a row, with its path, for every
    item that it brings, corrects or connects. A batch only resolves those items: the ones whose
    first capture it holds and everything below its folders. All other items keep their paths, and
    are neither walked nor written again.

    base_files / base_folders: the staging tables the stream adds to.
    clock: run time of a batch, asked once per batch id and recorded, so a
    replayed batch stamps the same time.
    """

    def __init__(self, ws: Workspace, base_files: DataFrame, base_folders: DataFrame,
                 root_id: str, prefix: str, clock: Callable[[int], dt.datetime] | None = None):
        self.ws, self.root_id, self.prefix = ws, root_id, prefix
        self.base_files, self.base_folders = base_files, base_folders
        self.clock = clock or (lambda _b: dt.datetime.now(UTC))

    def _run_ts(self, b: int) -> dt.datetime:
        name = f"clock/{_version(b)}"
        if self.ws.get_value(name) is None:
            self.ws.put_value(name, self.clock(b).astimezone(UTC).isoformat())
        return dt.datetime.fromisoformat(self.ws.get_value(name))

    def _changes(self, before: int | None = None) -> DataFrame | None:
        """All changes of the batches before `before`; an item's last one holds."""
        end = "~" if before is None else _version(before)
        whole = [v for v in _committed_versions(self.ws, "whole") if v < end][-1:]
        since = [v for v in _committed_versions(self.ws, "changes", after=whole[0] if whole else "") if v < end]
        names = [f"whole/{v}" for v in whole] + [f"changes/{v}" for v in since]
        if not names:
            return None
        changes = union_all([self.ws.read(n, CHANGES) for n in names])
        if before is not None and len(since) >= MERGE_AFTER:
            return self.ws.step(f"whole/{since[-1]}", lambda: _last_changes(changes))
        return changes

    def _affected(self, seen: DataFrame, changes: DataFrame) -> DataFrame:
        """The items whose path a batch can change, as they are after it."""
        was = _last_changes(
            changes.select("id", "type", "listed_at", "staged_at", "batch").join(seen.select("id"), "id", "left_semi")
        ).select("id", "staged_at", F.col("type").alias("_type"), F.col("listed_at").alias("_listed_at"))
        fresh = checkpointed(seen.join(was, "id", "left").filter(
            F.col("_listed_at").isNull() | (F.col("listed_at") < F.col("_listed_at"))
        ))
        above = fresh.filter("type = 'folder' OR _type = 'folder'").select(F.col("id").alias("parent_id"))
        items = fresh.select(*ITEM, "staged_at")
        if above.isEmpty():
            return items
        # All other items by their ids alone. Only folders lead further down.
        links = checkpointed(
            _last_changes(changes.select("id", "parent_id", "type", "batch"))
            .join(fresh.select("id"), "id", "left_anti").select("id", "parent_id", "type")
        )
        folders = checkpointed(links.filter("type = 'folder'").select("id", "parent_id"))
        moved = [above]
        while not above.isEmpty():
            above = checkpointed(
                folders.join(above, "parent_id", "left_semi").select(F.col("id").alias("parent_id"))
                .join(union_all(moved), "parent_id", "left_anti")
            )
            moved.append(above)
        ids = links.join(union_all(moved), "parent_id", "left_semi").select("id")
        return items.unionByName(_last_changes(changes.join(ids, "id", "left_semi")).select(*ITEM, "staged_at"))

    def _resolve(self, batch: DataFrame, b: int, ts: dt.datetime) -> DataFrame:
        seen, changes, anchors = first_rows(batch.select(*ITEM)), self._changes(b), None
        if changes is None:
            items = seen.withColumn("staged_at", F.lit(None).cast("timestamp"))
        else:
            items = checkpointed(self._affected(seen, changes))
            outside = items.select(F.col("parent_id").alias("id")).distinct().join(items, "id", "left_anti")
            anchors = checkpointed(_last_changes(
                changes.select("id", "type", "path", "batch").join(outside, "id", "left_semi")
            ).filter(
                "type = 'folder' AND path IS NOT NULL"
            ).select("id", "path"))
        found = walk(items.select(*ITEM), self.root_id, self.prefix, dedupe=False, anchors=anchors, chains=False).items
        reached = F.col("path").isNotNull()
        return items.join(found.select("id", "path"), "id", "left").select(
            *ITEM, "path", F.when(reached, F.coalesce("staged_at", F.lit(ts))).alias("staged_at"), F.lit(b).alias("batch")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        b = int(batch_id)
        v = _version(b)
        if self.ws.committed(f"staged_files/{v}") is not None:
            return
        ts = self._run_ts(b)
        changes = self.ws.step(f"changes/{v}", lambda: self._resolve(batch, b, ts))
        self.ws.step(f"staged_folders/{v}", lambda: self._new_rows(changes, "staged_folders"))
        self.ws.step(f"staged_files/{v}", lambda: self._new_rows(changes, "staged_files"))

    def _new_rows(self, items: DataFrame, kind: str) -> DataFrame:
        """The reached items as staged rows, without those that the base table holds."""
        if kind == "staged_files":
            return staged_file_rows(items, F.col("staged_at")).join(
                self.base_files.select("document_id"), "document_id", "left_anti")
        return staged_folder_rows(items, F.col("staged_at")).join(
            self.base_folders.select("folder_id"), "folder_id", "left_anti")

    def latest(self, kind: str = "staged_files") -> DataFrame | None:
        """The whole staging table after the last batch: the base table and all rows staged since."""
        changes = self._changes()
        if changes is None:
            return None
        base, columns = (
            (self.base_files, STAGED_FILES) if kind == "staged_files" else (self.base_folders, STAGED_FOLDERS)
        )
        return base.unionByName(self._new_rows(_last_changes(changes), kind).select(*columns.names))


def _last_changes(changes: DataFrame) -> DataFrame:
    last = Window.partitionBy("id").orderBy(F.col("batch").desc())
    return changes.withColumn("_n", F.row_number().over(last)).filter("_n = 1").drop("_n")


class CopyResultApplier:
    """foreachBatch handler applying arriving fetch results to the staging table."""

    def __init__(self, ws: Workspace, base_files: DataFrame):
        self.ws, self.base_files = ws, base_files

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        b = int(batch_id)
        name = f"staged_files/{_version(b)}"
        if self.ws.committed(name) is not None:
            return
        prev = None
        for p in range(b - 1, -1, -1):
            if self.ws.committed(f"staged_files/{_version(p)}") is not None:
                prev = self.ws.read(f"staged_files/{_version(p)}", STAGED_FILES)
                break
        staged = prev if prev is not None else self.base_files
        blobs = batch.select("document_id", "status", "content")
        outcomes = _known_outcomes(staged, blobs)
        self.ws.step(name, lambda: apply_copy_outcomes(staged, outcomes))

    def latest(self) -> DataFrame | None:
        names = _committed_versions(self.ws, "staged_files")
        return self.ws.read(f"staged_files/{names[-1]}") if names else None


def _known_outcomes(staged: DataFrame, blobs: DataFrame) -> DataFrame:
    """Outcomes only for files this batch has a result for (a missing row is not a failure here)."""
    pending = staged.filter(~F.col("processed")).select("document_id")
    have = pending.join(blobs, "document_id")
    return have.select(
        "document_id", outcome_of(F.col("status")).alias("outcome"),
        F.when(F.col("status") == 200, detect_mime(F.col("content"))).alias("mime"),
    )


def _committed_versions(ws: Workspace, kind: str, after: str = "") -> list[str]:
    return [n for n in fs.list_names(ws.spark, ws.path(kind)) if n > after and ws.committed(f"{kind}/{n}")]


def _reader(spark: SparkSession, schema, pattern: str | None, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def run_listing_stream(spark: SparkSession, source: str, stager: ListingStager, checkpoint: str,
                       max_files_per_trigger: int | None = None, pattern: str | None = None
                       ) -> DataFrame:
    """Stage everything available in the listing folder `source` (files matching
    `pattern`, if given), then stop.

    Returns the final staged_files. Restarting with the same checkpoint
    resumes at the first uncommitted batch.
    """
    reader = _reader(spark, SOURCE_NODES, pattern, max_files_per_trigger)
    q = (
        reader.parquet(source).writeStream.foreachBatch(stager)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    out = stager.latest()
    return out if out is not None else stager.base_files


def run_listing_stream_by_time(spark: SparkSession, table: str, stager: ListingStager, checkpoint: str,
                               span: dt.timedelta) -> DataFrame:
    """Stage the listing table at path `table` in batches that each cover `span` of listing time, then stop.

    Returns the final staged_files. Restarting with the same checkpoint goes on behind the last span
    begun, also if the table has got later rows since. Rows added with times already covered are not
    read: a table that gets such rows should be streamed file by file (`run_listing_stream`).
    """
    spark.dataSource.register(ListingByTime)
    at = F.col("listed_at")
    first, last = spark.read.schema(SOURCE_NODES).parquet(table).agg(F.unix_micros(F.min(at)), F.unix_micros(F.max(at))).first()
    q = (
        spark.readStream.format(ListingByTime.name())
        .options(path=table, progress=f"{checkpoint}/spans", first=first or 0, last=last or 0, span=span // dt.timedelta(microseconds=1))
        .load().writeStream.foreachBatch(stager).option("checkpointLocation", f"{checkpoint}/stream").start()
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    out = stager.latest()
    return out if out is not None else stager.base_files


def run_copy_stream(spark: SparkSession, source: str, applier: CopyResultApplier, checkpoint: str,
                    max_files_per_trigger: int | None = None, pattern: str | None = None
                    ) -> DataFrame:
    """Apply every fetch result available in folder `source`, then stop; returns staged_files."""
    reader = _reader(spark, SOURCE_BLOBS, pattern, max_files_per_trigger)
    q = (
        reader.parquet(source).writeStream.foreachBatch(applier)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    out = applier.latest()
    return out if out is not None else applier.base_files
