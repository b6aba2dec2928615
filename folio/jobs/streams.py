"""Jobs running the streaming forms of discovery and copy-result application."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from folio import fs
from folio.jobs.common import RUN_TS, config, scratch, table
from folio.plans.workspace import Workspace
from folio.sources.tables import table_path
from folio.streaming.sync_stream import (
    CopyResultApplier, ListingStager, run_copy_stream, run_listing_stream, run_listing_stream_by_time,
)


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder a table streams from, and a file name pattern if the table is a single file."""
    path = table_path(tables_dir, name)
    return (path, None) if fs.is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def _listing_stager(spark: SparkSession, tables_dir: str, ws: Workspace) -> ListingStager:
    """Every batch is stamped with the job's run time."""
    cfg = config()
    return ListingStager(ws.child("state"), table(spark, tables_dir, "staged_files"),
                         table(spark, tables_dir, "staged_folders"), cfg.root_id, cfg.prefix,
                         clock=lambda _b: RUN_TS)


def incremental_sync_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage files and folders from the listing read as a stream (all available rows, then
    stop); returns the final staged_files."""
    ws = scratch(spark, "incremental_sync_stream")
    source, pattern = stream_source(spark, tables_dir, "source_nodes")
    stager = _listing_stager(spark, tables_dir, ws)
    return run_listing_stream(spark, source, stager, ws.path("checkpoint"), pattern=pattern)


def listing_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the whole listing in the order in which it was captured, a month at a time; returns the
    final staged_files. A new installation catches up with a long listing this way, in bounded steps."""
    ws = scratch(spark, "listing_replay")
    return run_listing_stream_by_time(
        spark, table_path(tables_dir, "source_nodes"), _listing_stager(spark, tables_dir, ws), ws.path("checkpoint"),
        span=dt.timedelta(days=31),
    )


def copy_results_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply fetch results read as a stream to the staging table; returns the final staged_files."""
    ws = scratch(spark, "copy_results_stream")
    applier = CopyResultApplier(ws.child("state"), table(spark, tables_dir, "staged_files"))
    source, pattern = stream_source(spark, tables_dir, "source_blobs")
    return run_copy_stream(spark, source, applier, ws.path("checkpoint"), pattern=pattern)
