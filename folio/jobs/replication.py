"""Jobs over the copy and folder-creation queues."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.jobs.common import (
    RUN_TS, depth_sql, mime_sql, object_key_sql, scratch, table,
)
from folio.operators import paging, reports, staging
from folio.operators.copying import copy_source_files as copy_whole_files
from folio.operators.tree import union_all
from folio.schemas import COPY_OUTCOMES
from folio.sources.objects import FileStore, TableStore

_OUTCOME_SQL = "CASE WHEN b.status = 200 THEN 'ok' WHEN b.status = 404 THEN 'not_found' ELSE 'error' END"

# ---- fetch_content / classify_outcomes / detect_mime_types ----

FETCH_CONTENT_SQL = f"""
SELECT s.document_id, b.status, CASE WHEN b.status = 200 THEN b.content END AS content,
       {_OUTCOME_SQL} AS outcome
FROM staged_files s LEFT JOIN source_blobs b USING (document_id) WHERE NOT s.processed
"""


def fetch_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.fetch_content(table(spark, tables_dir, "staged_files"),
                                 table(spark, tables_dir, "source_blobs"))


CLASSIFY_OUTCOMES_SQL = f"""
SELECT s.document_id, {_OUTCOME_SQL} AS outcome,
       CASE WHEN b.status = 200 THEN 'mark' WHEN b.status = 404 THEN 'delete' ELSE 'retry' END AS action
FROM staged_files s LEFT JOIN source_blobs b USING (document_id) WHERE NOT s.processed
"""


def classify_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.classify_outcomes(fetch_content(spark, tables_dir))


DETECT_MIME_TYPES_SQL = f"""
SELECT document_id, {mime_sql('content')} AS mime FROM source_blobs WHERE status = 200
"""


def detect_mime_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.detect_mime_types(table(spark, tables_dir, "source_blobs"))


# ---- copy_objects / mark_files_copied / purge_missing_files / replicate_files ----

COPY_OBJECTS_SQL = f"""
WITH p AS (
  SELECT s.document_id, {object_key_sql('s.folder_path', 's.filename')} AS object_key, b.status,
         b.content
  FROM staged_files s LEFT JOIN source_blobs b USING (document_id) WHERE NOT s.processed
), q AS (
  SELECT *, list_contains(string_split(object_key, '/'), '..') AS escapes FROM p
)
SELECT document_id, object_key,
       CASE WHEN escapes THEN 'error' WHEN status = 200 THEN 'ok' WHEN status = 404 THEN 'not_found'
            ELSE 'error' END AS outcome,
       CASE WHEN NOT escapes AND status = 200 THEN {mime_sql('content')} END AS mime,
       CASE WHEN escapes THEN 'object key leaves the destination'
            WHEN status IS NULL THEN 'source has no content for this file'
            WHEN status NOT IN (200, 404) THEN 'source answered status ' || CAST(status AS VARCHAR)
       END AS error
FROM q
"""


def _replicate(spark: SparkSession, tables_dir: str, job: str):
    staged = table(spark, tables_dir, "staged_files")
    blobs = table(spark, tables_dir, "source_blobs")
    ws = scratch(spark, job)
    plan = ws.write(staging.copy_plan(staged, blobs), "copy_plan")
    TableStore(ws.child("store")).put_objects(staging.objects_to_write(plan, staged, blobs))
    outcomes = ws.write(plan.select(*[f.name for f in COPY_OUTCOMES.fields]), "copy_outcomes")
    return ws, staged, outcomes


def copy_source_files(spark: SparkSession, tables_dir: str, destination: str, shares: int,
                      sources: Callable[[int], AbstractContextManager[DataFrame]]) -> DataFrame:
    """Copy every pending file whole to `destination`, a folder URI that outlives the run.

    Files are copied in `shares`, all files of one object key in the same one (see `key_share`), so
    that a source which has to lay its files out first needs room for one share only. `sources(k)`
    gives the source's answers (document_id, status, source_uri) for share k; its files may go once
    the context ends. Writes the new staged_files; returns each pending file's outcome with the size, checksum and type copied.
    """
    if not destination:
        raise ValueError("name a destination for the copied files")
    staged = table(spark, tables_dir, "staged_files")
    ws = scratch(spark, "copy_source_files")
    copied, counted = [], []
    for k in range(shares):
        some = staged.filter(staging.key_share(shares) == k)
        with sources(k) as answers:
            done = ws.write(copy_whole_files(some, answers, FileStore(destination)), f"copy_outcomes/{k}")
        copied.append(done)
        counted.append(staging.missing_first(done, answers))
    outcomes = union_all(copied)
    ws.write(staging.apply_copy_outcomes(staged, union_all(counted)), "staged_files")
    return outcomes.select("document_id", "object_key", "outcome", "bytes", "sha256", "mime")


def copy_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each fetched pending file under its key with its detected MIME; one outcome per file."""
    _, _, outcomes = _replicate(spark, tables_dir, "copy_objects")
    return outcomes


_STAGED_COLS = ("document_id, filename, folder_path, size_bytes, content_type, modified_at, "
                "exported_at, processed")

MARK_FILES_COPIED_SQL = f"""
SELECT s.document_id, s.filename, s.folder_path, s.size_bytes,
       CASE WHEN NOT s.processed AND b.status = 200 THEN {mime_sql('b.content')} ELSE s.content_type END
         AS content_type,
       s.modified_at, s.exported_at, s.processed OR coalesce(b.status = 200, false) AS processed
FROM staged_files s LEFT JOIN source_blobs b USING (document_id)
"""


def mark_files_copied(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = staging.mark_files_copied(table(spark, tables_dir, "staged_files"),
                                    table(spark, tables_dir, "source_blobs"))
    return scratch(spark, "mark_files_copied").write(out, "staged_files")


PURGE_MISSING_FILES_SQL = f"""
SELECT {_STAGED_COLS} FROM staged_files s
WHERE s.processed OR s.document_id NOT IN (SELECT document_id FROM source_blobs WHERE status = 404)
"""


def purge_missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = staging.purge_missing_files(table(spark, tables_dir, "staged_files"),
                                      table(spark, tables_dir, "source_blobs"))
    return scratch(spark, "purge_missing_files").write(out, "staged_files")


REPLICATE_FILES_SQL = f"""
SELECT s.document_id, s.filename, s.folder_path, s.size_bytes,
       CASE WHEN NOT s.processed AND b.status = 200 THEN {mime_sql('b.content')} ELSE s.content_type END
         AS content_type,
       s.modified_at, s.exported_at, s.processed OR coalesce(b.status = 200, false) AS processed
FROM staged_files s LEFT JOIN source_blobs b USING (document_id)
WHERE s.processed OR b.status IS NULL OR b.status <> 404
"""


def replicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy pending files, then mark copies, drop source 404s and keep other failures pending."""
    ws, staged, outcomes = _replicate(spark, tables_dir, "replicate_files")
    outcomes = staging.missing_first(outcomes, table(spark, tables_dir, "source_blobs"))
    return ws.write(staging.apply_copy_outcomes(staged, outcomes), "staged_files")


# ---- folders ----

CREATE_FOLDERS_SQL = f"""
SELECT folder_id, rtrim(folder_path, '/') || '/' AS folder_key,
       CAST({depth_sql('folder_path')} AS INT) AS depth, 'created' AS outcome
FROM staged_folders WHERE NOT processed
"""


def create_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan and create destination folder objects for pending staged folders, shallowest first."""
    plan = staging.folder_plan(table(spark, tables_dir, "staged_folders"))
    ws = scratch(spark, "create_folders")
    return ws.write(TableStore(ws.child("store")).create_folders(plan), "folder_outcomes")


MARK_FOLDERS_CREATED_SQL = """
SELECT folder_id, folder_path, exported_at, true AS processed FROM staged_folders
"""


def mark_folders_created(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = staging.mark_folders_created(table(spark, tables_dir, "staged_folders"), [])
    return scratch(spark, "mark_folders_created").write(out, "staged_folders")


REPLICATE_FOLDERS_SQL = MARK_FOLDERS_CREATED_SQL


def replicate_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create folder objects in depth order, then mark the created folders processed."""
    folders = table(spark, tables_dir, "staged_folders")
    ws = scratch(spark, "replicate_folders")
    outcomes = ws.write(
        TableStore(ws.child("store")).create_folders(staging.folder_plan(folders)), "folder_outcomes"
    )
    failed = outcomes.filter(F.col("outcome") != "created").select("folder_id")
    return ws.write(staging.mark_folders_created(folders, failed), "staged_folders")


# ---- queue views ----

PENDING_FILES_SQL = """
SELECT document_id, filename, folder_path, content_type FROM staged_files WHERE NOT processed
"""


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.pending_files(table(spark, tables_dir, "staged_files"))


MIN_PENDING_DEPTH_SQL = f"""
SELECT CAST(min({depth_sql('folder_path')}) AS INT) AS min_depth FROM staged_folders WHERE NOT processed
"""


def min_pending_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.min_pending_depth(table(spark, tables_dir, "staged_folders"))


PENDING_FOLDERS_AT_DEPTH_SQL = f"""
SELECT folder_id, folder_path, CAST({depth_sql('folder_path')} AS INT) AS depth
FROM staged_folders
WHERE NOT processed AND {depth_sql('folder_path')} =
      (SELECT min({depth_sql('folder_path')}) FROM staged_folders WHERE NOT processed)
"""


def pending_folders_at_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending folders at the next depth to create (the shallowest pending one)."""
    folders = table(spark, tables_dir, "staged_folders")
    d = staging.min_pending_depth(folders).collect()[0].min_depth
    if d is None:
        return staging.pending_folders_at_depth(folders, -1)
    return staging.pending_folders_at_depth(folders, d)


EXCLUDE_FAILED_FOLDERS_SQL = """
SELECT folder_id, folder_path FROM staged_folders WHERE NOT processed
"""


def exclude_failed_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.exclude_failed(table(spark, tables_dir, "staged_folders"), [])


PENDING_COUNTS_SQL = """
SELECT (SELECT count(*) FROM staged_files WHERE NOT processed) AS pending_files,
       (SELECT count(*) FROM staged_folders WHERE NOT processed) AS pending_folders
"""


def pending_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.pending_counts(table(spark, tables_dir, "staged_files"),
                                  table(spark, tables_dir, "staged_folders"))


BACKLOG_BY_DEPTH_SQL = f"""
SELECT CAST({depth_sql('folder_path')} AS INT) AS depth, count(*) AS pending
FROM staged_folders WHERE NOT processed GROUP BY 1
"""


def backlog_by_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.backlog_by_depth(table(spark, tables_dir, "staged_folders"))


FOLDER_CREATION_ORDER_SQL = f"""
SELECT folder_id, folder_path, CAST({depth_sql('folder_path')} AS INT) AS depth,
       row_number() OVER (ORDER BY {depth_sql('folder_path')}, folder_id) AS position
FROM staged_folders WHERE NOT processed
"""


def folder_creation_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.folder_creation_order(table(spark, tables_dir, "staged_folders"))


NEXT_PAGE_SQL = """
SELECT document_id, filename, folder_path, content_type FROM staged_files
WHERE NOT processed AND document_id > '' ORDER BY document_id LIMIT 20
"""


def next_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first page (20 keys) of pending files: the work cap of one copy batch."""
    return paging.next_page(table(spark, tables_dir, "staged_files"), "", 20)


PAGE_SUMMARY_SQL = """
WITH p AS (SELECT folder_id FROM staged_folders WHERE folder_id > '' ORDER BY folder_id LIMIT 500)
SELECT CASE WHEN count(*) > 0 THEN list(folder_id ORDER BY folder_id) END AS ids,
       max(folder_id) AS last_id FROM p
"""


def page_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paging.page_summary(table(spark, tables_dir, "staged_folders"), "", 500)


OBJECT_KEYS_SQL = f"""
SELECT document_id, {object_key_sql('folder_path', 'filename')} AS object_key FROM staged_files
"""


def object_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.object_keys(table(spark, tables_dir, "staged_files"))


OBJECT_KEY_CLASHES_SQL = f"""
WITH k AS (SELECT document_id, exported_at, {object_key_sql('folder_path', 'filename')} AS object_key
           FROM staged_files)
SELECT object_key, count(*) AS n_files, list(document_id ORDER BY document_id) AS document_ids,
       arg_max(document_id, (exported_at, document_id)) AS winner
FROM k GROUP BY object_key HAVING count(*) >= 2
"""


def object_key_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.object_key_clashes(table(spark, tables_dir, "staged_files"))


STALE_PENDING_FILES_SQL = """
SELECT document_id, folder_path, exported_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-06-01 00:00:00+00:00') - epoch_us(exported_at))
                  / 86400000000.0) AS INT) AS age_days
FROM staged_files
WHERE NOT processed AND exported_at < TIMESTAMPTZ '2024-05-25 00:00:00+00:00'
"""


def stale_pending_files(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Pending files older than `days` days at the run time."""
    return staging.stale_pending_files(table(spark, tables_dir, "staged_files"), RUN_TS, days)



def size_quantiles_by_mime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 file size per detected type among copied files."""
    return reports.size_quantiles_by_mime(table(spark, tables_dir, "staged_files"))
