"""Staging queues: inserting what the walk found, and the copy and folder-creation bookkeeping.

The staging tables are insert-only work queues keyed by source id. A row is
never updated by discovery (the first write wins); the replication steps only
flip `processed`, overwrite content_type with the detected MIME, or delete a
file the source reports gone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.mime import detect_mime
from folio.functions.paths import folder_key, has_parent_segment, object_key, path_depth
from folio.functions.timestamps import parse_timestamp
from folio.operators.bitmaps import bitmap, in_bitmap, likely_matches
from folio.operators.tree import Walk
from folio.schemas import STAGED_FILES, STAGED_FOLDERS

FILE_COLUMNS = [f.name for f in STAGED_FILES.fields]
FOLDER_COLUMNS = [f.name for f in STAGED_FOLDERS.fields]


def split_listing(w: Walk) -> DataFrame:
    """Walked items as typed file and folder records (kind, name, path, file attributes)."""
    is_file = F.col("type") == "file"
    return w.items.select(
        "id",
        F.col("type").alias("kind"),
        "name",
        "path",
        F.when(is_file, F.col("size")).alias("size_bytes"),
        F.when(is_file, F.col("content_type")).alias("content_type"),
        F.when(is_file, parse_timestamp(F.col("modified_at"))).alias("modified_at"),
    )


def staged_file_rows(items: DataFrame, exported_at: F.Column) -> DataFrame:
    """Files with a path, shaped as pending staged rows."""
    return items.filter("type = 'file' AND path IS NOT NULL").select(
        F.col("id").alias("document_id"),
        F.col("name").alias("filename"),
        F.col("path").alias("folder_path"),
        F.col("size").alias("size_bytes"),
        "content_type",
        parse_timestamp(F.col("modified_at")).alias("modified_at"),
        exported_at.cast("timestamp").alias("exported_at"),
        F.lit(False).alias("processed"),
    )


def staged_folder_rows(items: DataFrame, exported_at: F.Column) -> DataFrame:
    return items.filter("type = 'folder' AND path IS NOT NULL").select(
        F.col("id").alias("folder_id"),
        F.col("path").alias("folder_path"),
        exported_at.cast("timestamp").alias("exported_at"),
        F.lit(False).alias("processed"),
    )


def walked_files(w: Walk, run_ts: dt.datetime) -> DataFrame:
    """Reached files stamped with the run time."""
    return staged_file_rows(w.items, F.lit(run_ts))


def walked_folders(w: Walk, run_ts: dt.datetime) -> DataFrame:
    return staged_folder_rows(w.items, F.lit(run_ts))


def stage_new_files(staged: DataFrame, w: Walk, run_ts: dt.datetime) -> DataFrame:
    """Walked files whose id is not yet staged (only the inserted rows)."""
    if w.unstaged is not None:
        return staged_file_rows(w.unstaged, F.lit(run_ts))
    return walked_files(w, run_ts).join(staged.select("document_id"), "document_id", "left_anti")


def stage_new_folders(staged: DataFrame, w: Walk, run_ts: dt.datetime) -> DataFrame:
    return walked_folders(w, run_ts).join(staged.select("folder_id"), "folder_id", "left_anti")


def refresh_changed_files(staged: DataFrame, w: Walk, run_ts: dt.datetime) -> DataFrame:
    """Next staged_files: files edited, renamed or moved since staging wait for a fresh copy.

    `w` walks the latest capture of every item. A file has changed if its name, path or known size
    differs, or if it was modified after it was staged. It takes all its values from the listing.
    """
    now = walked_files(w, run_ts).select("document_id", F.struct(*FILE_COLUMNS).alias("now"))
    was = staged.select("document_id", F.struct(*FILE_COLUMNS).alias("was"))
    changed = (
        (F.col("now.filename") != F.col("was.filename")) | (F.col("now.folder_path") != F.col("was.folder_path"))
        | F.coalesce(F.col("now.size_bytes") != F.col("was.size_bytes"), F.lit(False))
        | F.coalesce(F.col("now.modified_at") > F.col("was.exported_at"), F.lit(False))
    )
    row = F.when(changed, F.col("now")).otherwise(F.col("was"))
    return was.join(now, "document_id", "left").select(row.alias("r")).select("r.*")


def pending_files(staged: DataFrame) -> DataFrame:
    return staged.filter(~F.col("processed")).select(
        "document_id", "filename", "folder_path", "content_type"
    )


def fetch_content(staged: DataFrame, blobs: DataFrame) -> DataFrame:
    """Fetch result for every pending staged file: status, bytes (status 200 only), outcome.

    'ok' for 200, 'not_found' for a source 404, 'error' for any other status
    or when the source has no row for the file.
    """
    pending = staged.filter(~F.col("processed")).select("document_id")
    joined = pending.join(blobs.select("document_id", "status", "content"), "document_id", "left")
    return joined.select(
        "document_id",
        "status",
        F.when(F.col("status") == 200, F.col("content")).alias("content"),
        outcome_of(F.col("status")).alias("outcome"),
    )


def outcome_of(status: F.Column) -> F.Column:
    return (
        F.when(status == 200, F.lit("ok"))
        .when(status == 404, F.lit("not_found"))
        .otherwise(F.lit("error"))
    )


def classify_outcomes(fetched: DataFrame) -> DataFrame:
    """The action each fetch outcome calls for: mark, delete or retry."""
    return fetched.select(
        "document_id",
        "outcome",
        F.when(F.col("outcome") == "ok", F.lit("mark"))
        .when(F.col("outcome") == "not_found", F.lit("delete"))
        .otherwise(F.lit("retry")).alias("action"),
    )


def detect_mime_types(blobs: DataFrame) -> DataFrame:
    return blobs.filter(F.col("status") == 200).select(
        "document_id", detect_mime(F.col("content")).alias("mime")
    )


def blob_results(blobs: DataFrame) -> DataFrame:
    """Each file's fetch status and detected MIME, without its bytes."""
    return blobs.select(
        "document_id", "status", F.when(F.col("status") == 200, detect_mime(F.col("content"))).alias("mime")
    )


def copy_plan(staged: DataFrame, blobs: DataFrame) -> DataFrame:
    """One row per pending file: what will be written where, and the outcome.

    Columns: document_id, object_key, outcome, mime, error, exported_at.
    A key with a '..' segment would escape the destination and is refused.
    """
    pending = staged.filter(~F.col("processed")).select(
        "document_id", object_key("folder_path", "filename").alias("object_key"), "exported_at"
    )
    return _planned(pending.join(blob_results(blobs), "document_id", "left"))


def fetched_plan(staged: DataFrame, blobs: DataFrame, documents: DataFrame | None = None) -> DataFrame:
    """`copy_plan` with each file's staged columns, `status` and `content`, so that no step joins them again.

    With the catalog's `documents`, `registered` tells which files they refer to.
    """
    pending = staged.filter(~F.col("processed"))
    answers = likely_matches(blobs, pending, ["document_id"]).select(
        "document_id", "status", F.when(F.col("status") == 200, F.col("content")).alias("content")
    )
    fetched = pending.join(answers, "document_id", "left").select(
        "*", object_key("folder_path", "filename").alias("object_key"), detect_mime(F.col("content")).alias("mime")
    )
    more = ["filename", "folder_path", "size_bytes", "content_type", "modified_at", "status", "content"]
    if documents is not None:
        refs = likely_matches(documents.select("document_id"), pending, ["document_id"]).distinct()
        fetched = fetched.join(refs.withColumn("registered", F.lit(True)), "document_id", "left").withColumn(
            "registered", F.col("registered").isNotNull()
        )
        more.append("registered")
    return _planned(fetched, *more)


def _planned(joined: DataFrame, *more: str) -> DataFrame:
    escapes = has_parent_segment(F.col("object_key"))
    fetched = outcome_of(F.col("status"))
    outcome = F.when(escapes, F.lit("error")).otherwise(fetched)
    error = (
        F.when(escapes, F.lit("object key leaves the destination"))
        .when(F.col("status").isNull(), F.lit("source has no content for this file"))
        .when(fetched == "error", F.concat(F.lit("source answered status "), F.col("status").cast("string")))
    )
    return joined.select(
        "document_id",
        "object_key",
        outcome.alias("outcome"),
        F.when(outcome == "ok", F.col("mime")).alias("mime"),
        error.alias("error"),
        "exported_at",
        *more,
    )


def key_share(shares: int) -> F.Column:
    """Which of `shares` a staged file is in; files with the same object key are together."""
    return F.pmod(F.xxhash64(object_key("folder_path", "filename")), F.lit(shares))


def winning_files(ok: DataFrame, staged: DataFrame, *more: str) -> DataFrame:
    """The files of `ok` (object_key, exported_at, document_id, mime, `more`) that their objects will hold.

    Of all files sharing a key, copied earlier or now, the object holds the one
    with the latest exported_at, then the greatest document_id. If that one was
    copied earlier, nothing is written.

    Few files share a key. The keys' hashes alone tell which may, so that only those files are compared.
    """
    ok = ok.select("object_key", "exported_at", "document_id", "mime", *more)
    earlier = staged.filter("processed").select(
        object_key("folder_path", "filename").alias("object_key"), "exported_at", "document_id",
        F.lit(None).cast("string").alias("mime"), F.lit(False).alias("now"),
        *[F.lit(None).cast(ok.schema[c].dataType).alias(c) for c in more],
    )
    hashed = F.xxhash64("object_key")
    hashes = ok.select(hashed.alias("h")).unionByName(earlier.select(hashed.alias("h")))
    shared = bitmap(hashes.groupBy("h").count().filter("count > 1"), F.col("h"))
    ok = in_bitmap(ok, hashed, shared, "_shared")
    earlier = in_bitmap(earlier, hashed, shared, "_shared").filter("_shared").drop("_shared")
    won = ok.filter("_shared").drop("_shared").withColumn("now", F.lit(True)).unionByName(earlier).groupBy(
        "object_key"
    ).agg(F.max(F.struct("exported_at", "document_id", "mime", "now", *more)).alias("w")).filter("w.now").select(
        "object_key", "w.mime", "w.document_id", "w.exported_at", *[f"w.{c}" for c in more]
    )
    return won.unionByName(ok.filter("NOT _shared").drop("_shared"))


def objects_to_write(plan: DataFrame, staged: DataFrame, blobs: DataFrame | None = None) -> DataFrame:
    """The objects to write, with their bytes, which only the winning files are joined to.

    Without `blobs`, the plan holds the bytes (see `fetched_plan`).
    """
    ok = plan.filter("outcome = 'ok'")
    if blobs is None:
        winners = winning_files(ok, staged, "content")
    else:
        winners = winning_files(ok, staged).join(blobs.select("document_id", "content"), "document_id")
    return winners.select("object_key", "mime", "content", "document_id", "exported_at")


def missing_first(outcomes: DataFrame, blobs: DataFrame) -> DataFrame:
    """`outcomes`, with every file that the source reports gone as 'not_found'.

    A copy outcome names the refused key first; for staging it counts that the file is gone.
    """
    gone = blobs.filter("status = 404").select("document_id", F.lit(True).alias("_gone"))
    outcome = F.when(F.col("_gone"), F.lit("not_found")).otherwise(F.col("outcome"))
    return outcomes.join(gone, "document_id", "left").withColumn("outcome", outcome).drop("_gone")


def apply_copy_outcomes(staged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next staged_files: ok rows marked processed with the detected MIME, not-found
    rows deleted, every other row unchanged.

    Only pending rows can change, so only they meet the outcomes; the
    processed rows, nearly all of a mature queue, pass through without a shuffle.
    """
    o = outcomes.select(
        "document_id", F.col("outcome").alias("_outcome"), F.col("mime").alias("_mime")
    )
    pending = F.coalesce(~F.col("processed"), F.lit(False))
    changed = _with_outcomes(staged.filter(pending).join(o, "document_id", "left"))
    return changed.unionByName(staged.filter(~pending).select(*FILE_COLUMNS))


def apply_copied(staged: DataFrame, copied: DataFrame) -> DataFrame:
    """`apply_copy_outcomes` for the rows of `fetched_plan`, with their final outcomes: it needs no join.

    Here too, a file that the source reports gone counts as such, whatever its key.
    """
    return copied_files(copied).unionByName(staged.filter(~F.coalesce(~F.col("processed"), F.lit(False))).select(*FILE_COLUMNS))


def copied_files(copied: DataFrame) -> DataFrame:
    """The rows of `fetched_plan` as staged files, marked with their outcomes."""
    outcome = F.when(F.col("status") == 404, F.lit("not_found")).otherwise(F.col("outcome"))
    return _with_outcomes(copied.select("*", outcome.alias("_outcome"), F.col("mime").alias("_mime")))


def _with_outcomes(j: DataFrame) -> DataFrame:
    hit = F.coalesce(F.col("_outcome") == "ok", F.lit(False))
    gone = F.coalesce(F.col("_outcome") == "not_found", F.lit(False))
    return j.filter(~gone).select(
        "document_id", "filename", "folder_path", "size_bytes",
        F.when(hit, F.col("_mime")).otherwise(F.col("content_type")).alias("content_type"),
        "modified_at", "exported_at", hit.alias("processed"),
    )


def fetch_outcomes(staged: DataFrame, blobs: DataFrame) -> DataFrame:
    """Outcome rows (document_id, outcome, mime) judged on the source status alone."""
    pending = staged.filter(~F.col("processed")).select("document_id")
    return pending.join(blob_results(blobs), "document_id", "left").select(
        "document_id", outcome_of(F.col("status")).alias("outcome"), "mime"
    )


def mark_files_copied(staged: DataFrame, blobs: DataFrame) -> DataFrame:
    out = fetch_outcomes(staged, blobs).filter(F.col("outcome") == "ok")
    return apply_copy_outcomes(staged, out)


def purge_missing_files(staged: DataFrame, blobs: DataFrame) -> DataFrame:
    gone = blobs.filter("status = 404").select(
        "document_id", F.lit("not_found").alias("outcome"), F.lit(None).cast("string").alias("mime")
    )
    return apply_copy_outcomes(staged, gone)


# Folder creation bookkeeping


def folder_plan(staged_folders: DataFrame) -> DataFrame:
    """Pending folders with their destination key and depth."""
    return staged_folders.filter(~F.col("processed")).select(
        "folder_id", "folder_path",
        folder_key(F.col("folder_path")).alias("folder_key"),
        path_depth(F.col("folder_path")).alias("depth"),
    )


def without(df: DataFrame, failed: DataFrame | list[str] | None, key: str = "folder_id") -> DataFrame:
    """Rows of `df` whose key is not in the failed set."""
    if failed is None:
        return df
    if isinstance(failed, list):
        if not failed:
            return df
        failed = df.sparkSession.createDataFrame([(x,) for x in failed], f"{key} string")
    return df.join(failed.select(key).distinct(), key, "left_anti")


def pending_folders_at_depth(staged_folders: DataFrame, depth: int,
                             failed: DataFrame | list[str] | None = None) -> DataFrame:
    p = folder_plan(staged_folders).filter(F.col("depth") == depth)
    return without(p, failed).select("folder_id", "folder_path", "depth")


def exclude_failed(staged_folders: DataFrame, failed: DataFrame | list[str] | None = None
                   ) -> DataFrame:
    p = staged_folders.filter(~F.col("processed")).select("folder_id", "folder_path")
    return without(p, failed)


def min_pending_depth(staged_folders: DataFrame, failed: DataFrame | list[str] | None = None
                      ) -> DataFrame:
    p = without(folder_plan(staged_folders), failed)
    return p.agg(F.min("depth").cast("int").alias("min_depth"))


def backlog_by_depth(staged_folders: DataFrame) -> DataFrame:
    return folder_plan(staged_folders).groupBy("depth").agg(
        F.count(F.lit(1)).alias("pending")
    )


def mark_folders_created(staged_folders: DataFrame,
                         failed: DataFrame | list[str] | None = None) -> DataFrame:
    """Pending folders become processed unless they failed in this run.

    Only rows not yet processed meet the failures; the rest pass through.
    """
    if isinstance(failed, list):
        failed = staged_folders.sparkSession.createDataFrame(
            [(x,) for x in failed], "folder_id string"
        )
    done = F.coalesce(F.col("processed"), F.lit(False))
    todo = staged_folders.filter(~done)
    if failed is None:
        flag = F.lit(True)
        j = todo
    else:
        j = todo.join(
            failed.select("folder_id").distinct().withColumn("_failed", F.lit(True)),
            "folder_id", "left",
        )
        flag = F.col("_failed").isNull()
    marked = j.select(
        "folder_id", "folder_path", "exported_at", (F.col("processed") | flag).alias("processed")
    )
    return marked.unionByName(staged_folders.filter(done).select(*FOLDER_COLUMNS))


def pending_counts(staged_files: DataFrame, staged_folders: DataFrame) -> DataFrame:
    """One row: pending files and pending folders, from one aggregate over both queues."""
    u = staged_files.select(F.lit("file").alias("_k"), "processed").unionByName(
        staged_folders.select(F.lit("folder").alias("_k"), "processed")
    )
    return u.agg(
        F.count_if((F.col("_k") == "file") & ~F.col("processed")).cast("long").alias("pending_files"),
        F.count_if((F.col("_k") == "folder") & ~F.col("processed")).cast("long").alias("pending_folders"),
    )


def stale_pending_files(staged_files: DataFrame, run_ts: dt.datetime, days: int = 7
                        ) -> DataFrame:
    t = F.lit(run_ts).cast("timestamp")
    cutoff = F.lit(run_ts - dt.timedelta(days=days)).cast("timestamp")
    age_us = F.unix_micros(t) - F.unix_micros(F.col("exported_at"))
    return staged_files.filter(~F.col("processed") & (F.col("exported_at") < cutoff)).select(
        "document_id", "folder_path", "exported_at",
        F.floor(age_us / F.lit(86_400_000_000)).cast("int").alias("age_days"),
    )


def object_keys(staged_files: DataFrame) -> DataFrame:
    return staged_files.select("document_id", object_key("folder_path", "filename").alias("object_key"))


def object_key_clashes(staged_files: DataFrame) -> DataFrame:
    """Keys shared by two or more staged files, and which file the object keeps.

    Shared keys are found with a counting aggregate first, so id lists are
    only built for the (few) keys that actually clash.
    """
    k = staged_files.select(
        "document_id", "exported_at", object_key("folder_path", "filename").alias("object_key")
    )
    shared = k.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_files")).filter("n_files >= 2")
    return (
        k.join(shared, "object_key")
        .groupBy("object_key")
        .agg(
            F.first("n_files").alias("n_files"),
            F.sort_array(F.collect_list("document_id")).alias("document_ids"),
            F.max_by("document_id", F.struct("exported_at", "document_id")).alias("winner"),
        )
    )
