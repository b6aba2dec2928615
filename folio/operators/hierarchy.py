"""Per-account folder forests and document placement.

Catalog folders hold account-relative paths: the source path with its first
two segments ('Clients/<client>') removed. The forest is rebuilt from every
staged folder on every run (insert where no live row holds the account and
path), then unlinked live folders are wired to the live folder at their
parent path. Documents are placed by looking up the live folder at their
file's relative path, in one pass: a document whose folder does not exist
stays unplaced and is reported rather than retried forever.

Lookup sides are deduplicated before every update join (Spark enforces no
unique keys), so a violated invariant can never multiply rows.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.config import UTC, iso_text
from folio.functions.ids import document_id_for, folder_id_for
from folio.functions.paths import base_name, parent_path, relative_path
from folio.operators.bitmaps import likely_matches
from folio.operators.documents import DOC_COLUMNS, flag_counts
from folio.operators.listing import first_rows
from folio.operators.matching import accounts_for_folders, prefix_pairs
from folio.operators.tree import checkpointed
from folio.schemas import CATALOG_FOLDERS

FOLDER_COLUMNS = [f.name for f in CATALOG_FOLDERS.fields]


def in_scope(col: str, account_id: str | None) -> F.Column:
    return F.lit(True) if account_id is None else (F.col(col) == F.lit(account_id))


def live(catalog_folders: DataFrame) -> DataFrame:
    return catalog_folders.filter(F.col("deleted_at").isNull())


def with_relative_path(staged_folders: DataFrame, segments: int = 2) -> DataFrame:
    rp = relative_path(F.col("folder_path"), segments)
    return staged_folders.select("folder_id", "folder_path", rp.alias("relative_path")).filter(
        F.col("relative_path") != ""
    ).withColumn("name", base_name(F.col("relative_path")))


def folder_path_parts(staged_folders: DataFrame, segments: int = 2) -> DataFrame:
    rp = F.col("relative_path")
    return staged_folders.select(
        "folder_id", relative_path(F.col("folder_path"), segments).alias("relative_path")
    ).select("folder_id", "relative_path", base_name(rp).alias("name"),
             parent_path(rp).alias("parent_path"))


def insert_catalog_folders(staged_folders: DataFrame, accounts: DataFrame,
                           catalog_folders: DataFrame, account_id: str | None = None,
                           segments: int = 2, run_ts: dt.datetime | None = None) -> DataFrame:
    """New catalog folder rows: one per (account, relative path) no live row holds.

    A new id depends on the run's time and on the ids that the catalog holds at
    the key, so neither a soft-deleted nor a purged row's id comes back.
    """
    keys = ["account_id", "path"]
    roots = accounts.filter(in_scope("id", account_id)).select(F.col("id").alias("account_id"), "root_path")
    m = prefix_pairs(staged_folders, "folder_path", roots).select(
        "account_id", relative_path(F.col("folder_path"), segments).alias("path")
    ).filter(F.col("path") != "").distinct()
    # One aggregate over the catalog tells whether a live row holds each key. The ids are folded into
    # a number, as Spark would sort the whole catalog to aggregate text.
    folded = F.bit_xor(F.conv(F.substring(F.md5("id"), 1, 15), 16, 10).cast("long"))
    held = catalog_folders.groupBy(*keys).agg(
        folded.alias("_held"), F.count_if(F.col("deleted_at").isNull()).alias("_live")
    )
    todo = m.join(held, keys, "left").filter(F.coalesce("_live", F.lit(0)) == 0)
    generation = F.concat(F.lit(f"{iso_text(run_ts or dt.datetime.now(UTC))}/"), F.coalesce(F.col("_held").cast("string"), F.lit("")))
    return todo.select(
        folder_id_for("account_id", "path", generation).alias("id"),
        "account_id",
        base_name(F.col("path")).alias("name"),
        "path",
        F.lit(None).cast("string").alias("parent_id"),
        F.lit(None).cast("timestamp").alias("deleted_at"),
    )


def link_parents(catalog_folders: DataFrame, account_id: str | None = None,
                 keep_flags: bool = False) -> tuple[DataFrame, DataFrame]:
    """Wire each live, unlinked folder with a '/' in its path to the live folder at its parent path.

    Only those candidates and their likely parents meet; every other row passes
    through without a shuffle.

    Returns (next catalog_folders, report with `links_wired`).
    """
    child = F.coalesce(
        F.col("deleted_at").isNull() & F.col("parent_id").isNull()
        & F.col("path").contains("/") & in_scope("account_id", account_id),
        F.lit(False),
    )
    cand = catalog_folders.filter(child).withColumn("_ppath", parent_path(F.col("path")))
    parents = _live_lookup(catalog_folders, cand, "_ppath").withColumnRenamed("folder_id", "_pid")
    j = cand.join(parents, ["account_id", "_ppath"], "left")
    linked = j.select(
        *[
            F.coalesce(F.col("parent_id"), F.col("_pid")).alias(c) if c == "parent_id" else F.col(c)
            for c in FOLDER_COLUMNS
        ],
        F.col("_pid").isNotNull().alias("_wired"),
    )
    rest = catalog_folders.filter(~child).select(*FOLDER_COLUMNS, F.lit(False).alias("_wired"))
    out = linked.unionByName(rest)
    report = flag_counts(out, {"links_wired": "_wired"})
    return (out if keep_flags else out.select(*FOLDER_COLUMNS)), report


def backfill_folders(staged_folders: DataFrame, accounts: DataFrame, catalog_folders: DataFrame,
                     account_id: str | None = None, segments: int = 2, keep_flags: bool = False,
                     run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the folder forest from all staged folders, then link parents.

    The inserted rows are materialized once (they feed both the parent lookup
    and the rows to link). Returns (next catalog_folders, inserted rows, link
    report). With no staged folders nothing changes, links included.
    """
    spark = catalog_folders.sparkSession
    if staged_folders.isEmpty():
        empty = spark.createDataFrame([], CATALOG_FOLDERS)
        same = catalog_folders.withColumn("_wired", F.lit(False)) if keep_flags else catalog_folders
        return same, empty, spark.createDataFrame([(0,)], "links_wired long")
    new = checkpointed(
        insert_catalog_folders(staged_folders, accounts, catalog_folders, account_id, segments, run_ts)
    )
    grown = catalog_folders.select(*FOLDER_COLUMNS).unionByName(new)
    linked, report = link_parents(grown, account_id, keep_flags)
    return linked, new, report


def _unplaced(account_id: str | None) -> F.Column:
    return (
        F.col("deleted_at").isNull() & F.col("account_id").isNotNull()
        & F.col("folder_id").isNull() & in_scope("account_id", account_id)
    )


def document_candidates(documents: DataFrame, staged_files: DataFrame,
                        account_id: str | None = None, segments: int = 2) -> DataFrame:
    """Live, unplaced documents with an account whose staged file lies below the account root."""
    unplaced = documents.filter(_unplaced(account_id)).select("id", "document_id", "account_id")
    files = likely_matches(staged_files.select("document_id", "folder_path"), unplaced, ["document_id"]).select(
        "document_id", relative_path(F.col("folder_path"), segments).alias("relative_path")
    ).filter(F.col("relative_path") != "")
    return unplaced.join(files, "document_id").select("id", "document_id", "account_id", "relative_path")


def _live_lookup(catalog_folders: DataFrame, wanted: DataFrame | None, path: str) -> DataFrame:
    """The live folder (`folder_id`) at each account_id and `path`, of those that `wanted` may hold if given."""
    keys = ["account_id", path]
    folders = live(catalog_folders).select("account_id", F.col("path").alias(path), "id")
    if wanted is not None:
        folders = likely_matches(folders, wanted, keys)
    return folders.groupBy(*keys).agg(F.min("id").alias("folder_id"))


def find_folders(new: DataFrame, catalog_folders: DataFrame, account_id: str | None = None,
                 segments: int = 2) -> DataFrame:
    """Documents made just now, which hold their file's `_folder_path`, with `_relative_path` and `_fid`.

    These are the path and the live folder that each is to be placed in; both are NULL for documents
    that are no candidates. Ids follow from the other columns, so they are made anew after the join.
    """
    path = relative_path(F.col("_folder_path"), segments)
    keyed = new.withColumn("_relative_path", F.when(_unplaced(account_id) & (path != ""), path)).drop("id")
    folders = _live_lookup(catalog_folders, keyed, "_relative_path").withColumnRenamed("folder_id", "_fid")
    return keyed.join(folders, ["account_id", "_relative_path"], "left").withColumn(
        "id", document_id_for("account_id", "document_id")
    ).select(*new.columns, "_relative_path", "_fid")


def assignments(new: DataFrame) -> DataFrame:
    """The candidates among the rows of `find_folders`, shaped as those of `assign_folders`."""
    return new.filter(F.col("_relative_path").isNotNull()).select(
        "id", "account_id", F.col("_relative_path").alias("relative_path"), F.col("_fid").alias("folder_id"),
        "document_id",
    )


def folders_of(candidates: DataFrame, catalog_folders: DataFrame, few: bool = False) -> DataFrame:
    """Each row of `document_candidates` with the live folder at its path.

    With `few`, the candidates are read once more first, so that other folders stay out of the join.
    """
    lookup = _live_lookup(catalog_folders, candidates if few else None, "relative_path")
    return candidates.join(lookup, ["account_id", "relative_path"], "left").select(
        "id", "account_id", "relative_path", "folder_id", "document_id"
    )


def assign_folders(documents: DataFrame, staged_files: DataFrame, catalog_folders: DataFrame,
                   account_id: str | None = None, segments: int = 2, new: DataFrame | None = None) -> DataFrame:
    """Each candidate with the live folder of its account at its relative path (NULL if none).

    `new` are further documents, which hold their file's `_folder_path`; `find_folders` may have run on them.
    """
    found = folders_of(document_candidates(documents, staged_files, account_id, segments), catalog_folders)
    if new is None:
        return found
    if "_fid" not in new.columns:
        new = find_folders(new, catalog_folders, account_id, segments)
    return found.unionByName(assignments(new))


def unresolved_documents(assignments: DataFrame, catalog_folders: DataFrame) -> DataFrame:
    """The rows of `assign_folders` without a folder, each with the reason."""
    gone = catalog_folders.filter(F.col("deleted_at").isNotNull()).select(
        "account_id", F.col("path").alias("relative_path")
    ).distinct().withColumn("_deleted", F.lit(True))
    return assignments.filter(F.col("folder_id").isNull()).join(
        gone, ["account_id", "relative_path"], "left"
    ).select(
        "id", "document_id", "account_id", "relative_path",
        F.when(F.col("_deleted").isNotNull(), F.lit("folder_deleted"))
        .otherwise(F.lit("no_folder")).alias("reason"),
    )


def unplaced_document_causes(documents: DataFrame, staged_files: DataFrame,
                             staged_folders: DataFrame, catalog_folders: DataFrame,
                             accounts: DataFrame, nodes: DataFrame, segments: int = 2
                             ) -> DataFrame:
    """Why each candidate document has no live folder at its relative path.

    Causes, first that applies:
      folder_renamed      no staged folder has the file's folder path, but the
                          file's parent folder is staged under another path
                          (staging keeps the first path it saw);
      folder_not_staged   no staged folder has the file's folder path at all;
      folder_not_built    a staged folder has the path and matches the account:
                          the folder backfill has not run since;
      folder_outside_root a staged folder has the path but not under the account's
                          root (a root ending in '/' captures a folder's files
                          but not the folder).
    Every lookup is an equi-join on a deduplicated key; the parent of a file
    comes from its earliest listing capture.
    """
    unplaced = assign_folders(documents, staged_files, catalog_folders, None, segments).filter(
        F.col("folder_id").isNull()
    ).drop("folder_id")
    files = staged_files.select("document_id", "folder_path")
    parent = first_rows(nodes).filter(F.col("type") == "file").select(
        F.col("id").alias("document_id"), "parent_id"
    )
    parent_staged = staged_folders.select(
        F.col("folder_id").alias("parent_id"), F.col("folder_path").alias("staged_folder_path")
    )
    paths = staged_folders.select("folder_path").distinct()
    staged_paths = paths.withColumn("_staged", F.lit(True))
    in_root = accounts_for_folders(paths, accounts).select(
        "folder_path", "account_id", F.lit(True).alias("_in_root")
    ).distinct()
    j = (
        unplaced.join(files, "document_id")
        .join(parent, "document_id", "left")
        .join(parent_staged, "parent_id", "left")
        .join(staged_paths, "folder_path", "left")
        .join(in_root, ["folder_path", "account_id"], "left")
    )
    moved = F.col("staged_folder_path").isNotNull() & (
        F.col("staged_folder_path") != F.col("folder_path")
    )
    cause = (
        F.when(F.col("_staged").isNull() & moved, F.lit("folder_renamed"))
        .when(F.col("_staged").isNull(), F.lit("folder_not_staged"))
        .when(F.col("_in_root").isNotNull(), F.lit("folder_not_built"))
        .otherwise(F.lit("folder_outside_root"))
    )
    return j.select(
        "id", "document_id", "account_id", "relative_path", "folder_path", "staged_folder_path",
        cause.alias("cause"),
    )


def backfill_documents(documents: DataFrame, staged_files: DataFrame, catalog_folders: DataFrame,
                       account_id: str | None = None, segments: int = 2
                       ) -> tuple[DataFrame, DataFrame]:
    """Place candidates in their folders, one pass. Returns (next documents, assignments).

    The assignments table has one row per candidate with its folder_id (NULL
    for the unresolved ones).
    """
    a = assign_folders(documents, staged_files, catalog_folders, account_id, segments)
    found = a.filter(F.col("folder_id").isNotNull()).select(
        "id", F.col("folder_id").alias("_fid")
    )
    j = documents.join(found, "id", "left")
    out = j.select(
        *[
            F.coalesce(F.col("folder_id"), F.col("_fid")).alias(c) if c == "folder_id" else F.col(c)
            for c in DOC_COLUMNS
        ]
    )
    return out, a


def rollback_folders(catalog_folders: DataFrame, account_id: str | None) -> DataFrame:
    """Delete every folder of one account; None is no account, so nothing changes."""
    if account_id is None:
        return catalog_folders
    return catalog_folders.filter(~F.col("account_id").eqNullSafe(F.lit(account_id)))


def catalog_invariants(catalog_folders: DataFrame, documents: DataFrame) -> DataFrame:
    """One row per violated invariant: (rule, row_id)."""
    lv = live(catalog_folders)
    repeated = lv.groupBy("account_id", "path").count().filter("count > 1")
    dup = lv.join(repeated, ["account_id", "path"], "left_semi").select(
        F.lit("duplicate_live_path").alias("rule"), F.col("id").alias("row_id")
    )
    ids = catalog_folders.groupBy(F.col("id").alias("_ref")).agg(
        F.first("account_id").alias("_ref_account")
    )
    kids = catalog_folders.filter(F.col("parent_id").isNotNull()).join(
        ids, F.col("parent_id") == F.col("_ref"), "left"
    )
    parent_missing = kids.filter(F.col("_ref").isNull()).select(
        F.lit("parent_missing").alias("rule"), F.col("id").alias("row_id")
    )
    parent_other = kids.filter(
        F.col("_ref").isNotNull() & ~F.col("account_id").eqNullSafe(F.col("_ref_account"))
    ).select(F.lit("parent_other_account").alias("rule"), F.col("id").alias("row_id"))
    placed = documents.filter(F.col("folder_id").isNotNull()).join(
        ids, F.col("folder_id") == F.col("_ref"), "left"
    )
    folder_missing = placed.filter(F.col("_ref").isNull()).select(
        F.lit("folder_missing").alias("rule"), F.col("id").alias("row_id")
    )
    folder_other = placed.filter(
        F.col("_ref").isNotNull() & ~F.col("account_id").eqNullSafe(F.col("_ref_account"))
    ).select(F.lit("folder_other_account").alias("rule"), F.col("id").alias("row_id"))
    return (
        dup.unionByName(parent_missing).unionByName(parent_other)
        .unionByName(folder_missing).unionByName(folder_other)
    )


def dangling_account_roots(accounts: DataFrame, staged_files: DataFrame,
                           staged_folders: DataFrame) -> DataFrame:
    """Accounts whose non-NULL root captures no staged file and no staged folder."""
    a = accounts.filter(F.col("root_path").isNotNull())
    paths = staged_files.select(F.concat("folder_path", F.lit("/")).alias("path")).unionByName(
        staged_folders.select(F.col("folder_path").alias("path"))
    )
    hits = prefix_pairs(paths, "path", a.select("root_path").distinct()).select("root_path").distinct()
    return a.join(hits, "root_path", "left_anti").select(F.col("id").alias("account_id"), "root_path")


def _normalize_path(p: str) -> str:
    folded = unicodedata.normalize("NFC", p).casefold()
    return "/".join(seg.strip(" ") for seg in folded.split("/"))


@F.pandas_udf(T.StringType())
def normalized_path(paths: pd.Series) -> pd.Series:
    """NFC, case-folded, each segment trimmed of spaces (Arrow-batched)."""
    return paths.map(lambda p: None if p is None else _normalize_path(p))


def path_variants(staged_folders: DataFrame) -> DataFrame:
    """Normalized forms shared by two or more distinct raw folder paths.

    Raw paths are deduplicated before normalization, so the Python step sees
    each distinct path once.
    """
    raw = staged_folders.select("folder_path").distinct()
    norm = raw.select("folder_path", normalized_path(F.col("folder_path")).alias("normalized"))
    shared = norm.groupBy("normalized").agg(F.count(F.lit(1)).alias("n_variants")).filter(
        "n_variants >= 2"
    )
    return norm.join(shared, "normalized").groupBy("normalized").agg(
        F.sort_array(F.collect_list("folder_path")).alias("variants"),
        F.first("n_variants").alias("n_variants"),
    )


__all__ = [
    "assign_folders", "assignments", "backfill_documents", "backfill_folders",
    "catalog_invariants", "dangling_account_roots", "document_candidates", "find_folders",
    "folders_of",
    "folder_path_parts", "insert_catalog_folders", "link_parents", "live", "path_variants",
    "unplaced_document_causes",
    "rollback_folders", "unresolved_documents", "with_relative_path",
]
