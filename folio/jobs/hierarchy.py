"""Jobs building account folder forests, placing documents, and rolling accounts back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.config import iso_text
from folio.functions.paths import folder_key, path_depth
from folio.jobs.common import (
    FIRST_SQL, RUN_TS, basename_sql, busiest_account, folder_id_sql, parent_sql, relpath_sql, scratch,
    table,
)
from folio.operators import documents as docs
from folio.operators import hierarchy as hier

# ---- path parts ----

WITH_RELATIVE_PATH_SQL = f"""
SELECT folder_id, folder_path, rp AS relative_path, {basename_sql('rp')} AS name
FROM (SELECT *, {relpath_sql('folder_path')} AS rp FROM staged_folders) WHERE rp <> ''
"""


def with_relative_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hier.with_relative_path(table(spark, tables_dir, "staged_folders"))


FOLDER_PATH_PARTS_SQL = f"""
SELECT folder_id, rp AS relative_path, {basename_sql('rp')} AS name, {parent_sql('rp')} AS parent_path
FROM (SELECT *, {relpath_sql('folder_path')} AS rp FROM staged_folders)
"""


def folder_path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hier.folder_path_parts(table(spark, tables_dir, "staged_folders"))


PATH_DEPTHS_SQL = """
SELECT folder_id, CAST(length(folder_path) - length(replace(folder_path, '/', '')) AS INT) AS depth
FROM staged_folders
"""


def path_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "staged_folders").select(
        "folder_id", path_depth(F.col("folder_path")).alias("depth")
    )


FOLDER_KEYS_SQL = """
SELECT folder_id, rtrim(folder_path, '/') || '/' AS folder_key FROM staged_folders
"""


def folder_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "staged_folders").select(
        "folder_id", folder_key(F.col("folder_path")).alias("folder_key")
    )


LIVE_ROWS_SQL = "SELECT * FROM catalog_folders WHERE deleted_at IS NULL"


def live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hier.live(table(spark, tables_dir, "catalog_folders"))


# ---- folder forest ----

_INSERTED_CTE = f"""
m AS (
  SELECT DISTINCT a.id AS account_id, {relpath_sql('s.folder_path')} AS path
  FROM staged_folders s JOIN accounts a ON starts_with(s.folder_path, a.root_path)
),
todo AS (
  SELECT * FROM m WHERE path <> '' AND NOT EXISTS (
    SELECT 1 FROM catalog_folders c
    WHERE c.deleted_at IS NULL AND c.account_id = m.account_id AND c.path = m.path)
),
inserted AS (
  SELECT {folder_id_sql('t.account_id', 't.path', f"'{iso_text(RUN_TS)}/' || coalesce(CAST(g.held AS VARCHAR), '')")} AS id, t.account_id,
         {basename_sql('t.path')} AS name, t.path, CAST(NULL AS VARCHAR) AS parent_id,
         CAST(NULL AS TIMESTAMPTZ) AS deleted_at
  FROM todo t LEFT JOIN (SELECT account_id, path, bit_xor(CAST('0x' || left(md5(id), 15) AS BIGINT)) AS held
                         FROM catalog_folders GROUP BY ALL) g USING (account_id, path)
)"""

INSERT_CATALOG_FOLDERS_SQL = "WITH " + _INSERTED_CTE + " SELECT * FROM inserted"


def insert_catalog_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog folders to add (all accounts); appended to catalog_folders, the new rows returned."""
    cf = table(spark, tables_dir, "catalog_folders")
    new = hier.insert_catalog_folders(table(spark, tables_dir, "staged_folders"),
                                      table(spark, tables_dir, "accounts"), cf, run_ts=RUN_TS)
    ws = scratch(spark, "insert_catalog_folders")
    new = ws.write(new, "inserted")
    ws.write(cf.unionByName(new), "catalog_folders")
    return new


def _link_sql(src: str) -> str:
    return f"""
SELECT c.id, c.account_id, c.name, c.path,
       coalesce(c.parent_id, (
         SELECT min(p.id) FROM {src} p
         WHERE c.deleted_at IS NULL AND c.parent_id IS NULL AND contains(c.path, '/')
           AND p.deleted_at IS NULL AND p.account_id = c.account_id
           AND p.path = {parent_sql('c.path')})) AS parent_id,
       c.deleted_at
FROM {src} c
"""


LINK_PARENTS_SQL = _link_sql("catalog_folders")

BACKFILL_FOLDERS_SQL = (
    "WITH " + _INSERTED_CTE
    + ", grown AS (SELECT * FROM catalog_folders UNION ALL SELECT * FROM inserted) "
    + _link_sql("grown")
)


def link_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = hier.link_parents(table(spark, tables_dir, "catalog_folders"), keep_flags=True)
    ws = scratch(spark, "link_parents")
    flagged = ws.write(out, "catalog_folders")
    ws.write(flagged.agg(F.count_if("_wired").alias("links_wired")), "report")
    return flagged.select(*hier.FOLDER_COLUMNS)


def backfill_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every account's folder forest from all staged folders, then link parents."""
    out, _, _ = hier.backfill_folders(table(spark, tables_dir, "staged_folders"),
                                      table(spark, tables_dir, "accounts"),
                                      table(spark, tables_dir, "catalog_folders"), keep_flags=True,
                                      run_ts=RUN_TS)
    ws = scratch(spark, "backfill_folders")
    flagged = ws.write(out, "catalog_folders")
    ws.write(flagged.agg(F.count_if("_wired").alias("links_wired")), "report")
    return flagged.select(*hier.FOLDER_COLUMNS)


# ---- document placement ----

_CANDIDATES_CTE = f"""
cand AS (
  SELECT d.id, d.document_id, d.account_id, {relpath_sql('s.folder_path')} AS relative_path
  FROM catalog_documents d JOIN staged_files s USING (document_id)
  WHERE d.deleted_at IS NULL AND d.account_id IS NOT NULL AND d.folder_id IS NULL
    AND {relpath_sql('s.folder_path')} <> ''
),
look AS (
  SELECT account_id, path AS relative_path, min(id) AS folder_id FROM catalog_folders
  WHERE deleted_at IS NULL GROUP BY ALL
)"""

UNASSIGNED_DOCUMENTS_SQL = "WITH " + _CANDIDATES_CTE + """
SELECT id, document_id, account_id, relative_path FROM cand
"""


def unassigned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = hier.document_candidates(table(spark, tables_dir, "catalog_documents"),
                                 table(spark, tables_dir, "staged_files"))
    return c.select("id", "document_id", "account_id", "relative_path")


ASSIGN_FOLDERS_SQL = "WITH " + _CANDIDATES_CTE + """
SELECT c.id, c.account_id, c.relative_path, l.folder_id
FROM cand c LEFT JOIN look l USING (account_id, relative_path)
"""


def assign_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = hier.assign_folders(table(spark, tables_dir, "catalog_documents"),
                            table(spark, tables_dir, "staged_files"),
                            table(spark, tables_dir, "catalog_folders"))
    return a.select("id", "account_id", "relative_path", "folder_id")


BACKFILL_DOCUMENTS_SQL = "WITH " + _CANDIDATES_CTE + """,
found AS (SELECT c.id, l.folder_id AS fid FROM cand c JOIN look l USING (account_id, relative_path))
SELECT d.id, d.document_id, d.file_name, d.source_url, d.uploaded_date, d.file_size_bytes, d.source,
       d.account_id, d.original_file_type, d.status, coalesce(d.folder_id, f.fid) AS folder_id,
       d.match_group_id, d.enqueued_at, d.priority, d.deleted_at
FROM catalog_documents d LEFT JOIN found f USING (id)
"""


def backfill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place live, unplaced documents in their folders, one pass; report the unresolved ones."""
    d = table(spark, tables_dir, "catalog_documents")
    st = table(spark, tables_dir, "staged_files")
    cf = table(spark, tables_dir, "catalog_folders")
    ws = scratch(spark, "backfill_documents")
    assigned = ws.write(hier.assign_folders(d, st, cf), "assignments")
    ws.write(hier.unresolved_documents(assigned, cf), "unresolved")
    found = assigned.filter(F.col("folder_id").isNotNull()).select("id", F.col("folder_id").alias("_f"))
    out = d.join(found, "id", "left").select(*[
        F.coalesce("folder_id", "_f").alias(c) if c == "folder_id" else F.col(c)
        for c in docs.DOC_COLUMNS
    ])
    return ws.write(out, "catalog_documents")


UNRESOLVED_DOCUMENTS_SQL = "WITH " + _CANDIDATES_CTE + """
SELECT c.id, c.document_id, c.account_id, c.relative_path,
       CASE WHEN EXISTS (SELECT 1 FROM catalog_folders g WHERE g.deleted_at IS NOT NULL
                         AND g.account_id = c.account_id AND g.path = c.relative_path)
            THEN 'folder_deleted' ELSE 'no_folder' END AS reason
FROM cand c LEFT JOIN look l USING (account_id, relative_path) WHERE l.folder_id IS NULL
"""


def unresolved_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    folders = table(spark, tables_dir, "catalog_folders")
    assigned = hier.assign_folders(table(spark, tables_dir, "catalog_documents"),
                                   table(spark, tables_dir, "staged_files"), folders)
    return hier.unresolved_documents(assigned, folders)


# ---- why documents stay unplaced ----

UNPLACED_DOCUMENT_CAUSES_SQL = "WITH " + _CANDIDATES_CTE + f""",
{FIRST_SQL},
matched AS (
  SELECT DISTINCT f.folder_path, a.id AS account_id
  FROM staged_folders f JOIN accounts a ON starts_with(f.folder_path, a.root_path)
)
SELECT c.id, c.document_id, c.account_id, c.relative_path, s.folder_path,
       p.folder_path AS staged_folder_path,
       CASE WHEN s.folder_path NOT IN (SELECT folder_path FROM staged_folders)
                 AND p.folder_path IS NOT NULL AND p.folder_path <> s.folder_path
            THEN 'folder_renamed'
            WHEN s.folder_path NOT IN (SELECT folder_path FROM staged_folders)
            THEN 'folder_not_staged'
            WHEN EXISTS (SELECT 1 FROM matched m WHERE m.folder_path = s.folder_path
                         AND m.account_id = c.account_id)
            THEN 'folder_not_built'
            ELSE 'folder_outside_root' END AS cause
FROM cand c JOIN staged_files s USING (document_id)
LEFT JOIN first_rows n ON n.id = c.document_id AND n.type = 'file'
LEFT JOIN staged_folders p ON p.folder_id = n.parent_id
WHERE NOT EXISTS (SELECT 1 FROM look l WHERE l.account_id = c.account_id
                  AND l.relative_path = c.relative_path)
"""


def unplaced_document_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live documents of the catalog as it stands that have no folder to be placed in,
    each with its cause.

    'folder_not_built' documents are placed by the next folder backfill; the
    others never are, because the catalog cannot get their folder from
    staging: it was renamed after staging, never staged, or lies outside the
    account root.
    """
    return hier.unplaced_document_causes(
        table(spark, tables_dir, "catalog_documents"), table(spark, tables_dir, "staged_files"),
        table(spark, tables_dir, "staged_folders"), table(spark, tables_dir, "catalog_folders"),
        table(spark, tables_dir, "accounts"), table(spark, tables_dir, "source_nodes"),
    )


# ---- one account: backfill and rollback ----

_BUSIEST_FOLDERS_SQL = """(SELECT arg_min(account_id, (-n, account_id)) FROM (
  SELECT account_id, count(*) AS n FROM catalog_folders WHERE account_id IS NOT NULL GROUP BY 1))"""
_BUSIEST_DOCS_SQL = """(SELECT arg_min(account_id, (-n, account_id)) FROM (
  SELECT account_id, count(*) AS n FROM catalog_documents WHERE account_id IS NOT NULL GROUP BY 1))"""


def account_backfill(spark: SparkSession, tables_dir: str, account_id: str | None = None,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Folder backfill and document placement for one account (default: the account with
    the most catalog folders); every other account's rows stay as they are.

    Ids of new folders depend on `run_ts`, by default the time of this very call, so folders rebuilt
    after a rollback get new ids."""
    sf, st = table(spark, tables_dir, "staged_folders"), table(spark, tables_dir, "staged_files")
    acc = table(spark, tables_dir, "accounts")
    cf, d = table(spark, tables_dir, "catalog_folders"), table(spark, tables_dir, "catalog_documents")
    a = busiest_account(cf) if account_id is None else account_id
    if a is None:  # an empty catalog has no account to work on
        return d.select("id", "document_id", "account_id", "folder_id").limit(0)
    ws = scratch(spark, "account_backfill")
    folders, _, _ = hier.backfill_folders(sf, acc, cf, a, run_ts=run_ts)
    folders = ws.write(folders, "catalog_folders")
    placed, _ = hier.backfill_documents(d, st, folders, a)
    placed = ws.write(placed, "catalog_documents")
    return placed.filter(F.col("account_id") == F.lit(a)).select(
        "id", "document_id", "account_id", "folder_id"
    )


ROLLBACK_FOLDERS_SQL = f"""
SELECT * FROM catalog_folders WHERE account_id IS DISTINCT FROM {_BUSIEST_FOLDERS_SQL}
"""


def rollback_folders(spark: SparkSession, tables_dir: str, account_id: str | None = None
                     ) -> DataFrame:
    """Hard-delete every catalog folder of one account (default: the one with the most folders)."""
    cf = table(spark, tables_dir, "catalog_folders")
    a = busiest_account(cf) if account_id is None else account_id
    return scratch(spark, "rollback_folders").write(hier.rollback_folders(cf, a), "catalog_folders")


ROLLBACK_ASSIGNMENTS_SQL = f"""
SELECT id, document_id, file_name, source_url, uploaded_date, file_size_bytes, source, account_id,
       original_file_type, status,
       CASE WHEN account_id = {_BUSIEST_DOCS_SQL} THEN NULL ELSE folder_id END AS folder_id,
       match_group_id, enqueued_at, priority, deleted_at
FROM catalog_documents
"""


def rollback_assignments(spark: SparkSession, tables_dir: str, account_id: str | None = None
                         ) -> DataFrame:
    """Clear the folder placement of one account's documents (default: the one with the most)."""
    d = table(spark, tables_dir, "catalog_documents")
    a = busiest_account(d) if account_id is None else account_id
    return scratch(spark, "rollback_assignments").write(docs.rollback_assignments(d, a),
                                                        "catalog_documents")


ROLLBACK_ACCOUNT_SQL = f"""
SELECT id, document_id, file_name, source_url, uploaded_date, file_size_bytes, source, account_id,
       original_file_type, status,
       CASE WHEN account_id = {_BUSIEST_FOLDERS_SQL} THEN NULL ELSE folder_id END AS folder_id,
       match_group_id, enqueued_at, priority, deleted_at
FROM catalog_documents
"""


def rollback_account(spark: SparkSession, tables_dir: str, account_id: str | None = None
                     ) -> DataFrame:
    """Undo one account's hierarchy (default: the account with the most catalog folders):
    delete its folders and clear its documents' folder links."""
    cf, d = table(spark, tables_dir, "catalog_folders"), table(spark, tables_dir, "catalog_documents")
    a = busiest_account(cf) if account_id is None else account_id
    ws = scratch(spark, "rollback_account")
    ws.write(hier.rollback_folders(cf, a), "catalog_folders")
    return ws.write(docs.rollback_assignments(d, a), "catalog_documents")


# ---- checks and variants ----

CATALOG_INVARIANTS_SQL = """
SELECT 'duplicate_live_path' AS rule, id AS row_id FROM (
  SELECT id, count(*) OVER (PARTITION BY account_id, path) AS n FROM catalog_folders
  WHERE deleted_at IS NULL) WHERE n > 1
UNION ALL
SELECT 'parent_missing', c.id FROM catalog_folders c
WHERE c.parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_folders p WHERE p.id = c.parent_id)
UNION ALL
SELECT 'parent_other_account', c.id FROM catalog_folders c JOIN catalog_folders p ON p.id = c.parent_id
WHERE c.account_id IS DISTINCT FROM p.account_id
UNION ALL
SELECT 'folder_missing', d.id FROM catalog_documents d
WHERE d.folder_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_folders f WHERE f.id = d.folder_id)
UNION ALL
SELECT 'folder_other_account', d.id FROM catalog_documents d JOIN catalog_folders f ON f.id = d.folder_id
WHERE d.account_id IS DISTINCT FROM f.account_id
"""


def catalog_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hier.catalog_invariants(table(spark, tables_dir, "catalog_folders"),
                                   table(spark, tables_dir, "catalog_documents"))


def path_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged folder paths that differ only in case, Unicode form or segment spaces."""
    return hier.path_variants(table(spark, tables_dir, "staged_folders"))

