"""Jobs matching files to accounts and registering catalog documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.paths import source_url
from folio.jobs.common import LINK_PREFIX_SQL, config, doc_id_sql, scratch, table, walked
from folio.operators import documents as docs
from folio.operators import hierarchy as hier
from folio.operators import root_repairs as repairs
from folio.operators import staging
from folio.operators.matching import accounts_for_files, accounts_for_folders, overlapping_roots

_FILE_MATCH = "starts_with(s.folder_path || '/', a.root_path)"

MATCH_FILES_TO_ACCOUNTS_SQL = f"""
SELECT s.document_id, a.id AS account_id, s.folder_path, a.root_path
FROM staged_files s JOIN accounts a ON {_FILE_MATCH}
"""


def match_files_to_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (staged file, account) whose root prefixes the file's folder path plus '/'."""
    m = accounts_for_files(table(spark, tables_dir, "staged_files"),
                           table(spark, tables_dir, "accounts"))
    return m.select("document_id", "account_id", "folder_path", "root_path")


MATCH_FOLDERS_TO_ACCOUNTS_SQL = """
SELECT s.folder_id, a.id AS account_id, s.folder_path, a.root_path
FROM staged_folders s JOIN accounts a ON starts_with(s.folder_path, a.root_path)
"""


def match_folders_to_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = accounts_for_folders(table(spark, tables_dir, "staged_folders"),
                             table(spark, tables_dir, "accounts"))
    return m.select("folder_id", "account_id", "folder_path", "root_path")


UNREGISTERED_FILES_SQL = """
SELECT document_id, filename, folder_path, processed FROM staged_files
WHERE document_id NOT IN (SELECT document_id FROM catalog_documents WHERE document_id IS NOT NULL)
"""


def unregistered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = docs.unregistered_files(table(spark, tables_dir, "staged_files"),
                                table(spark, tables_dir, "catalog_documents"))
    return u.select("document_id", "filename", "folder_path", "processed")


PROJECT_DOCUMENTS_SQL = f"""
SELECT s.document_id, a.id AS account_id, s.filename AS file_name,
       {LINK_PREFIX_SQL} || s.document_id AS source_url, s.modified_at AS uploaded_date,
       s.size_bytes AS file_size_bytes, 'GCS' AS source, s.content_type AS original_file_type,
       'New' AS status
FROM staged_files s JOIN accounts a ON {_FILE_MATCH} WHERE s.processed
"""


def project_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = config()
    return docs.project_documents(table(spark, tables_dir, "staged_files"),
                                  table(spark, tables_dir, "accounts"),
                                  cfg.link_prefix, cfg.source_label)


STABLE_IDS_SQL = f"""
SELECT s.document_id, a.id AS account_id, {doc_id_sql('a.id', 's.document_id')} AS id
FROM staged_files s JOIN accounts a ON {_FILE_MATCH} WHERE s.processed
"""


def stable_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.stable_ids(table(spark, tables_dir, "staged_files"),
                           table(spark, tables_dir, "accounts"))


REGISTER_DOCUMENTS_SQL = f"""
SELECT {doc_id_sql('a.id', 's.document_id')} AS id, s.document_id, s.filename AS file_name,
       {LINK_PREFIX_SQL} || s.document_id AS source_url, s.modified_at AS uploaded_date,
       s.size_bytes AS file_size_bytes, 'GCS' AS source, a.id AS account_id,
       s.content_type AS original_file_type, 'New' AS status, CAST(NULL AS VARCHAR) AS folder_id,
       CAST(NULL AS VARCHAR) AS match_group_id, CAST(NULL AS TIMESTAMPTZ) AS enqueued_at,
       CAST(NULL AS INT) AS priority, CAST(NULL AS TIMESTAMPTZ) AS deleted_at
FROM staged_files s JOIN accounts a ON {_FILE_MATCH}
WHERE s.processed AND NOT EXISTS (
  SELECT 1 FROM catalog_documents d WHERE d.document_id = s.document_id)
"""


def register_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New catalog documents for processed, unregistered files, once per matching account.

    Appends them to catalog_documents; returns only the new rows.
    """
    cfg = config()
    d = table(spark, tables_dir, "catalog_documents")
    new = docs.new_documents(table(spark, tables_dir, "staged_files"),
                             table(spark, tables_dir, "accounts"), d,
                             cfg.link_prefix, cfg.source_label)
    ws = scratch(spark, "register_documents")
    new = ws.write(new, "new_documents")
    ws.write(d.unionByName(new), "catalog_documents")
    return new


SOURCE_URLS_SQL = f"""
SELECT document_id, {LINK_PREFIX_SQL} || document_id AS source_url FROM staged_files
"""


def source_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = config()
    return table(spark, tables_dir, "staged_files").select(
        "document_id", source_url(F.col("document_id"), cfg.link_prefix).alias("source_url")
    )


UNMATCHED_FILES_SQL = f"""
SELECT document_id, filename, folder_path FROM staged_files s
WHERE s.processed AND NOT EXISTS (SELECT 1 FROM accounts a WHERE {_FILE_MATCH})
"""


def unmatched_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.unmatched_files(table(spark, tables_dir, "staged_files"),
                                table(spark, tables_dir, "accounts"))


PREFIX_CAPTURE_CONFLICTS_SQL = f"""
SELECT s.document_id, a.id AS account_id, s.folder_path, a.root_path
FROM staged_files s JOIN accounts a ON {_FILE_MATCH}
WHERE s.folder_path <> a.root_path AND NOT starts_with(s.folder_path, a.root_path || '/')
  AND NOT ends_with(a.root_path, '/')
"""


def prefix_capture_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.prefix_capture_conflicts(table(spark, tables_dir, "staged_files"),
                                         table(spark, tables_dir, "accounts"))


OVERLAPPING_ACCOUNT_ROOTS_SQL = """
SELECT a.id AS account_id, b.id AS other_account_id, a.root_path, b.root_path AS other_root_path,
       CASE WHEN a.root_path = b.root_path THEN 'same' ELSE 'nested' END AS relation
FROM accounts a JOIN accounts b ON starts_with(b.root_path, a.root_path) AND a.id <> b.id
"""


def overlapping_account_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_roots(table(spark, tables_dir, "accounts"))


DANGLING_ACCOUNT_ROOTS_SQL = f"""
SELECT a.id AS account_id, a.root_path FROM accounts a
WHERE a.root_path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staged_files s WHERE {_FILE_MATCH})
  AND NOT EXISTS (SELECT 1 FROM staged_folders f WHERE starts_with(f.folder_path, a.root_path))
"""


def dangling_account_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hier.dangling_account_roots(table(spark, tables_dir, "accounts"),
                                       table(spark, tables_dir, "staged_files"),
                                       table(spark, tables_dir, "staged_folders"))


def account_root_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client folder each dirty account root most likely means, and what a repair would change."""
    cfg = config()
    w = walked(spark, tables_dir, cfg)
    files, folders = table(spark, tables_dir, "staged_files"), table(spark, tables_dir, "staged_folders")
    return repairs.account_root_repairs(
        table(spark, tables_dir, "accounts"),
        files.unionByName(staging.stage_new_files(files, w, cfg.ts)),
        folders.unionByName(staging.stage_new_folders(folders, w, cfg.ts)),
    )


ATTRIBUTION_GAPS_SQL = f"""
WITH matched AS (
  SELECT s.document_id, a.id AS account_id, s.processed FROM staged_files s JOIN accounts a ON {_FILE_MATCH}
)
SELECT DISTINCT document_id, account_id, 'missing' AS gap FROM matched m
WHERE processed AND document_id IN (SELECT document_id FROM catalog_documents WHERE document_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM catalog_documents d
                  WHERE d.document_id = m.document_id AND d.account_id = m.account_id)
UNION ALL
SELECT DISTINCT document_id, account_id, 'stale' FROM catalog_documents d
WHERE deleted_at IS NULL AND account_id IS NOT NULL AND document_id IN (SELECT document_id FROM staged_files)
  AND NOT EXISTS (SELECT 1 FROM matched m WHERE m.document_id = d.document_id AND m.account_id = d.account_id)
"""


def attribution_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that an account will never get, or holds although its root doesn't capture them."""
    return docs.attribution_gaps(table(spark, tables_dir, "staged_files"), table(spark, tables_dir, "accounts"),
                                 table(spark, tables_dir, "catalog_documents"))
