"""Jobs over the run-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.jobs.common import RUN_TS, parse_sql, scratch, table
from folio.operators import state as st
from folio.sources.tables import state_scan as scan_state

STATE_SCAN_SQL = """
SELECT 'staged_files' AS table_name, true AS present, count(*) AS row_count FROM staged_files
UNION ALL SELECT 'staged_folders', true, count(*) FROM staged_folders
UNION ALL SELECT 'sync_state', true, count(*) FROM sync_state
UNION ALL SELECT 'accounts', true, count(*) FROM accounts
UNION ALL SELECT 'catalog_documents', true, count(*) FROM catalog_documents
UNION ALL SELECT 'catalog_folders', true, count(*) FROM catalog_folders
"""


def state_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the staging, state and catalog tables; missing staging/state tables are created
    empty (in a fresh workspace, never in the input folder)."""
    ws = scratch(spark, "state_scan")
    return scan_state(spark, tables_dir, create_in=ws.root)


READ_STATE_SQL = f"""
SELECT key, value, {parse_sql('value')} AS value_ts FROM sync_state WHERE key = 'last_sync_completed_at'
"""


def read_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.read_state(table(spark, tables_dir, "sync_state"))


LAST_SYNC_TIME_SQL = f"""
SELECT coalesce(
         (SELECT {parse_sql('value')} FROM sync_state WHERE key = 'last_sync_completed_at'),
         (SELECT max(exported_at) FROM staged_files),
         TIMESTAMPTZ '1970-01-01 00:00:00+00:00') AS last_sync,
       CASE WHEN EXISTS (SELECT 1 FROM sync_state WHERE key = 'last_sync_completed_at') THEN 'state'
            WHEN EXISTS (SELECT 1 FROM staged_files) THEN 'staging' ELSE 'epoch' END AS origin
"""


def last_sync_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.last_sync_time(table(spark, tables_dir, "sync_state"),
                             table(spark, tables_dir, "staged_files"))


UPSERT_STATE_SQL = """
SELECT key, value, updated_at FROM sync_state WHERE key <> 'last_sync_completed_at'
UNION ALL
SELECT 'last_sync_completed_at', '2024-06-01T00:00:00+00:00', TIMESTAMPTZ '2024-06-01 00:00:00+00:00'
"""


def upsert_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the run's start time under the completion key (last write wins)."""
    out = st.upsert_state(table(spark, tables_dir, "sync_state"), RUN_TS)
    return scratch(spark, "upsert_state").write(out, "sync_state")
