"""Jobs over the listing: scan, walk, staging of what is new, and listing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.timestamps import parse_timestamp
from folio.jobs.common import (
    FIRST_SQL, RUN_TS_SQL, WALK_SQL, config, parse_sql, scratch, table, walked,
)
from folio.operators import listing, reports, staging, tree
from folio.operators.state import read_state
from folio.sources.live import Children, list_tree
from folio.sources.tables import listing_scan as scan_listing
from folio.sources.tables import table_path

# ---- listing_scan ----

LISTING_SCAN_SQL = """
SELECT id, parent_id, type, name, size, modified_at, content_type, listed_at FROM source_nodes
WHERE id IS NOT NULL AND parent_id IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL
"""


def listing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the listing with its declared schema; rows that break it go to a quarantine table."""
    rows, quarantine = scan_listing(spark, table_path(tables_dir, "source_nodes"))
    scratch(spark, "listing_scan").write(quarantine, "quarantine")
    return rows


# ---- tree_walk ----

TREE_WALK_SQL = "WITH RECURSIVE " + WALK_SQL + """
SELECT id, parent_id, type, name, path, level FROM items
"""


def tree_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item below the walk root with its materialized path and level."""
    w = walked(spark, tables_dir)
    return w.items.select("id", "parent_id", "type", "name", "path", F.col("level").cast("int"))


# ---- split_listing ----

SPLIT_LISTING_SQL = "WITH RECURSIVE " + WALK_SQL + f"""
SELECT id, type AS kind, name, path,
       CASE WHEN type = 'file' THEN size END AS size_bytes,
       CASE WHEN type = 'file' THEN content_type END AS content_type,
       CASE WHEN type = 'file' THEN {parse_sql('modified_at')} END AS modified_at
FROM items
"""


def split_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.split_listing(walked(spark, tables_dir))


# ---- stage_files / stage_folders / discover_listing ----

_NEW_FILES_SQL = f"""
SELECT id AS document_id, name AS filename, path AS folder_path, size AS size_bytes, content_type,
       {parse_sql('modified_at')} AS modified_at, {RUN_TS_SQL} AS exported_at, false AS processed
FROM items WHERE type = 'file' AND id NOT IN (SELECT document_id FROM staged_files)
"""

STAGE_FILES_SQL = "WITH RECURSIVE " + WALK_SQL + _NEW_FILES_SQL

STAGE_FOLDERS_SQL = "WITH RECURSIVE " + WALK_SQL + f"""
SELECT id AS folder_id, path AS folder_path, {RUN_TS_SQL} AS exported_at, false AS processed
FROM items WHERE type = 'folder' AND id NOT IN (SELECT folder_id FROM staged_folders)
"""

DISCOVER_LISTING_SQL = "WITH RECURSIVE " + WALK_SQL + """
SELECT * FROM staged_files UNION ALL """ + _NEW_FILES_SQL


def stage_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reached files not yet staged, as pending rows stamped with the run time (inserted rows)."""
    cfg = config()
    staged = table(spark, tables_dir, "staged_files")
    new = staging.stage_new_files(staged, walked(spark, tables_dir, cfg), cfg.ts)
    ws = scratch(spark, "stage_files")
    new = ws.write(new, "inserted")
    ws.write(staged.unionByName(new), "staged_files")
    return new


def stage_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = config()
    staged = table(spark, tables_dir, "staged_folders")
    new = staging.stage_new_folders(staged, walked(spark, tables_dir, cfg), cfg.ts)
    ws = scratch(spark, "stage_folders")
    new = ws.write(new, "inserted")
    ws.write(staged.unionByName(new), "staged_folders")
    return new


def discover_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk the listing and stage every reached file and folder not yet staged.

    Writes the new staged_folders and staged_files and the seen counts;
    returns the new staged_files.
    """
    cfg = config()
    w = walked(spark, tables_dir, cfg)
    ws = scratch(spark, "discover_listing")
    folders = table(spark, tables_dir, "staged_folders")
    ws.write(folders.unionByName(staging.stage_new_folders(folders, w, cfg.ts)), "staged_folders")
    files = table(spark, tables_dir, "staged_files")
    out = ws.write(files.unionByName(staging.stage_new_files(files, w, cfg.ts)), "staged_files")
    ws.put_value("seen", f"{tree.files_seen(w)} {w.folders.count()}")
    return out


# ---- parse_modified_times ----

PARSE_MODIFIED_TIMES_SQL = f"""
SELECT modified_at, {parse_sql('modified_at')} AS parsed
FROM (SELECT DISTINCT modified_at FROM source_nodes)
"""


def parse_modified_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = table(spark, tables_dir, "source_nodes")
    return nodes.select("modified_at").distinct().select(
        "modified_at", parse_timestamp(F.col("modified_at")).alias("parsed")
    )


# ---- orphan_nodes ----


def orphan_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed items the walk root cannot reach, with the reason."""
    return tree.orphans(walked(spark, tables_dir))


# ---- folder_ancestry / folder_subtree_totals ----

FOLDER_ANCESTRY_SQL = "WITH RECURSIVE " + WALK_SQL + """,
up AS (
  SELECT i.id, i.parent_id AS ancestor_id, 1 AS distance FROM items i
  WHERE i.parent_id IN (SELECT id FROM tree)
  UNION ALL
  SELECT u.id, t.parent_id, u.distance + 1 FROM up u JOIN tree t ON u.ancestor_id = t.id
  WHERE t.parent_id IN (SELECT id FROM tree)
)
SELECT id, ancestor_id, distance FROM up
"""


def folder_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.ancestry(walked(spark, tables_dir))


FOLDER_SUBTREE_TOTALS_SQL = "WITH RECURSIVE " + WALK_SQL + """,
up AS (
  SELECT i.id, i.type, i.size, i.parent_id AS ancestor_id FROM items i
  WHERE i.parent_id IN (SELECT id FROM tree)
  UNION ALL
  SELECT u.id, u.type, u.size, t.parent_id FROM up u JOIN tree t ON u.ancestor_id = t.id
  WHERE t.parent_id IN (SELECT id FROM tree)
)
SELECT t.id AS folder_id,
       CAST(count(*) FILTER (WHERE u.type = 'file') AS BIGINT) AS files,
       CAST(coalesce(sum(u.size) FILTER (WHERE u.type = 'file'), 0) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE u.type = 'folder') AS BIGINT) AS folders
FROM tree t LEFT JOIN up u ON u.ancestor_id = t.id
GROUP BY t.id
"""


def folder_subtree_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.subtree_totals(walked(spark, tables_dir))


# ---- listing_drift / repeated_listing_rows ----

LISTING_DRIFT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY listed_at) AS a,
            row_number() OVER (PARTITION BY id ORDER BY listed_at DESC) AS z
  FROM source_nodes
), f AS (SELECT * FROM ranked WHERE a = 1), l AS (SELECT * FROM ranked WHERE z = 1)
SELECT f.id, f.type, f.name AS first_name, l.name AS last_name,
       f.parent_id AS first_parent_id, l.parent_id AS last_parent_id,
       f.name IS DISTINCT FROM l.name AS renamed,
       f.parent_id IS DISTINCT FROM l.parent_id AS moved,
       (f.size IS DISTINCT FROM l.size OR f.modified_at IS DISTINCT FROM l.modified_at) AS edited
FROM f JOIN l USING (id)
WHERE f.name IS DISTINCT FROM l.name OR f.parent_id IS DISTINCT FROM l.parent_id
   OR f.size IS DISTINCT FROM l.size OR f.modified_at IS DISTINCT FROM l.modified_at
"""


def listing_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.listing_drift(table(spark, tables_dir, "source_nodes"))


REPEATED_LISTING_ROWS_SQL = """
SELECT id, listed_at, count(*) AS copies FROM source_nodes
GROUP BY id, parent_id, type, name, size, modified_at, content_type, listed_at
HAVING count(*) >= 2
"""


def repeated_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.repeated_rows(table(spark, tables_dir, "source_nodes"))


# ---- files_older_than_cursor ----

FILES_OLDER_THAN_CURSOR_SQL = "WITH RECURSIVE " + WALK_SQL + f""",
cur AS (SELECT {parse_sql('value')} AS c FROM sync_state WHERE key = 'last_sync_completed_at')
SELECT i.id, i.name, {parse_sql('i.modified_at')} AS modified_at, cur.c AS cursor
FROM items i, cur
WHERE i.type = 'file' AND i.id NOT IN (SELECT document_id FROM staged_files)
  AND {parse_sql('i.modified_at')} < cur.c
"""


def files_older_than_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unstaged reached files modified before the stored sync time: the cursor must not filter."""
    state = read_state(table(spark, tables_dir, "sync_state")).select("value_ts").collect()
    cursor = state[0].value_ts if state else None
    return reports.files_older_than_cursor(
        walked(spark, tables_dir), table(spark, tables_dir, "staged_files"), cursor
    )


# ---- mime_claim_mismatch ----

MIME_CLAIM_MISMATCH_SQL = "WITH " + FIRST_SQL + """
SELECT s.document_id, f.content_type AS claimed, s.content_type AS detected
FROM staged_files s JOIN first_rows f ON f.id = s.document_id
WHERE s.processed AND f.content_type IS NOT NULL AND trim(f.content_type) <> ''
  AND lower(trim(f.content_type)) IS DISTINCT FROM s.content_type
"""


def mime_claim_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mime_claim_mismatch(
        table(spark, tables_dir, "staged_files"), table(spark, tables_dir, "source_nodes")
    )


REFRESH_CHANGED_FILES_SQL = "WITH RECURSIVE " + WALK_SQL.replace("ORDER BY listed_at", "ORDER BY listed_at DESC") + f""",
now AS (
  SELECT id, name, path, size, content_type, {parse_sql('modified_at')} AS modified_at FROM items WHERE type = 'file'
),
both_rows AS (
  SELECT s.*, n.name, n.path, n.size, n.content_type AS listed_type, n.modified_at AS listed_modified,
         coalesce(n.name <> s.filename OR n.path <> s.folder_path, false)
         OR coalesce(n.size <> s.size_bytes, false) OR coalesce(n.modified_at > s.exported_at, false) AS changed
  FROM staged_files s LEFT JOIN now n ON n.id = s.document_id
)
SELECT document_id, CASE WHEN changed THEN name ELSE filename END AS filename,
       CASE WHEN changed THEN path ELSE folder_path END AS folder_path,
       CASE WHEN changed THEN size ELSE size_bytes END AS size_bytes,
       CASE WHEN changed THEN listed_type ELSE content_type END AS content_type,
       CASE WHEN changed THEN listed_modified ELSE modified_at END AS modified_at,
       CASE WHEN changed THEN {RUN_TS_SQL} ELSE exported_at END AS exported_at,
       processed AND NOT changed AS processed
FROM both_rows
"""


def refresh_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue files for a fresh copy that the source edited, renamed or moved after staging."""
    cfg = config()
    latest = tree.walk(listing.latest_rows(table(spark, tables_dir, "source_nodes")), cfg.root_id, cfg.prefix, dedupe=False)
    out = staging.refresh_changed_files(table(spark, tables_dir, "staged_files"), latest, cfg.ts)
    return scratch(spark, "refresh_changed_files").write(out, "staged_files")


def list_live_source(spark: SparkSession, children: Children) -> DataFrame:
    """List a live folder tree by asking it folder by folder; unreadable folders are marked."""
    cfg = config()
    return list_tree(spark, children, cfg.root_id, cfg.prefix).drop("error").select(
        "id", "parent_id", "type", "name", "path", "level", "size", "modified_at", "content_type", "readable"
    )
