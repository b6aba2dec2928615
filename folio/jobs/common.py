"""Shared parameters and building blocks of the job entry points.

Each job takes (spark, tables_dir): a session and a folder holding the
table set, and returns a DataFrame. Jobs evaluate the tables as of one fixed
run time, so repeated runs and reference queries agree; library callers
pass their own SyncConfig to the operators instead.

The *_SQL constants are DuckDB reference queries over the same tables
(registered as views under their table names), written in the plain form
(theta joins, recursive CTEs) so they check the Spark plans independently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.config import SyncConfig
from folio.operators.tree import Walk, walk
from folio.plans.workspace import Workspace
from folio.sources.tables import read_table

RUN_TS = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
# The walked folder; the listing has no row for it.
ROOT_ID = "880000000000"
RUN_TS_SQL = "TIMESTAMPTZ '2024-06-01 00:00:00+00:00'"


def config(**kw) -> SyncConfig:
    return SyncConfig(**{"run_ts": RUN_TS, "root_id": ROOT_ID} | kw)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def walked(spark: SparkSession, tables_dir: str, cfg: SyncConfig | None = None) -> Walk:
    cfg = cfg or config()
    return walk(table(spark, tables_dir, "source_nodes"), cfg.root_id, cfg.prefix)


def scratch(spark: SparkSession, job: str) -> Workspace:
    """A fresh workspace for one call of a job."""
    return Workspace.for_run(spark, job)


def busiest_account(df: DataFrame, col: str = "account_id") -> str | None:
    """The account with the most rows in `df` (ties: smallest id); the default scope of
    per-account jobs. One aggregate; only the winning id reaches the driver."""
    row = (
        df.filter(F.col(col).isNotNull())
        .groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by(col, F.struct(-F.col("n"), F.col(col))).alias("a"))
        .collect()
    )
    return row[0].a if row else None


# ---- DuckDB building blocks -------------------------------------------------

ROOT_SQL = "(SELECT value FROM sync_state WHERE key = 'walk_root_folder_id')"

FIRST_SQL = """first_rows AS (
  SELECT id, parent_id, type, name, size, modified_at, content_type, listed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY listed_at) AS rn FROM source_nodes
  ) WHERE rn = 1
)"""

# The reached tree, by recursion from the root: folders with their own
# path, files with their folder's.
WALK_SQL = FIRST_SQL + """,
tree AS (
  SELECT id, parent_id, name, 'Clients/' || name AS path, 1 AS level
  FROM first_rows WHERE type = 'folder' AND parent_id = """ + ROOT_SQL + """
  UNION ALL
  SELECT f.id, f.parent_id, f.name, t.path || '/' || f.name, t.level + 1
  FROM first_rows f JOIN tree t ON f.parent_id = t.id WHERE f.type = 'folder'
),
items AS (
  SELECT id, parent_id, 'folder' AS type, name, CAST(NULL AS BIGINT) AS size,
         CAST(NULL AS VARCHAR) AS modified_at, CAST(NULL AS VARCHAR) AS content_type, path, level
  FROM tree
  UNION ALL
  SELECT f.id, f.parent_id, f.type, f.name, f.size, f.modified_at, f.content_type, p.path,
         p.level + 1
  FROM first_rows f
  JOIN (SELECT id, path, level FROM tree UNION ALL SELECT """ + ROOT_SQL + """, 'Clients', 0) p
    ON f.parent_id = p.id
  WHERE f.type = 'file'
)"""


def parse_sql(x: str) -> str:
    """DuckDB form of the lenient modified-time parser for expression `x`."""
    ext = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
    cmp_ = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(Z|[+-]\d{2}:\d{2})?$"

    def e(i: int) -> str:
        return f"regexp_extract({x}, '{ext}', {i})"

    def c(i: int) -> str:
        return f"regexp_extract({x}, '{cmp_}', {i})"

    is_ext = f"regexp_full_match({x}, '{ext}')"
    y = f"CASE WHEN {is_ext} THEN {e(1)} ELSE {c(1)} END"
    mo = f"CASE WHEN {is_ext} THEN {e(2)} ELSE {c(2)} END"
    d = f"CASE WHEN {is_ext} THEN {e(3)} ELSE {c(3)} END"
    h = f"CASE WHEN {is_ext} THEN coalesce(nullif({e(4)}, ''), '00') ELSE {c(4)} END"
    mi = f"CASE WHEN {is_ext} THEN coalesce(nullif({e(5)}, ''), '00') ELSE {c(5)} END"
    s = f"CASE WHEN {is_ext} THEN coalesce(nullif({e(6)}, ''), '00') ELSE {c(6)} END"
    fr = f"CASE WHEN {is_ext} THEN {e(7)} ELSE '' END"
    z = f"CASE WHEN {is_ext} THEN {e(8)} ELSE {c(7)} END"
    zone = f"CASE WHEN ({z}) IN ('', 'Z') THEN '+00:00' ELSE ({z}) END"
    text = (
        f"({y}) || '-' || ({mo}) || '-' || ({d}) || ' ' || ({h}) || ':' || ({mi}) || ':' || ({s})"
        f" || CASE WHEN ({fr}) = '' THEN '' ELSE '.' || ({fr}) END || ({zone})"
    )
    ok = (
        f"({is_ext} OR regexp_full_match({x}, '{cmp_}'))"
        f" AND CAST({y} AS INT) >= 1 AND CAST({h} AS INT) <= 23 AND CAST({mi} AS INT) <= 59"
        f" AND CAST({s} AS INT) <= 59"
        f" AND (({z}) IN ('', 'Z') OR (CAST(substr({z}, 2, 2) AS INT) <= 23"
        f" AND CAST(substr({z}, 5, 2) AS INT) <= 59))"
    )
    return f"(CASE WHEN {x} IS NOT NULL AND {ok} THEN TRY_CAST({text} AS TIMESTAMPTZ) END)"


def relpath_sql(x: str) -> str:
    return f"trim(regexp_replace({x}, '^[^/]+/[^/]+/?', ''), '/')"


def basename_sql(x: str) -> str:
    return f"regexp_extract({x}, '[^/]*$', 0)"


def parent_sql(x: str) -> str:
    return f"(CASE WHEN contains({x}, '/') THEN left({x}, length({x}) - length({basename_sql(x)}) - 1) END)"


def object_key_sql(path: str, name: str) -> str:
    return f"(CASE WHEN {path} = '' THEN {name} ELSE {path} || '/' || {name} END)"


def depth_sql(x: str) -> str:
    return f"(length({x}) - length(replace({x}, '/', '')))"


def mime_sql(x: str) -> str:
    """DuckDB form of the leading-byte MIME detection (hex comparisons)."""
    h = f"hex({x})"

    def at(off: int, sig: str) -> str:
        return f"substr({h}, {2 * off + 1}, {len(sig)}) = '{sig}'"

    return f"""(CASE WHEN {x} IS NULL THEN NULL
      WHEN {at(0, '25504446')} THEN 'application/pdf'
      WHEN {at(0, 'FFD8FF')} THEN 'image/jpeg'
      WHEN {at(0, '89504E470D0A1A0A')} THEN 'image/png'
      WHEN {at(0, '474946383761')} OR {at(0, '474946383961')} THEN 'image/gif'
      WHEN {at(0, '49492A00')} OR {at(0, '4D4D002A')} THEN 'image/tiff'
      WHEN {at(0, '52494646')} AND {at(8, '57454250')} THEN 'image/webp'
      WHEN {at(4, '66747970')} AND {at(8, '68656963')} THEN 'image/heic'
      WHEN {at(4, '66747970')} AND {at(8, '69736F6D')} THEN 'video/mp4'
      WHEN {at(0, '504B0304')} THEN 'application/zip'
      WHEN {at(0, 'D0CF11E0A1B11AE1')} THEN 'application/x-ole-storage'
      ELSE 'application/octet-stream' END)"""


def doc_id_sql(a: str, d: str) -> str:
    h = f"md5('document|' || length({a}) || ':' || {a} || '|' || length({d}) || ':' || {d})"
    return (
        f"(substr({h},1,8) || '-' || substr({h},9,4) || '-3' || substr({h},14,3) || '-8' ||"
        f" substr({h},18,3) || '-' || substr({h},21,12))"
    )


def folder_id_sql(a: str, p: str, g: str) -> str:
    gs = f"CAST({g} AS VARCHAR)"
    h = (
        f"md5('folder|' || length({a}) || ':' || {a} || '|' || length({p}) || ':' || {p}"
        f" || '|' || length({gs}) || ':' || {gs})"
    )
    return (
        f"(substr({h},1,8) || '-' || substr({h},9,4) || '-3' || substr({h},14,3) || '-8' ||"
        f" substr({h},18,3) || '-' || substr({h},21,12))"
    )


LINK_PREFIX_SQL = "'https://files.example.invalid/file/'"
