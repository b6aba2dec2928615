"""Jobs on the log of earlier runs' fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.jobs.common import table
from folio.operators import attempts as ops

_TRIES_SQL = """tries AS (
  SELECT document_id, run_at, any_value(status) AS status, any_value(bytes_received) AS bytes_received
  FROM fetch_attempts GROUP BY document_id, run_at)"""

COPY_ERROR_HISTORY_SQL = f"""
WITH {_TRIES_SQL}
SELECT s.document_id,
       coalesce(list(coalesce(t.status, 0) ORDER BY t.run_at)
                FILTER (t.document_id IS NOT NULL AND t.status IS DISTINCT FROM 200), []) AS statuses,
       count(*) FILTER (t.status IN (429, 500, 502, 503, 504)) AS retryable,
       (SELECT count(DISTINCT run_at) FROM fetch_attempts r WHERE r.run_at >= s.exported_at) AS runs_waited
FROM staged_files s LEFT JOIN tries t ON t.document_id = s.document_id AND t.run_at >= s.exported_at
WHERE NOT s.processed GROUP BY s.document_id, s.exported_at
"""

RUN_HISTORY_SQL = f"""
WITH {_TRIES_SQL},
runs AS (SELECT run_at FROM fetch_attempts UNION SELECT exported_at FROM staged_files),
copies AS (
  SELECT s.exported_at, CASE WHEN s.processed THEN coalesce(min(t.run_at), s.exported_at) END AS copied_at
  FROM staged_files s
  LEFT JOIN tries t ON t.document_id = s.document_id AND t.status = 200 AND t.run_at >= s.exported_at
  GROUP BY s.document_id, s.exported_at, s.processed)
SELECT r.run_at, (SELECT count(*) FROM staged_files s WHERE s.exported_at = r.run_at) AS staged,
       count(t.document_id) AS tried, count(*) FILTER (t.status = 200) AS received,
       count(*) FILTER (t.status = 404) AS gone,
       count(t.document_id) FILTER (t.status IS NULL OR t.status NOT IN (200, 404)) AS failed,
       CAST(coalesce(sum(t.bytes_received), 0) AS BIGINT) AS bytes,
       (SELECT count(*) FROM copies c WHERE c.exported_at <= r.run_at
        AND (c.copied_at IS NULL OR c.copied_at > r.run_at)) AS backlog
FROM runs r LEFT JOIN tries t USING (run_at) GROUP BY r.run_at
"""

TRUNCATED_COPIES_SQL = f"""
WITH {_TRIES_SQL}
SELECT s.document_id, s.size_bytes, t.bytes_received, t.run_at
FROM staged_files s JOIN tries t USING (document_id)
WHERE s.processed AND t.status = 200 AND t.bytes_received <> s.size_bytes
  AND t.run_at = (SELECT max(run_at) FROM tries l WHERE l.document_id = s.document_id AND l.status = 200)
"""


def copy_error_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches and waiting time of each pending file, to spot files that will never copy."""
    return ops.copy_error_history(table(spark, tables_dir, "staged_files"), table(spark, tables_dir, "fetch_attempts"))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each earlier run staged, tried and received, to see whether copying keeps up."""
    return ops.run_history(table(spark, tables_dir, "staged_files"), table(spark, tables_dir, "fetch_attempts"))


def truncated_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copied files that were cut short, or grew, on their last fetch."""
    return ops.truncated_copies(table(spark, tables_dir, "staged_files"), table(spark, tables_dir, "fetch_attempts"))
