"""What earlier runs' fetches tell about the staging queue.

The log can hold a line twice; lines equal in file and run count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Answers after which a later try can succeed.
RETRYABLE = (429, 500, 502, 503, 504)


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.dropDuplicates(["document_id", "run_at"])


def copy_error_history(staged_files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per pending file: the statuses of its failed fetches since it was staged, in order of the
    runs (0 for no answer), how many of them are worth a retry, and the runs it has waited."""
    pending = staged_files.filter("NOT processed").select("document_id", "exported_at")
    failed = distinct_attempts(attempts).filter("status IS NULL OR status <> 200")
    tried = pending.join(failed, "document_id").filter("run_at >= exported_at").groupBy("document_id").agg(
        F.array_sort(F.collect_list(F.struct("run_at", F.coalesce("status", F.lit(0)).alias("status")))).alias("t")
    )
    # Runs waited depend on the staging time alone, of which there is one for each run.
    runs, staged_at = attempts.select("run_at").distinct(), pending.select("exported_at").distinct()
    times = runs.select(F.col("run_at").alias("at"), F.lit(1).alias("run")).unionByName(
        staged_at.select(F.col("exported_at").alias("at"), F.lit(0).alias("run"))
    ).groupBy("at").agg(F.sum("run").alias("run"))
    later = Window.orderBy(F.col("at").desc())
    waited = times.select(F.col("at").alias("exported_at"), F.sum("run").over(later).alias("runs_waited"))
    statuses = F.coalesce(F.col("t.status"), F.array().cast("array<int>"))
    return pending.join(waited, "exported_at").join(tried, "document_id", "left").select(
        "document_id", statuses.alias("statuses"),
        F.size(F.filter(statuses, lambda s: s.isin(*RETRYABLE))).cast("long").alias("retryable"), "runs_waited",
    )


def run_history(staged_files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per run: files staged, tried, received, gone and failed, bytes, and the backlog it left."""
    tries = distinct_attempts(attempts)
    counts = tries.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("tried"), F.count_if(F.col("status") == 200).alias("received"),
        F.count_if(F.col("status") == 404).alias("gone"), F.coalesce(F.sum("bytes_received"), F.lit(0)).alias("bytes"),
    )
    fetched = tries.filter("status = 200").select("document_id", "run_at")
    copied = staged_files.filter("processed").select("document_id", "exported_at").join(fetched, "document_id", "left").groupBy(
        "document_id", "exported_at"
    ).agg(F.coalesce(F.min(F.when(F.col("run_at") >= F.col("exported_at"), F.col("run_at"))), "exported_at").alias("at"))
    # A file joins the backlog in the run that stages it and leaves it in the run that copies it.
    staged = staged_files.groupBy(F.col("exported_at").alias("run_at")).agg(F.count(F.lit(1)).alias("staged"))
    left = copied.groupBy(F.col("at").alias("run_at")).agg(F.count(F.lit(1)).alias("copied"))
    runs = staged.join(left, "run_at", "full").join(counts, "run_at", "full").na.fill(0)
    return runs.select(
        "run_at", "staged", "tried", "received", "gone", (F.col("tried") - F.col("received") - F.col("gone")).alias("failed"),
        "bytes", F.sum(F.col("staged") - F.col("copied")).over(Window.orderBy("run_at")).alias("backlog"),
    )


def truncated_copies(staged_files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Copied files whose last successful fetch received another number of bytes than listed."""
    last = attempts.filter("status = 200").groupBy("document_id").agg(
        F.max(F.struct("run_at", "bytes_received")).alias("last")
    )
    return staged_files.filter("processed").join(last, "document_id").filter("last.bytes_received <> size_bytes").select(
        "document_id", "size_bytes", "last.bytes_received", "last.run_at"
    )
