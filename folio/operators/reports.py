"""Reports over the staging queues and the listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.timestamps import parse_timestamp
from folio.operators.listing import first_rows
from folio.operators.tree import Walk


def size_quantiles_by_mime(staged_files: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per detected type: exact count and approximate p50, p90, p99 of size_bytes.

    percentile_approx keeps a bounded sketch per group and merges sketches
    map-side, so a type holding most files costs no more than any other.
    """
    done = staged_files.filter(F.col("processed") & F.col("size_bytes").isNotNull())
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy)
    return done.groupBy("content_type").agg(F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "content_type", "files",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def mime_claim_mismatch(staged_files: DataFrame, nodes: DataFrame) -> DataFrame:
    """Copied files whose type claimed by the source (earliest capture) differs from the detected one."""
    claims = first_rows(nodes).select(
        F.col("id").alias("document_id"), F.col("content_type").alias("claimed")
    )
    done = staged_files.filter(F.col("processed")).select("document_id", "content_type")
    norm = F.lower(F.trim(F.col("claimed")))
    return done.join(claims, "document_id").filter(
        F.col("claimed").isNotNull() & (F.trim(F.col("claimed")) != "")
        & ~norm.eqNullSafe(F.col("content_type"))
    ).select("document_id", "claimed", F.col("content_type").alias("detected"))


def files_older_than_cursor(w: Walk, staged_files: DataFrame, cursor) -> DataFrame:
    """Reached, unstaged files modified before the stored sync time (a Python datetime or None)."""
    spark = staged_files.sparkSession
    if cursor is None:
        return spark.createDataFrame(
            [], "id string, name string, modified_at timestamp, cursor timestamp"
        )
    files = w.items.filter(F.col("type") == "file").select(
        "id", "name", parse_timestamp(F.col("modified_at")).alias("modified_at")
    )
    c = F.lit(cursor).cast("timestamp")
    return files.join(
        staged_files.select(F.col("document_id").alias("id")), "id", "left_anti"
    ).filter(F.col("modified_at") < c).select("id", "name", "modified_at", c.alias("cursor"))
