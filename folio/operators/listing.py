"""Operators over raw listing captures.

A listing holds one row per item per capture. Repeated pages give identical
rows; renames, moves and edits give new rows with the same id. The earliest
capture of an id is its version of record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRS = ["parent_id", "type", "name", "size", "modified_at", "content_type"]


def first_rows(nodes: DataFrame) -> DataFrame:
    """One row per id: its earliest capture by listed_at.

    Rows equal in (id, listed_at) are copies, so the pick among them is free.
    The row_number = 1 filter lets Spark cut each id's group map-side before
    the shuffle.
    """
    w = Window.partitionBy("id").orderBy(F.col("listed_at").asc_nulls_last())
    return nodes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest_rows(nodes: DataFrame) -> DataFrame:
    """One row per id: its latest capture by listed_at."""
    w = Window.partitionBy("id").orderBy(F.col("listed_at").desc_nulls_last())
    return nodes.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def listing_drift(nodes: DataFrame) -> DataFrame:
    """Ids whose latest capture differs from the earliest in name, parent, size or modified time."""
    version = F.struct(*[F.col(c) for c in ATTRS])
    g = nodes.groupBy("id").agg(
        F.min_by(version, "listed_at").alias("f"), F.max_by(version, "listed_at").alias("l")
    )
    renamed = ~F.col("f.name").eqNullSafe(F.col("l.name"))
    moved = ~F.col("f.parent_id").eqNullSafe(F.col("l.parent_id"))
    edited = ~F.col("f.size").eqNullSafe(F.col("l.size")) | ~F.col("f.modified_at").eqNullSafe(
        F.col("l.modified_at")
    )
    return g.filter(renamed | moved | edited).select(
        "id",
        F.col("f.type").alias("type"),
        F.col("f.name").alias("first_name"),
        F.col("l.name").alias("last_name"),
        F.col("f.parent_id").alias("first_parent_id"),
        F.col("l.parent_id").alias("last_parent_id"),
        renamed.alias("renamed"),
        moved.alias("moved"),
        edited.alias("edited"),
    )


def repeated_rows(nodes: DataFrame) -> DataFrame:
    """Groups of two or more identical capture rows, with their multiplicity."""
    return (
        nodes.groupBy(*nodes.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter("copies >= 2")
        .select("id", "listed_at", "copies")
    )
