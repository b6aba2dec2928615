"""Key-ordered pages and global positions.

A page is the N smallest keys after a cursor: a filter, a sort and a limit,
which Spark plans as a distributed top-k. Global 1-based positions use a
sort followed by per-partition offsets, so no window runs over one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.paths import path_depth
from folio.operators.tree import checkpointed


def next_page(staged_files: DataFrame, after: str = "", size: int = 20) -> DataFrame:
    """The `size` pending files with the smallest document_id greater than `after`."""
    return (
        staged_files.filter(~F.col("processed") & (F.col("document_id") > F.lit(after)))
        .select("document_id", "filename", "folder_path", "content_type")
        .orderBy("document_id")
        .limit(size)
    )


def page_summary(staged_folders: DataFrame, after: str = "", size: int = 500) -> DataFrame:
    """One row: the page's folder ids in ascending order and the largest; both NULL when empty."""
    page = (
        staged_folders.filter(F.col("folder_id") > F.lit(after))
        .select("folder_id").orderBy("folder_id").limit(size)
    )
    agg = page.agg(
        F.sort_array(F.collect_list("folder_id")).alias("ids"), F.max("folder_id").alias("last_id")
    )
    return agg.select(
        F.when(F.size("ids") > 0, F.col("ids")).alias("ids"), "last_id"
    )


def with_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add consecutive 1-based positions in `order`, computed without a single-partition window.

    The rows are range-partitioned and sorted once and checkpointed, so
    partition ids are stable; each partition's row count gives its offset
    (one small row per partition), which is broadcast back.
    """
    ordered = checkpointed(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return ordered.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid").withColumn(
        name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long")
    ).drop("_pid", "_mid", "_off", "_first")


def folder_creation_order(staged_folders: DataFrame) -> DataFrame:
    p = staged_folders.filter(~F.col("processed")).select(
        "folder_id", "folder_path", path_depth(F.col("folder_path")).alias("depth")
    )
    return with_position(p, ["depth", "folder_id"]).select(
        "folder_id", "folder_path", "depth", "position"
    )
