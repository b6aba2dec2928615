"""Proposals for account roots that do not name their client folder exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.hierarchy import normalized_path
from folio.operators.matching import prefix_pairs


def loose_path(path: Column) -> Column:
    """A path without differences of case, Unicode form, spaces around names, or extra '/'."""
    return F.array_join(F.array_remove(F.split(normalized_path(path), "/", -1), ""), "/")


def dirty_roots(accounts: DataFrame, folder_paths: DataFrame) -> DataFrame:
    """(account_id, root_path, likely_folder) of every account with a dirty root.

    A root is clean if it is a path of `folder_paths` (folder_path) plus '/'. Otherwise it is dirty
    if it starts with '/', lacks the '/' at its end, or is loosely equal to a folder. The likely
    folder is a loosely equal one: the longest that occurs in the root as it is, then the least.
    """
    root = F.col("root_path")
    roots = accounts.filter(root.isNotNull()).select("root_path").distinct()
    folders = folder_paths.select("folder_path").distinct()
    unclean = roots.join(folders.select(F.concat("folder_path", F.lit("/")).alias("root_path")), "root_path", "left_anti")
    occurs = F.when(F.contains(root, F.col("folder_path")), F.length("folder_path")).otherwise(-1)
    likely = (
        unclean.withColumn("loose", loose_path(root))
        .join(folders.withColumn("loose", loose_path(F.col("folder_path"))), "loose", "left")
        .groupBy("root_path").agg(F.min_by("folder_path", F.struct(-occurs, "folder_path")).alias("likely_folder"))
    )
    dirty = root.startswith("/") | ~root.endswith("/") | F.col("likely_folder").isNotNull()
    return accounts.select(F.col("id").alias("account_id"), "root_path").join(likely.filter(dirty), "root_path").select(
        "account_id", "root_path", "likely_folder"
    )


def account_root_repairs(accounts: DataFrame, staged_files: DataFrame, staged_folders: DataFrame) -> DataFrame:
    """`dirty_roots` with the numbers of staged files that each repair would gain and lose.

    Files are counted by folder first and roots are compared once each, so neither a folder with
    very many files nor a root of very many accounts costs more.
    """
    dirty = dirty_roots(accounts, staged_folders)
    repairs = dirty.filter("likely_folder IS NOT NULL").select(
        F.col("root_path").alias("given"), F.concat("likely_folder", F.lit("/")).alias("repaired")
    ).distinct()
    roots = repairs.select("given", F.explode(F.array(
        F.struct(F.lit(0).alias("is_repaired"), F.col("given").alias("root_path")),
        F.struct(F.lit(1).alias("is_repaired"), F.col("repaired").alias("root_path")),
    )).alias("r")).select("given", "r.*")
    files = staged_files.groupBy(F.concat("folder_path", F.lit("/")).alias("path")).agg(F.count("*").alias("files"))
    one_side = prefix_pairs(files, "path", roots).groupBy("given", "path").agg(
        F.min("is_repaired").alias("low"), F.max("is_repaired").alias("high")
    ).filter("low = high")
    changes = one_side.join(files, "path").groupBy(F.col("given").alias("root_path")).agg(
        F.sum(F.when(F.col("low") == 1, F.col("files"))).alias("gained"),
        F.sum(F.when(F.col("low") == 0, F.col("files"))).alias("lost"),
    )
    known = F.col("likely_folder").isNotNull()
    return dirty.join(changes, "root_path", "left").select(
        "account_id", "root_path", "likely_folder",
        F.when(known, F.coalesce("gained", F.lit(0))).alias("files_gained"),
        F.when(known, F.coalesce("lost", F.lit(0))).alias("files_lost"),
    )
