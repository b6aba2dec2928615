"""The folder tree held as an adjacency list: walk, closure, rollups, orphans.

The walk uses pointer doubling. Every folder starts pointing at its parent
with the partial path between them; each round, a folder whose pointer
reaches an already-resolved folder takes that folder's path, and every other
folder jumps its pointer to its target's target, concatenating the partial
paths. Depth d is resolved in about log2(d) rounds, each one equi-join over
the folders, so a deep chain costs a handful of jobs, not one per level.
Folders that can never resolve either lose their pointer (a missing parent)
or circle forever (a cycle); a round that makes no progress means only
cycles are left, so no depth cap is needed.

Each resolved item also carries the ids of its ancestors, so the closure and
subtree rollups are a single explode and aggregation, with no further loop.
Every round is checkpointed to the shared checkpoint folder, cutting lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.paths import child_path
from folio.operators.bitmaps import likely_matches
from folio.operators.listing import first_rows
from folio.session import checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpointed_counting(df: DataFrame, **counts: F.Column) -> tuple[DataFrame, dict]:
    """Checkpoint `df`, then count the rows meeting each condition with one aggregate over
    the checkpointed data."""
    out = checkpointed(df)
    row = out.agg(*[F.count_if(c).alias(k) for k, c in counts.items()]).collect()[0]
    return out, row.asDict()


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Walk:
    """Result of walking a listing from a root.

    items: every reached file and folder (id, parent_id, type, name, size,
      modified_at, content_type, path, level, chain); a folder's path is its
      own, a file's that of its folder; chain lists the reached folders above
      the item, top first (the root excluded).
    folders: reached folders (id, parent_id, name, path, level, chain).
    nodes: the listing reduced to one row per id (earliest capture).
    unstaged: the reached files that were not staged yet, if the walk was told which are.
    """

    items: DataFrame
    folders: DataFrame
    nodes: DataFrame
    root_id: str
    prefix: str
    unstaged: DataFrame | None = None


def _empty_ids() -> F.Column:
    return F.array().cast("array<string>")


def walk(nodes: DataFrame, root_id: str, prefix: str, dedupe: bool = True,
         anchors: DataFrame | None = None, chains: bool = True, staged: DataFrame | None = None) -> Walk:
    """Every file and folder below `root_id`, each with its materialized path and level.

    `anchors` (id, path) are folders outside `nodes` whose paths are known. Items below them are
    reached too; their levels and chains start there. Without `chains`, those stay empty.

    `staged` (id) are files that are staged already. They are marked while the listing lies ordered
    by id, so that finding the new ones needs no further shuffle of all files.

    Folder paths are `prefix`, '/', and the names from the top level down
    (names alone for an empty prefix). Only type 'folder' links the tree;
    web links, orphans, cycles and everything below them are dropped.
    """
    spark: SparkSession = nodes.sparkSession
    is_folder = (F.col("type") == "folder") & (F.col("id") != root_id)
    listed = first_rows(nodes) if dedupe else nodes
    if staged is not None:
        listed = listed.join(staged.distinct().withColumn("_staged", F.lit(True)), "id", "left")
    first, c = checkpointed_counting(listed, folders=is_folder)

    def above(*ids: str | F.Column) -> F.Column:
        return F.array(*ids) if chains else _empty_ids()

    folders = first.filter(is_folder).select("id", "parent_id", "name")
    tops = spark.createDataFrame([(root_id, prefix)], "id string, path string")
    if anchors is not None:
        tops = tops.unionByName(anchors.select("id", "path"))
    done = [tops.select(
        "id", F.lit(None).cast("string").alias("parent_id"), F.lit(None).cast("string").alias("name"),
        "path", F.lit(0).alias("level"), _empty_ids().alias("chain"), F.lit(True).alias("is_root"),
    )]
    pending = folders.select(
        "id", "parent_id", "name", F.col("parent_id").alias("anc"), F.col("name").alias("seg"),
        F.lit(1).alias("hops"), _empty_ids().alias("ids"),
    )
    n_pending = n_folders = c["folders"]
    while n_pending:
        # Lookup of every folder's current state, resolved or not, by id.
        look = union_all(done).select(
            F.col("id").alias("anc"), F.lit(True).alias("_r"), F.col("path").alias("_path"),
            F.col("level").alias("_level"), F.col("chain").alias("_chain"),
            F.col("is_root").alias("_is_root"),
            F.lit(None).cast("string").alias("_anc"), F.lit(None).cast("string").alias("_seg"),
            F.lit(None).cast("int").alias("_hops"), F.lit(None).cast("array<string>").alias("_ids"),
        ).unionByName(
            pending.select(
                F.col("id").alias("anc"), F.lit(False).alias("_r"),
                F.lit(None).cast("string").alias("_path"), F.lit(None).cast("int").alias("_level"),
                F.lit(None).cast("array<string>").alias("_chain"), F.lit(False).alias("_is_root"),
                F.col("anc").alias("_anc"), F.col("seg").alias("_seg"),
                F.col("hops").alias("_hops"), F.col("ids").alias("_ids"),
            )
        )
        if 2 * n_pending < n_folders:  # most folders are nobody's pointer any more
            look = likely_matches(look, pending, ["anc"])
        stepped, c = checkpointed_counting(pending.join(look, "anc"), pending=~F.col("_r"))
        newly = stepped.filter("_r").select(
            "id", "parent_id", "name",
            child_path(F.col("_path"), F.col("seg")).alias("path"),
            (F.col("_level") + F.col("hops")).alias("level"),
            F.concat(
                F.col("_chain"), F.when(F.col("_is_root"), _empty_ids()).otherwise(above("anc")),
                F.col("ids"),
            ).alias("chain"),
            F.lit(False).alias("is_root"),
        )
        nxt = stepped.filter(~F.col("_r")).select(
            "id", "parent_id", "name",
            F.col("_anc").alias("anc"),
            F.concat_ws("/", F.col("_seg"), F.col("seg")).alias("seg"),
            (F.col("_hops") + F.col("hops")).alias("hops"),
            F.concat(F.col("_ids"), above("anc"), F.col("ids")).alias("ids"),
        )
        done.append(newly)
        n_next = c["pending"]
        if n_next == n_pending:
            break  # nothing resolved or dropped: only cycles remain
        pending, n_pending = nxt, n_next

    reached_state = union_all(done[1:]) if len(done) > 1 else done[0].limit(0)
    reached = checkpointed(reached_state.select("id", "parent_id", "name", "path", "level", "chain"))
    parents = reached.select(
        F.col("id").alias("parent_id"), F.col("path").alias("_pp"), F.col("level").alias("_pl"),
        F.concat(F.col("chain"), above("id")).alias("_pc"),
    ).unionByName(tops.select(
        F.col("id").alias("parent_id"), F.col("path").alias("_pp"), F.lit(0).alias("_pl"), _empty_ids().alias("_pc")
    ))

    def reached_files(listed: DataFrame) -> DataFrame:
        return listed.filter(F.col("type") == "file").join(parents, "parent_id").select(
            "id", "parent_id", "type", "name", "size", "modified_at", "content_type",
            F.col("_pp").alias("path"), (F.col("_pl") + 1).alias("level"), F.col("_pc").alias("chain"),
        )

    folder_items = reached.select(
        "id", "parent_id", F.lit("folder").alias("type"), "name",
        F.lit(None).cast("long").alias("size"), F.lit(None).cast("string").alias("modified_at"),
        F.lit(None).cast("string").alias("content_type"), "path", "level", "chain",
    )
    items = folder_items.unionByName(reached_files(first))
    unstaged = None if staged is None else reached_files(first.filter("_staged IS NULL"))
    return Walk(items=items, folders=reached, nodes=first.drop("_staged"), root_id=root_id, prefix=prefix, unstaged=unstaged)


def files_seen(w: Walk) -> int:
    """Files the walk reached, counted per parent folder first (a map-side aggregate),
    so counting needs no second join of every file with its folder."""
    direct = w.nodes.filter(F.col("type") == "file").groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    parents = w.folders.select(F.col("id").alias("parent_id")).unionByName(
        w.nodes.sparkSession.createDataFrame([(w.root_id,)], "parent_id string")
    )
    row = direct.join(parents, "parent_id").agg(F.sum("n").alias("n")).collect()[0]
    return int(row.n or 0)


def ancestry(w: Walk) -> DataFrame:
    """Each reached item paired with every reached folder above it, and the distance."""
    return w.items.select(
        "id", F.posexplode("chain").alias("pos", "ancestor_id"), F.size("chain").alias("_n")
    ).select("id", "ancestor_id", (F.col("_n") - F.col("pos")).cast("int").alias("distance"))


def subtree_totals(w: Walk) -> DataFrame:
    """Per reached folder: files and bytes anywhere below it, and folders strictly below it.

    Files are first reduced to per-folder counts (map-side partial
    aggregation absorbs a folder holding a large share of all files); only
    those per-folder rows are spread over each folder's ancestors.
    """
    direct = (
        w.items.filter(F.col("type") == "file")
        .groupBy(F.col("parent_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("b"))
    )
    per_folder = w.folders.select("id", "chain").join(direct, "id", "left")
    spread = per_folder.select(
        F.explode(F.concat("chain", F.array("id"))).alias("folder_id"),
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("b", F.lit(0)).alias("b"),
        F.lit(1).alias("f"),
    )
    return spread.groupBy("folder_id").agg(
        F.sum("n").cast("long").alias("files"),
        F.sum("b").cast("long").alias("bytes"),
        (F.sum("f") - 1).cast("long").alias("folders"),
    )


def orphans(w: Walk) -> DataFrame:
    """Listed ids (any type) that the root cannot reach, with the first reason that applies.

    Reasons: 'missing_parent' (the parent is neither the root nor listed),
    'cycle' (the parent chain loops), 'under_non_folder' (the chain passes an
    item that is not a folder), 'below_orphan' (an ancestor's parent is
    missing). An item is reachable when its parent is the root or a reached
    folder, so one anti join isolates the unreachable ids. Pointer doubling
    over that small set then finds where each chain leaves it, noting whether
    a non-folder was passed; pointers that never leave it are cycles.
    """
    spark = w.nodes.sparkSession
    anchors = w.folders.select(F.col("id").alias("parent_id")).unionByName(
        spark.createDataFrame([(w.root_id,)], "parent_id string")
    )
    lost = checkpointed(
        w.nodes.select("id", "type", "name", "parent_id").join(anchors, "parent_id", "left_anti")
    )
    state = lost.select(
        "id", F.col("type").alias("t"), F.col("parent_id").alias("anc"),
        F.lit(False).alias("nf"), F.lit(True).alias("own"),
    )
    moving_before = None
    while True:
        look = state.select(
            F.col("id").alias("anc"), F.col("anc").alias("_ganc"), F.col("nf").alias("_gnf"),
            F.col("t").alias("_gt"),
        )
        stepped = state.join(look, "anc", "left")
        jump = F.col("_ganc").isNotNull()
        state, c = checkpointed_counting(
            stepped.select(
                "id", "t",
                F.when(jump, F.col("_ganc")).otherwise(F.col("anc")).alias("anc"),
                F.when(jump, F.col("nf") | F.col("_gnf") | (F.col("_gt") != "folder"))
                .otherwise(F.col("nf")).alias("nf"),
                (F.col("own") & ~jump).alias("own"),
                jump.alias("_moved"),
            ),
            moved=F.col("_moved"),
        )
        state = state.drop("_moved")
        moving = c["moved"]
        if moving == 0 or moving == moving_before:
            break
        moving_before = moving
    lost_ids = lost.select(F.col("id").alias("anc"), F.lit(True).alias("_in_lost"))
    listed = w.nodes.select(F.col("id").alias("anc"), F.lit(True).alias("_listed"))
    final = state.join(lost_ids, "anc", "left").join(listed, "anc", "left")
    reason = (
        F.when(F.col("_in_lost").isNotNull(), F.lit("cycle"))
        .when(F.col("_listed").isNotNull(), F.lit("under_non_folder"))
        .when(F.col("own"), F.lit("missing_parent"))
        .when(F.col("nf"), F.lit("under_non_folder"))
        .otherwise(F.lit("below_orphan"))
    )
    return lost.join(final.select("id", reason.alias("reason")), "id").select(
        "id", "type", "name", "parent_id", "reason"
    )
