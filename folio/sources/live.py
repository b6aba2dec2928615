"""Listing a live folder tree by asking its source folder by folder, from the executors.

A source answers one question: which items lie directly in a folder. It is any function
`children(folder_id)` that yields the items as dicts (id, type, name, size, modified_at,
content_type), a page at a time if the folder is large, and raises if the folder can't be read. Tasks
call it, so it must be picklable and open its connection itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.paths import child_path
from folio.operators.tree import checkpointed, union_all
from folio.schemas import SOURCE_NODES

Children = Callable[[str], Iterable[dict]]

# Items sent back at once, of one folder or of many.
PAGE = 10_000
_FOUND = pa.schema([
    ("parent_id", pa.string()), ("above", pa.string()), ("id", pa.string()), ("type", pa.string()),
    ("name", pa.string()), ("size", pa.int64()), ("modified_at", pa.string()), ("content_type", pa.string()),
    ("error", pa.string()),
])
_FOUND_DDL = (
    "parent_id string, above string, id string, type string, name string, size long, modified_at string, "
    "content_type string, error string"
)


def _ask(children: Children):
    """A row for each item of the given folders (id, path), and one without an id for each folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for folder, path in zip(*(batch.column(c).to_pylist() for c in ("id", "path"))):
                error = None
                try:
                    for item in children(folder):
                        rows.append({**item, "parent_id": folder, "above": path})
                        if len(rows) >= PAGE:
                            yield pa.RecordBatch.from_pylist(rows, _FOUND)
                            rows = []
                except Exception as exc:
                    error = f"{type(exc).__name__}: {exc}"
                rows.append({"parent_id": folder, "error": error})
                if len(rows) >= PAGE:
                    yield pa.RecordBatch.from_pylist(rows, _FOUND)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, _FOUND)

    return run


def list_tree(spark: SparkSession, children: Children, root_id: str, prefix: str,
              parallelism: int | None = None) -> DataFrame:
    """Every file and folder below the root that the source tells of.

    One job per level asks for the items of all its folders, `parallelism` at a time. Returns id,
    parent_id, type, name, size, modified_at, content_type, path and level as in a walk of a listing,
    and `readable` and `error`: whether a folder could be read, and why not (NULL for files). An
    unreadable folder stops nothing but its own branch; one that fails halfway keeps what it told.
    An item that moves meanwhile can be told of twice: where it was found first counts.
    """
    tasks = parallelism or spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([(root_id, prefix)], "id string, path string")
    asked, levels, answers, level = frontier.select("id"), [], [], 0
    while level == 0 or not frontier.isEmpty():
        level += 1
        told = checkpointed(frontier.repartition(tasks, "id").mapInArrow(_ask(children), _FOUND_DDL))
        answers.append(told.filter("id IS NULL").select(F.col("parent_id").alias("id"), "error"))
        is_folder = F.col("type") == "folder"
        path = F.when(is_folder, child_path(F.col("above"), F.col("name"))).otherwise(F.col("above"))
        items = told.filter("id IS NOT NULL AND type IN ('file', 'folder')").select(
            "id", "parent_id", "type", "name", "size", "modified_at", "content_type",
            path.alias("path"), F.lit(level).alias("level"),
        )
        levels.append(items)
        # A folder is asked once, so a source that moves folders into each other ends the walk too.
        frontier = checkpointed(items.filter(is_folder).groupBy("id").agg(
            F.min_by("path", F.struct("parent_id", "path")).alias("path")
        ).join(asked, "id", "left_anti"))
        asked = asked.unionByName(frontier.select("id"))
    columns = levels[0].columns
    rest = [c for c in columns if c not in ("id", "level", "parent_id", "path")]
    first = union_all(levels).groupBy("id").agg(F.min(F.struct("level", "parent_id", "path", *rest)).alias("i"))
    items = first.select("id", *[f"i.{c}" for c in columns if c != "id"])
    read = union_all(answers).withColumn("readable", F.col("error").isNull())
    folders = items.filter("type = 'folder'").join(read, "id", "left")
    files = items.filter("type = 'file'").withColumns({
        "error": F.lit(None).cast("string"), "readable": F.lit(None).cast("boolean")
    })
    return folders.unionByName(files)


def as_listing(items: DataFrame, listed_at: dt.datetime) -> DataFrame:
    """The items of a live tree as listing rows, for a sync run to start from."""
    return items.withColumn("listed_at", F.lit(listed_at).cast("timestamp")).select(*SOURCE_NODES.names)


class FileSystemFolders:
    """The folders of a file system (any URI pyarrow can open) as a source; ids are paths below it."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, folder_id: str) -> Iterator[dict]:
        fs, base = pafs.FileSystem.from_uri(self.root)
        for info in fs.get_file_info(pafs.FileSelector(f"{base}/{folder_id}".rstrip("/"))):
            if info.type in (pafs.FileType.File, pafs.FileType.Directory):
                is_file = info.type == pafs.FileType.File
                yield {
                    "id": f"{folder_id}/{info.base_name}".lstrip("/"), "name": info.base_name,
                    "type": "file" if is_file else "folder", "size": info.size if is_file else None,
                    "modified_at": info.mtime.isoformat() if info.mtime else None, "content_type": None,
                }
