"""Listing a live tree folder by folder: real folders, unreadable ones, and a source that changes meanwhile."""

from __future__ import annotations

import os

import pyarrow as pa

from folio.config import SyncConfig
from folio.operators.tree import walk
from folio.plans.sync import run_sync
from folio.sources.live import FileSystemFolders, _ask, as_listing, list_tree
from folio.sources.tables import empty
from tests.conftest import RUN


class SomeUnreadable(FileSystemFolders):
    def __call__(self, folder_id):
        if folder_id.endswith("closed"):
            raise PermissionError(folder_id)
        return super().__call__(folder_id)


def test_real_folders_and_an_unreadable_one(spark, tmp_dir):
    for path in ["A/2021/Tax", "A/closed/deep", "B c", "é"]:
        os.makedirs(f"{tmp_dir}/{path}")
    for path in ["top.txt", "A/one.pdf", "A/2021/Tax/two.pdf", "A/closed/hidden.txt", "é/.x"]:
        with open(f"{tmp_dir}/{path}", "w") as f:
            f.write("text")
    items = list_tree(spark, SomeUnreadable(f"file://{tmp_dir}"), "", "Clients")
    got = {r.id: (r.type, r.path, r.level, r.readable, r.size) for r in items.collect()}
    assert got == {
        "A": ("folder", "Clients/A", 1, True, None), "A/2021": ("folder", "Clients/A/2021", 2, True, None),
        "A/2021/Tax": ("folder", "Clients/A/2021/Tax", 3, True, None), "A/closed": ("folder", "Clients/A/closed", 2, False, None),
        "B c": ("folder", "Clients/B c", 1, True, None), "é": ("folder", "Clients/é", 1, True, None),
        "top.txt": ("file", "Clients", 1, None, 4), "A/one.pdf": ("file", "Clients/A", 2, None, 4),
        "A/2021/Tax/two.pdf": ("file", "Clients/A/2021/Tax", 4, None, 4), "é/.x": ("file", "Clients/é", 2, None, 4),
    }
    assert "PermissionError" in items.filter("id = 'A/closed'").first().error
    # The listing made from it walks to the same items, and a sync run can start from it.
    listing = as_listing(items, RUN)
    assert {(r.id, r.path) for r in walk(listing, "", "Clients").items.collect()} == {(i, v[1]) for i, v in got.items()}
    given = {n: empty(spark, n) for n in ("source_blobs", "accounts", "catalog_documents", "catalog_folders")}
    done = run_sync(spark, tmp_dir, SyncConfig(root_id="", run_ts=RUN), given={**given, "source_nodes": listing})
    assert done.tables["staged_files"].count() == 4 and done.tables["staged_folders"].count() == 6


def moving(folder_id):
    """A made-up source in which x moves from a to b while it is read, and b into x."""
    def item(i, kind="folder"):
        return {"id": i, "type": kind, "name": i.upper()}

    yield from {
        "r": [item("a"), item("b"), item("w", "web_link")], "a": [item("x"), item("f", "file")],
        "b": [item("c")], "c": [item("x"), item("f", "file")], "x": [item("b"), item("g", "file")],
    }.get(folder_id, [])
    if folder_id == "x":
        raise ConnectionError("the source hung up")


def test_a_source_that_changes_while_it_is_read(spark):
    got = {r.id: (r.path, r.readable) for r in list_tree(spark, moving, "r", "").collect()}
    assert got == {
        "a": ("A", True), "b": ("B", True), "c": ("B/C", True), "x": ("A/X", False), "f": ("A", None), "g": ("A/X", None),
    }


def test_answers_of_many_folders_are_sent_together():
    asked = pa.RecordBatch.from_pydict({"id": [str(n) for n in range(5_000)], "path": ["Clients"] * 5_000})
    sent = list(_ask(lambda folder: [{"id": f"{folder}/x", "type": "file", "name": "x"}])(iter([asked])))
    assert len(sent) == 2 and sum(batch.num_rows for batch in sent) == 10_000
    assert sum(batch.column("id").null_count for batch in sent) == 5_000
