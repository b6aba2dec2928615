"""The listing stream: arrivals in several files, children before parents, restarts.

Staging from a stream must end with the same rows as staging the whole
listing at once, however the rows are split into arriving files, and a
restart on the same checkpoint must take only the files not yet processed.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from folio.operators.staging import walked_files, walked_folders
from folio.operators.tree import walk
from folio.plans.workspace import Workspace
from folio.schemas import TABLES
from folio.sources.tables import empty
from folio.streaming import sync_stream
from folio.streaming.sync_stream import ListingStager, run_listing_stream
from tests.conftest import RUN, UTC, bag

T0 = dt.datetime(2024, 5, 1, tzinfo=UTC)
COLS = [f.name for f in TABLES["source_nodes"].fields]
ARROW = pa.schema([
    ("id", pa.string()), ("parent_id", pa.string()), ("type", pa.string()), ("name", pa.string()),
    ("size", pa.int64()), ("modified_at", pa.string()), ("content_type", pa.string()),
    ("listed_at", pa.timestamp("us", tz="UTC")),
])


def node(i, parent, kind, name, day):
    return (i, parent, kind, name, 10 if kind == "file" else None, "2024-01-02T03:04:05Z", None,
            T0 + dt.timedelta(days=day))


# The first file holds f2, whose folder dB only arrives in the second one, and a
# first capture of f1; the second holds a later capture of f1 under a new name.
FIRST = [node("dA", "root", "folder", "Acme", 0), node("f1", "dA", "file", "a.pdf", 0),
         node("f2", "dB", "file", "b.pdf", 1), node("w1", "dA", "web_link", "link", 1)]
SECOND = [node("dB", "dA", "folder", "Tax", 2), node("f3", "dB", "file", "c.pdf", 2),
          node("f1", "dA", "file", "renamed.pdf", 3), node("f4", "gone", "file", "d.pdf", 3)]


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(COLS, r)) for r in rows], schema=ARROW)
    pq.write_table(table, os.path.join(folder, name))


def _stager(spark, ws):
    return ListingStager(ws, empty(spark, "staged_files"), empty(spark, "staged_folders"),
                         "root", "Clients", clock=lambda _b: RUN)


def test_two_arrivals_and_a_restart_equal_one_batch(spark, tmp_dir):
    listing, ckpt = f"{tmp_dir}/listing", f"{tmp_dir}/checkpoint"
    ws = Workspace(spark, f"{tmp_dir}/state")
    _write(listing, "a.parquet", FIRST)
    after_first = run_listing_stream(spark, listing, _stager(spark, ws), ckpt)
    assert {r.document_id for r in after_first.collect()} == {"f1"}

    _write(listing, "b.parquet", SECOND)
    stager = _stager(spark, ws)
    files = run_listing_stream(spark, listing, stager, ckpt)
    folders = stager.latest("staged_folders")

    whole = walk(spark.createDataFrame(FIRST + SECOND, TABLES["source_nodes"]), "root", "Clients")
    assert bag(files.collect()) == bag(walked_files(whole, RUN).collect())
    assert bag(folders.collect()) == bag(walked_folders(whole, RUN).collect())
    rows = {r.document_id: r for r in files.collect()}
    assert sorted(rows) == ["f1", "f2", "f3"]
    assert rows["f1"].filename == "a.pdf" and rows["f2"].folder_path == "Clients/Acme/Tax"
    # The restart took the second file only: two batches in all.
    assert sorted(os.listdir(f"{tmp_dir}/state/staged_files")) == ["000000000000", "000000000001"]


def test_any_split_equals_one_batch_and_a_small_batch_changes_little(spark, tmp_dir, monkeypatch):
    """Rows arrive in any order: items before their folders, corrections of names and parents late."""
    monkeypatch.setattr(sync_stream, "MERGE_AFTER", 2)
    pick = random.Random(11)
    rows = [node(f"d{i}", pick.choice(["root", "gone", *[f"d{k}" for k in range(i)]]), "folder", f"n{i}", 9) for i in range(25)]
    rows += [node(f"f{i}", f"d{pick.randrange(25)}", "file", f"x{i}", 9) for i in range(60)]
    # Earlier captures of some items under another name, type or parent.
    rows += [node(f"d{i}", pick.choice(["root", "d0", "gone"]), "folder", f"old{i}", i % 5) for i in range(3, 25, 4)]
    rows += [node(f"f{i}", "d1", "file", f"old{i}", 1) for i in range(0, 60, 7)] + [node("d6", "root", "file", "was a file", 2)]
    pick.shuffle(rows)
    stager = _stager(spark, Workspace(spark, f"{tmp_dir}/state"))
    for b in range(4):
        stager(spark.createDataFrame(rows[b::4], TABLES["source_nodes"]), b)
    stager(spark.createDataFrame([node("late", "d0", "file", "late", 9)], TABLES["source_nodes"]), 4)
    assert stager.ws.read("changes/000000000004").count() == 1
    whole = walk(spark.createDataFrame([*rows, node("late", "d0", "file", "late", 9)], TABLES["source_nodes"]), "root", "Clients")
    assert bag(stager.latest().collect()) == bag(walked_files(whole, RUN).collect())
    assert bag(stager.latest("staged_folders").collect()) == bag(walked_folders(whole, RUN).collect())
