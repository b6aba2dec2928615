"""A small hand-made tree run end to end, and one case per notable rule of the sync.

Tree under 'Clients' (root id 'root'):
  Acme/ (Tax/ (2024/), Empty/), Beta/ (Tax/), Acme Corp/
Files: f1 Acme/Tax/2024/return.pdf (PDF), f2 Acme/logo.png (PNG), f3 Acme/Tax/notes.pdf
(plain text), f4 Beta/Tax/scan.jpg (JPEG), f5 Acme Corp/other.pdf (PDF), f6 Acme/Tax/gone.pdf
(source 404), f7 Acme/Tax/flaky.pdf (source 503), f8 top.pdf at the top (PDF),
f9 Acme/Tax/_empty (0 bytes), w1 Acme/Tax/link (a web link).
Accounts: A 'Clients/Acme/' g1, B 'Clients/Beta/' no group, N no root g3.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from folio.config import SyncConfig
from folio.plans.sync import SyncStopped, run_sync
from tests.conftest import RUN, UTC, write_tables

PDF, PNG, JPG = b"%PDF-1.7\n", b"\x89PNG\r\n\x1a\n", b"\xff\xd8\xff\xe0"
T0 = dt.datetime(2024, 5, 1, tzinfo=UTC)


def node(i, parent, kind, name, size=None, listed=T0):
    return (i, parent, kind, name, size, "2024-01-02T03:04:05Z", None, listed)


def golden_nodes():
    return [
        node("dA", "root", "folder", "Acme"), node("dAT", "dA", "folder", "Tax"),
        node("dAT24", "dAT", "folder", "2024"), node("dAE", "dA", "folder", "Empty"),
        node("dB", "root", "folder", "Beta"), node("dBT", "dB", "folder", "Tax"),
        node("dAC", "root", "folder", "Acme Corp"),
        node("f1", "dAT24", "file", "return.pdf", 10), node("f2", "dA", "file", "logo.png", 10),
        node("f3", "dAT", "file", "notes.pdf", 10), node("f4", "dBT", "file", "scan.jpg", 10),
        node("f5", "dAC", "file", "other.pdf", 10), node("f6", "dAT", "file", "gone.pdf", 10),
        node("f7", "dAT", "file", "flaky.pdf", 10), node("f8", "root", "file", "top.pdf", 10),
        node("f9", "dAT", "file", "_empty", 0), node("w1", "dAT", "web_link", "link"),
    ]


def golden_blobs():
    return [
        ("f1", 200, bytearray(PDF)), ("f2", 200, bytearray(PNG)), ("f3", 200, bytearray(b"hello")),
        ("f4", 200, bytearray(JPG)), ("f5", 200, bytearray(PDF)), ("f6", 404, None),
        ("f7", 503, None), ("f8", 200, bytearray(PDF)), ("f9", 200, bytearray(b"")),
    ]


ACCOUNTS = [("A", "Clients/Acme/", "g1"), ("B", "Clients/Beta/", None), ("N", None, "g3")]


def make(spark, where, nodes=None, blobs=None, accounts=None, extra=None):
    rows = {
        "source_nodes": nodes or golden_nodes(),
        "source_blobs": blobs or golden_blobs(),
        "accounts": accounts or ACCOUNTS,
        "catalog_documents": [],
        "catalog_folders": [],
    }
    rows.update(extra or {})
    return write_tables(spark, where, rows)


CFG = SyncConfig(root_id="root", prefix="Clients", run_ts=RUN)


def docs_by_file(result):
    d = result.tables["catalog_documents"]
    f = result.tables["catalog_folders"].select(F.col("id").alias("folder_id"),
                                                F.col("path").alias("folder"))
    rows = d.join(f, "folder_id", "left").select(
        "document_id", "account_id", "folder", "match_group_id",
        F.col("enqueued_at").isNotNull().alias("queued"), "original_file_type",
    ).collect()
    return {(r.document_id, r.account_id): r for r in rows}


@pytest.fixture()
def first_run(spark, tmp_dir):
    loc = make(spark, f"{tmp_dir}/tables")
    return loc, run_sync(spark, loc, CFG)


def test_golden_documents(first_run):
    _, r = first_run
    got = docs_by_file(r)
    assert sorted(got) == [("f1", "A"), ("f2", "A"), ("f3", "A"), ("f4", "B"), ("f9", "A")]
    assert got[("f1", "A")].folder == "Tax/2024" and got[("f1", "A")].queued
    assert got[("f2", "A")].folder is None and got[("f2", "A")].queued
    assert got[("f3", "A")].folder == "Tax" and not got[("f3", "A")].queued
    assert got[("f3", "A")].original_file_type == "application/octet-stream"
    assert got[("f4", "B")].folder == "Tax" and got[("f4", "B")].match_group_id is None
    assert got[("f9", "A")].folder == "Tax" and not got[("f9", "A")].queued
    assert {got[k].match_group_id for k in got if k[1] == "A"} == {"g1"}


def test_golden_staging_and_folders(first_run):
    _, r = first_run
    st = {x.document_id: x for x in r.tables["staged_files"].collect()}
    assert "f6" not in st and "w1" not in st
    assert st["f7"].processed is False
    assert st["f1"].content_type == "application/pdf" and st["f9"].content_type == "application/octet-stream"
    assert st["f8"].folder_path == "Clients" and st["f1"].folder_path == "Clients/Acme/Tax/2024"
    cf = {(x.account_id, x.path): x for x in r.tables["catalog_folders"].collect()}
    assert sorted(cf) == [("A", "Empty"), ("A", "Tax"), ("A", "Tax/2024"), ("B", "Tax")]
    assert cf[("A", "Tax/2024")].parent_id == cf[("A", "Tax")].id
    assert [k for k, v in cf.items() if v.parent_id] == [("A", "Tax/2024")]
    sf = r.tables["staged_folders"]
    assert sf.filter(~F.col("processed")).count() == 0 and sf.count() == 7
    state = {x.key: x.value for x in r.tables["sync_state"].collect()}
    assert state["last_sync_completed_at"] == "2024-06-01T00:00:00+00:00"


def test_golden_metrics(first_run):
    _, r = first_run
    m = {x.metric: x.value for x in r.metrics.collect()}
    assert m["files_seen"] == 9 and m["folders_seen"] == 7
    assert m["files_copied"] == 7 and m["file_errors"] == 2
    assert m["documents_inserted"] == 5 and m["links_wired"] == 1
    assert m["documents_assigned"] == 4 and m["documents_unresolved"] == 0
    assert m["documents_enqueued"] == 3 and m["groups_changed"] == 4


def test_second_run_changes_no_catalog_row(spark, first_run):
    loc, r = first_run
    again = run_sync(spark, loc, CFG, given=r.tables)
    for t in ("catalog_documents", "catalog_folders"):
        a, b = r.tables[t], again.tables[t]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    m = {x.metric: x.value for x in again.metrics.collect()}
    assert m["groups_matched"] == 1 and m["groups_changed"] == 0  # f4: account B has no group


def test_rename_after_copy_is_not_seen(spark, first_run):
    loc, r = first_run
    nodes = r.workspace.spark.createDataFrame(
        [node("f1", "dAT24", "file", "renamed.pdf", 10, T0 + dt.timedelta(days=3))],
        "id string, parent_id string, type string, name string, size bigint, "
        "modified_at string, content_type string, listed_at timestamp",
    ).unionByName(spark.read.parquet(f"{loc}/source_nodes.parquet"))
    again = run_sync(spark, loc, CFG, given={**r.tables, "source_nodes": nodes})
    row = again.tables["staged_files"].filter("document_id = 'f1'").first()
    assert row.filename == "return.pdf"


def test_root_without_slash_captures_sibling(spark, tmp_dir):
    loc = make(spark, tmp_dir, accounts=[("A", "Clients/Acme", "g1"), ("B", "Clients/Beta/", None)])
    got = docs_by_file(run_sync(spark, loc, CFG))
    assert ("f5", "A") in got and got[("f5", "A")].folder is None


def test_nested_roots_give_one_document_per_account(spark, tmp_dir):
    loc = make(spark, tmp_dir, accounts=ACCOUNTS + [("C", "Clients/Acme/Tax/", None)])
    got = docs_by_file(run_sync(spark, loc, CFG))
    for f in ("f1", "f3", "f9"):
        assert (f, "A") in got and (f, "C") in got
    assert got[("f3", "C")].folder is None and got[("f9", "C")].folder is None
    assert got[("f1", "C")].folder == "Tax/2024"


def test_deleted_document_blocks_registration(spark, tmp_dir):
    deleted = [("old", "f1", "return.pdf", None, None, None, "GCS", "A", "application/pdf", "New",
                None, None, None, None, T0)]
    loc = make(spark, tmp_dir, extra={"catalog_documents": deleted})
    r = run_sync(spark, loc, CFG)
    rows = r.tables["catalog_documents"].filter("document_id = 'f1'").collect()
    assert [x.id for x in rows] == ["old"]


def test_soft_deleted_folder_is_recreated_with_new_id(spark, first_run):
    loc, r = first_run
    cf = r.tables["catalog_folders"]
    old = cf.filter("account_id = 'A' AND path = 'Tax'").first().id
    deleted = cf.withColumn(
        "deleted_at", F.when(F.col("id") == old, F.lit(T0).cast("timestamp")).otherwise(F.col("deleted_at"))
    )
    again = run_sync(spark, loc, CFG, given={**r.tables, "catalog_folders": deleted})
    rows = again.tables["catalog_folders"].filter("account_id = 'A' AND path = 'Tax'").collect()
    live = [x for x in rows if x.deleted_at is None]
    assert len(rows) == 2 and len(live) == 1 and live[0].id != old
    f3 = again.tables["catalog_documents"].filter("document_id = 'f3'").first()
    assert f3.folder_id == old


def test_renamed_folder_leaves_document_unresolved(spark, first_run):
    loc, r = first_run
    extra = spark.createDataFrame(
        [node("dAT", "dA", "folder", "Taxes", None, T0 - dt.timedelta(days=1)),
         node("f10", "dAT", "file", "new.pdf", 10, T0)],
        "id string, parent_id string, type string, name string, size bigint, "
        "modified_at string, content_type string, listed_at timestamp",
    )
    nodes = spark.read.parquet(f"{loc}/source_nodes.parquet").filter("id <> 'dAT'").unionByName(extra)
    blobs = spark.read.parquet(f"{loc}/source_blobs.parquet").unionByName(
        spark.createDataFrame([("f10", 200, bytearray(PDF))], "document_id string, status int, content binary")
    )
    # The folder keeps its staged (old) path, so the new file's folder has no catalog row.
    again = run_sync(spark, loc, CFG, given={**r.tables, "source_nodes": nodes, "source_blobs": blobs})
    unresolved = again.outputs["assignments"].filter(F.col("folder_id").isNull())
    assert "f10" in {x.document_id for x in unresolved.collect()}


def test_failed_copy_is_retried_next_run(spark, first_run):
    loc, r = first_run
    blobs = spark.read.parquet(f"{loc}/source_blobs.parquet").filter("document_id <> 'f7'").unionByName(
        spark.createDataFrame([("f7", 200, bytearray(PDF))], "document_id string, status int, content binary")
    )
    again = run_sync(spark, loc, CFG, given={**r.tables, "source_blobs": blobs})
    got = docs_by_file(again)
    assert got[("f7", "A")].queued and got[("f7", "A")].folder == "Tax"


@pytest.mark.parametrize("stop", ["discover", "replicate_files/outcomes", "register", "enqueue"])
def test_restart_after_stop_matches_uninterrupted(spark, first_run, stop):
    loc, r = first_run
    try:
        run_sync(spark, loc, CFG, run_id=f"stop-{stop.replace('/', '-')}", stop_after=stop)
    except SyncStopped:
        pass
    resumed = run_sync(spark, loc, CFG, run_id=f"stop-{stop.replace('/', '-')}")
    for t in ("catalog_documents", "catalog_folders", "staged_files", "staged_folders"):
        a, b = r.tables[t], resumed.tables[t]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
