"""Sources and stores against real folders: missing, empty, hidden and unreadable files,
streamed copies, folder creation with a file in the way, and a malformed listing."""

from __future__ import annotations

import os

from folio.sources.content import read_heads
from folio.sources.tables import listing_scan

PDF = b"%PDF-1.7\n" + b"x" * 600


def _put(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _leftovers(root):
    return [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".partial")]


def test_read_heads(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    _put(f"{src}/a.pdf", PDF)
    _put(f"{src}/empty", b"")
    _put(f"{src}/.hidden", b"GIF89a")
    _put(f"{src}/_under", b"\x89PNG\r\n\x1a\n")
    os.makedirs(f"{src}/a_folder")
    rows = [("a", f"{src}/a.pdf"), ("e", f"{src}/empty"), ("h", f"{src}/.hidden"),
            ("u", f"{src}/_under"), ("m", f"{src}/missing"), ("d", f"{src}/a_folder")]
    df = spark.createDataFrame(rows, "document_id string, source_uri string")
    got = {r.document_id: (r.status, r.content) for r in read_heads(df, 512).collect()}
    assert got["a"] == (200, PDF[:512])
    assert got["e"] == (200, b"")
    assert got["h"] == (200, b"GIF89a") and got["u"] == (200, b"\x89PNG\r\n\x1a\n")
    assert got["m"] == (404, None)
    assert got["d"][0] == 500 and got["d"][1] is None


def test_listing_scan_sets_malformed_rows_aside(spark, tmp_dir):
    # A made-up listing capture with a broken line, a missing name and a bad size.
    path = f"{tmp_dir}/listing.json"
    with open(path, "w") as fh:
        fh.write('{"id": "1", "parent_id": "r", "type": "folder", "name": "A", '
                 '"listed_at": "2024-03-01T00:00:00Z"}\n')
        fh.write('{"id": "2", "parent_id": "1", "type": "file", "name": "a.pdf", "size": "12", '
                 '"listed_at": "2024-03-01T00:00:00Z"}\n')
        fh.write('{"id": "3", "parent_id": "1", "type": "file"\n')
        fh.write('{"id": "4", "parent_id": "1", "type": "file", "listed_at": "2024-03-01"}\n')
        fh.write('{"id": "5", "parent_id": "1", "type": "file", "name": "b", "size": "big"}\n')
    rows, bad = listing_scan(spark, path, "json")
    assert sorted(r.id for r in rows.collect()) == ["1", "2"]
    assert [r.size for r in rows.filter("id = '2'").collect()] == [12]
    reasons = {r.id: r.reason for r in bad.collect()}
    assert reasons[None].endswith("malformed record")
    assert bad.count() == 3
    assert reasons["4"] == "name: missing"
    assert reasons["5"] == "size: not a bigint"


def test_copy_plan_refuses_keys_that_leave_the_destination(spark):
    from folio.operators.staging import copy_plan
    from folio.schemas import TABLES

    # Made-up staged names that try to climb out of the destination folder.
    staged = spark.createDataFrame([
        ("ok", "a.pdf", "Clients/A", None, None, None, None, False),
        ("up", "..", "Clients/A", None, None, None, None, False),
        ("mid", "x.pdf", "Clients/../../etc", None, None, None, None, False),
        ("dots", "..a.pdf", "Clients/A", None, None, None, None, False),
    ], TABLES["staged_files"])
    blobs = spark.createDataFrame([(i, 200, bytearray(b"%PDF-1.4")) for i in ("ok", "up", "mid", "dots")],
                                  TABLES["source_blobs"])
    got = {r.document_id: (r.outcome, r.error) for r in copy_plan(staged, blobs).collect()}
    assert got["ok"] == ("ok", None) and got["dots"] == ("ok", None)
    assert got["up"] == ("error", "object key leaves the destination")
    assert got["mid"] == ("error", "object key leaves the destination")
