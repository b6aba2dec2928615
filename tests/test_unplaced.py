"""Causes of unplaced documents, on a small hand-made catalog with one case per cause."""

from __future__ import annotations

import datetime as dt

from folio.jobs.hierarchy import UNPLACED_DOCUMENT_CAUSES_SQL, unplaced_document_causes
from tests.conftest import bag, duck_views, write_tables

T = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def node(i, parent, kind, name, listed=T):
    return (i, parent, kind, name, 10 if kind == "file" else None, None, None, listed)


def staged_file(doc, path):
    return (doc, doc + ".pdf", path, 10, "application/pdf", None, T, True)


def doc(i, file_id, account, folder_id=None, deleted=None):
    return (i, file_id, file_id + ".pdf", None, None, 10, "GCS", account, "application/pdf", "New",
            folder_id, None, None, None, deleted)


ROWS = {
    "source_nodes": [
        node("dA", "root", "folder", "Acme"), node("dT", "dA", "folder", "Taxes"),
        node("dG", "dA", "folder", "Gone"), node("dEU", "dA", "folder", "EU"),
        node("dD", "dA", "folder", "Done"),
        # f1 was listed twice, identically; its folder dT was renamed from Tax to Taxes.
        node("f1", "dT", "file", "f1.pdf"), node("f1", "dT", "file", "f1.pdf"),
        node("f2", "dG", "file", "f2.pdf"), node("f3", "dEU", "file", "f3.pdf"),
        node("f4", "dT", "file", "f4.pdf"), node("f5", "dT", "file", "f5.pdf"),
        node("f6", "dD", "file", "f6.pdf"), node("f7", "dT", "file", "f7.pdf"),
        node("f8", "dA", "file", "f8.pdf"),
    ],
    "staged_files": [
        staged_file("f1", "Clients/Acme/Taxes"), staged_file("f2", "Clients/Acme/Gone"),
        staged_file("f3", "Clients/Acme/EU"), staged_file("f4", "Clients/Acme/Tax"),
        staged_file("f5", "Clients/Acme/Tax"), staged_file("f6", "Clients/Acme/Done"),
        staged_file("f7", "Clients/Acme/Tax"), staged_file("f8", "Clients/Acme"),
    ],
    "staged_folders": [
        ("dA", "Clients/Acme", T, True), ("dT", "Clients/Acme/Tax", T, True),
        ("dEU", "Clients/Acme/EU", T, True), ("dD", "Clients/Acme/Done", T, True),
    ],
    "accounts": [("A", "Clients/Acme/", "g"), ("E", "Clients/Acme/EU/", None), ("N", None, None)],
    "catalog_folders": [("cD", "A", "Done", "Done", None, None), ("cX", "A", "Tax", "Tax", None, T)],
    "catalog_documents": [
        doc("d1", "f1", "A"), doc("d2", "f2", "A"), doc("d3", "f3", "E"), doc("d4", "f4", "A"),
        doc("d5", "f5", "A", folder_id="cX"), doc("d6", "f6", "A"), doc("d7", "f7", "A", deleted=T),
        doc("d8", "f8", "A"), doc("d9", "f9", None),
    ],
}


def test_each_cause(spark, tmp_dir):
    loc = write_tables(spark, tmp_dir, ROWS)
    got = {r.id: (r.cause, r.relative_path, r.staged_folder_path)
           for r in unplaced_document_causes(spark, loc).collect()}
    assert got == {
        "d1": ("folder_renamed", "Taxes", "Clients/Acme/Tax"),
        "d2": ("folder_not_staged", "Gone", None),
        "d3": ("folder_outside_root", "EU", "Clients/Acme/EU"),
        "d4": ("folder_not_built", "Tax", "Clients/Acme/Tax"),
    }
    want = duck_views(loc).execute(UNPLACED_DOCUMENT_CAUSES_SQL).fetchall()
    assert bag(unplaced_document_causes(spark, loc).collect()) == bag(want)
