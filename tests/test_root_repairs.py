"""Proposed repairs of account roots, against a plain version over every pair."""

from __future__ import annotations

import unicodedata

from folio.operators.root_repairs import account_root_repairs
from folio.schemas import TABLES
from tests.conftest import bag


def _loose(p):
    parts = [s.strip(" ") for s in unicodedata.normalize("NFC", p).casefold().split("/")]
    return "/".join(s for s in parts if s)


def _plain(accounts, files, folders):
    for account, root in accounts:
        if root is None or root in {f + "/" for f in folders}:
            continue
        alike = sorted((-len(f) if f in root else 1, f) for f in set(folders) if _loose(f) == _loose(root))
        if not (alike or root.startswith("/") or not root.endswith("/")):
            continue
        if not alike:
            yield account, root, None, None, None
            continue
        new = alike[0][1] + "/"
        hits = [((f + "/").startswith(new), (f + "/").startswith(root)) for f in files]
        yield account, root, alike[0][1], hits.count((True, False)), hits.count((False, True))


def test_repairs_match_a_plain_version(spark):
    # Made-up client folders and roots with the usual slips, and some with none.
    folders = ["C/Acme", "C/acme", "C/Acme ", "C/Acme Corp", "C/Straße", "C/Cafe\u0301", "C/Café", "C/Zed", "C/Zed/Sub",
               "C//Zed", "C", "C/Acme"]
    roots = ["C/Acme/", "C/Acme", "/C/Acme/", "C/ACME/", "C/Acme /", "C/STRASSE/", "C/Café", "C/CAFÉ/", "C/Ze",
             "C/Zed//", "", "/", " ", "C/None/", "/C/None/", None, "C/Acme", "C//zed/"]
    files = ["C/Acme"] * 3 + ["C/Acme Corp", "C/acme", "C/Straße/x", "C/Café", "C/Cafe\u0301/y", "C/Zed", "C//Zed", "", "C/Acme /q"]
    accounts = [(str(i), r) for i, r in enumerate(roots)]

    def frame(name, rows):
        names = TABLES[name].names
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLES[name])

    got = account_root_repairs(
        frame("accounts", [{"id": i, "root_path": r} for i, r in accounts]),
        frame("staged_files", [{"document_id": str(i), "folder_path": f} for i, f in enumerate(files)]),
        frame("staged_folders", [{"folder_id": str(i), "folder_path": f} for i, f in enumerate(folders)]),
    )
    assert bag(got.collect()) == bag(_plain(accounts, files, folders))
