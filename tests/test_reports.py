"""Queries with no reference SQL, each checked against a brute-force version in Python
(or, for the sketches, against exact values within their allowed error), over the
smallest table set and the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from folio.jobs.common import RUN_TS
from folio.jobs import discovery, hierarchy, replication
from folio.jobs.common import FIRST_SQL
from folio.operators import hierarchy as hier
from folio.sources.tables import read_table
from tests.conftest import duck_views

ROOT = "880000000000"
DATASETS = ["sf0.001", "odd"]


def _orphans_plain(nodes):
    """Unreachable ids and their reasons, by following each parent chain in Python."""
    by_id = {i: (t, p) for i, t, p in nodes}
    out = {}
    for i, (_, parent) in by_id.items():
        if parent != ROOT and parent not in by_id:
            out[i] = "missing_parent"
            continue
        seen, p, non_folder, end = {i}, parent, False, None
        while True:
            if p == ROOT:
                end = "root"
                break
            if p not in by_id:
                end = "missing"
                break
            if p in seen:
                end = "cycle"
                break
            seen.add(p)
            if by_id[p][0] != "folder":
                non_folder = True
            p = by_id[p][1]
        if end == "root" and not non_folder:
            continue
        out[i] = "cycle" if end == "cycle" else "under_non_folder" if non_folder else "below_orphan"
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_orphan_nodes(spark, data_root, dataset):
    loc = f"{data_root}/{dataset}"
    first = duck_views(loc).execute(f"WITH {FIRST_SQL} SELECT id, type, parent_id FROM first_rows").fetchall()
    want = _orphans_plain(first)
    got = {r.id: r.reason for r in discovery.orphan_nodes(spark, loc).collect()}
    assert got == want
    assert want


def _nearest_rank(values, q):
    s = sorted(values)
    return float(s[max(1, math.ceil(q * len(s))) - 1])


@pytest.mark.parametrize("dataset", DATASETS)
def test_size_quantiles_within_allowed_error(spark, data_root, dataset):
    loc = f"{data_root}/{dataset}"
    rows = read_table(spark, loc, "staged_files").filter(
        F.col("processed") & F.col("size_bytes").isNotNull()
    ).select("content_type", "size_bytes").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.content_type].append(r.size_bytes)
    got = {r.content_type: r for r in replication.size_quantiles_by_mime(spark, loc).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert got[k].files == len(values)
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            exact = _nearest_rank(values, q)
            assert abs(est - exact) <= 0.05 * abs(exact), (k, q, est, exact)


def _normalize(p):
    folded = unicodedata.normalize("NFC", p).casefold()
    return "/".join(seg.strip(" ") for seg in folded.split("/"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_path_variants(spark, data_root, dataset):
    loc = f"{data_root}/{dataset}"
    paths = {r.folder_path for r in read_table(spark, loc, "staged_folders").collect()}
    groups = defaultdict(list)
    for p in paths:
        groups[_normalize(p)].append(p)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized: (list(r.variants), r.n_variants)
           for r in hier.path_variants(read_table(spark, loc, "staged_folders")).collect()}
    assert got == {k: (v, len(v)) for k, v in want.items()}


@pytest.mark.parametrize("dataset", DATASETS)
def test_account_backfill_equals_the_whole_backfill_restricted_to_the_account(
        spark, data_root, dataset):
    loc = f"{data_root}/{dataset}"
    t = {n: read_table(spark, loc, n) for n in (
        "staged_folders", "staged_files", "accounts", "catalog_folders", "catalog_documents")}
    got = hierarchy.account_backfill(spark, loc, run_ts=RUN_TS)
    a = got.first().account_id
    folders, _, _ = hier.backfill_folders(t["staged_folders"], t["accounts"], t["catalog_folders"],
                                          run_ts=RUN_TS)
    placed, _ = hier.backfill_documents(t["catalog_documents"], t["staged_files"], folders)
    want = placed.filter(F.col("account_id") == a).select("id", "document_id", "account_id",
                                                           "folder_id")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    scoped_f, _, _ = hier.backfill_folders(t["staged_folders"], t["accounts"],
                                           t["catalog_folders"], a)
    scoped_d, _ = hier.backfill_documents(t["catalog_documents"], t["staged_files"], scoped_f, a)
    others = ~F.col("account_id").eqNullSafe(F.lit(a))
    for new, old in ((scoped_f, t["catalog_folders"]), (scoped_d, t["catalog_documents"])):
        n, o = new.filter(others), old.filter(others)
        assert n.exceptAll(o).count() == 0 and o.exceptAll(n).count() == 0


def test_backfill_for_an_unknown_account_changes_nothing(spark, data_root):
    loc = f"{data_root}/sf0.001"
    t = {n: read_table(spark, loc, n) for n in (
        "staged_folders", "staged_files", "accounts", "catalog_folders", "catalog_documents")}
    f, _, _ = hier.backfill_folders(t["staged_folders"], t["accounts"], t["catalog_folders"],
                                    "no-such-account")
    d, _ = hier.backfill_documents(t["catalog_documents"], t["staged_files"], f, "no-such-account")
    for new, old in ((f, t["catalog_folders"]), (d, t["catalog_documents"])):
        assert new.exceptAll(old).count() == 0 and old.exceptAll(new).count() == 0
