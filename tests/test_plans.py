"""Physical plans of the table operators: equi-joins only, no Python, pruned scans.

A prefix test between paths and account roots would plan as a nested-loop
join over every (path, root) pair; these checks keep every table-only
operator on hash or sort-merge equi-joins and inside the JVM, with broadcast
joins turned off so the plans are the ones a large input would get.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from folio.operators import documents as docs
from folio.operators import hierarchy as hier
from folio.operators import matching, staging
from folio.sources.tables import read_table

SLOW = re.compile(r"BroadcastNestedLoopJoin|CartesianProduct|BatchEvalPython|ArrowEvalPython")
RUN = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def tables(spark, data_root):
    loc = f"{data_root}/sf0.001"
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield {n: read_table(spark, loc, n) for n in (
        "staged_files", "staged_folders", "accounts", "catalog_documents", "catalog_folders",
        "source_blobs")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _operators(t):
    st, sf, acc = t["staged_files"], t["staged_folders"], t["accounts"]
    d, cf = t["catalog_documents"], t["catalog_folders"]
    grouped, _ = docs.propagate_match_group(d, acc)
    queued, _ = docs.enqueue_documents(d, st, RUN, 2)
    linked, _ = hier.link_parents(cf)
    placed, _ = hier.backfill_documents(d, st, cf)
    return {
        "match_files": matching.accounts_for_files(st, acc),
        "match_folders": matching.accounts_for_folders(sf, acc),
        "overlapping_roots": matching.overlapping_roots(acc),
        "new_documents": docs.new_documents(st, acc, d, "https://x.invalid/", "GCS"),
        "insert_folders": hier.insert_catalog_folders(sf, acc, cf),
        "link_parents": linked,
        "backfill_documents": placed,
        "propagate_groups": grouped,
        "enqueue": queued,
        "copy_outcomes": staging.apply_copy_outcomes(
            st, staging.fetch_outcomes(st, t["source_blobs"])),
    }


def test_table_operators_use_equi_joins_and_no_python(tables):
    for name, df in _operators(tables).items():
        plan = _plan(df)
        assert not SLOW.findall(plan), (name, SLOW.findall(plan))


def test_pending_files_scan_is_pruned_and_filtered(tables):
    plan = _plan(staging.pending_files(tables["staged_files"]))
    assert "PushedFilters: [IsNotNull(processed), Not(EqualTo(processed,true))]" in plan, plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "size_bytes" not in schema and "exported_at" not in schema, schema
