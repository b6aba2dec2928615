"""The daily run over the smallest table set: a second run over the first run's tables
changes nothing, and every staging and catalog invariant holds after the run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folio.config import SyncConfig
from folio.jobs.common import RUN_TS
from folio.plans.sync import run_sync


@pytest.fixture(scope="module")
def runs(spark, data_root):
    loc = f"{data_root}/sf0.001"
    cfg = SyncConfig(root_id="880000000000", run_ts=RUN_TS)
    first = run_sync(spark, loc, cfg)
    again = run_sync(spark, loc, cfg, given=first.tables)
    return first, again


def test_second_run_changes_nothing(runs):
    first, again = runs
    for t in first.tables:
        a, b = first.tables[t], again.tables[t]
        if t == "sync_state":
            continue
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
    m = {r.metric: r.value for r in again.metrics.collect()}
    for k in ("documents_inserted", "links_wired", "documents_assigned", "groups_changed",
              "documents_enqueued", "folders_created", "files_copied"):
        assert m[k] == 0, k


def test_invariants_after_a_run(runs):
    first, _ = runs
    st, cf, d = (first.tables[t] for t in ("staged_files", "catalog_folders", "catalog_documents"))
    assert st.groupBy("document_id").count().filter("count > 1").count() == 0
    assert first.tables["staged_folders"].groupBy("folder_id").count().filter("count > 1").count() == 0
    live = cf.filter(F.col("deleted_at").isNull())
    assert live.groupBy("account_id", "path").count().filter("count > 1").count() == 0
    placed = d.filter(F.col("folder_id").isNotNull()).select("id", "account_id", "folder_id")
    folders = cf.select(F.col("id").alias("folder_id"), F.col("account_id").alias("folder_account"))
    joined = placed.join(folders, "folder_id", "left")
    assert joined.filter(F.col("folder_account").isNull()).count() == 0
    assert joined.filter(~F.col("account_id").eqNullSafe(F.col("folder_account"))).count() == 0
    assert d.groupBy("id").count().filter("count > 1").count() == 0


def test_filled_values_are_never_overwritten(spark, data_root, runs):
    first, _ = runs
    loc = f"{data_root}/sf0.001"
    before = spark.read.parquet(f"{loc}/catalog_documents.parquet")
    after = first.tables["catalog_documents"]
    cols = ("folder_id", "match_group_id", "enqueued_at", "priority")
    j = before.select("id", *[F.col(c).alias(f"_{c}") for c in cols]).join(after, "id")
    assert j.count() == before.count()
    for c in cols:
        assert j.filter(F.col(f"_{c}").isNotNull() & ~F.col(f"_{c}").eqNullSafe(F.col(c))).count() == 0, c
    fb = spark.read.parquet(f"{loc}/catalog_folders.parquet").select(
        "id", F.col("parent_id").alias("_p"))
    fj = fb.join(first.tables["catalog_folders"], "id")
    assert fj.filter(F.col("_p").isNotNull() & ~F.col("_p").eqNullSafe(F.col("parent_id"))).count() == 0


def test_restart_after_a_stop_ends_with_the_same_tables(spark, data_root, runs):
    from folio.plans.sync import SyncStopped

    first, _ = runs
    loc = f"{data_root}/sf0.001"
    cfg = SyncConfig(root_id="880000000000", run_ts=RUN_TS)
    with pytest.raises(SyncStopped):
        run_sync(spark, loc, cfg, run_id="stopped-run", stop_after="backfill_folders/catalog_folders")
    resumed = run_sync(spark, loc, cfg, run_id="stopped-run")
    for t in ("staged_files", "staged_folders", "catalog_folders", "catalog_documents"):
        a, b = first.tables[t], resumed.tables[t]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
