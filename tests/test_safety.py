"""Cases at the edges of a run: folder tables, first runs, interrupted runs, retried files, old ids."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from folio.config import SyncConfig
from folio.jobs import discovery, hierarchy, replication, streams
from folio.jobs.common import RUN_TS, busiest_account
from folio.operators import hierarchy as hier
from folio.operators import staging
from folio.plans.sync import publish, run_sync
from folio.plans.workspace import Workspace
from folio.sources.tables import listing_scan, read_table
from tests.conftest import UTC, bag, write_tables


@pytest.fixture(scope="module")
def small(spark, data_root, tmp_path_factory):
    """A copy of the smallest table set, with every table stored as a folder of several files."""
    location = str(tmp_path_factory.mktemp("tables"))
    for path in glob.glob(f"{data_root}/sf0.001/*.parquet"):
        name = os.path.basename(path)
        if name.startswith(("source", "staged", "sync", "accounts", "catalog")):
            spark.read.parquet(path).repartition(3).write.parquet(f"{location}/{name}")
    return location


def test_streams_read_tables_stored_as_folders(spark, data_root, small):
    for job in (streams.incremental_sync_stream, streams.copy_results_stream):
        assert bag(job(spark, small).collect()) == bag(job(spark, f"{data_root}/sf0.001").collect())


def test_resumed_run_keeps_its_time_and_survives_an_emptied_marker(spark, small):
    whole = run_sync(spark, small, SyncConfig(run_ts=RUN_TS))
    with pytest.raises(RuntimeError):
        run_sync(spark, small, SyncConfig(run_ts=RUN_TS), run_id="cut-short", stop_after="register")
    folder = Workspace.for_run(spark, "sync", "cut-short").path("").removeprefix("file:")
    for marker in glob.glob(f"{folder}/**/_COMMITTED*", recursive=True):
        open(marker, "w").close()
    later = SyncConfig(run_ts=RUN_TS + dt.timedelta(hours=5), prefix="Other")
    resumed = run_sync(spark, small, later, run_id="cut-short")
    for name, table in whole.tables.items():
        assert bag(table.collect()) == bag(resumed.tables[name].collect()), name


def test_each_run_can_start_from_the_published_tables(spark, small, tmp_dir):
    first = run_sync(spark, small, SyncConfig(run_ts=RUN_TS))
    publish(first, f"{tmp_dir}/next")
    with pytest.raises(FileExistsError):
        publish(first, f"{tmp_dir}/next")
    given = {n: read_table(spark, small, n) for n in ("source_nodes", "source_blobs")}
    second = run_sync(spark, f"{tmp_dir}/next", SyncConfig(run_ts=RUN_TS + dt.timedelta(days=1)), given=given)
    assert bag(second.tables["catalog_documents"].select("id", "folder_id").collect()) == bag(
        first.tables["catalog_documents"].select("id", "folder_id").collect())


def test_listing_file_without_a_column_or_with_another_type(spark, data_root, tmp_dir):
    whole = spark.read.parquet(f"{data_root}/sf0.001/source_nodes.parquet")
    half = F.pmod(F.crc32("id"), F.lit(2)) == 0
    want = whole.filter(~half).count()
    whole.filter(half).drop("content_type").coalesce(1).write.parquet(f"{tmp_dir}/a")
    whole.filter(~half).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/a")
    rows, bad = listing_scan(spark, f"{tmp_dir}/a")
    kept = whole.filter(~half).filter("content_type IS NOT NULL").count()
    assert (rows.count(), bad.count()) == (whole.count(), 0) and kept > 0
    assert rows.filter("content_type IS NOT NULL").count() == kept
    odd = whole.filter(half).withColumn("size", F.when(F.col("type") == "file", "many").otherwise(None))
    odd.coalesce(1).write.parquet(f"{tmp_dir}/b")
    whole.filter(~half).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/b")
    rows, bad = listing_scan(spark, f"{tmp_dir}/b")
    assert bad.count() == odd.filter("size IS NOT NULL").count() > 0
    assert rows.filter("size IS NOT NULL").count() == whole.filter(~half).filter("size IS NOT NULL").count()
    assert rows.count() + bad.count() == whole.count() > want


def test_retried_older_file_never_replaces_a_newer_copy(spark, tmp_dir):
    def at(day):
        return dt.datetime(2024, 1, day, tzinfo=UTC)

    write_tables(spark, tmp_dir, {
        "staged_files": [
            ("old", "a.txt", "C/x", 1, None, None, at(1), False), ("new", "a.txt", "C/x", 1, None, None, at(2), True),
            ("b1", "b.txt", "C/x", 1, None, None, at(2), False), ("b2", "b.txt", "C/x", 1, None, None, at(1), True),
        ],
        "source_blobs": [(i, 200, i.encode()) for i in ("old", "new", "b1", "b2")],
    })
    staged, blobs = read_table(spark, tmp_dir, "staged_files"), read_table(spark, tmp_dir, "source_blobs")
    objects = staging.objects_to_write(staging.copy_plan(staged, blobs), staged, blobs)
    assert [(r.object_key, r.document_id, bytes(r.content)) for r in objects.collect()] == [("C/x/b.txt", "b1", b"b1")]


def test_folder_ids_are_never_used_again(spark, small):
    t = {n: read_table(spark, small, n) for n in ("staged_folders", "accounts", "catalog_folders")}
    times = [RUN_TS + dt.timedelta(days=i) for i in range(3)]
    empty = t["catalog_folders"].limit(0)
    first = hier.insert_catalog_folders(t["staged_folders"], t["accounts"], empty, run_ts=times[0])
    deleted = first.withColumn("deleted_at", F.lit(times[0]))
    ids = [first, hier.insert_catalog_folders(t["staged_folders"], t["accounts"], deleted, run_ts=times[0])]
    ids += [hier.insert_catalog_folders(t["staged_folders"], t["accounts"], empty, run_ts=ts) for ts in times[1:]]
    every = [r.id for new in ids for r in new.select("id").collect()]
    assert len(set(every)) == len(every) == 4 * first.count() > 0


def test_no_account_is_not_all_accounts(spark, small, tmp_dir):
    for name in ("staged_files", "staged_folders", "accounts", "catalog_documents"):
        shutil.copytree(f"{small}/{name}.parquet", f"{tmp_dir}/{name}.parquet")
    read_table(spark, small, "catalog_folders").limit(0).write.parquet(f"{tmp_dir}/catalog_folders.parquet")
    assert hierarchy.account_backfill(spark, tmp_dir).count() == 0
    documents = read_table(spark, small, "catalog_documents")
    assert bag(hierarchy.rollback_account(spark, small, "").collect()) == bag(documents.collect())
    assert discovery.tree_walk(spark, small).count() > 0


def test_missing_file_with_a_refused_key_leaves_staging(spark, tmp_dir):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    write_tables(spark, tmp_dir, {
        "staged_files": [
            (i, name, "Clients/A", 1, None, at, at, False) for i, name in [("1", "../x"), ("2", "../y"), ("3", "z")]
        ],
        "source_blobs": [("1", 404, None), ("2", 200, b"%PDF"), ("3", 404, None)],
    })
    left = replication.replicate_files(spark, tmp_dir).collect()
    assert [(r.document_id, r.processed) for r in left] == [("2", False)]


def test_folders_rebuilt_after_a_rollback_get_new_ids(spark, small, tmp_dir):
    for name in ("staged_files", "staged_folders", "accounts"):
        shutil.copytree(f"{small}/{name}.parquet", f"{tmp_dir}/{name}.parquet")
    account = busiest_account(read_table(spark, small, "catalog_folders"))
    read_table(spark, small, "catalog_folders").filter(F.col("account_id") != account).write.parquet(
        f"{tmp_dir}/catalog_folders.parquet"
    )
    hierarchy.rollback_account(spark, small, account).write.parquet(f"{tmp_dir}/catalog_documents.parquet")
    runs = [
        {r.id: r.folder_id for r in hierarchy.account_backfill(spark, tmp_dir, account).collect() if r.folder_id}
        for _ in range(2)
    ]
    assert runs[0].keys() == runs[1].keys() and runs[0]
    assert not set(runs[0].values()) & set(runs[1].values())
