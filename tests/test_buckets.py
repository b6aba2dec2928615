"""Staged files published in buckets are the same rows, and joins on their ids don't shuffle them."""

from __future__ import annotations

from folio.operators.hierarchy import assign_folders
from folio.operators.staging import pending_files
from folio.plans.sync import SyncResult, publish
from folio.plans.workspace import Workspace
from folio.schemas import CATALOG_DOCUMENTS, CATALOG_FOLDERS, STAGED_FILES
from folio.sources.tables import read_table
from tests.conftest import RUN, bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_read_buckets_without_a_shuffle(spark, tmp_dir):
    files = spark.createDataFrame(
        [(f"f{i}", "a.pdf", f"Clients/c/{i % 3}", 1, None, RUN, RUN, i % 4 > 0) for i in range(40)], STAGED_FILES)
    documents = spark.createDataFrame(
        [(f"d{i}", f"f{i}" if i % 5 else None, *[None] * 5, "a", *[None] * 7) for i in range(50)], CATALOG_DOCUMENTS)
    folders = spark.createDataFrame([(f"k{i}", "a", f"{i}", f"{i}", None, None) for i in range(2)], CATALOG_FOLDERS)
    location = f"{tmp_dir}/it's a set"
    publish(SyncResult({"staged_files": files}, None, Workspace(spark, f"{tmp_dir}/w")), location, buckets=8)
    got = read_table(spark, location, "staged_files")
    assert got.columns == STAGED_FILES.names and bag(got.collect()) == bag(files.collect())
    assert bag(read_table(spark, location, "staged_files").collect()) == bag(files.collect())
    assert "PartitionFilters: [isnotnull(processed" in _plan(pending_files(got))

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed, plain = assign_folders(documents, got, folders), assign_folders(documents, files, folders)
        by_id = "Exchange hashpartitioning(document_id"
        # Of the two sides of the join by id, only the documents are shuffled.
        assert _plan(plain).count(by_id) == 2 and _plan(placed).count(by_id) == 1
        assert "Bucketed: true" in placed._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert bag(placed.collect()) == bag(plain.collect()) and placed.count() == 32
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
