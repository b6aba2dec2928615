"""Published staging tables are read by their pending part, and counts are committed with an output."""

from __future__ import annotations

from pyspark.sql import functions as F

from folio.operators.staging import pending_files
from folio.plans.sync import SyncResult, publish
from folio.plans.workspace import Workspace
from folio.schemas import STAGED_FILES
from folio.sources.tables import read_table
from tests.conftest import RUN, bag

FILES = [("a", "a.pdf", "Clients", 1, None, RUN, RUN, True), ("b", "b.pdf", "Clients", 1, None, RUN, RUN, False),
         ("c", "c.pdf", "Clients", 1, None, RUN, RUN, False)]


def test_pending_files_are_read_from_their_own_partition(spark, tmp_dir):
    files = spark.createDataFrame(FILES, STAGED_FILES)
    publish(SyncResult({"staged_files": files}, None, Workspace(spark, f"{tmp_dir}/w")), f"{tmp_dir}/set")
    got = read_table(spark, f"{tmp_dir}/set", "staged_files")
    assert got.columns == STAGED_FILES.names and bag(got.collect()) == bag(files.collect())
    pending = pending_files(got)
    assert {r.document_id for r in pending.collect()} == {"b", "c"}
    plan = pending._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processed" in plan


def test_counts_are_committed_with_their_output(spark, tmp_dir):
    ws = Workspace(spark, tmp_dir)
    files = spark.createDataFrame(FILES, STAGED_FILES)
    conditions = {"pending": ~F.col("processed"), "rows": F.lit(True)}
    ws.write(files.repartition(3), "some", conditions)
    ws.write(files.filter("false"), "none", conditions)
    ws.write(files.filter("rand() > 2").groupBy("processed").count(), "grouped", conditions)
    assert ws.counts("some") == {"pending": 2, "rows": 3}
    assert ws.counts("none") == ws.counts("grouped") == {"pending": 0, "rows": 0}
    assert ws.read("some").count() == 3
