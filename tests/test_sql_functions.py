"""An account's backfill called from SQL equals the backfill run for that account."""

from __future__ import annotations

import pytest

from folio.operators import hierarchy as hier
from folio.plans.sql_functions import register_backfills
from folio.sources.tables import read_table
from tests.conftest import RUN, bag

NAMES = ("staged_folders", "staged_files", "accounts", "catalog_folders", "catalog_documents")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_backfill_from_sql(spark, data_root, dataset):
    t = {n: read_table(spark, f"{data_root}/{dataset}", n) for n in NAMES}
    register_backfills(t, RUN)
    # The account that gets the most new folders.
    new = hier.insert_catalog_folders(t["staged_folders"], t["accounts"], t["catalog_folders"], run_ts=RUN)
    account = new.groupBy("account_id").count().orderBy("count", ascending=False).first().account_id
    folders, _, _ = hier.backfill_folders(
        t["staged_folders"], t["accounts"], t["catalog_folders"], account, run_ts=RUN)
    documents, _ = hier.backfill_documents(t["catalog_documents"], t["staged_files"], folders, account)
    for name, want in (("backfilled_folders", folders), ("backfilled_documents", documents)):
        got = spark.sql(f"SELECT * FROM {name}('{account}')")
        assert got.columns == want.columns
        assert bag(got.collect()) == bag(want.filter(want.account_id == account).collect()), name
        # The account reaches the scans, so the rest of the catalog isn't worked on.
        assert f"EqualTo(account_id,{account})" in got._jdf.queryExecution().executedPlan().toString()
    assert spark.sql("SELECT * FROM backfilled_folders(NULL)").isEmpty()


def test_nothing_staged(spark, data_root):
    t = {n: read_table(spark, f"{data_root}/sf0.001", n) for n in NAMES}
    register_backfills(t | {"staged_folders": t["staged_folders"].limit(0)}, RUN)
    account = t["catalog_folders"].filter("account_id IS NOT NULL").first().account_id
    got = spark.sql(f"SELECT * FROM backfilled_folders('{account}')")
    assert bag(got.collect()) == bag(t["catalog_folders"].filter(f"account_id = '{account}'").collect())
