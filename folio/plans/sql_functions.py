"""The backfill of one account as SQL table functions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from folio.operators import hierarchy as hier


def register_backfills(tables: Mapping[str, DataFrame], run_ts: dt.datetime, segments: int = 2) -> None:
    """Make two functions callable from the session's SQL, each for one account:

        SELECT * FROM backfilled_folders('an account id')
        SELECT * FROM backfilled_documents('an account id')

    They return the account's rows of the catalog as its backfill leaves them, columns as in the tables;
    nothing is written. `tables` holds staged_files, staged_folders, accounts, catalog_folders and
    catalog_documents; `run_ts` is the time that ids of new folders depend on. A call computes the rows
    of its account only. An unknown or null account has none.
    """
    staged, held = tables["staged_folders"], tables["catalog_folders"].select(*hier.FOLDER_COLUMNS)
    folders = held
    if not staged.isEmpty():  # as in a run: with nothing staged, no folder is linked either
        new = hier.insert_catalog_folders(staged, tables["accounts"], held, None, segments, run_ts)
        folders, _ = hier.link_parents(held.unionByName(new))
    documents, _ = hier.backfill_documents(
        tables["catalog_documents"], tables["staged_files"], folders, None, segments)
    for name, rows in (("backfilled_folders", folders), ("backfilled_documents", documents)):
        view = f"{name}_of_all_accounts"
        rows.createOrReplaceTempView(view)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        rows.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted_account STRING) RETURNS TABLE ({columns}) "
            f"RETURN SELECT * FROM {view} WHERE account_id = wanted_account"
        )
