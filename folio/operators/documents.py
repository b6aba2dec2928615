"""Catalog documents: registration, group propagation, enqueueing, rollback.

Every update returns the next version of the whole table; filled values are
never overwritten, so each step is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.ids import document_id_for
from folio.functions.paths import source_url
from folio.operators.bitmaps import likely_matches
from folio.operators.matching import accounts_for_files, prefix_pairs
from folio.operators.tree import checkpointed
from folio.schemas import CATALOG_DOCUMENTS

DOC_COLUMNS = [f.name for f in CATALOG_DOCUMENTS.fields]


def flag_counts(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """One row counting the rows where each boolean flag column is true."""
    return df.agg(*[F.count_if(F.col(c)).cast("long").alias(n) for n, c in flags.items()])


def unregistered_files(staged_files: DataFrame, documents: DataFrame) -> DataFrame:
    """Staged files no catalog document refers to; soft-deleted documents also count.

    They are found by their ids alone, so that of the registered files, nearly all, no more is moved.
    """
    refs = documents.select("document_id").filter(F.col("document_id").isNotNull())
    missing = checkpointed(staged_files.select("document_id").distinct().join(refs, "document_id", "left_anti"))
    found = likely_matches(staged_files, missing, ["document_id"]).join(missing, "document_id", "left_semi")
    return found.unionByName(staged_files.filter(F.col("document_id").isNull()))


def project_documents(staged_files: DataFrame, accounts: DataFrame, link_prefix: str,
                      source_label: str = "GCS", keep_found: bool = False) -> DataFrame:
    """Each processed staged file as a document for every account whose root prefixes its path.

    With keep_found the rows keep what was found on the way: the file's `_folder_path` and the
    account's `_group`.
    """
    done = staged_files.filter(F.col("processed"))
    m = accounts_for_files(done, accounts)
    return m.select(
        "document_id",
        "account_id",
        F.col("filename").alias("file_name"),
        source_url(F.col("document_id"), link_prefix).alias("source_url"),
        F.col("modified_at").alias("uploaded_date"),
        F.col("size_bytes").alias("file_size_bytes"),
        F.lit(source_label).alias("source"),
        F.col("content_type").alias("original_file_type"),
        F.lit("New").alias("status"),
        *([F.col("folder_path").alias("_folder_path"), F.col("account_match_group_id").alias("_group")] if keep_found else []),
    )


def stable_ids(staged_files: DataFrame, accounts: DataFrame) -> DataFrame:
    m = accounts_for_files(staged_files.filter(F.col("processed")), accounts)
    return m.select(
        "document_id", "account_id", document_id_for("account_id", "document_id").alias("id")
    )


def new_documents(staged_files: DataFrame, accounts: DataFrame, documents: DataFrame,
                  link_prefix: str, source_label: str = "GCS", keep_found: bool = False,
                  copied: DataFrame | None = None) -> DataFrame:
    """Rows to add: processed, unregistered files, once per matching account.

    With keep_found they come with `_folder_path` and `_group`, see `project_documents`.
    `copied` are further staged files, which are known to be unregistered.

    The unregistered files are materialized once: the prefix match reads them
    twice (distinct paths, then the rows), and the anti join against every
    catalog id should run only once.
    """
    todo = unregistered_files(staged_files.filter(F.col("processed")), documents)
    if copied is not None:
        todo = todo.unionByName(copied.filter(F.col("processed")))
    todo = checkpointed(todo.drop("exported_at"))
    p = project_documents(todo, accounts, link_prefix, source_label, keep_found)
    null_s, null_ts = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    return p.select(
        document_id_for("account_id", "document_id").alias("id"),
        "document_id", "file_name", "source_url", "uploaded_date", "file_size_bytes", "source",
        "account_id", "original_file_type", "status",
        null_s.alias("folder_id"), null_s.alias("match_group_id"),
        null_ts.alias("enqueued_at"), F.lit(None).cast("int").alias("priority"),
        null_ts.alias("deleted_at"), *[c for c in p.columns if c.startswith("_")],
    )


def register_documents(staged_files: DataFrame, accounts: DataFrame, documents: DataFrame,
                       link_prefix: str, source_label: str = "GCS") -> DataFrame:
    """The catalog with the new rows appended."""
    new = new_documents(staged_files, accounts, documents, link_prefix, source_label)
    return documents.select(*DOC_COLUMNS).unionByName(new)


def propagate_match_group(documents: DataFrame, accounts: DataFrame | None, keep_flags: bool = False
                          ) -> tuple[DataFrame, DataFrame]:
    """Fill a NULL match group from the document's account (all rows, deleted included).

    Returns (next documents, report with `matched` and `changed`). With
    keep_flags the documents keep the per-row flags `_matched` and `_changed`, and those they came with.
    Without `accounts`, the documents hold their account's group as `_group` (see `new_documents`).
    Only documents that lack a group meet the accounts.
    """
    lacks = F.col("match_group_id").isNull() & F.col("account_id").isNotNull()
    if accounts is None:
        j = documents.withColumn("_known", F.when(F.col("account_id").isNotNull(), F.lit(True)))
    else:
        groups = accounts.groupBy(F.col("id").alias("account_id")).agg(
            F.first("match_group_id").alias("_group")
        ).withColumn("_known", F.lit(True))
        rest = documents.filter(~lacks).withColumns({"_group": F.lit(None).cast("string"), "_known": F.lit(None).cast("boolean")})
        j = documents.filter(lacks).join(groups, "account_id", "left").unionByName(rest)
    cond = F.col("match_group_id").isNull() & F.col("_known").isNotNull()
    out = j.select(
        *[
            F.when(cond, F.col("_group")).otherwise(F.col("match_group_id")).alias(c)
            if c == "match_group_id" else F.col(c)
            for c in DOC_COLUMNS
        ],
        *[c for c in documents.columns if c.startswith("_") and c != "_group"],
        cond.alias("_matched"),
        (cond & F.col("_group").isNotNull()).alias("_changed"),
    )
    report = flag_counts(out, {"matched": "_matched", "changed": "_changed"})
    return (out if keep_flags else out.select(*DOC_COLUMNS)), report


def enqueue_eligible_flag() -> F.Column:
    t = F.col("original_file_type")
    return F.coalesce(
        F.col("enqueued_at").isNull()
        & F.col("deleted_at").isNull()
        & F.col("account_id").isNotNull()
        & (F.col("status") == "New")
        & ((t == "application/pdf") | t.startswith("image/")),
        F.lit(False),
    )


def enqueue_eligible(documents: DataFrame) -> DataFrame:
    return documents.select("id", enqueue_eligible_flag().alias("eligible"))


def staged_scope(documents: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Documents whose file is in staging, processed or not."""
    keys = staged_files.select("document_id").distinct()
    return documents.join(keys, "document_id", "left_semi")


def enqueue_documents(documents: DataFrame, staged_files: DataFrame | None, run_ts: dt.datetime,
                      priority: int = 2, keep_flags: bool = False) -> tuple[DataFrame, DataFrame]:
    """Queue eligible synced documents once: enqueued_at = run time, priority set.

    Only documents that may be queued meet the staged keys; the rest, nearly the whole catalog,
    pass through without a shuffle. Without `staged_files`, the documents were all made from staged
    files just now. Returns (next documents, report with `enqueued`).
    """
    may = enqueue_eligible_flag() & F.col("document_id").isNotNull()
    more = [c for c in documents.columns if c.startswith("_")]
    if staged_files is None:
        checked = documents.filter(may).withColumn("_staged", F.lit(True))
    else:
        keys = likely_matches(staged_files.select("document_id"), documents.filter(may), ["document_id"])
        checked = documents.filter(may).join(keys.distinct().withColumn("_staged", F.lit(True)), "document_id", "left")
    go = F.col("_staged").isNotNull()
    queued = checked.select(
        *[
            F.when(go, F.lit(run_ts).cast("timestamp")).otherwise(F.col(c)).alias(c)
            if c == "enqueued_at"
            else F.when(go, F.lit(priority)).otherwise(F.col(c)).alias(c)
            if c == "priority"
            else F.col(c)
            for c in DOC_COLUMNS
        ],
        *more, go.alias("_go"),
    )
    out = queued.unionByName(documents.filter(~may).select(*DOC_COLUMNS, *more, F.lit(False).alias("_go")))
    report = flag_counts(out, {"enqueued": "_go"})
    return (out if keep_flags else out.select(*DOC_COLUMNS)), report


def enqueue_backlog_by_type(documents: DataFrame, staged_files: DataFrame) -> DataFrame:
    e = staged_scope(documents.filter(enqueue_eligible_flag()), staged_files)
    return e.groupBy("original_file_type").agg(F.count(F.lit(1)).alias("eligible"))


def rollback_assignments(documents: DataFrame, account_id: str) -> DataFrame:
    """Clear folder_id on every document of one account."""
    hit = F.col("account_id") == F.lit(account_id)
    return documents.select(
        *[
            F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c == "folder_id" else F.col(c)
            for c in DOC_COLUMNS
        ]
    )


def unmatched_files(staged_files: DataFrame, accounts: DataFrame) -> DataFrame:
    done = staged_files.filter("processed").withColumn("path", F.concat("folder_path", F.lit("/")))
    matched = prefix_pairs(done, "path", accounts.select("root_path").distinct()).select("path").distinct()
    return done.join(matched, "path", "left_anti").select("document_id", "filename", "folder_path")


def prefix_capture_conflicts(staged_files: DataFrame, accounts: DataFrame) -> DataFrame:
    """Matches that exist only because a root ends in the middle of a folder name."""
    m = accounts_for_files(staged_files, accounts)
    fp, rp = F.col("folder_path"), F.col("root_path")
    return m.filter(
        (fp != rp) & ~fp.startswith(F.concat(rp, F.lit("/"))) & ~rp.endswith("/")
    ).select("document_id", "account_id", "folder_path", "root_path")


def account_storage_summary(documents: DataFrame) -> DataFrame:
    live = documents.filter(F.col("deleted_at").isNull() & F.col("account_id").isNotNull())
    return live.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("file_size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.count("enqueued_at").alias("enqueued"),
        F.count_if(F.col("folder_id").isNull()).cast("long").alias("unplaced"),
        F.min("uploaded_date").alias("first_upload"),
        F.max("uploaded_date").alias("last_upload"),
    )


def approx_distinct_files_by_account(documents: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct live files by account, exact for few files and within about 1% for many.

    Sketches grow with the files they hold, up to 2 ** log_size registers, so small accounts stay cheap.
    """
    live = documents.filter(
        F.col("deleted_at").isNull() & F.col("account_id").isNotNull()
        & F.col("document_id").isNotNull()
    )
    return live.groupBy("account_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("document_id", log_size)).cast("double").alias("approx_files")
    )


def attribution_gaps(staged_files: DataFrame, accounts: DataFrame, documents: DataFrame) -> DataFrame:
    """(document_id, account_id, gap) where documents and account roots disagree.

    'missing': the file is in the catalog, but not for this account whose root captures it;
    registration skips known files, so the account never gets it. 'stale': a live document of a
    staged file whose path the account's root doesn't capture, or whose account is gone.
    """
    pair = ["document_id", "account_id"]
    matches = accounts_for_files(staged_files, accounts).select(*pair, "processed")
    known = documents.filter(F.col("document_id").isNotNull())
    missing = (
        matches.filter("processed").select(*pair).distinct()
        .join(known.select("document_id").distinct(), "document_id", "left_semi")
        .join(known.select(*pair), pair, "left_anti")
    )
    stale = (
        known.filter("deleted_at IS NULL AND account_id IS NOT NULL").select(*pair).distinct()
        .join(staged_files.select("document_id"), "document_id", "left_semi")
        .join(matches.select(*pair), pair, "left_anti")
    )
    return missing.withColumn("gap", F.lit("missing")).unionByName(stale.withColumn("gap", F.lit("stale")))
