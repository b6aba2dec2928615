"""The daily incremental sync as a chain of committed steps.

Steps, in order: discover (walk and stage), replicate_folders, replicate_files,
register, backfill_folders, backfill_documents, propagate_groups, enqueue,
record_state. Each step reads the committed outputs of the steps before it
and commits its own to the run's workspace. Steps that only add rows
(discovery, registration) commit just the new rows; the catalog placement,
group propagation and enqueueing touch disjoint columns and are applied in
one pass, so every table is rewritten at most once per run. A run interrupted anywhere,
even between two outputs of one step, resumes from the first output that is
not committed when started again with the same run id; since every output
is a deterministic function of committed inputs, the resumed run ends with
the same tables as an uninterrupted one. Copy and folder failures never stop
the run: the affected rows stay pending for the next run.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from folio import fs
from folio.config import ROOT_KEY, SyncConfig, iso_text, utc
from folio.operators import documents as docs
from folio.operators import hierarchy as hier
from folio.operators import staging
from folio.operators.bitmaps import bitmap, in_bitmap
from folio.operators.copying import copy_source_files
from folio.operators.state import upsert_state
from folio.operators.tree import checkpointed, files_seen, walk
from folio.plans.workspace import COMPRESSION, Workspace
from folio.schemas import (
    CATALOG_DOCUMENTS, CATALOG_FOLDERS, COPY_OUTCOMES, CREATABLE, PARTITIONS, STAGED_FILES,
    STAGED_FOLDERS, SYNC_STATE, TABLES,
)
from folio.sources.buckets import BUCKET_KEYS, write_buckets
from folio.sources.objects import FileStore, TableStore
from folio.sources.tables import empty, read_table, table_path

STEPS = (
    "discover", "replicate_folders", "replicate_files", "register", "backfill_folders",
    "backfill_documents", "propagate_groups", "enqueue", "record_state",
)

METRICS = (
    "files_seen", "folders_seen", "folders_created", "folder_errors", "files_copied",
    "file_errors", "documents_inserted", "links_wired", "documents_assigned",
    "documents_unresolved", "groups_matched", "groups_changed", "documents_enqueued",
)


# New documents with their file's folder path and their account's group.
REGISTERED = StructType([
    *CATALOG_DOCUMENTS.fields, StructField("_folder_path", StringType()), StructField("_group", StringType()),
])


class SyncStopped(RuntimeError):
    """Raised when a run is deliberately stopped after a given output (for restarts)."""


@dataclass
class SyncResult:
    tables: dict[str, DataFrame]
    metrics: DataFrame
    workspace: Workspace
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)


def resolve_root(state: DataFrame, cfg: SyncConfig) -> str:
    """The walk root: the configured id, else the one kept in the state table."""
    if cfg.root_id is not None:
        return cfg.root_id
    row = state.filter(F.col("key") == ROOT_KEY).select("value").limit(1).collect()
    if not row:
        raise ValueError("no walk root configured and none recorded in the state table")
    return row[0].value


# The metrics that each output gives: rows of it that meet a condition, counted while it is written.
COUNTED = {
    "replicate_folders/outcomes": {"folders_created": "outcome = 'created'", "folder_errors": "outcome != 'created'"},
    "replicate_files/outcomes": {"files_copied": "outcome = 'ok'", "file_errors": "outcome != 'ok'"},
    "register/new_documents": {"documents_inserted": "true"},
    "backfill_folders/catalog_folders": {"links_wired": "_wired"},
    "backfill_documents/assignments": {
        "documents_assigned": "folder_id IS NOT NULL", "documents_unresolved": "folder_id IS NULL",
    },
    "enrich/catalog_documents": {
        "groups_matched": "_matched", "groups_changed": "_changed", "documents_enqueued": "_go",
    },
}


class _Run:
    def __init__(self, spark: SparkSession, location: str, cfg: SyncConfig, ws: Workspace,
                 store, stop_after: str | None, given: dict[str, DataFrame] | None):
        self.spark, self.location, self.cfg, self.ws = spark, location, cfg, ws
        self.given = dict(given or {})
        self.store = store or TableStore(ws.child("store"))
        self.stop_after = stop_after
        self.current: dict[str, DataFrame] = {}
        self.out: dict[str, DataFrame] = {}
        self.placed: DataFrame | None = None
        self.copied: tuple[DataFrame, DataFrame] | None = None
        self.seconds: dict[str, float] = {}

    def table(self, name: str) -> DataFrame:
        return self.current[name]

    def source(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return read_table(self.spark, self.location, name)

    def commit(self, name: str, build, schema=None) -> DataFrame:
        t0 = time.perf_counter()
        if self.ws.committed(name) is not None:
            out = self.ws.read(name, schema)
        else:
            out = self.ws.write(build(), name, {n: F.expr(c) for n, c in COUNTED.get(name, {}).items()})
        self.seconds[name] = round(time.perf_counter() - t0, 3)
        self.out[name] = out
        if self.stop_after == name:
            raise SyncStopped(name)
        return out

    def done(self, step: str) -> None:
        if self.stop_after == step:
            raise SyncStopped(step)

    def load_inputs(self, names: list[str]) -> None:
        for n in names:
            if n in self.given:
                self.current[n] = self.given[n]
            elif n in CREATABLE and not fs.exists(self.spark, table_path(self.location, n)):
                # A first run: the staging and state tables start empty.
                self.current[n] = self.commit(f"inputs/{n}", lambda n=n: empty(self.spark, n),
                                              TABLES[n])
            else:
                self.current[n] = read_table(self.spark, self.location, n)

    # Steps. Each commits only what it adds or changes; later steps read the
    # committed pieces, and each table is rewritten at most once per run.

    def discover(self) -> None:
        names = ["discover/new_folders", "discover/new_files"]
        sf, st = self.table("staged_folders"), self.table("staged_files")
        if all(self.ws.committed(n) for n in names) and self.ws.get_value("discover/seen"):
            new_folders = self.commit(names[0], None, STAGED_FOLDERS)
            new_files = self.commit(names[1], None, STAGED_FILES)
        else:
            nodes = self.source("source_nodes")
            root = resolve_root(self.table("sync_state"), self.cfg)
            t0 = time.perf_counter()
            w = walk(nodes, root, self.cfg.prefix, chains=False, staged=st.select(F.col("document_id").alias("id")))
            self.seconds["discover/walk"] = round(time.perf_counter() - t0, 3)
            ts = self.cfg.ts
            new_folders = self.commit(names[0], lambda: staging.stage_new_folders(sf, w, ts),
                                      STAGED_FOLDERS)
            new_files = self.commit(names[1], lambda: staging.stage_new_files(st, w, ts),
                                    STAGED_FILES)
            self.ws.put_value("discover/seen", f"{files_seen(w)} {w.folders.count()}")
        self.current["staged_folders"] = sf.unionByName(new_folders)
        self.current["staged_files"] = st.unionByName(new_files)
        self.done("discover")

    def replicate_folders(self) -> None:
        sf = self.table("staged_folders")
        outcomes = self.commit(
            "replicate_folders/outcomes",
            lambda: self.store.create_folders(staging.folder_plan(sf)),
        )
        failed = outcomes.filter(F.col("outcome") != "created").select("folder_id")
        self.current["staged_folders"] = self.commit(
            "replicate_folders/staged_folders",
            lambda: staging.mark_folders_created(sf, failed), STAGED_FOLDERS,
        )
        self.done("replicate_folders")

    def replicate_files(self, blobs: DataFrame) -> None:
        st = self.table("staged_files")
        whole = "source_uri" in blobs.columns

        copied = None  # the files of this call's copy, with all that is known of them

        def outcomes() -> DataFrame:
            nonlocal copied
            if whole:
                return copy_source_files(st, blobs, self.store)
            plan = checkpointed(staging.fetched_plan(st, blobs, self.table("catalog_documents")))
            written = self.store.put_objects(staging.objects_to_write(plan, st))
            # Kept, as a store may write its objects whenever its answers are read.
            failed = checkpointed(written.filter(F.col("error").isNotNull()).select(
                "object_key", F.col("error").alias("_werr")
            ))
            if failed.isEmpty():
                copied = plan
                return copied.select("document_id", "object_key", "outcome", "mime", "error")
            bad = (F.col("outcome") == "ok") & F.col("_werr").isNotNull()
            copied = plan.join(failed, "object_key", "left").withColumns({
                "outcome": F.when(bad, F.lit("error")).otherwise(F.col("outcome")),
                "mime": F.when(bad, F.lit(None).cast("string")).otherwise(F.col("mime")),
                "error": F.when(bad, F.col("_werr")).otherwise(F.col("error")),
            })
            return copied.select("document_id", "object_key", "outcome", "mime", "error")

        def marked() -> DataFrame:
            if copied is None:
                return staging.apply_copy_outcomes(st, staging.missing_first(out, blobs))
            return staging.apply_copied(st, copied)

        out = self.commit("replicate_files/outcomes", outcomes, None if whole else COPY_OUTCOMES)
        self.current["staged_files"] = self.commit("replicate_files/staged_files", marked, STAGED_FILES)
        if copied is not None:  # registration need not look for these files again
            self.copied = st, staging.copied_files(copied.filter("NOT registered"))
        self.done("replicate_files")

    def register(self) -> None:
        c = self.cfg
        acc, d = self.table("accounts"), self.table("catalog_documents")
        st, copied = self.copied or (self.table("staged_files"), None)
        new = self.commit(
            "register/new_documents",
            lambda: docs.new_documents(st, acc, d, c.link_prefix, c.source_label, keep_found=True, copied=copied),
            REGISTERED,
        )
        # Later steps need not look up again what was found for the new documents.
        self.earlier, self.registered = d, new
        self.out["register/new_documents"] = new.select(*docs.DOC_COLUMNS)
        self.current["catalog_documents"] = d.select(*docs.DOC_COLUMNS).unionByName(self.out["register/new_documents"])
        self.done("register")

    def backfill_folders(self) -> None:
        c = self.cfg
        sf, acc, cf = self.table("staged_folders"), self.table("accounts"), self.table("catalog_folders")

        def build() -> DataFrame:
            linked, _, _ = hier.backfill_folders(sf, acc, cf, c.account_scope, c.strip_segments,
                                                 keep_flags=True, run_ts=c.ts)
            return linked

        flagged = self.commit("backfill_folders/catalog_folders", build)
        self.current["catalog_folders"] = flagged.select(*hier.FOLDER_COLUMNS)
        self.done("backfill_folders")

    def new_with_folders(self) -> DataFrame:
        """The run's new documents with their folders, found once for both steps that need them."""
        if self.placed is None:
            c = self.cfg
            self.placed = checkpointed(hier.find_folders(
                self.registered, self.table("catalog_folders"), c.account_scope, c.strip_segments
            ))
        return self.placed

    def backfill_documents(self) -> None:
        c = self.cfg
        d, st, cf = self.earlier, self.table("staged_files"), self.table("catalog_folders")

        def build() -> DataFrame:
            candidates = checkpointed(hier.document_candidates(d, st, c.account_scope, c.strip_segments))
            earlier = hier.folders_of(candidates, cf, few=True)
            return earlier.withColumn("_new", F.lit(False)).unionByName(
                hier.assignments(self.new_with_folders()).withColumn("_new", F.lit(True))
            )

        self.assigned = self.commit("backfill_documents/assignments", build)
        self.out["backfill_documents/assignments"] = self.assigned.drop("_new")
        self.done("backfill_documents")

    def enrich(self) -> None:
        """Placement, group propagation and enqueueing in one pass over the catalog.

        The three read and write disjoint columns (folder_id; match_group_id;
        enqueued_at and priority, judged on other columns), so applying them
        together equals applying them in order, with one rewrite instead of three.
        Documents none of them can change skip the joins.
        """
        c = self.cfg
        d, acc, st = self.earlier, self.table("accounts"), self.table("staged_files")

        def build() -> DataFrame:
            # Only documents with no folder, no group, or eligible for the queue can
            # change; the rest pass through without meeting any join.
            touch = (
                F.col("folder_id").isNull() | F.col("match_group_id").isNull()
                | docs.enqueue_eligible_flag()
            )
            found = self.assigned.filter("NOT _new AND folder_id IS NOT NULL").select(
                "id", F.col("folder_id").alias("_fid")
            )
            new = self.new_with_folders().drop("_folder_path", "_relative_path")
            # Few earlier documents were placed just now; the others need no look at the placements.
            earlier = in_bitmap(d.filter(touch), F.xxhash64("id"), bitmap(found, F.xxhash64("id")), "placed")
            earlier = earlier.filter("placed").join(found, "id", "left").unionByName(
                earlier.filter("NOT placed").withColumn("_fid", F.lit(None).cast("string"))
            ).drop("placed")

            def grouped(documents: DataFrame, staged: DataFrame | None, accounts: DataFrame | None) -> DataFrame:
                queued, _ = docs.enqueue_documents(documents, staged, c.ts, c.priority, keep_flags=True)
                return docs.propagate_match_group(queued, accounts, keep_flags=True)[0]

            changed = grouped(earlier, st, acc).unionByName(grouped(new, None, None))
            placed = changed.withColumn("folder_id", F.coalesce("folder_id", "_fid")).drop("_fid")
            rest = d.filter(~touch).select(
                *docs.DOC_COLUMNS, *[F.lit(False).alias(f) for f in ("_matched", "_changed", "_go")]
            )
            return placed.unionByName(rest)

        self.done("propagate_groups")
        flagged = self.commit("enrich/catalog_documents", build)
        self.current["catalog_documents"] = flagged.select(*docs.DOC_COLUMNS)
        self.done("enqueue")

    def record_state(self) -> None:
        s = self.table("sync_state")
        self.current["sync_state"] = self.commit(
            "record_state/sync_state", lambda: upsert_state(s, self.cfg.ts, self.cfg.state_key),
            SYNC_STATE,
        )
        self.done("record_state")

    def metrics(self) -> DataFrame:
        """(metric, value) rows, as counted when the outputs were written."""
        files, folders = (self.ws.get_value("discover/seen") or "0 0").split()
        rows = {"files_seen": int(files), "folders_seen": int(folders)}
        for name in COUNTED:
            rows |= self.ws.counts(name)
        return self.spark.createDataFrame(list(rows.items()), "metric string, value bigint")


def recorded_config(ws: Workspace, cfg: SyncConfig) -> SyncConfig:
    """The parameters a run began with; `cfg` is recorded if it begins now."""
    known = {}
    for f in fields(SyncConfig):
        value = getattr(cfg, f.name)
        name = f"config/{f.name}"
        ws.put_value(name, iso_text(value) if f.name == "run_ts" else json.dumps(value))
        text = ws.get_value(name)
        known[f.name] = utc(text) if f.name == "run_ts" else json.loads(text)
    return SyncConfig(**known)


def run_sync(spark: SparkSession, location: str, cfg: SyncConfig, run_id: str | None = None,
             skip_discovery: bool = False, stop_after: str | None = None, store=None,
             workspace: Workspace | None = None, given: dict[str, DataFrame] | None = None
             ) -> SyncResult:
    """Run (or resume) one daily sync over the tables in `location`.

    The run's outputs live in a workspace under the session's checkpoint
    folder (or `workspace`); `run_id` names it, and passing the id of an
    interrupted run resumes it, with the run time and the other parameters that it
    began with, whatever `cfg` says then. `store` receives the copied objects and
    folder objects (default: Parquet tables in the workspace). `given` maps
    table names to frames that replace the tables read from `location`
    (for example the final tables of a previous run).

    If the given source_blobs have a column source_uri in place of content, files are copied
    whole from there, and `store` must be a FileStore at a destination that outlives the run.
    """
    if "source_uri" in (given or {}).get("source_blobs", empty(spark, "source_blobs")).columns:
        if not isinstance(store, FileStore):
            raise ValueError("copying whole files needs a FileStore at a named destination")
    ws = workspace or Workspace.for_run(spark, "sync", run_id)
    cfg = recorded_config(ws, cfg)
    r = _Run(spark, location, cfg, ws, store, stop_after, given)
    r.load_inputs(["staged_files", "staged_folders", "sync_state", "accounts",
                   "catalog_documents", "catalog_folders"])
    if not skip_discovery:
        r.discover()
    r.replicate_folders()
    r.replicate_files(r.source("source_blobs"))
    r.register()
    r.backfill_folders()
    r.backfill_documents()
    r.enrich()
    r.record_state()
    tables = {k: r.current[k] for k in (
        "staged_files", "staged_folders", "sync_state", "accounts", "catalog_documents", "catalog_folders")}
    outputs = {
        "copy_outcomes": r.out["replicate_files/outcomes"],
        "folder_outcomes": r.out["replicate_folders/outcomes"],
        "assignments": r.out["backfill_documents/assignments"],
        "new_documents": r.out["register/new_documents"],
    }
    return SyncResult(tables=tables, metrics=r.metrics(), workspace=ws,
                      outputs=outputs, seconds=r.seconds)


def publish(result: SyncResult, location: str, buckets: int | None = None) -> None:
    """Write the run's final staging, state, account and catalog tables as a table set at `location`.

    The next run starts from that set, with a new listing and new fetches. The staging tables are
    partitioned by `processed`, so that what is pending is read without the rest. The location must not
    exist yet. The set is written beside it and moved there at the end, so it is complete or absent.

    With `buckets`, staged files are kept in that many buckets by document id, and the joins of later
    runs on that id don't shuffle them (see `folio.sources.buckets`).
    """
    spark = result.workspace.spark
    if fs.exists(spark, location):
        raise FileExistsError(location)
    made = f"{location.rstrip('/')}-{uuid.uuid4().hex}.partial"
    for name, df in result.tables.items():
        parts, path = PARTITIONS.get(name, ()), table_path(made, name)
        if buckets and name in BUCKET_KEYS:
            write_buckets(df, path, BUCKET_KEYS[name], buckets, parts)
        else:
            df.write.mode("errorifexists").partitionBy(*parts).parquet(path, compression=COMPRESSION)
    fs.rename(spark, made, location)


__all__ = ["METRICS", "STEPS", "SyncConfig", "SyncResult", "SyncStopped", "publish", "run_sync"]
