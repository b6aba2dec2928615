"""Steps move no more rows between tasks than they need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from folio.operators.bitmaps import bitmap, in_bitmap
from folio.operators.documents import enqueue_documents, new_documents, propagate_match_group, unregistered_files
from folio.operators.hierarchy import _live_lookup, assign_folders
from folio.operators.matching import _likely_roots, prefix_pairs
from folio.operators.staging import (
    apply_copied, apply_copy_outcomes, copied_files, copy_plan, fetched_plan, missing_first, objects_to_write, stage_new_files,
)
from folio.operators.tree import walk
from folio.schemas import TABLES

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_few_prefixes_that_are_no_roots_reach_the_join(spark):
    roots = spark.createDataFrame([(f"A/{i}/",) for i in range(50)] + [("A/1",), ("",)], "root_path string")
    prefixes = spark.range(5000).selectExpr("concat('A/', id, '/') AS _prefix", "true AS _slash")
    left = {r._prefix for r in _likely_roots(prefixes, roots, "root_path").collect()}
    assert {f"A/{i}/" for i in range(50)} <= left and len(left) < 60
    paths = spark.createDataFrame([("A/1/x",), ("A/12/",), ("B",)], "path string")
    pairs = {(r.path, r.root_path) for r in prefix_pairs(paths, "path", roots).collect()}
    assert pairs == {
        ("A/1/x", "A/1/"), ("A/1/x", "A/1"), ("A/1/x", ""), ("A/12/", "A/12/"), ("A/12/", "A/1"), ("A/12/", ""), ("B", ""),
    }


def test_a_walk_that_knows_the_staged_files_finds_the_new_ones(spark):
    rows = [("d", "r", "folder", "D"), ("1", "d", "file", "a"), ("2", "d", "file", "b"), ("3", "r", "file", "c"), ("4", "x", "file", "e")]
    nodes = spark.createDataFrame([(*r, None, None, None, AT) for r in rows], "id string, parent_id string, type string, name string, size long, modified_at string, content_type string, listed_at timestamp")
    staged = spark.createDataFrame([(i, i, "A", None, None, None, AT, True) for i in ("1", "1", "9")], TABLES["staged_files"])
    told = walk(nodes, "r", "A", chains=False, staged=staged.selectExpr("document_id AS id"))
    new, plain = stage_new_files(staged, told, AT), stage_new_files(staged, walk(nodes, "r", "A"), AT)
    assert sorted(new.collect()) == sorted(plain.collect())
    assert {(r.document_id, r.folder_path) for r in new.collect()} == {("2", "A/D"), ("3", "A")}


def test_new_documents_need_no_second_lookup(spark):
    staged = spark.createDataFrame([(i, i, "A/B/C", 1, "image/png", None, AT, True) for i in ("1", "2")], TABLES["staged_files"])
    accounts = spark.createDataFrame([("a", "A/B/", "g"), ("b", "A/", None)], "id string, root_path string, match_group_id string")
    documents = spark.createDataFrame([], TABLES["catalog_documents"])
    folders = spark.createDataFrame([("f", "a", "C", "C", None, None)], TABLES["catalog_folders"])
    new = new_documents(staged, accounts, documents, "x", keep_found=True)
    plain = new_documents(staged, accounts, documents, "x")
    assert sorted(new.select(plain.columns).collect()) == sorted(plain.collect())
    placed, looked_up = assign_folders(documents, staged, folders, new=new), assign_folders(plain, staged, folders)
    assert sorted(placed.collect(), key=str) == sorted(looked_up.collect(), key=str) and placed.count() == 4
    queued = enqueue_documents(new, None, AT, keep_flags=True)[0].drop("_folder_path")
    done = propagate_match_group(queued, None)[0]
    expected = propagate_match_group(enqueue_documents(plain, staged, AT)[0], accounts)[0]
    assert sorted(done.collect(), key=str) == sorted(expected.collect(), key=str)


def test_files_and_their_content_are_joined_once(spark):
    # Made-up files: "1" and "2" share a key, "3" is gone, "4" has no answer, "5" holds the key of "6" already.
    names = {"1": "a", "2": "a", "3": "c", "4": "d", "5": "e", "6": "e"}
    staged = spark.createDataFrame([(i, n, "A", 1, None, None, AT, i == "5") for i, n in names.items()], TABLES["staged_files"])
    answers = [("1", 200, b"%PDF-1"), ("2", 200, b"GIF89a"), ("3", 404, None), ("6", 200, b"x")]
    blobs = spark.createDataFrame(answers, TABLES["source_blobs"])
    plan, narrow = fetched_plan(staged, blobs), copy_plan(staged, blobs)
    assert sorted(plan.select(narrow.columns).collect()) == sorted(narrow.collect())
    written = objects_to_write(plan, staged)
    assert sorted(written.collect()) == sorted(objects_to_write(narrow, staged, blobs).collect())
    assert {(r.document_id, bytes(r.content)) for r in written.collect()} == {("2", b"GIF89a"), ("6", b"x")}
    marked = apply_copied(staged, plan.localCheckpoint())
    expected = apply_copy_outcomes(staged, missing_first(narrow, blobs))
    assert sorted(marked.collect(), key=str) == sorted(expected.collect(), key=str)
    assert "Exchange" not in marked._jdf.queryExecution().toString()


def test_only_files_that_may_share_a_key_are_compared(spark):
    held = bitmap(spark.range(50), F.xxhash64("id"))
    flags = in_bitmap(spark.range(5000), F.xxhash64("id"), held, "may").filter("may")
    found = {r.id for r in flags.collect()}
    assert set(range(50)) <= found and len(found) < 60


def test_only_folders_that_are_looked_for_reach_the_lookup(spark):
    folders = spark.range(5000).selectExpr(
        "concat('f', id) AS id", "'a' AS account_id", "'n' AS name", "concat('A/', id) AS path",
        "CAST(NULL AS string) AS parent_id", "CAST(NULL AS timestamp) AS deleted_at",
    )
    wanted = spark.createDataFrame([("a", "A/1"), ("a", "A/77"), ("b", "A/2"), ("a", None)], "account_id string, place string")
    found = {(r.place, r.folder_id) for r in _live_lookup(folders, wanted, "place").collect()}
    assert {("A/1", "f1"), ("A/77", "f77")} <= found and len(found) < 20


def test_unregistered_files_are_found_by_their_ids(spark):
    ids = ["1", "1", "2", "3", None]
    staged = spark.createDataFrame([(i, "n", "A/B", 1, "image/png", None, AT, True) for i in ids], TABLES["staged_files"])
    documents = spark.createDataFrame([("2",), (None,), ("9",)], "document_id string")
    assert sorted(str(r.document_id) for r in unregistered_files(staged, documents).collect()) == ["1", "1", "3", "None"]


def test_files_copied_just_now_are_registered_without_a_second_look(spark):
    # Made-up files: "1" was copied earlier, "2" and "3" are copied now, "4" can't be read; the catalog has "3".
    staged = spark.createDataFrame([(i, i, "A/B", 1, None, None, AT, i == "1") for i in "1234"], TABLES["staged_files"])
    blobs = spark.createDataFrame([("2", 200, b"%PDF-1"), ("3", 200, b"GIF89a"), ("4", 500, None)], TABLES["source_blobs"])
    accounts = spark.createDataFrame([("a", "A/B/", "g")], "id string, root_path string, match_group_id string")
    documents = spark.createDataFrame([("d", "3", *[None] * 13)], TABLES["catalog_documents"])
    plan = fetched_plan(staged, blobs, documents)
    told = new_documents(staged, accounts, documents, "x", copied=copied_files(plan.filter("NOT registered")))
    plain = new_documents(apply_copied(staged, plan), accounts, documents, "x")
    assert sorted(told.collect(), key=str) == sorted(plain.collect(), key=str)
    assert {r.document_id for r in told.collect()} == {"1", "2"}
