"""The listing streamed by time: one file in many batches, restarts, odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from folio.operators.staging import walked_files
from folio.operators.tree import walk
from folio.plans.workspace import Workspace
from folio.schemas import STAGED_FILES, TABLES
from folio.sources import listing_by_time
from folio.sources.tables import empty
from folio.streaming.sync_stream import run_listing_stream_by_time
from tests.conftest import RUN, bag
from tests.test_streams import FIRST, SECOND, _stager, _write

DAY = dt.timedelta(days=1)


def whole(spark, rows):
    nodes = spark.createDataFrame(rows, TABLES["source_nodes"])
    return bag(walked_files(walk(nodes, "root", "Clients"), RUN).select(*STAGED_FILES.names).collect())


def test_one_file_arrives_in_a_batch_for_each_span(spark, tmp_dir):
    _write(f"{tmp_dir}/listing", "all.parquet", FIRST + SECOND)
    ws = Workspace(spark, f"{tmp_dir}/state")
    got = run_listing_stream_by_time(spark, f"{tmp_dir}/listing/all.parquet", _stager(spark, ws), f"{tmp_dir}/c", DAY)
    assert bag(got.select(*STAGED_FILES.names).collect()) == whole(spark, FIRST + SECOND)
    changes = [n for n in range(9) if ws.committed(f"changes/{n:012d}") is not None]
    assert len(changes) == 3


def test_a_stop_between_batches_loses_and_repeats_nothing(spark, tmp_dir):
    _write(f"{tmp_dir}/listing", "all.parquet", FIRST + SECOND)
    stager, seen, stops = _stager(spark, Workspace(spark, f"{tmp_dir}/state")), [], [0, 1]

    def stopping(batch, b):
        if b in stops:  # each batch fails once, before or after its rows are staged
            stops.remove(b)
            if b:
                stager(batch, b)
            raise RuntimeError("stopped")
        seen.extend(r.id for r in batch.collect())
        stager(batch, b)

    stopping.latest, stopping.base_files = stager.latest, stager.base_files
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            run_listing_stream_by_time(spark, f"{tmp_dir}/listing", stopping, f"{tmp_dir}/c", DAY)
    got = run_listing_stream_by_time(spark, f"{tmp_dir}/listing", stopping, f"{tmp_dir}/c", DAY)
    assert sorted(seen) == sorted(r[0] for r in FIRST + SECOND)
    # Later rows are taken up by the next run, and only they.
    later = [("f9", "dA", "file", "z.pdf", 1, None, None, RUN)]
    _write(f"{tmp_dir}/listing", "later.parquet", later)
    seen.clear()
    got = run_listing_stream_by_time(spark, f"{tmp_dir}/listing", stopping, f"{tmp_dir}/c", 30 * DAY)
    assert seen == ["f9"]
    assert bag(got.select(*STAGED_FILES.names).collect()) == whole(spark, FIRST + SECOND + later)


def test_an_empty_listing_stages_nothing(spark, tmp_dir):
    empty(spark, "source_nodes").write.parquet(f"{tmp_dir}/listing")
    stager = _stager(spark, Workspace(spark, f"{tmp_dir}/state"))
    assert run_listing_stream_by_time(spark, f"{tmp_dir}/listing", stager, f"{tmp_dir}/c", DAY).count() == 0


def test_rows_without_a_time_come_first_and_large_files_are_shared_out(tmp_dir, monkeypatch):
    rows = FIRST + [("x", "dA", "file", "x.pdf", 1, None, None, None)]
    _write(f"{tmp_dir}/listing", "all.parquet", rows)
    monkeypatch.setattr(listing_by_time, "PART_BYTES", 1000)
    first, last = (int(f(r[7] for r in FIRST).timestamp()) * 1_000_000 for f in (min, max))
    reader = listing_by_time.ListingReader(
        {"path": f"{tmp_dir}/listing", "progress": f"{tmp_dir}/p", "first": first, "last": last, "span": 3_600_000_000})
    start, ids = reader.initialOffset(), []
    while (end := reader.latestOffset()) != start:
        parts = reader.partitions(start, end)
        assert len(parts) > 1
        ids.append(sorted(i for p in parts for b in reader.read(p) for i in b["id"].to_pylist()))
        start = end
    assert ids[0] == ["dA", "f1", "x"] and sorted(sum(ids, [])) == sorted(r[0] for r in rows)
