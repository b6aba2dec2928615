"""Properties: the prefix equi-join equals a brute-force prefix test, and global
positions do not depend on how the input is partitioned."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from folio.operators.matching import match_prefix
from folio.operators.paging import with_position

SEGMENTS = ["Clients", "Acme", "Acme Corp", "acme", "Tax", "Tax ", "é", "é", "2024", "", "a/b"]


def _random_path(rng):
    return "/".join(rng.choice(SEGMENTS) for _ in range(rng.randint(0, 5)))


def _random_root(rng):
    r = rng.random()
    if r < 0.05:
        return None
    if r < 0.1:
        return ""
    root = _random_path(rng)
    return root + "/" if rng.random() < 0.6 else root


def test_prefix_join_equals_brute_force(spark):
    rng = random.Random(11)
    paths = [(i, _random_path(rng)) for i in range(400)] + [(400, None), (401, "")]
    roots = [(f"a{j}", _random_root(rng)) for j in range(60)]
    texts = spark.createDataFrame(paths, "k int, p string")
    accts = spark.createDataFrame(roots, "account_id string, root_path string")
    got = sorted((r.k, r.account_id) for r in match_prefix(texts, F.col("p"), accts).collect())
    want = sorted((k, a) for k, p in paths for a, root in roots
                  if p is not None and root is not None and p.startswith(root))
    assert got == want
    assert len(want) > 400


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_positions_do_not_depend_on_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [(f"f{rng.randint(0, 10_000):05d}", rng.randint(0, 6)) for _ in range(500)]
    df = spark.createDataFrame(rows, "folder_id string, depth int").repartition(partitions)
    got = [(r.depth, r.folder_id, r.position) for r in
           with_position(df, ["depth", "folder_id"]).orderBy("position").collect()]
    assert [p for _, _, p in got] == list(range(1, len(rows) + 1))
    assert [(d, f) for d, f, _ in got] == sorted((d, f) for f, d in rows)
