from collections import Counter

import pytest
from pyspark.sql import functions as F

from folio.llm.mixing import leaf_budgets, mix_sources


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "x", 1000.0), ("b", "y", 1000.0), ("c", "x", 5.0), ("d", "x", 9.0)],
        "domain string, lang string, capacity double")
    weights = {"domain": {"a": 4, "b": 4, "c": 2, "d": 0}, "lang": {"x": 1, "y": 1}}
    got = {(r.domain, r.lang): r.budget for r in leaf_budgets(leaves, ["domain", "lang"], weights, 500.0).collect()}
    # c leaves 95 of its 100 to a and b alike; a's x leaves its surplus to a's y, not to b.
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 237.5, ("b", "x"): 123.75, ("b", "y"): 123.75, ("c", "x"): 5})


def corpus(spark):
    rows = [(i, " ".join(["w"] * (i % 17)), "big" if i % 3 else f"s{i % 5}") for i in range(3000)]
    rows += [(5000, None, None), (5001, "a b", None), (5002, "", "s1"), (1, "w", "big"), (None, "w w", "s1")]
    return spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, source string, epoch int")


def test_leaves_get_their_share(spark):
    docs = corpus(spark)
    levels = {"source": F.col("source")}
    weights = {"source": {"big": 1, "s0": 1, "s1": 0}}
    held = Counter()
    for r in docs.collect():
        held[r.source or ""] += len((r.text or "").split())
    total = sum(held.values())
    for share, epochs in ((0.02, 1), (0.5, 2), (1.0, 1), (2.5, 3)):
        mixed = mix_sources(docs, levels, weights, share, epochs)
        assert mixed.columns == ["doc_id", "text", "source", "epoch"]
        rows = mixed.collect()
        got = Counter()
        for r in rows:
            got[r.source or ""] += len((r.text or "").split())
        capacity = {s: n * epochs for s, n in held.items() if s != "s1"}
        left, open_, want = total * share, set(capacity), {}
        while open_:
            full = {s for s in open_ if capacity[s] <= left / len(open_)}
            if not full:
                want |= {s: left / len(open_) for s in open_}
                break
            want |= {s: capacity[s] for s in full}
            left -= sum(capacity[s] for s in full)
            open_ -= full
        assert got.keys() <= want.keys()
        assert all(want[s] - 1e-6 <= got[s] <= want[s] + 17 + 1 for s in want), (share, got, want)
        times = Counter((r.doc_id, r.text) for r in rows)
        times.pop((1, "w"), None)  # two rows of the table
        assert max(times.values()) <= epochs
        by_epoch = {s: {r.epoch for r in rows if r.source == s} for s in want}
        assert all(e == set(range(1, len(e) + 1)) for e in by_epoch.values())
    again = mix_sources(docs.repartition(7), levels, weights, 0.5, 2)
    def key(r):
        return str(r.doc_id), r.epoch

    assert sorted(map(key, again.collect())) == sorted(map(key, mix_sources(docs, levels, weights, 0.5, 2).collect()))


def test_empty_table(spark):
    assert mix_sources(corpus(spark).limit(0), {"source": F.col("source")}, {}).count() == 0
