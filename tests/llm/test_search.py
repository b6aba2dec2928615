import math
import random
import re
from collections import Counter

import pytest

from folio.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, k):
    """Every document scored for every item, from the formula."""
    counts = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(TERM.findall((text or "").translate(UPPER))) if t in c
            )
            if score > 0:
                scored.append((-score, math.inf if i is None else i))
        out += [(item, r, None if i == math.inf else i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def tables():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "été", "東京", "A1", "a1", "İ"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.choice([1, 5, 40, 400])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(None, docs[7][1]), (7, docs[7][1])]
    docs += [(2000, None), (2001, ""), (2002, "... !"), (2003, "only-here_twice only")]
    items = [(i, ", ".join(pick.choices(words, k=pick.choice([1, 3, 30])))) for i in range(25)]
    return docs, items + [(50, docs[7][1]), (51, None), (52, "!"), (53, "Only HERE"), (53, "twice"), (None, "w1")]


@pytest.mark.parametrize("head,block_bytes", [(10_000, 4_000_000), (20, 500)])
def test_results_equal_scoring_every_document(spark, monkeypatch, head, block_bytes):
    monkeypatch.setattr(search, "HEAD", head)
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    docs, items = tables()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = search.best_documents(
            spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3),
            spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"), 10,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in got), key=str) == plain_search(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), items, 5).count() == 0
    assert search.best_documents(docs, items.limit(0), 5).count() == 0
