import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import periodic


def plain_runs(words):
    """All runs of a short text, by trying every period at every place."""
    best = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if length >= max(6, 4 * q):
                best.setdefault((start, length), q)
            i += 1
    return sorted((s, q, n) for (s, n), q in best.items())


def texts():
    pick = random.Random(3)
    out = [None, "", " ", "a", "a a a a a", "a a a a a a", "a b " * 40, "x\ty\nz  " * 5 + "x", "é 東京 x " * 9]
    for q in [7, 33, 63, 100, 127, 128]:  # four periods and nothing else
        out.append(" ".join([f"w{i}" for i in range(q)] * 4))
    for n in [30, 200, 700, 1500]:
        for letters in ["ab", "abcdefghij"]:
            words = [pick.choice(letters) for _ in range(n)]
            for _ in range(4):  # plant repeats of every size, some of them touching
                at, q = pick.randrange(n), pick.randrange(1, n // 5)
                for i in range(at + q, min(n, at + q * pick.randrange(3, 9) + pick.randrange(q))):
                    words[i] = words[i - q]
            out.append(" ".join(words))
    return out


@pytest.mark.parametrize("tile", [16, 64, 32_768])
def test_runs_equal_those_found_by_trying_all_periods(spark, tile):
    rows = [(i, t, "kept", 5) for i, t in enumerate(texts())] + [(None, "a b " * 40, None, 5), (None, None, None, 5)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, runs int")
    got = periodic.periodic_runs(docs, tile=tile)
    assert got.columns == ["doc_id", "text", "key", "n_words", "runs"]
    got = got.withColumn("short", periodic.collapsed(F.col("text"), F.col("runs"))).collect()
    assert sorted((str(r.doc_id), str(r.text), str(r.key)) for r in got) == sorted(
        (str(i), str(t), str(k)) for i, t, k, _ in rows
    )
    for r in got:
        words = periodic.words_of(r.text)
        want = plain_runs(words)
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words), repr(r.text)[:60]
        dropped = {i for s, q, n in want for i in range(s + q, s + n)}
        assert r.short.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_one_word_repeated_many_times():
    parts = [(1, 2048, np.zeros(30_000, np.int32))]
    rows = np.concatenate([rows for _, rows in periodic.solve(parts)])
    assert len(rows) == 4095 and all(s == 0 and e == 30_000 - q for q, s, e in rows)


def test_empty_table(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], "text string")).count() == 0
