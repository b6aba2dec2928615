import random

import numpy as np
from pyspark.sql import functions as F

from folio.llm.quality import FEATURES, estimate_prior, features, fit_positive_unlabelled, in_fold, quality_score, train_quality


def made_texts(n, seed=1):
    """Made-up prose, and the same kind of words with marks, capitals or repeats as junk."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        kind = rng.randint(0, 9)
        if kind == 0:
            words = [w + "$$$" for w in words]
        elif kind == 1:
            words = [w.upper() + "!!" for w in words]
        elif kind == 2:
            words = [w for w in words[:10] for _ in range(15)]
        rows.append((i, " ".join(words), int(kind > 2)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_texts(1200)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    held_out = in_fold(F.col("doc_id"))
    model = train_quality(docs, labels.filter(~held_out))
    scored = docs.filter(held_out).select("doc_id", quality_score(F.col("text"), model).alias("score")).collect()
    right = [(r.score >= 0.7) == bool(rows[r.doc_id][2]) for r in scored]
    assert len(right) > 200 and np.mean(right) > 0.97


def test_risk_fit_finds_the_bad_among_unlabelled_texts():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(1, 0.5, (3000, 2)), rng.normal(-2, 0.5, (300, 2))
    model = fit_positive_unlabelled(good[:1500], np.concatenate([good[1500:], bad]), 1500 / 1800)
    assert (model.score(good) > 0.7).mean() > 0.97 and (model.score(bad) < 0.7).mean() > 0.97


def test_good_labels_alone_are_enough(spark):
    rows = made_texts(2000)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, _, q in rows[:800] if q], "doc_id long, quality int")
    scored = docs.filter("doc_id >= 800").select("doc_id", quality_score(F.col("text"), train_quality(docs, labels)).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == bool(rows[r.doc_id][2]) for r in scored]) > 0.95


def test_prior_of_unlabelled_texts():
    rng = np.random.default_rng(0)
    for share in (0.2, 0.5, 0.9):
        n = int(4000 * share)
        mixed = rng.permutation(np.concatenate([rng.normal(1, 0.5, (n, 2)), rng.normal(-2, 0.5, (4000 - n, 2))]))
        assert abs(estimate_prior(rng.normal(1, 0.5, (2000, 2)), mixed) - share) < 0.06


def test_documents_under_one_id_count_once(spark):
    rows = [(i, t) for i, t, _ in made_texts(60)]
    docs = spark.createDataFrame(rows + [rows[0]] * 500, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    once = train_quality(docs.dropDuplicates(), labels)
    assert np.allclose(train_quality(docs, labels).weights, once.weights)


def test_odd_rows(spark):
    assert features(None) == features("") == [0.0] * len(FEATURES)
    assert np.isfinite([features(t) for t in (" ", "\n", "x", "é" * 3_000_000)]).all()
    docs = spark.createDataFrame([(1, "good text"), (1, "good text"), (2, None), (3, "bad")], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(3, 0)], [(None, 1), (1, None)], [(1, 1), (3, 0), (2, 0)]):
        model = train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r[0] for r in docs.select(quality_score(F.col("text"), model)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(quality_score(F.col("text"), model)).count() == 0
