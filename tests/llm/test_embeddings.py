import numpy as np

from folio.llm import embeddings as module
from folio.llm.embeddings import close_pairs, embedding_groups, quantise


def cosines(x):
    x = np.asarray(x, np.float32).astype(np.float64)
    size = np.linalg.norm(x, axis=1)
    return x @ x.T / np.outer(size, size)


def test_bounds_hold_for_every_pair():
    x = np.random.default_rng(2).normal(size=(300, 16)) ** 3
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    q, s, e = quantise(unit)
    gap = np.abs(unit @ unit.T - (q.astype(int) @ q.T.astype(int)) * np.outer(s, s))
    assert (gap <= e[:, None] + e * (1 + e[:, None]) + 1e-12).all()
    found = {(i, j) for a, b in close_pairs(x, x, True, 0.9) for i, j in zip(a.tolist(), b.tolist())}
    want = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    assert found == {tuple(p) for p in want.tolist()} and found


def test_links_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE", 16)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    x = [(centres[i % 12] + rng.normal(size=8) * 0.22).tolist() for i in range(150)]
    x[40:60] = [x[40]] * 20  # copies
    rows = [(i * 2, v, i % 12 % 3) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    rows += [(1001 + i, v, 0) for i, v in enumerate(odd)] + [(2001, x[0], None), (2003, x[0][:4], 0)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, n_links int")
    got = {r.vec_id: r for r in embedding_groups(table).collect()}
    labels = np.array([r[2] for r in rows[:150]])
    near = (cosines(x) >= 0.93) & (labels[:, None] == labels) & ~np.eye(150, dtype=bool)
    smallest = np.arange(150)
    for _ in range(150):
        smallest = np.minimum(smallest, np.where(near, smallest, 999).min(axis=1))
    assert len(got) == len(rows) and near.sum() > 300
    for i in range(150):
        r = got[i * 2]
        assert (r.n_links, r.component_id, r.kept) == (near[i].sum(), smallest[i] * 2, smallest[i] == i)
    assert all((got[r[0]].n_links, got[r[0]].component_id, got[r[0]].kept) == (0, r[0], True) for r in rows[150:])


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
