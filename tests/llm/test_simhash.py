import random

import numpy as np
import xxhash

from folio.llm import simhash as module
from folio.llm.components import connected_components
from folio.llm.simhash import fingerprint, near_links, simhash_groups


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest reachable id of each id, by comparing every pair."""
    ids, smallest = list(prints), {i: i for i in prints}
    near = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= distance]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    return smallest


TEXTS = [
    "", None, "  \n", "One", "one", "one two three four", "ONE two\tthree  four", "a b c d e f g " * 50, "É é x y z w",
    "x" * 100_000, *(" ".join(random.Random(i // 3).choices("abcdefghij", k=200)) + " end" * (i % 3) for i in range(60)),
]


def test_fingerprints_equal_the_plain_rule():
    for text in TEXTS:
        assert fingerprint(text) == plain_fingerprint(text), repr(text)


def test_groups_equal_those_of_all_pairs(spark):
    rows = [(i * 3, t, "x") for i, t in enumerate(TEXTS)] + [(9, TEXTS[3], "x")]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    want = groups({i: plain_fingerprint(t) for i, t, _ in rows}, 4)
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.fingerprint == f"{plain_fingerprint(TEXTS[r.doc_id // 3]):016x}" for r in got)


def test_no_link_is_lost_among_clustered_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 40)  # so that crowded cells are spread over blocks
    rng = np.random.default_rng(1)
    prints = {}
    for centre in rng.integers(0, 2**63, 60):
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            prints[int(centre) ^ sum(1 << int(f) for f in flips)] = 0
    ids = {i: fp for i, fp in enumerate(prints)}
    table = spark.createDataFrame([(i, fp - (1 << 64) if fp >> 63 else fp) for i, fp in ids.items()], "node long, fp long")
    for distance in (0, 1, 4):
        found = {r.node: r.component for r in connected_components(near_links(table, distance)).collect()}
        assert {i: found.get(i, i) for i in ids} == groups(ids, distance)


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
