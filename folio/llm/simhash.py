"""Near duplicates by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.components import connected_components, spanning_roots
from folio.session import checkpoint_dir

# Seed of the shingle hash.
SEED = 42
# A fingerprint is cut into 32 segments of two bits; a segment's bit count is 0, 1 or 2.
SEGMENTS = 32
EVEN_BITS = 0x5555555555555555
# Cells with more fingerprints than this are compared in blocks of this size, one task each.
BLOCK = 16_384
# Shingles whose bits are counted at once.
CHUNK = 65_536


def fingerprint(text: str | None, words_per_shingle: int = 4, seed: int = SEED) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    A-Z are lower-cased and words are runs of anything but ASCII white space. Each shingle,
    repeats included, is hashed as its words joined by single spaces; a bit is 1 if it is set in
    over half the hashes. A text of fewer words is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(words_per_shingle, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK):
        spans = zip(first[at:at + CHUNK].tolist(), last[at:at + CHUNK].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:b], seed) for a, b in spans]), np.uint8)
        ones += np.unpackbits(hashes).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def simhash(text: Column, words_per_shingle: int = 4) -> Column:
    """`fingerprint` of a text column, as a signed long with the same bits."""

    def hashed(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t.as_py(), words_per_shingle) for t in texts]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    hashed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(hashed, "long")(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def grid_cells(fingerprint_col: Column, distance: int) -> Column:
    """The grid cells of a fingerprint: an array of (grid, cell).

    A fingerprint is embedded as its 32 segment bit counts. The Manhattan distance between two
    embeddings never exceeds the number of differing bits. The counts are dealt to distance + 2
    bands. Embeddings within `distance` differ in at most that many bands, so they agree in all
    counts of at least two: every pair of bands makes a grid, whose cells are the counts in both.
    """
    bands = distance + 2
    if not 0 <= distance <= SEGMENTS - 2:
        raise ValueError(f"distance must be between 0 and {SEGMENTS - 2}")
    masks = [sum(3 << 2 * s for s in range(b, SEGMENTS, bands)) for b in range(bands)]
    even, next_bit = F.lit(EVEN_BITS), F.shiftrightunsigned(fingerprint_col, 1)
    # Two bits for each segment's count: 10 if both its bits are set, 01 if one is.
    both = F.shiftleft(fingerprint_col.bitwiseAND(next_bit).bitwiseAND(even), 1)
    counts = both.bitwiseOR(fingerprint_col.bitwiseXOR(next_bit).bitwiseAND(even))
    return F.array(*[
        F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(_signed(a | b))).alias("cell"))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ])


def _close_pairs(cells: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Root links among rows sorted by cell and total bit count: (row, smallest row of its group)."""
    totals = np.bitwise_count(prints).astype(np.int16)
    at = np.arange(len(prints))
    root = at
    left, right, held = [], [], 0
    shift = 0
    while len(at):
        shift += 1
        at = at[:np.searchsorted(at, len(prints) - shift)]
        near = (cells[at + shift] == cells[at]) & (totals[at + shift] - totals[at] <= distance)
        at = at[near]  # rows are sorted, so no later row can be near either
        hit = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= distance]
        left.append(hit)
        right.append(hit + shift)
        held += len(hit)
        if held > 1_000_000:  # keep the links' span, not the links
            known = np.flatnonzero(root != np.arange(len(root)))
            root = spanning_roots(np.concatenate([known, *left]), np.concatenate([root[known], *right]), len(root))
            left, right, held = [], [], 0
    known = np.flatnonzero(root != np.arange(len(root)))
    root = spanning_roots(np.concatenate([known, *left]), np.concatenate([root[known], *right]), len(root))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def _link_cells(distance: int):
    """mapInArrow function: spanning links (a, b) within each block pair of rows sorted by it."""
    names = ("grid", "cell", "one", "two")

    def link(held: pa.Table) -> pa.RecordBatch:
        held = held.combine_chunks()
        keys = np.stack([held[c].to_numpy().astype(np.int64) for c in names])
        starts = np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        nodes = held["node"].to_numpy()
        a, b = _close_pairs(np.cumsum(starts), held["fp"].to_numpy().view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[c].to_numpy().astype(np.int64) for c in names])
            # The last cell may go on in the next batch, so it is kept back.
            cut = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0))[-1] + 1) if (keys != keys[:, -1:]).any() else 0
            same = held and all(held[-1][c][-1] == batch[c][0] for c in names)
            if held and not same:
                yield link(pa.Table.from_batches(held))
                held = []
            if cut:
                yield link(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield link(pa.Table.from_batches(held))

    return run


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all nodes of `prints` (node, fp; fp unique) within `distance`
    differing bits. They span each group of near fingerprints; not every near pair is listed.

    Fingerprints meet in the grid cells of `grid_cells`, sorted by their total bit count, and
    only those whose totals are within `distance` are compared, bit by bit. A cell of more than
    BLOCK fingerprints is spread over one task for each pair of its blocks.
    """
    keyed = prints.select("node", "fp", F.explode(grid_cells(F.col("fp"), distance)).alias("k"))
    keyed = keyed.select("node", "fp", "k.grid", "k.cell")
    crowded = (
        keyed.groupBy("grid", "cell").count().filter(F.col("count") > BLOCK)
        .select("grid", "cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("fp"), blocks)
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = keyed.join(crowded, ["grid", "cell"], "left").select(
        "node", "fp", "grid", "cell", block.cast("int").alias("own"), other.alias("other")
    ).select(
        "node", "fp", "grid", "cell",
        F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
    )
    return (
        dealt.repartition("grid", "cell", "one", "two")
        .sortWithinPartitions("grid", "cell", "one", "two", F.bit_count("fp"))
        .mapInArrow(_link_cells(distance), "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words_per_shingle: int = 4, distance: int = 4,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of `docs`.

    `fingerprint` is 16 lowercase hex digits. `component_id` is the smallest id reachable over
    links between fingerprints that differ in at most `distance` bits, the row's own id included.
    Null and empty texts have fingerprint zero and link like any other. Rows with a null id keep
    their fingerprint and get a null component. Repeated ids are allowed; other columns are unused.

    Texts with one fingerprint meet as one node, so copies cost nothing beyond their own row.
    """
    checkpoint_dir(docs.sparkSession)
    hashed = docs.select(
        F.col(id_col).alias("doc_id"), simhash(F.col(text_col), words_per_shingle).alias("fp")
    ).checkpoint()
    prints = hashed.filter("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = prints.join(connected_components(near_links(prints, distance)), "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id")
    )
    return hashed.join(groups, "fp", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
