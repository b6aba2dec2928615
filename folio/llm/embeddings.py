"""Near duplicates among embedding vectors, by tiles of quantised products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.components import connected_components, spanning_roots
from folio.session import checkpoint_dir

# Vectors in a tile; a task compares two tiles, or one with itself.
TILE = 4096
# Rows of a tile multiplied at once.
STRIP = 512
# Allowance for rounding in the bounds, far above that of a float or double product.
SLACK = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, the scale of each, and the length of its rounding error."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    return codes, scale[:, 0], np.linalg.norm(unit - codes * scale, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, same: bool, threshold: float):
    """Pairs (i, j) of rows of `left` and `right` with a cosine of at least `threshold`.

    With x = s q + e, the product of two unit vectors is at most s s' (q q') + |e| + |e'| + |e||e'|.
    Only pairs whose bound reaches the threshold are computed again in double precision. `same`
    says that both are one tile: then i < j. Yields arrays of i and of j.
    """
    size_l, size_r = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    unit_l, unit_r = left / size_l[:, None], right / size_r[:, None]
    (q, s, e), (q2, s2, e2) = quantise(unit_l), quantise(unit_r)
    # Products of codes are whole numbers below 2**24 for up to 1,040 dimensions, so single
    # precision holds them exactly; above that, double precision does.
    kind = np.float32 if left.shape[1] <= 1040 else np.float64
    codes = q2.astype(kind).T
    for at in range(0, len(left), STRIP):
        part = slice(at, at + STRIP)
        skip = at if same else 0
        bound = (q[part].astype(kind) @ codes[:, skip:]) * s[part, None] * s2[None, skip:]
        bound += e[part, None] + e2[None, skip:] * (1 + e[part, None])
        i, j = np.nonzero(bound >= threshold - SLACK)
        i, j = i + at, j + skip
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 16):
            a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            cosine = np.einsum("ij,ij->i", left[a], right[b]) / (size_l[a] * size_r[b])
            yield a[cosine >= threshold], b[cosine >= threshold]


def _tile_links(threshold: float):
    def links(tiles: pa.Table) -> pa.Table:
        tiles = tiles.combine_chunks()
        one, two = tiles["one"][0].as_py(), tiles["two"][0].as_py()
        own = tiles["own"].to_numpy()
        nodes, copies = tiles["node"].to_numpy(), tiles["copies"].to_numpy()
        x = tiles["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1).astype(np.float64)
        # In each tile's half of the rows, by position.
        a, b = np.flatnonzero(own == one), np.flatnonzero(own == two)
        n_links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i, j in close_pairs(x[a], x[b], one == two, threshold):
            i, j = a[i], b[j]
            np.add.at(n_links, i, copies[j])
            np.add.at(n_links, j, copies[i])
            known = np.flatnonzero(root != np.arange(len(root)))
            root = spanning_roots(np.concatenate([known, i]), np.concatenate([root[known], j]), len(root))
        linked = n_links > 0
        return pa.table({"node": nodes[linked], "n_links": n_links[linked], "root": nodes[root[linked]]})

    links.__annotations__ = {"tiles": pa.Table, "return": pa.Table}
    return links


def _is_usable(vector: Column) -> Column:
    """True for vectors that have a direction: finite, without nulls, and not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def embedding_groups(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `vectors`.

    Two vectors are linked if their labels are equal and not null, their lengths are equal, and
    their cosine in double precision is at least `threshold`. `n_links` counts the other rows a row
    is linked to, `component_id` is the smallest id reachable over links (the own id included),
    and `kept` says whether that is the row's own. Vectors that are null, empty or zero or hold null
    or non-finite components link with nothing. Repeated ids are rows of their own.

    Equal vectors of a label meet as one node, counted with their number. The rest of each label
    is dealt to tiles and every two tiles are compared in one task, so work within a label grows
    with its square, and no task holds more than two tiles.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"),
        F.when(_is_usable(F.col(vector_col)) & F.col(label_col).isNotNull(),
               F.col(vector_col).cast("array<double>")).alias("vector"),
    )
    nodes = rows.filter("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")
    ).checkpoint()
    tiles = nodes.groupBy("label", F.size("vector").alias("width")).agg(
        F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")
    )
    dealt = nodes.withColumn("width", F.size("vector")).join(F.broadcast(tiles) if tiles.count() < 100_000 else tiles, ["label", "width"])
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "tiles").cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    ).withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})
    links = dealt.groupBy("label", "width", "one", "two").applyInArrow(
        _tile_links(threshold), "node long, n_links long, root long"
    ).checkpoint()
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    found = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
