"""Connected components of a link table, and the spanning links of one batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import checkpoint_dir


def spanning_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For items 0..n-1 linked pairwise by (left, right): the smallest item of each one's group."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
    return root


def _is_settled(links: DataFrame) -> bool:
    """True if every linked node points at one centre and no centre points anywhere."""
    ends = links.select(
        F.explode(F.array(
            F.struct(F.col("node"), F.lit(1).alias("out"), F.lit(0).alias("centre")),
            F.struct(F.col("to").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("centre")),
        )).alias("e")
    ).select("e.*")
    counts = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("centre").alias("centre"))
    return counts.filter("out > 1 OR (out = 1 AND centre = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b) that is linked to another.

    `component` is the smallest node reachable. Repeated links, links in both directions, self
    links and links with a null end are allowed; the last two add nothing. Nodes without a link
    to another node are not returned.

    Links are moved towards the smallest neighbour in turns: first every larger neighbour of a
    node is linked to the node's smallest one, then the node itself and its smaller neighbours
    are. The number of links never grows, a node with very many links costs one row for each, and
    the turns needed grow with the logarithm of the group size. Every turn is written to the
    shared checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    links = (
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct().checkpoint()
    )
    while not _is_settled(links):
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = (
            both.join(lowest, "node").filter(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        )
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array(
            F.struct(F.col("node"), F.col("low").alias("to")),
            F.struct(F.col("to").alias("node"), F.col("low").alias("to")),
        )).alias("e")).select("e.*")
        links = small.filter("node != to").distinct().checkpoint()
    centres = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).union(centres)
