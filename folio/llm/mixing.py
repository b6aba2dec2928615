"""A token budget shared among document sources by a tree of weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import checkpoint_dir

# A leaf's documents are summed in this many ranges of their shuffled order, then one range is
# looked at document by document.
RANGE_BITS = 12
# Leaves whose cuts are broadcast, at most; more are joined by a shuffle.
BROADCAST_LEAVES = 100_000


def _weight(level: str, weights: Mapping[str, float], other: float) -> Column:
    """The weight of a column's value: as listed, else `other`."""
    listed = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    found = F.lit(None).cast("double") if listed is None else listed[F.col(level)].cast("double")
    return F.coalesce(found, F.lit(float(other)))


def share_budget(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Split `budget` among the rows of `nodes` that have the same `parents` columns.

    Every row has a weight, a capacity and its parent's budget. Rows take budget in proportion to
    their weights; what exceeds a row's capacity goes to its siblings in the same proportions. The
    result's `budget` is the row's own share. A parent's budget is used up unless all its
    children are full.
    """
    nodes = nodes.filter("weight > 0 AND capacity > 0")
    # From the row that fills first to the one that fills last: the budget for each unit of weight
    # if all rows before are full. Its highest value is the one at which the budget is used up.
    order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    rated = nodes.withColumn("rate", left / F.sum("weight").over(after))
    rate = F.max("rate").over(Window.partitionBy(*parents))
    return rated.withColumn("budget", F.least("capacity", F.col("weight") * rate)).drop("rate")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
    total: float | Column, other: float = 1.0,
) -> DataFrame:
    """`leaves` (the `levels` columns and `capacity`) with each leaf's budget.

    The total is shared among the values of the first level, each share among the values of the
    second below it, and so on. A subtree that can't use its share leaves the rest to its siblings,
    and only what they can't use either goes to the siblings of its parent.
    """
    parents: list[str] = []
    shared = None
    for level in levels:
        path = [*parents, level]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity"))
        nodes = nodes.withColumns({"weight": _weight(level, weights.get(level, {}), other), "node": F.col(level)})
        if shared is None:
            nodes = nodes.withColumn("budget", F.lit(total).cast("double"))
        else:
            nodes = nodes.join(shared, parents)
        shared = share_budget(nodes, parents).select(*path, "budget")
        parents = path
    return shared


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
    share: float = 0.5, epochs: int = 1, tokens: Column | None = None, id_col: str = "doc_id", seed: int = 7,
) -> DataFrame:
    """Documents drawn so that sources hold their target weights of the tokens.

    `levels` names the tree's levels from the root down, such as domain, language and source, with
    the column each is read from; `weights` gives the weight of each value of a level (1 if not
    listed; 0 leaves it out). The budget is `share` of all tokens. A leaf can be read at most
    `epochs` times. `tokens` counts a text's tokens; white-space separated words by default.

    Every epoch puts a leaf's documents in an order of its own, by a seeded hash of their ids. A
    leaf gives whole epochs and then, from the next one's order, documents until its budget is
    reached, so it exceeds it by less than one document. The result has the columns of `docs` and
    `epoch` (from 1), which replaces a column of that name.

    Null level values are a value of their own, written "". Null and empty texts have no tokens and
    come along with their neighbours in the order. Rows with equal ids are drawn together.
    """
    checkpoint_dir(docs.sparkSession)
    if epochs < 1 or not 0 <= share <= epochs:
        raise ValueError("epochs must be at least 1, and share between 0 and epochs")
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")) if tokens is None else tokens, F.lit(0)).cast("long")
    names = [f"__level_{i}" for i in range(len(levels))]
    paths = {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())}
    named = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    sized = docs.select(
        *[c.alias(n) for n, c in paths.items()], F.col(id_col).alias("id"), tokens.alias("tokens")
    ).checkpoint()

    leaves = sized.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = sized.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budgets = leaf_budgets(
        leaves.withColumn("capacity", F.col("tokens") * F.lit(float(epochs))), names, named, total * share
    )
    plan = leaves.join(budgets, names).select(
        *names, F.least(F.floor(F.col("budget") / F.col("tokens")), F.lit(epochs)).cast("int").alias("full"),
        F.col("tokens").alias("held"), "budget",
    ).withColumn("rest", F.col("budget") - F.col("full") * F.col("held")).checkpoint()

    # The order of the epoch that is read in part, and the ranges of that order.
    def place(identity: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col("full"), identity)

    ordered = sized.join(_small(plan), names).withColumn("place", place(F.col("id")))
    ordered = ordered.withColumn("range", F.shiftright("place", 64 - RANGE_BITS))
    sums = ordered.groupBy(*names, "range").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    past = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("sum").over(past), F.lit(0))
    # The range in which the rest of the budget runs out, for leaves that have any left.
    last = sums.withColumn("before", before).filter("before < rest").groupBy(*names).agg(
        F.max(F.struct("range", "before")).alias("at")
    ).select(*names, F.col("at.range").alias("range"), F.col("at.before").alias("before")).checkpoint()
    within = Window.partitionBy(*names, "range").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    cuts = (
        ordered.join(_small(last), [*names, "range"])
        .withColumn("read", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
        .filter("read < rest").groupBy(*names).agg(F.max("place").alias("cut"))
    )
    plan = plan.select(*names, "full").join(cuts, names, "left").checkpoint()

    drawn = docs.withColumns(paths).join(_small(plan), names)
    part = F.coalesce(place(F.col(id_col)) <= F.col("cut"), F.lit(False)).cast("int")
    times = F.col("full") + part
    kept = [c for c in docs.columns if c != "epoch"]
    return drawn.filter(times > 0).select(*kept, F.explode(F.sequence(F.lit(1), times)).alias("epoch"))


def _small(leaves: DataFrame) -> DataFrame:
    """`leaves` as a broadcast side if it has few enough rows."""
    return F.broadcast(leaves) if leaves.count() <= BROADCAST_LEAVES else leaves


def listed_groups(column: Column, groups: Mapping[str, Sequence[str]], other: str) -> Column:
    """The name of the group that lists a column's value, else `other`."""
    return reduce(lambda rest, g: F.when(column.isin(*groups[g]), g).otherwise(rest), groups, F.lit(other))
