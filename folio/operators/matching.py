"""Prefix matching of paths against account roots, as an equi-join.

A theta join on startswith(path, root) plans as a nested-loop join over
every (path, root) pair. Instead each distinct path emits the few prefixes
that could equal a root, and those are equi-joined to the roots:

* a root ending in '/' can only equal a prefix of the path that ends at a
  '/', so the path emits one prefix per '/' it contains;
* a root not ending in '/' (dirty data: a missing slash, an empty root)
  can equal the prefix of its own length, so the path emits one prefix per
  distinct length of such roots that fits.

This is exact: every match is found and no false pair is produced. Paths are
deduplicated first (map-side), so a folder holding a large share of all
files costs one row, and the result joins back on the path. There are at most as many
lengths as the longest root has characters.

Few prefixes are roots. A bitmap of the roots' hashes, of a size that doesn't
grow with them, goes to all tasks, so that nearly all other prefixes are
dropped before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.operators.bitmaps import bitmap, in_bitmap


def root_lengths(roots: DataFrame, root_col: str = "root_path") -> list[int]:
    """Distinct lengths of the non-NULL roots that do not end in '/'."""
    r = F.col(root_col)
    rows = (
        roots.filter(r.isNotNull() & ~r.endswith("/"))
        .select(F.length(r).alias("n"))
        .distinct()
        .collect()
    )
    return sorted(int(x.n) for x in rows)


def candidate_prefixes(text: str, lengths: list[int]) -> F.Column:
    """Array of struct(prefix, slash) for the column named `text`."""
    t = f"`{text}`"
    n_slash = f"(length({t}) - length(replace({t}, '/', '')))"
    at_slash = (
        f"transform(IF({n_slash} > 0, sequence(1, {n_slash}), array()), "
        f"i -> named_struct('prefix', concat(substring_index({t}, '/', i), '/'), 'slash', true))"
    )
    if lengths:
        arr = "array(" + ", ".join(str(n) for n in lengths) + ")"
        by_length = (
            f"transform(filter({arr}, n -> n <= length({t})), "
            f"n -> named_struct('prefix', substring({t}, 1, n), 'slash', false))"
        )
        return F.expr(f"concat({at_slash}, {by_length})")
    return F.expr(at_slash)


def _likely_roots(cands: DataFrame, roots: DataFrame, root_col: str) -> DataFrame:
    """The candidates whose prefix may be a root: all that are, and few others."""
    likely = in_bitmap(cands, F.xxhash64("_prefix"), bitmap(roots, F.xxhash64(root_col)), "_likely")
    return likely.filter("_likely").drop("_likely")


def prefix_pairs(texts: DataFrame, text_col: str, roots: DataFrame, root_col: str = "root_path",
                 lengths: list[int] | None = None) -> DataFrame:
    """(text, root columns...) for every distinct text and every root that prefixes it."""
    if lengths is None:
        lengths = root_lengths(roots, root_col)
    distinct = texts.select(F.col(text_col).alias("_t")).filter(F.col("_t").isNotNull()).distinct()
    cands = distinct.select("_t", F.explode(candidate_prefixes("_t", lengths)).alias("_c")).select(
        "_t", F.col("_c.prefix").alias("_prefix"), F.col("_c.slash").alias("_slash")
    )
    r = roots.filter(F.col(root_col).isNotNull()).withColumn(
        "_slash", F.col(root_col).endswith("/")
    )
    cands = _likely_roots(cands, r, root_col)
    return cands.join(
        r, (cands["_prefix"] == r[root_col]) & (cands["_slash"] == r["_slash"])
    ).drop("_prefix", "_slash").withColumnRenamed("_t", text_col)


def match_prefix(df: DataFrame, text: F.Column, roots: DataFrame, root_col: str = "root_path",
                 lengths: list[int] | None = None) -> DataFrame:
    """Rows of `df` paired with every root that `text` starts with (code points exact).

    `roots` carries the root column and whatever else should come along
    (e.g. the account id). A NULL root matches nothing; an empty root matches
    everything.
    """
    keyed = df.withColumn("_match_text", text)
    pairs = prefix_pairs(keyed, "_match_text", roots, root_col, lengths)
    return keyed.join(pairs, "_match_text").drop("_match_text")


def accounts_for_files(files: DataFrame, accounts: DataFrame,
                       lengths: list[int] | None = None) -> DataFrame:
    """Staged files with each account whose root prefixes folder_path + '/'."""
    roots = accounts.select(F.col("id").alias("account_id"), "root_path",
                            F.col("match_group_id").alias("account_match_group_id"))
    return match_prefix(files, F.concat(F.col("folder_path"), F.lit("/")), roots, "root_path",
                        lengths)


def accounts_for_folders(folders: DataFrame, accounts: DataFrame,
                         lengths: list[int] | None = None) -> DataFrame:
    """Staged folders with each account whose root prefixes folder_path, nothing appended."""
    roots = accounts.select(F.col("id").alias("account_id"), "root_path")
    return match_prefix(folders, F.col("folder_path"), roots, "root_path", lengths)


def overlapping_roots(accounts: DataFrame) -> DataFrame:
    """Ordered pairs of different accounts where the second root starts with the first."""
    a = accounts.filter(F.col("root_path").isNotNull()).select(
        F.col("id").alias("other_account_id"), F.col("root_path").alias("other_root_path")
    )
    roots = accounts.select(F.col("id").alias("account_id"), "root_path")
    pairs = match_prefix(a, F.col("other_root_path"), roots, "root_path")
    return pairs.filter(F.col("account_id") != F.col("other_account_id")).select(
        "account_id", "other_account_id", "root_path", "other_root_path",
        F.when(F.col("root_path") == F.col("other_root_path"), F.lit("same"))
        .otherwise(F.lit("nested")).alias("relation"),
    )
