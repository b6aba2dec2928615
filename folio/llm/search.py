"""Ranked lexical search of many queries at once, by norm buckets.

Every document is a sparse vector of its terms' impacts on a score, and a query's score is the sum of
the impacts of its terms. Tasks read documents longest vector first, in buckets. By Cauchy-Schwarz no
score exceeds the query's length times the bucket's, so buckets that can't reach a query's results are
skipped. Inside a bucket the impacts of the query's rarest terms and the length left beside them bound
each document. What could still be a result is scored again, exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.tree import checkpointed

# Queries are searched in blocks of about this many bytes; only one block at a time is on the driver.
BLOCK_BYTES = 4_000_000
# About this many of the longest vectors are searched first, to learn the scores that results must reach.
HEAD = 10_000
# The query terms whose impacts bound a document before it is scored.
FOCUS = 8
NO_ID = np.iinfo(np.int64).max
# Digits, letters and all but ASCII stay, A-Z in lower case; the rest separates terms.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Queries:
    """A block of queries: the terms they hold, numbered, and each query's own terms."""

    def __init__(self, rows: list):
        self.keys = [r.query for r in rows]
        self.number: dict[bytes, int] = {}
        self.terms = [
            np.array([self.number.setdefault(t, len(self.number)) for t in dict.fromkeys(terms_of(r.text))], np.int64)
            for r in rows
        ]


def _lists(flat: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(flat, kind))


def _count_terms(queries):
    """(doc_id, n, terms, counts): each document's length, and how often it holds the queries' terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = queries.value.number
        for batch in batches:
            n, known = [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                n.append(len(terms))
                known.append(np.array([number[t] for t in terms if t in number], np.int64))
            width = max(len(number), 1)
            at = np.repeat(np.arange(len(n)), [len(k) for k in known]) * width
            cells, counts = np.unique(at + np.concatenate([*known, np.empty(0, np.int64)]), return_counts=True)
            sizes = np.bincount(cells // width, minlength=len(n))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int64()),
                "terms": _lists(cells % width, sizes, pa.int64()), "counts": _lists(counts, sizes, pa.int64()),
            })

    return run


def _weigh(weights, n_docs: int, n_terms: int):
    """(doc_id, length, terms, impacts): the vectors of documents that hold any of the terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = weights.value
        for batch in batches:
            sizes = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
            terms, tf = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
            m = 50 + 50 * batch.column("n").to_numpy(zero_copy_only=False) * n_docs // n_terms
            impacts = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m, sizes)))
            at = np.repeat(np.arange(len(sizes)), sizes)
            length = np.sqrt(np.bincount(at, impacts.astype(float) ** 2, minlength=len(sizes)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "length": pa.array(length),
                "terms": batch.column("terms"), "impacts": _lists(impacts, sizes, pa.int64()),
            })

    return run


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(queries, weights, least, k: int):
    """The k best (query, doc_id, score) of each partition, whose rows come longest vector first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [terms[np.argsort(-weights.value[terms], kind="stable")] for terms in queries.value.terms]
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked]
        needed = np.maximum(least.value, 1)
        reach = np.sqrt([len(terms) for terms in asked])
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            # Bounds are doubles, so they get a little room.
            open_queries = np.flatnonzero(reach * length.max(initial=0) * (1 + 1e-9) >= needed)
            if not len(open_queries):
                continue
            ids = pc.fill_null(batch.column("doc_id"), int(NO_ID)).to_numpy(zero_copy_only=False)
            terms, impacts = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "impacts"))
            docs = np.repeat(np.arange(len(ids)), pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
            order = np.argsort(terms, kind="stable")
            docs, impacts = docs[order], impacts[order]
            ends = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(weights.value)))))
            for q in open_queries:
                spans = [slice(ends[t], ends[t + 1]) for t in asked[q]]
                bound, left = np.zeros(len(ids)), length ** 2
                for span in spans[:FOCUS]:
                    bound[docs[span]] += impacts[span]
                    left[docs[span]] -= impacts[span].astype(float) ** 2
                # Rounding can take the rest of a long vector below its true value.
                left = np.sqrt(np.maximum(left, 0) + 1e-12 * length ** 2)
                bound += left * math.sqrt(max(len(spans) - FOCUS, 0))
                may = bound * (1 + 1e-9) >= needed[q]
                if not may.any():
                    continue
                scores = np.zeros(len(ids), np.int64)
                for span in spans:
                    scores[docs[span]] += impacts[span]
                hits = np.flatnonzero(may & (scores >= needed[q]))
                best[q] = _best(np.append(best[q][0], ids[hits]), np.append(best[q][1], scores[hits]), k)
                if len(best[q][1]) == k:
                    needed[q] = max(needed[q], best[q][1][-1])
        for q, (found, scores) in enumerate(best):
            if len(found):
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array([queries.value.keys[q]] * len(found), pa.int64()),
                    "doc_id": pa.array(found, mask=found == NO_ID), "score": scores,
                })

    return run


def _search_block(docs: DataFrame, rows: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    queries = Queries(rows)
    asked = share(queries)
    counted = checkpointed(docs.mapInArrow(
        _count_terms(asked), "doc_id long, n long, terms array<long>, counts array<long>"
    ))
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(queries.number), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[r.term] = r["count"]
    weights = share(np.array(
        [math.floor(1000 * math.log((2 * total.docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64
    ))
    vectors = counted.filter(F.size("terms") > 0).mapInArrow(
        _weigh(weights, total.docs, total.terms), "doc_id long, length double, terms array<long>, impacts array<long>"
    )
    found = "query long, doc_id long, score long"
    order = F.col("length").desc()
    none = share(np.zeros(len(rows), np.int64))
    share_of_head = max(0.0, 1 - HEAD / max(total.docs, 1))
    least_length = vectors.agg(F.percentile_approx("length", share_of_head)).first()[0] or 0.0
    head = vectors.filter(F.col("length") >= least_length).sortWithinPartitions(order)
    first = head.mapInArrow(_search(asked, weights, none, k), found).withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy(F.col("score").desc())
    ))
    reached = {r.query: r.score for r in first.filter(F.col("rank") == k).collect()}
    least = share(np.array([reached.get(key, 0) for key in queries.keys], np.int64))
    return vectors.sortWithinPartitions(order).mapInArrow(_search(asked, weights, least, k), found)


def best_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The `k` documents (doc_id, text) with the highest scores above 0 for each item (item_id, text).

    Terms are runs of ASCII digits and letters and of all other characters than ASCII, A-Z in lower
    case. With N documents that hold terms, L terms in all of them, n in one document, df documents
    holding a term and tf of it in a document, a term weighs w = floor(1000 ln((2N + 2) / (2 df + 1)))
    and adds w * (10^9 tf div (1000 tf + 20 m)), where m = 50 + 50 n N div L.

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, a null one last.
    Null and empty texts match nothing. Rows of one item_id are searched each on its own, and so are
    repeated documents.
    """
    asked = checkpointed(items.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = []
    for b in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == b).select("query", "text").collect()
        found = _search_block(docs, rows, k)
        parts.append(checkpointed(found) if blocks > 1 else found)
    best_first = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best_first))
    return ranked.filter(F.col("rank") <= k).join(asked.select("query", "item_id"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )
