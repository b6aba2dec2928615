"""Benchmark passages in documents, found by exact word windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z, keeps a-z, 0-9 and all bytes of non-ASCII characters, blanks the rest.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
    for c in range(256)
)
# Benchmark text held in memory at once; a larger benchmark is matched block by block.
BLOCK_BYTES = 32 << 20


def words(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits and of any non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


@dataclass
class WindowIndex:
    """Benchmark items by the rarest word of each of their windows.

    A window occurs in a document only if all its words do, so its rarest word alone is the
    prefix to join on. `anchors` maps such a word to the (item, position) places it stands for.
    """

    size: int
    items: list[list[bytes]]
    ids: list[str | None]
    anchors: dict[bytes, list[tuple[int, int]]] = field(default_factory=dict)

    @classmethod
    def build(cls, rows: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int], size: int) -> WindowIndex:
        index = cls(size, [w for _, w in rows], [i for i, _ in rows])
        for k, item in enumerate(index.items):
            rank = [(counts.get(w, 0), w) for w in item]
            width = min(size, len(item))
            for at in {min(range(s, s + width), key=rank.__getitem__) for s in range(len(item) - width + 1)}:
                index.anchors.setdefault(item[at], []).append((k, at))
        return index

    def match(self, doc: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans of `doc` covered by occurring windows, merged, and the ids of their items."""
        if self.anchors.keys().isdisjoint(doc):
            return [], set()
        n, spans, found = len(doc), set(), set()
        past: dict[tuple[int, int], int] = {}  # by item and alignment: where the last run ended
        for p, word in enumerate(doc):
            for k, at in self.anchors.get(word, ()):
                item = self.items[k]
                width = min(self.size, len(item))
                if n < width or p < past.get((k, p - at), 0):
                    continue
                # The document words that stand where the item's would; both ends bound the run.
                low, high = p, p + 1
                stop = min(n, p - at + len(item))
                while high < stop and doc[high] == item[high - p + at]:
                    high += 1
                start = max(0, p - at)
                while low > start and doc[low - 1] == item[low - 1 - p + at]:
                    low -= 1
                past[k, p - at] = high
                if high - low >= width:
                    spans.add((low, high))
                    found.add(k)
        return merge_spans(spans), {self.ids[k] for k in found if self.ids[k] is not None}


def merge_spans(spans) -> list[tuple[int, int]]:
    """Half-open spans without overlap, in order."""
    merged: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items with words, in blocks of bounded size."""
    block, held = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).distinct()
    for item_id, text in rows.toLocalIterator():
        if item := words(text):
            block.append((item_id, item))
            held += len(text)
            if held >= BLOCK_BYTES:
                yield block
                block, held = [], 0
    yield block


def word_counts(docs: DataFrame, text_col: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of `vocabulary` occurs in all documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(filter(wanted.value.__contains__, words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    counted = docs.select(text_col).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


MATCH_TYPE = "struct<n_words: long, spans: array<struct<low: long, high: long>>, items: array<string>>"


def _matcher(docs: DataFrame, index: WindowIndex):
    shared = docs.sparkSession.sparkContext.broadcast(index)
    span = pa.struct([("low", pa.int64()), ("high", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    def match(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            doc = words(text.as_py())
            spans, items = shared.value.match(doc)
            out.append({"n_words": len(doc), "spans": [{"low": a, "high": b} for a, b in spans], "items": sorted(items)})
        return pa.array(out, kind)

    match.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(match, MATCH_TYPE)


def _covered(spans: Column) -> Column:
    """Words covered by spans that may overlap."""
    step = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["high"] - F.greatest(acc["end"], s["low"]))).alias("n"),
            F.greatest(acc["end"], s["high"]).alias("end"),
        ),
    )
    return step["n"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13, one_in: int = 20,
) -> DataFrame:
    """`docs` with the benchmark passages in each text.

    A window is `window` consecutive words of an item; an item of fewer words is one window. A
    document word inside any occurrence of a window is hit. Added columns: n_words, hit_spans
    (word positions, end exclusive; may overlap if the benchmark spans several blocks), n_hit,
    items (sorted ids, as strings, of the items with occurring windows) and contaminated: at
    least one hit word, and at least one in `one_in` of all words.

    Windows are matched by their rarest word over all documents, then compared word by word in
    both directions. Null texts have no words. Items without words match nothing; items without
    an id hit words but are not listed. Repeated rows and extra columns are kept; columns with the
    names of the added ones are replaced. Benchmark blocks beyond the first cost a scan each.
    """
    parts = []
    found = docs
    for i, rows in enumerate(_blocks(benchmark, item_id_col, item_text_col)):
        vocabulary = {w for _, item in rows for w in item}
        counts = word_counts(docs, text_col, vocabulary) if vocabulary else {}
        name = f"__match_{i}"
        found = found.withColumn(name, _matcher(docs, WindowIndex.build(rows, counts, window))(F.col(text_col)))
        parts.append(F.col(name))
    hits = F.flatten(F.array(*[p["spans"] for p in parts]))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[p["items"] for p in parts]))))
    found = found.withColumns({"n_words": parts[0]["n_words"], "hit_spans": hits, "items": items})
    return (
        found.withColumn("n_hit", _covered(F.col("hit_spans")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))
        .drop(*[f"__match_{i}" for i in range(len(parts))])
    )
