"""Runs of words that repeat with a period, found tile by tile.

A run of period q is a stretch in which every word equals the one q words later. Periods are taken
by octave, P to 2P - 1. A stretch that holds four periods spans several boundaries P words apart, so
comparing what follows each boundary with what follows q words behind it finds every such stretch.
Long texts are exploded into overlapping tiles, sixteen times as long as the octave's P, which tasks
solve on their own. A stretch cut by tiles is stitched from its fragments by text and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.tables import as_rows, with_rows

# A run holds its period at least this many times, and at least MIN_WORDS words.
MIN_PERIODS = 4
MIN_WORDS = 6
# Words in a tile of the lowest level, which has all octaves up to TILE / 16. Each further level has
# one octave more, in tiles twice as long.
TILE = 32_768
# Texts solved together hold about this many words.
GROUP_WORDS = 200_000
# Copies of a text are spread over this many keys when its runs are joined to them.
SALTS = 16

_RUNS = "array<struct<start:long,period:long,length:long>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def tiles(words: np.ndarray, tile: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(lowest P, highest P, start, words) of each tile of a text.

    Neighbours overlap by four times the highest P: then a stretch cut by a tile's edge has at least
    2P words in a tile, or lies in the other one as a whole.
    """
    low, high = 1, max(tile // 16, 1)
    while True:
        size = 16 * high
        for start in range(0, max(len(words) - 4 * high, 1), size - 4 * high):
            yield low, high, start, words[start:start + size]
        low = high = 2 * high
        if len(words) < MIN_PERIODS * low:
            return


def _stretches(names: list[np.ndarray], end: int) -> Iterator[np.ndarray]:
    """Rows (period, start, end) for the octave P = 2 ** (len(names) - 1) over the first `end` words.

    `names[k][i]` names the 2 ** k words from i on: equal names, equal words. A stretch runs from
    `start` to `end`, and every word in it equals the one `period` words later.
    """
    step, own = 1 << (len(names) - 1), names[-1]
    count = min(end, len(own)) // step - 1
    if count < 1:
        return
    # Row j compares the P words from boundary jP on with those q words later, for each q of the octave.
    blocks = own[:(count + 1) * step].reshape(count + 1, step)
    at, offset = np.nonzero(blocks[1:] == blocks[:-1, :1])
    if not len(at):
        return
    order = np.lexsort((at, offset))
    at, period = at[order].astype(np.int64), offset[order] + step
    first = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(period) != 0)))
    last = np.concatenate((first[1:], [True]))
    period, start, stop = period[first], at[first] * step, (at[last] + 1) * step
    # Grow both ends by ever smaller powers of two. The last boundaries lack some of the octave's
    # periods, so up to 2P words can be missing behind a stretch.
    top = len(names) - 1
    for k in [top, *range(top, -1, -1)]:
        size, name = 1 << k, names[k]
        back = np.maximum(start - size, 0)
        start = np.where((start >= size) & (name[back] == name[back + period]), back, start)
        ahead = np.minimum(stop + period, len(name) - 1)
        fits = (stop + period < len(name)) & (name[ahead - period] == name[ahead])
        stop = np.where(fits, stop + size, stop)
    yield np.stack([period, start, stop], axis=1)


def solve(parts: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
    """(part, rows of period, start, end) for all parts (lowest P, highest P, words) at once."""
    order = sorted(range(len(parts)), key=lambda i: -len(parts[i][2]))
    sizes = np.array([len(parts[i][2]) + 1 for i in order])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    # Behind each part stands a word of its own, so nothing equals across parts.
    text = np.concatenate([np.append(parts[i][2].astype(np.int64), -1 - i) for i in order])
    shift, _ = pd.factorize(text + (np.repeat(np.arange(len(order)), sizes) << 32) * (text >= 0))
    names = [shift]
    while True:
        step = 1 << (len(names) - 1)
        # Parts too short for this octave lie at the end.
        end = begins[np.count_nonzero(sizes - 1 >= MIN_PERIODS * step)]
        if not end:
            return
        wanted = np.array([parts[i][0] <= step <= parts[i][1] for i in order])
        for rows in _stretches(names, int(end)):
            part = np.searchsorted(begins, rows[:, 1], "right") - 1
            keep = wanted[part]
            rows, part = rows[keep] - begins[part[keep], None] * np.array([0, 1, 1]), part[keep]
            for p in np.unique(part):
                yield order[p], rows[part == p]
        own = names[-1]
        if len(own) <= step:
            return
        pairs = own[:-step] * (int(own.max()) + 1) + own[step:]
        names.append(pd.factorize(pairs)[0])


def _cut(tile: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                if len(words) < MIN_WORDS:
                    continue
                ids = pd.factorize(np.array(words, dtype=object))[0].astype(np.int32)
                for low, high, start, part in tiles(ids, tile):
                    yield pa.RecordBatch.from_pylist([{
                        "key": key, "low": low, "high": high, "start": start, "total": len(ids), "words": part.tobytes(),
                    }], _TILE)

    return run


_TILE = pa.schema([
    ("key", pa.binary()), ("low", pa.int64()), ("high", pa.int64()), ("start", pa.int64()),
    ("total", pa.int64()), ("words", pa.binary()),
])


def _solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    size = 0

    def fragments():
        parts = [(t["low"], t["high"], np.frombuffer(t["words"], np.int32)) for t in held]
        for i, rows in solve(parts):
            t, (period, start, stop) = held[i], rows.T
            n = len(parts[i][2])
            # Keep what is long enough, or may go on in a neighbouring tile.
            open_ended = ((start == 0) & (t["start"] > 0)) | ((stop + period == n) & (t["start"] + n < t["total"]))
            keep = open_ended | (stop - start >= (MIN_PERIODS - 1) * period)
            if keep.any():
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array([t["key"]] * int(keep.sum()), pa.binary()), "period": period[keep],
                    "start": start[keep] + t["start"], "stop": stop[keep] + t["start"],
                })

    for batch in batches:
        for t in batch.to_pylist():
            held.append(t)
            size += len(t["words"]) // 4
            if size >= GROUP_WORDS:
                yield from fragments()
                held, size = [], 0
    if held:
        yield from fragments()


def _text_runs(texts: DataFrame, tile: int) -> DataFrame:
    """(key, runs) of each text (key, text) that has any."""
    schema = "key binary, low long, high long, start long, total long, words binary"
    found = "key binary, period long, start long, stop long"
    # A text of more than one tile has over twice as many bytes. Its tiles are spread over tasks.
    long = F.octet_length("text") > 2 * tile
    cut = _cut(tile)
    near = texts.filter(~long).mapInArrow(lambda batches: _solve_tiles(cut(batches)), found)
    spread = texts.filter(long).mapInArrow(cut, schema).repartition("key", "high", "start")
    fragments = near.unionByName(spread.mapInArrow(_solve_tiles, found)).distinct()
    # Fragments that overlap or touch belong to one stretch.
    before = Window.partitionBy("key", "period").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        fragments.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("no", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "period", "no").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    length = F.col("stop") - F.col("start") + F.col("period")
    # A run also repeats with multiples of its period: the smallest one counts.
    runs = stretches.withColumn("length", length).filter(
        (F.col("length") >= MIN_PERIODS * F.col("period")) & (F.col("length") >= MIN_WORDS)
    ).groupBy("key", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")
    )


def periodic_runs(docs: DataFrame, text_col: str = "text", tile: int = TILE) -> DataFrame:
    """`docs` with `n_words` and `runs`, the periodic runs of each text.

    A run is a stretch of words with smallest period q that holds q at least MIN_PERIODS times and
    has MIN_WORDS words or more, as far as the period goes on. `runs` holds (start, period, length)
    in words, by start, then period. Null, empty and short texts have none. Every row is kept,
    repeated ones too; columns of these two names already in `docs` are replaced.
    """
    text = F.col(text_col)
    key = F.unhex(F.sha2(text, 256))
    texts = docs.filter(text.isNotNull()).select(key.alias("key"), text.alias("text"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    runs = _text_runs(texts, tile).withColumn("salt", salts)
    # Rows without a text get keys of their own.
    row_no = F.monotonically_increasing_id()
    rows = docs.select(
        as_rows(docs, "n_words", "runs"), count_words(text).alias("n_words"),
        F.coalesce(key, F.encode(row_no.cast("string"), "UTF-8")).alias("key"), (row_no % SALTS).cast("int").alias("salt"),
    )
    found = rows.join(runs, ["key", "salt"], "left")
    return with_rows(found, "n_words", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))


def count_words(text: Column) -> Column:
    found = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(found, F.lit(0)).cast("long")


def collapsed(text: Column, runs: Column) -> Column:
    """The text's words, joined by single spaces, with each run cut to its first period."""

    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, found.to_pylist()):
            words = words_of(text.as_py())
            if spans:
                change = np.zeros(len(words) + 1, np.int64)
                for s in spans:
                    change[s["start"] + s["period"]] += 1
                    change[s["start"] + s["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            out.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pa.array(out, pa.string())

    collapse.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
    return F.arrow_udf(collapse, "string")(text, runs)
