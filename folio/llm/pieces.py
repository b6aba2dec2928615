"""Encoding to SentencePiece ids and back, by a table of distinct words.

Where no piece of a model runs from one word into the next white space marker, a word's ids never
depend on its neighbours. Then each distinct word, with the markers before it, is segmented once,
and a text's ids are those of its words, joined by position. Each task keeps a table of its own, so
nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The white space marker.
MARK = "▁"
# A task's table starts anew once it holds this many words.
TABLE_WORDS = 500_000
# Texts encoded at once hold about this many characters, and those decoded at once this many ids.
GROUP = 1_000_000
_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")
_IDS = pa.list_(pa.int32())


class WordTable:
    """The ids of the distinct words met so far."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (p.id_to_piece(i) for i in range(p.get_piece_size()))
        self.by_word = (
            p.normalize("a b") == f"{MARK}a{MARK}b" and p.piece_to_id(MARK) != p.unk_id()
            and all(MARK not in piece.lstrip(MARK) for piece in pieces)
        )
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def _segment(self, words: list[str]) -> None:
        # The model puts the first marker back, but before nothing it puts none.
        found = self.processor.encode([w[1:].replace(MARK, " ") for w in words], num_threads=1)
        found = [ids or [self.processor.piece_to_id(MARK)] for ids in found]
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        ends = self.starts[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)
        self.starts = np.concatenate((self.starts, ends))
        self.ids = np.concatenate((self.ids, np.fromiter((i for ids in found for i in ids), np.int32)))

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text."""
        if not self.by_word:
            return pa.array(self.processor.encode(texts, num_threads=1), _IDS)
        if len(self.place) > TABLE_WORDS:
            self._clear()
        cut = [_CHUNK.findall(t) for t in self.processor.normalize(texts)] if texts else []
        missing = list({w for words in cut for w in words if w not in self.place})
        if missing:
            self._segment(missing)
        words = np.fromiter((self.place[w] for words in cut for w in words), np.int64)
        starts = self.starts[words]
        sizes = self.starts[words + 1] - starts
        ends = np.concatenate(([0], np.cumsum(sizes)))
        # The place of each output id: its word's first id, and how far it is behind the word's start.
        source = np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])
        bounds = ends[np.concatenate(([0], np.cumsum([len(words) for words in cut], dtype=np.int64)))]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(self.ids[source]))


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    group: list[str] = []
    held = 0
    for text in texts:
        group.append(text.as_py() or "")
        held += len(group[-1])
        if held >= GROUP:
            yield group
            group, held = [], 0
    yield group


def _shared(model_path: str):
    with open(model_path, "rb") as f:
        return SparkSession.active().sparkContext.broadcast(f.read())


def encode(text: Column, model_path: str) -> Column:
    """The ids of a text as the sentencepiece library gives them, in order.

    No begin or end ids are added and nothing is sampled. Null and empty texts give an empty array.
    The model file is read here and sent to the executors. If its pieces can cross markers, texts
    are encoded whole.
    """
    model = _shared(model_path)

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model.value)
        for batch in batches:
            yield pa.concat_arrays([table.encode(group) for group in _groups(batch)])

    ids.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text that the sentencepiece library makes of an array of ids; null and empty give ''."""
    model = _shared(model_path)

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes, dtype=np.int64) // GROUP
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            back: list[str] = []
            for start, end in zip(cuts, cuts[1:]):
                lists = [i or [] for i in batch.slice(start, end - start).to_pylist()]
                back += processor.decode(lists, num_threads=1) if lists else []
            yield pa.array(back, pa.string())

    texts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(texts, "string")(ids)
