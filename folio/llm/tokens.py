"""Token counts of whole texts with a public tokenizer file."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts longer than this are cut at safe boundaries, in characters.
PIECE_CHARS = 16_384
# Texts are encoded in groups of about this many characters, so one call's ids stay small.
GROUP_CHARS = 1_000_000
# A single space between two ASCII letters or digits.
_SEAM = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")


def split_text(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut `text` at single spaces between ASCII words, about every `size` characters.

    The space at a cut is left out: the tokenizer puts one before every text it is given. A
    stretch without such a space stays whole, however long it is.
    """
    start = 0
    while len(text) - start > size:
        seam = _SEAM.search(text, start + size)
        if seam is None:
            break
        yield text[start:seam.start()]
        start = seam.end()
    yield text[start:]


def _sentencepiece_lengths(model: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    # Cutting at a space is exact if no piece runs across one and a text starts like a word.
    safe = all("▁" not in p.lstrip("▁") for p in pieces) and (
        processor.encode("a b") == processor.encode("a") + processor.encode("b")
    )
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)], safe


def _tokenizers_lengths(model: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def lengths(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]

    return lengths, False


def count_batch(texts: list[str | None], lengths: Callable[[list[str]], list[int]], split: bool) -> list[int]:
    """Token counts of `texts`, encoded in groups of similar size; None counts as empty."""
    totals = [0] * len(texts)
    group: list[str] = []
    owners: list[int] = []
    held = 0

    def flush() -> None:
        for owner, n in zip(owners, lengths(group)):
            totals[owner] += n

    for i, text in enumerate(texts):
        for piece in split_text(text or "") if split else [text or ""]:
            group.append(piece)
            owners.append(i)
            held += len(piece)
            if held >= GROUP_CHARS:
                flush()
                group, owners, held = [], [], 0
    flush()
    return totals


def token_counter(spark: SparkSession, model_path: str) -> Callable:
    """A column function giving the token count of a text column.

    `model_path` names a sentencepiece model (.model) or a tokenizers file (.json). The file is
    read once here and sent to the executors, which need not hold it.
    """
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    load = _sentencepiece_lengths if model_path.endswith(".model") else _tokenizers_lengths

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths, split = load(model.value)
        for batch in batches:
            yield pa.array(count_batch(batch.to_pylist(), lengths, split), pa.int64())

    count.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "long")


def token_counts(
    docs: DataFrame, model_path: str, text_col: str = "text", limit: int = 4096
) -> DataFrame:
    """`docs` with n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    No begin, end or other special tokens are added, and nothing is cut or padded. A null text
    counts as empty. Columns of these three names already in `docs` are replaced; all other
    columns and every row, repeated ones too, are kept.
    """
    count = token_counter(docs.sparkSession, model_path)
    text = F.col(text_col)
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": count(text),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
