import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from folio.llm.tokens import split_text, token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")

TEXTS = [
    "", None, " ", "a", "two words", "  spaced   out  ", "line\nbreak\ttab", "<s> </s> <unk> <|endoftext|>",
    "über naïve 東京 🎉", "word " * 9000, "x" * 40_000, "ab cd  ef é gh " * 3000, "\x00 null", "a b",
]


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_those_of_whole_texts(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(0, "", 7)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), model("piece_bpe_32k.model"))
    assert got.columns == ["doc_id", "text", "n_tokens", "n_bytes", "over_limit"]
    processor = sentencepiece.SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    assert got.count() == len(rows)
    for r in got.collect():
        text = r.text or ""
        assert (r.n_tokens, r.n_bytes) == (len(processor.encode(text)), len(text.encode())), repr(text[:40])
        assert r.over_limit == (r.n_tokens > 4096)


def test_counts_with_a_tokenizers_file(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    tokenizer = Tokenizer.from_file(model("byte_bpe_50k.json"))
    for r in token_counts(docs, model("byte_bpe_50k.json")).collect():
        assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False))


def test_pieces_join_to_the_text():
    text = "some words é here " * 5000
    pieces = list(split_text(text, 1000))
    assert len(pieces) > 50 and " ".join(pieces) == text


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], "text string"), model("piece_bpe_32k.model")).count() == 0
