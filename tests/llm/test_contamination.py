import random
import re

from folio.llm import contamination as module
from folio.llm.contamination import find_contamination

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item_id, item_text in items:
        item = words(item_text)
        width = min(window, len(item))
        for s in range(len(item) - width + 1 if item else 0):
            for p in range(len(doc) - width + 1):
                if doc[p:p + width] == item[s:s + width]:
                    hit.update(range(p, p + width))
                    found.add(item_id)
    return len(doc), len(hit), sorted(str(i) for i in found if i is not None)


def test_hits_equal_those_of_all_windows(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["the", "of"] * 5 + ["é東"]

    def made(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, made(rng.choice([1, 4, 13, 14, 30]))) for i in range(30)]
    items += [(98, None), (99, ""), (100, "... !"), (None, made(15)), (3, items[3][1]), (200, "the " * 20)]
    docs = [None, "", " .,", "w1", "the " * 50, *(made(rng.randint(1, 300)) for _ in range(20))]
    for _ in range(40):
        text = rng.choice(items)[1] or ""
        part = text.split()[rng.randint(0, 3):]
        docs.append(f"{made(rng.randint(0, 40))} {', '.join(part).upper()}-{made(rng.randint(0, 200))}")
    rows = [(i, t, "x") for i, t in enumerate(docs)]
    table = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 400):  # one block, and several
        monkeypatch.setattr(module, "BLOCK_BYTES", block)
        got = {r.doc_id: r for r in find_contamination(table, benchmark).collect()}
        assert len(got) == len(rows)
        for i, text in enumerate(docs):
            n, hit, found = plain(text, items)
            r = got[i]
            assert (r.n_words, r.n_hit, sorted(r["items"])) == (n, hit, found), text
            assert r.contaminated == (hit > 0 and 20 * hit >= n)
    assert sum(r.contaminated for r in got.values()) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    row = find_contamination(docs, benchmark).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
    assert find_contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
