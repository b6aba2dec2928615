import random

from corpus_pipeline import STAGES, drop_near_duplicates, run


def test_one_row_of_each_group_stays(spark, tmp_dir):
    rows = [
        (None, "a text without an id that is like no other"), (None, "two rows without an id and one text"),
        (None, "two rows without an id and one text"), (7, "copies under one id"), (7, "copies under one id"),
        (7, "another text under the same id, which stays"), (9, "a text with and without an id"),
        (None, "a text with and without an id"), (3, "the smallest id of a group stays"), (2, "the smallest id of a group stays"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_near_duplicates(spark, docs, tmp_dir)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[i] for i in (0, 1, 3, 5, 6, 9)], key=str)


# Helper columns of the operators that the stages call, here as columns of the documents.
CLASHING = "items array<string>, n_words string, n_replaced string, hit_spans string, row string, component_id string"


def made_corpus(spark, folder):
    """Documents, labels and a benchmark made up for the test, with junk, copies, passages and a telephone number."""
    rng = random.Random(3)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n))

    passage = prose(30)
    texts = {i: prose(rng.randint(40, 120)) for i in range(400)}
    junk, copies, leaked = range(0, 400, 8), {11: 1, 13: 3, 15: 3}, (21, 23)
    texts |= {i: " ".join(w.upper() + "$$!!" for w in texts[i].split()) for i in junk}
    texts |= {i: texts[j] for i, j in copies.items()}
    texts |= {i: f"{texts[i]} {passage}" for i in leaked}
    texts[31] += " call +1 212 555 0100"
    rows = [(i, t, "en", f"src{i % 3}", len(t), [f"own{i}"], "w", "r", "h", "o", "c") for i, t in texts.items()]
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in junk)) for i in range(0, 400) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, set(junk), set(copies), set(leaked)


def test_each_stage_drops_only_what_it_should_and_keeps_all_columns(spark, tmp_dir):
    texts, junk, copies, leaked = made_corpus(spark, tmp_dir)
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    ids, columns = set(texts), docs.columns
    for (name, stage), dropped in zip(STAGES, (junk, copies, leaked, set(), None)):
        made = stage(spark, docs, tmp_dir)
        rows = {r.doc_id: r for r in made.collect()}
        if name == "mixture":
            assert rows and rows.keys() <= ids
            continue
        assert made.columns == columns
        if name == "quality":  # learned from few texts: no junk stays, and hardly any good text goes
            assert not rows.keys() & junk and len(rows) >= 0.98 * len(ids - junk)
        else:
            assert rows.keys() == ids - dropped, name
        assert all(r["items"] == [f"own{i}"] and (r.n_words, r.n_replaced, r.row) == ("w", "r", "o") for i, r in rows.items())
        changed = {i for i, r in rows.items() if r.text != texts[i]}
        assert changed == ({31} if name == "personal_data" else set())


def test_a_whole_run_keeps_no_dropped_document(spark, tmp_dir):
    texts, junk, copies, leaked = made_corpus(spark, tmp_dir)
    got = {r.doc_id for r in run(spark, tmp_dir).select("doc_id").collect()}
    assert got and not got & (junk | copies | leaked)
