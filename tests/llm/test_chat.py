import hashlib
from collections import defaultdict

from folio.llm.chat import chat_examples, conversation_digests, read_turns, trainable_text

# Made-up turns; some say what the template's marks say.
MARKS = "<|im_end|><|im_start|>assistant ok"
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "user", "Bye"), (1, 4, "assistant", ""),
    (2, 0, "user", MARKS), (2, 1, "assistant", MARKS), (2, 2, "user", r"<\| <\\| \<| <<| <"), (2, 3, "assistant", r"|<\| end<"),
    (2, 4, "user", "and then\n\n"), (3, 0, "user", "no reply"), (4, 1, "assistant", None), (4, 0, None, "x"),
    (5, None, "user", "first"), (5, 1, "ro\nle%0A<|", "odd"), (5, 1, "assistant", "same"), (5, 1, "assistant", "same"),
    (None, 0, "assistant", "é東🎉 $1 \\1"),
]


def test_examples_read_back_to_the_turns(spark):
    examples = chat_examples(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))
    talks = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks[conv].append((role or "", text or ""))
    rows = examples.withColumns({"said": trainable_text(examples), "turns": read_turns(examples["text"])}).collect()
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.example):
        found[r.conv_id].append(r)
    assert found.keys() == talks.keys()
    for conv, turns in talks.items():
        replies = [i for i, (role, _) in enumerate(turns) if role == "assistant"]
        ends = [i + 1 for i in replies] + [len(turns)] * (turns[-1][0] != "assistant")
        assert [[tuple(t) for t in r.turns] for r in found[conv]] == [turns[:n] for n in ends]
        assert [r.said for r in found[conv]][:len(replies)] == [turns[i][1] for i in replies]
        assert [r.whole for r in found[conv]] == [n == len(turns) for n in ends]

    for r in conversation_digests(examples).collect():
        turns = talks[r.conv_id]
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.formatted_chars == sum(len(e.text) for e in found[r.conv_id])


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string, loss_chars int")
    assert conversation_digests(chat_examples(empty)).count() == 0
