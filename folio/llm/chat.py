"""Chat conversations as training examples with one trainable reply each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Text in which `<|` can't occur: a backslash is put into it, and into `<\\|`, `<\\\\|`, ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """Like `escape`, and on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """One training example for each assistant turn of `turns` (conv_id, turn, role, text).

    Returns conv_id, example (from 1), text, loss_start, loss_chars and whole. `text` holds every
    turn up to and including the reply, each as `<|im_start|>role`, a line break, the escaped text,
    `<|im_end|>` and a line break. Only the reply's own text is trainable: `loss_chars` code points
    from the zero-based `loss_start`. The last example of a conversation has `whole` set and holds
    all its turns. If a conversation doesn't end with a reply, that is an example with nothing to
    train on (loss_chars 0), so no turn is lost.

    Turns are ordered by turn, then role and text; repeated rows are turns of their own. Null
    roles and texts count as empty; rows with a null conv_id form one conversation. An example
    can't be smaller than its conversation, so a conversation must fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), escape_role(role), F.lit("\n"))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("said"), F.length(head).alias("head"),
        F.concat(head, escape(text), F.lit(END + "\n")).alias("line"),
    )
    talks = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "said", "head", "line"))).alias("t")
    ).select("conv_id", F.col("t.role").alias("roles"), F.col("t.head").alias("heads"), F.col("t.line").alias("lines"))
    n = F.size("lines")
    places = F.filter(
        F.sequence(F.lit(1), n), lambda i: (F.get("roles", i - 1) == "assistant") | (i == n)
    )
    examples = talks.select("conv_id", "roles", "heads", "lines", F.posexplode(places).alias("example", "at"))
    own = F.get("lines", F.col("at") - 1)
    reply = F.get("roles", F.col("at") - 1) == "assistant"
    own_head = F.get("heads", F.col("at") - 1)
    before = F.array_join(F.slice("lines", F.lit(1), F.col("at") - 1), "")
    return examples.select(
        "conv_id", (F.col("example") + 1).alias("example"),
        before.alias("before"), own.alias("own"), own_head.alias("own_head"), reply.alias("reply"),
        (F.col("at") == n).alias("whole"),
    ).select(
        "conv_id", "example", F.concat("before", "own").alias("text"),
        (F.length("before") + F.col("own_head")).alias("loss_start"),
        F.when(F.col("reply"), F.length("own") - F.col("own_head") - len(END) - 1).otherwise(0).alias("loss_chars"),
        "whole",
    )


def trainable_text(examples: DataFrame) -> Column:
    """The text under an example's loss mask, unescaped."""
    return unescape(F.substring(examples["text"], examples["loss_start"] + 1, examples["loss_chars"]))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of an example's text, unescaped, in order."""
    lines = F.split(text, r"<\|im_end\|>\n")
    lines = F.slice(lines, F.lit(1), F.size(lines) - 1)
    return F.transform(lines, lambda line: F.struct(
        unescape_role(F.substring_index(F.substring(line, len(START) + 1, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.substring(line, F.locate("\n", line) + 1, F.lit(2**31 - 1))).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What a conversation's examples hold, read back from them.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line break per turn),
    loss_chars and loss_sha256 (of all trainable text in order) and formatted_chars (of all the
    conversation's examples together).
    """
    turns = read_turns(F.when(F.col("whole"), F.col("text")))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id", "example", F.length("text").cast("long").alias("chars"),
        F.when(F.col("loss_chars") > 0, trainable_text(examples)).otherwise("").alias("loss"),
        F.size(turns).cast("long").alias("turns"), F.sha2(said, 256).alias("sha"),
    )
    loss = F.array_join(F.transform(F.array_sort("parts"), lambda p: p["loss"]), "")
    return read.groupBy("conv_id").agg(
        F.max("turns").alias("n_turns"), F.max("sha").alias("turns_sha256"),
        F.collect_list(F.struct("example", "loss")).alias("parts"), F.sum("chars").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
