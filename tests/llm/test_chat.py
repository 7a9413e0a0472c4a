"""Chat formatting: exact round trip, loss segments and turn order."""

import hashlib
import random

from vigia.llm.chat import CHAT, chat_digests, format_chats


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Conversations made up for the test, some with control strings and backslashes.
ODD = ["\\### Assistant: </turn> ok", "<turn><turn>", "<\\turn>", "\\", "\\\\<", "</turn>\n</turn>", "<</turn>", "#### x",
       "###", "### ### ", "", None, "naïve 🙂 text\n", "$1 \\$0", "</\\turn>", "<turn", ">"]


def chats():
    rnd = random.Random(4)
    rows = [(i, t, ["user", "assistant"][t % 2], rnd.choice(ODD)) for i in range(60) for t in range(rnd.randrange(1, 9))]
    return rows + [(100, 0, "system", "s"), (100, 1, "user", "u"), (100, 2, "assistant", "a"), (101, 0, "assistant", "first"),
                   (102, 0, None, "x"), (102, 1, "### role</turn>", "y"), (103, None, "user", "q"), (103, 3, "assistant", "r"),
                   (104, 1, "user", "b"), (104, 1, "user", "a"), (104, 1, "user", "a")]


def test_round_trip_and_loss(spark):
    rows = chats()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r["conv_id"]: r for r in chat_digests(df).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted(((-1 if t is None else t), role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        r = got[conv]
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))


def test_order_of_roles(spark):
    df = spark.createDataFrame(chats(), "conv_id long, turn long, role string, text string")
    valid = {r["conv_id"]: r["valid"] for r in format_chats(df).collect()}
    assert valid[100] and valid[103]
    assert not any(valid[c] for c in (101, 102, 104))


def test_only_the_template_writes_control_strings(spark):
    df = spark.createDataFrame(chats(), "conv_id long, turn long, role string, text string")
    for r in format_chats(df).collect():
        texts = [s["text"] for s in r["segments"][1::3]]
        assert not any(c in text for text in texts for c in CHAT.controls())
        assert r["formatted"] == "".join(s["text"] for s in r["segments"])


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string, valid string, turns int")
    assert chat_digests(df).count() == 0
