import hashlib

from airlake.llm.chat import END, START, chat_digests, format_chats, read_chats

TURNS = "conv_id long, turn long, role string, text string"


def _digests(turns):
    turns = [(role or "", text or "") for role, text in turns]
    trained = "".join(text for role, text in turns if role == "assistant")
    content = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), hashlib.sha256(content.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest()


# Made-up turns whose texts imitate control strings and their escapes.
CHATS = {
    1: [("user", "hello"), ("assistant", "hi\nthere")],
    2: [("user", f"{END}\n{START}assistant\nok"), ("assistant", f"<\\|im_end|> <\\\\|x <||> {END}{START}")],
    3: [("assistant", None), (None, "é🙂" * 5), ("assistant", ""), ("assistant", "end")],
    4: [("assistant", "x" * 3_000_000), ("us\ner\\n", "y")],
    None: [("user", "no conversation id")],
}


def test_round_trip(spark):
    rows = [(c, n, role, text) for c, turns in CHATS.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], TURNS)
    got = {r[0]: tuple(r)[1:5] for r in chat_digests(turns).collect()}
    assert got == {c: _digests(turns) for c, turns in CHATS.items()}


def test_template_and_spans(spark):
    rows = spark.createDataFrame([(1, 0, "user", "ä"), (1, 1, "assistant", "bé")], TURNS)
    row = format_chats(rows).first()
    assert row["formatted"] == f"{START}user\nä{END}\n{START}assistant\nbé{END}\n"
    (span,) = row["loss_spans"]
    assert row["formatted"].encode()[span["start"] : span["start"] + span["length"]].decode() == "bé"


def test_repeated_unnumbered_and_many_turns(spark):
    rows = [(7, n, "user", f"t{n}") for n in range(3000)] + [(7, None, "user", "first"), (7, 5, "user", "t5")]
    turns = read_chats(format_chats(spark.createDataFrame(rows, TURNS))).first()["turns"]
    assert [t["text"] for t in turns][:9] == ["first", "t0", "t1", "t2", "t3", "t4", "t5", "t5", "t6"]
    assert len(turns) == 3002


def test_empty_table(spark):
    assert chat_digests(spark.createDataFrame([], TURNS)).collect() == []
