import hashlib

from meterline.llm.chat import TURN_ORDER, ChatTemplate, conversation_digests, format_conversations
from tests.llm.rows import table

# Invented turns; some texts hold control strings and escapes of them.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "hello\nthere"),
    (2, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 0, "user", "\\</s> <\\/s> \\\\[INST]\\ [\\INST]"),
    (3, 0, "user", None), (3, 0, "user", None), (3, 1, None, "é\U0001F600"), (3, None, "tool[/INST]", ""),
    (4, 0, "system", "s"), (4, 1, "user", "u"), (4, 2, "assistant", "a"), (4, 3, "user", "u"), (4, 4, "assistant", "</s>"),
    (5, 0, "assistant", "first"), (6, 0, "user", "alone"), (None, 0, "user", "x" * 100_000), (None, 1, "assistant", ""),
]


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    found = table(conversation_digests(turns), "conv_id")
    valid = {1: True, 2: True, 3: False, 4: True, 5: False, 6: False, None: True}
    for conv_id, is_valid in valid.items():
        rows = sorted(((-1 if n is None else n, r or "", t or "") for c, n, r, t in TURNS if c == conv_id))
        trained = "".join(t for _, r, t in rows if r == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        r = found[conv_id]
        assert (r["n_turns"], r["turns_sha256"]) == (len(rows), digest("".join(f"{r}\n{t}\n" for _, r, t in rows)))
        assert (r["loss_chars"], r["loss_sha256"], r["valid"]) == (len(trained), digest(trained), is_valid)


def test_segments_make_up_the_text(spark):
    turns = spark.createDataFrame(TURNS[:2], "conv_id bigint, turn bigint, role string, text string")
    segments = format_conversations(turns, ChatTemplate("<a>", "<b>", "<c>")).first().segments
    assert "".join(s.text for s in segments) == "<a>user<b>hi<c><a>assistant<b>hello\nthere<c>"
    assert [s.text for s in segments if s.loss] == ["hello\nthere"]
    assert set(TURN_ORDER) == {"", "system", "user", "assistant"}


def test_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
