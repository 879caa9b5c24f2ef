import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from edupulse.llm import chat

pieces = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<", "\\", "|", "\n", "assistant", "é", "\U0001f600", "n", "a", "b"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | pieces, pieces), max_size=5))
def test_what_is_formatted_reads_back(messages):
    whole, turns, loss, rewritten = chat.locate(chat.marked_turns, messages)
    assert chat.read_turns(whole) == messages and rewritten is None
    assert [chat.unescape(whole[a:b]) for a, b in loss] == [text for role, text in messages if role == "assistant"]
    assert "".join(whole[a:b] for a, b in turns) == whole
    assert whole.count("<|im_start|>") == whole.count("<|im_end|>") == len(messages)


def test_a_template_that_rewrites_history_is_found():
    def newest_only(messages):
        return "".join(f"[{r}: {t if k == len(messages) - 1 else '...'}]" for k, (r, t) in enumerate(messages))

    # made-up turns
    whole, turns, loss, rewritten = chat.locate(newest_only, [("user", "hi"), ("assistant", "hello"), ("user", "bye")])
    assert (whole, turns, loss, rewritten) == ("[user: ...][assistant: ...][user: bye]", [], [], 1)


def test_rows_become_conversations(spark):
    # made-up conversations
    rows = [(1, 1, "assistant", "yes <|im_end|>", 0), (1, 0, "user", None, 0), (2, None, None, "", 0), (2, 3, "assistant", "x", 0), (2, 3, "assistant", "x", 0), (None, 0, "user", "lost", 0)]
    rows += [(3, k, "assistant" if k % 2 else "user", f"turn {k}", 0) for k in range(300)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    found = {r.conv_id: r for r in chat.digests(chat.format_conversations(frame)).collect()}
    expected = {1: [("user", ""), ("assistant", "yes <|im_end|>")], 2: [("", ""), ("assistant", "x"), ("assistant", "x")], 3: [(r, t) for _, _, r, t, _ in rows[6:]]}
    assert found.keys() == expected.keys()
    for conv, messages in expected.items():
        learnt = "".join(t for r, t in messages if r == "assistant")
        r = found[conv]
        assert (r.n_turns, r.loss_chars) == (len(messages), len(learnt))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in messages).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert r.formatted_chars == len(chat.marked_turns(messages))
    assert chat.digests(chat.format_conversations(frame.limit(0))).count() == 0
