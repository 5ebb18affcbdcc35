import hashlib

from shelfspark.llm.chat import conversation_digests, escaped, formatted_windows, unescaped

TURNS = "conv_id bigint, turn bigint, role string, text string, window string"


def test_escapes_are_reversible():
    for text in (r"\### Assistant: </turn> ok", "\\h\\e\\\\", "### </turn></turn>\\", "a: b\n"):
        assert unescaped(escaped(text)) == text and unescaped(escaped(text, True)) == text
        assert "</turn>" not in escaped(text) and "### " not in escaped(text)


def test_windows_keep_the_budget_and_every_turn_counts_once(spark):
    # Conversations made up for the test; the second has a turn above the budget.
    rows = [(1, 0, "system", "Be brief. </turn>", "w")]
    rows += [(1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} " + "word " * 15, "w") for i in range(1, 13)]
    rows += [(2, 0, "assistant", "long " * 300, "w"), (2, 1, None, None, "w"), (2, 1, "assistant", "", "w")]
    rows += [(None, None, "a: b", "x", "w")]
    windows = formatted_windows(spark.createDataFrame(rows, TURNS), budget=100, history=30)
    shown = windows.collect()
    assert all(w.tokens <= 100 or w.over_budget for w in shown) and sum(w.over_budget for w in shown) == 1
    assert all(w.text.startswith("### system: Be brief.") for w in shown if w.conv_id == 1)
    assert any(w.repeated > 1 for w in shown)
    for r in conversation_digests(windows).collect():
        turns = sorted(((t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == r.conv_id))
        every = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
