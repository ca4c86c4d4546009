"""Formatted turns read back as they were, whatever their texts hold. All turns are made up for the test."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from aloft.llm import chat

PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
PIECES = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "[IMG]", "[", "<", "\\", "INST]", "/s>", "é", "\n", " ok "]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(PIECES, PIECES), max_size=4))
def test_turns_are_read_back_from_any_text(turns):
    template, written = chat.ChatTemplate(), []
    for role, text in turns:
        visitor = chat.PartVisitor(template, role)
        visitor.visit({"type": "text", "text": text})
        written.append(visitor.close())
    assert list(template.read_turns("".join(written))) == turns


def test_parts_become_placeholders_in_their_order(spark):
    parts = [("text", "see [IMG] ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), None,
             ("audio", None, "b.ogg", None, None, 2.0, None), ("text", " and ", None, None, None, None, None),
             ("document", None, "c.pdf", None, None, None, 3), ("video", None, "d.mp4", None, None, None, None), ("image", None, None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts, "x"), (1, 1, None, None, "x")], f"conv_id int, turn int, role string, parts {PARTS}, loss string")
    first, second = sorted(chat.format_turns(turns).collect(), key=lambda row: row.turn)
    assert first.formatted == r"[INST]assistant[/INST]see [\IMG] [IMG][AUDIO] and [DOC][IMG]</s>" and second.formatted == "[INST][/INST]</s>"
    assert [first.formatted[span.start:span.end] for span in first.loss] == [r"see [\IMG] ", " and "] and not second.loss
    assert [(part.type, part.ref, part.n_tokens) for part in first.attachments] == [
        ("image", "a.png", 3), ("audio", "b.ogg", 25), ("document", "c.pdf", 3072), ("video", "d.mp4", 0), ("image", None, 0)]
    assert all(first.formatted[part.at:].startswith(chat.ChatTemplate().placeholders.get(part.type, "")) for part in first.attachments)


def test_digests_equal_those_of_the_turns(spark):
    rows = [(conv, turn, role, f"</s>{role} {turn}[INST]" if turn % 3 else None) for conv in (None, -7, 1, 2) for turn in range(conv or 40)
            for role in ("user", "assistant")] + [(1, None, "user", "first"), (1, 0, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {row.conv_id: row for row in chat.conversation_digests(chat.format_turns(turns)).collect()}
    assert len(found) == len({row[0] for row in rows})
    for conv, row in found.items():
        own = sorted((-1 if turn is None else turn, role, text or "") for of, turn, role, text in rows if of == conv)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.conversation_digests(chat.format_turns(turns.limit(0))).count() == 0
