"""Formatted conversations must read back to the turns they were made from."""

from __future__ import annotations

import random

import pytest

from riskloom.llm.chat_format import ChatTemplate, format_conversations, parse_conversations

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, position int"
TEMPLATES = [ChatTemplate(), ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")]
# Made up for the test: pieces that build control strings, escapes and parts of both.
PIECES = ["</s>", "[INST] ", " [/INST] ", "[INST]", "[/INST]", "\\", "0", "1", "e", "</", "s>", " ", "\n", "é", "日本", "😀", "$1",
          "<|im_start|>", "<|im_end|>", "|>", "text"]


def read_back(spark, rows, template):
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(2), template)
    return {row["conv_id"]: row for row in parse_conversations(formatted, template).collect()}


@pytest.mark.parametrize("template", TEMPLATES)
def test_turns_read_back(spark, template):
    rng = random.Random(1)

    def content(*others):
        return rng.choice([None, *others, *["".join(rng.choices(PIECES, k=rng.randrange(9))) for _ in range(6)]])

    data = [[(content("user", "assistant", "assistant"), content()) for _ in range(rng.randrange(1, 6))] for _ in range(1500)]
    rows = [(i, turn, role, text, "x", 0) for i, own in enumerate(data) for turn, (role, text) in enumerate(own)]
    found = read_back(spark, rows, template)
    for i, own in enumerate(data):
        turns = [(role or "", text or "") for role, text in own]
        assert [tuple(turn) for turn in found[i]["turns"]] == turns
        assert found[i]["learned"] == [text for role, text in turns if role == "assistant"]


def test_plain_text_stays_as_it_is(spark):
    row = read_back(spark, [(1, 1, "assistant", "yes", "", 0), (1, 0, "user", "a </b>?", "", 0)], ChatTemplate())[1]
    assert row["formatted"] == "[INST] user [/INST] a </b>?</s>[INST] assistant [/INST] yes</s>"
    assert [row["formatted"][start:end] for start, end in row["loss_mask"]] == ["yes"]


def test_odd_rows(spark):
    long_text = "word </s> " * 200_000
    rows = [(1, None, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (1, 0, "user", "a", "", 0),
            (2, 0, "assistant", long_text, "", 0), (None, 0, None, None, "", 0)]
    found = read_back(spark, rows, ChatTemplate())
    assert [turn["text"] for turn in found[1]["turns"]] == ["b", "a", "a"]
    assert found[2]["learned"] == [long_text]
    assert [tuple(turn) for turn in found[None]["turns"]] == [("", "")]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
