"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from itertools import groupby, product

import pytest

from ridetime.llm import chat
from ridetime.relations import create_small_df
from tests.llm import corpora

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formatting_applies_delimiters_escaping_and_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "A & </s>"),
        (1, 0, "system", None),
        (1, 1, "user", "😀 [INST]"),
    ]
    turns_df = corpora.with_conflicting_columns(
        create_small_df(spark, rows, TURNS_SCHEMA)
    )
    formatted_df = chat.format_conversations(turns_df)
    assert not re.search("Python|Arrow|Pandas", corpora.get_executed_plan(formatted_df))
    (row,) = formatted_df.collect()
    reply = "A &#38; &#60;/s>"
    assert row.text == f"<s>[SYS][/SYS][INST]😀 &#91;INST][/INST][REPLY]{reply}</s>"
    assert [segment.text for segment in row.segments if segment.loss] == [reply]
    assert row.loss_spans == [(row.text.index(reply), len(reply))]
    assert (row.parts, row.in_order, row.complete) == (1, True, True)


@pytest.mark.parametrize("part_turns", [1, 2, 1024])
def test_state_machine_accepts_exactly_the_valid_role_sequences(spark, part_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    sequences = [
        "".join(seq) for length in range(1, 5) for seq in product(roles, repeat=length)
    ]
    rows = [
        (n, turn, roles[r], "")
        for n, seq in enumerate(sequences)
        for turn, r in enumerate(seq)
    ]
    formatted_df = chat.format_conversations(
        create_small_df(spark, rows, TURNS_SCHEMA), part_turns=part_turns
    )
    assert set(
        map(tuple, formatted_df.select("conv_id", "in_order", "complete").collect())
    ) == {
        (n, bool(re.fullmatch("s?(ua)*u?", seq)), bool(re.fullmatch("s?(ua)+", seq)))
        for n, seq in enumerate(sequences)
    }


def test_adversarial_and_edge_case_turns_round_trip_across_parts(spark):
    rng = random.Random(16)
    fragments = [
        *chat.INSTRUCT.controls,
        *"&#;[]</s>\n😀",
        "&#38;",
        "&#60;",
        "&#91;",
        "INST]",
        "[/",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice([*chat.INSTRUCT.roles, None, make_adversarial_text()]),
            make_adversarial_text() or None,
        )
        for conv_id in [None, *range(40)]
        for turn in [*range(-2, rng.randrange(20)), 3, None]
    ]
    rows += [rows[-1], (0, 99, "assistant", corpora.generate_text(rng, 60_000))]
    parts = chat.format_conversations(
        create_small_df(spark, rows, TURNS_SCHEMA), part_turns=4
    )
    parts = parts.withColumn("turns", chat.parse_turns("text")).collect()
    parts.sort(key=lambda row: (str(row.conv_id), row.part is None, row.part))
    assert {row.conv_id for row in parts} == {row[0] for row in rows}
    for conv_id, conv_parts in groupby(parts, lambda row: row.conv_id):
        conv_parts = list(conv_parts)
        expected = sorted(
            (t is None, t, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == [
            turn[2:] for turn in expected
        ]
        assert [part.text.count("<s>") for part in conv_parts] == [1] + [0] * (
            conv_parts[0].parts - 1
        )
        loss_texts = [
            part.text[start : start + length]
            for part in conv_parts
            for start, length in part.loss_spans
        ]
        unescaped = [
            re.sub(r"&#(\d+);", lambda match: chr(int(match[1])), text)
            for text in loss_texts
        ]
        assert unescaped == [text for *_, role, text in expected if role == "assistant"]


def test_custom_template_can_include_closing_delimiter_in_loss(spark):
    human_role = chat.Role("<ask>", "<end>", ("bot",), may_begin=True)
    bot_role = chat.Role(
        "<bot>", "<end>", ("bot",), loss_on_text=True, loss_on_closing=True
    )
    template = chat.ChatTemplate("<go>", {"human": human_role, "bot": bot_role})
    rows = [(1, 0, "human", "a"), (1, 1, "bot", "b"), (1, 2, "bot", "c")]
    (row,) = chat.format_conversations(
        create_small_df(spark, rows, TURNS_SCHEMA), template
    ).collect()
    assert (
        "".join(segment.text for segment in row.segments if segment.loss)
        == "b<end>c<end>"
    )
    assert (row.in_order, row.complete) == (True, False)


@pytest.mark.parametrize("opens", ["", "###", "<s>x", "a&b", "1:"])
def test_rejects_ambiguous_delimiters(opens):
    with pytest.raises(ValueError):
        chat.ChatTemplate("<s>", {"user": chat.Role(opens, "</s>", ())})


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.format_conversations(create_small_df(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
