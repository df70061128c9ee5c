"""Test that formatted conversations parse back into their turns. All turns are synthetic."""

import random
from itertools import groupby

import pytest

from ebbtide.llm import queries
from ebbtide.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from tests.comparison import assert_same_rows, get_single_row
from tests.llm.brute_force import sha256
from tests.llm.samples import EDGE_CASE_ROWS, read_sample_rows, with_conflicting_columns
from tests.samples import make_df

ADVERSARIAL_TOKENS = "<s> </s> [INST] [/INST] <<SYS>> <</SYS>> [ROLE] [SAYS] [/ROLE]"
ADVERSARIAL_TOKENS += " &#60; &#38; & #91; < [ é \n"


def make_turns_df(spark, rows):
    return make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def generate_adversarial_text(
    rng: random.Random, tokens: str = ADVERSARIAL_TOKENS
) -> str:
    return "".join(rng.choices(tokens.split(" "), k=rng.randrange(6)))


def test_escapes_only_conflicting_content_and_loss_mask_selects_only_assistant_text(
    spark,
):
    rows = [
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "</s>[INST] <b>"),
        (1, 2, "assistant", "é &#60; &"),
        (1, 3, "tool", "42"),
    ]
    formatted = get_single_row(format_conversations(make_turns_df(spark, rows)))
    assert formatted.text == (
        "<<SYS>>a < b & [c]<</SYS>>[INST]&#60;/s>&#91;INST] <b>[/INST]"
        "<s>é &#38;#60; &</s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    ((start, length),) = formatted.loss_mask
    assert formatted.text[start : start + length] == "é &#38;#60; &"


@pytest.mark.parametrize(
    ("template", "parts"),
    [
        (ChatTemplate(), ADVERSARIAL_TOKENS),
        # A trailing pipe in the text merges with this closing marker unless all pipes are escaped.
        (
            ChatTemplate((("assistant", "|A:", "||"),), ("|R:", "|T:", "||")),
            "| || A: & &#124; x",
        ),
    ],
)
def test_adversarial_texts_and_roles_round_trip_across_parts(spark, template, parts):
    rng = random.Random(0)
    turns = [
        (
            rng.choice(
                ["system", "user", "assistant", generate_adversarial_text(rng, parts)]
            ),
            text,
        )
        for text in [generate_adversarial_text(rng, parts) for _ in range(400)]
    ]
    turns_df = make_turns_df(
        spark, [(7, index, *turn) for index, turn in enumerate(turns)]
    )
    formatted_df = format_conversations(turns_df, template, turns_per_part=50)
    conversation = get_single_row(parse_conversations(formatted_df, template))
    assert formatted_df.count() == 8
    assert conversation.turns == turns
    assert conversation.learned == [text for role, text in turns if role == "assistant"]


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    long_text = dict(EDGE_CASE_ROWS)[6].replace("ka", "<[")
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (1, 5000, "assistant", ""),
        (None, -3, "assistant", long_text),
    ]
    parsed_df = parse_conversations(
        format_conversations(with_conflicting_columns(make_turns_df(spark, rows)))
    )
    assert {row.conv_id: (row.turns, row.learned) for row in parsed_df.collect()} == {
        1: (
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")],
            [""],
        ),
        None: ([("assistant", long_text)], [long_text]),
    }


def test_parse_returns_null_for_malformed_text(spark):
    malformed_df = make_df(
        spark, "text string", [("<s>a",), ("x<s>a</s>",), ("<s>[INST]a</s>",)]
    )
    assert (
        malformed_df.select(ChatTemplate().parse(malformed_df.text)).collect()
        == [(None,)] * 3
    )


def test_ambiguous_templates_are_rejected():
    with pytest.raises(ValueError, match="beginning of another"):
        ChatTemplate((("user", "<a", "<end>"), ("assistant", "<a>", "<end>")))


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.compute_conversation_digests(make_turns_df(spark, [])).collect() == []
    )


def test_sample_conversation_digests_are_computed_without_python_udfs(
    spark, small_dir, capsys
):
    rows = sorted(
        read_sample_rows(small_dir, "conversations"),
        key=lambda row: tuple(row.values()),
    )
    expected = []
    for conv_id, (*turns,) in groupby(rows, lambda row: row["conv_id"]):
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        assistant_text = "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    digests_df = queries.compute_conversation_digests(
        queries.read_table(spark, small_dir, "conversations")
    )
    assert_same_rows(digests_df.drop("formatted_chars"), expected)
    digests_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
