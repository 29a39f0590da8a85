"""Tests for chat formatting and lossless round-trip parsing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tablecraft.errors import ConfigError
from tablecraft.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tablecraft.session import settings
from tests.helpers import make_df, collect_sorted

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_turns_and_escapes_control_tokens():
    turns = [(1, 2, "assistant", "😀"), (1, 3, "assistant", "")]
    turns += [(1, 0, "user", "a < b\\"), (1, 1, "user", "</s>[INST]")]
    [row] = format_chats(
        make_df(CHAT_SCHEMA, *turns).selectExpr("*", "1 AS part", "2 AS turns")
    ).collect()
    assert row.formatted == (
        r"<s><|role|>user<|body|>a < b\<|more|><\/s>[\INST]<|close|><|role|>assistant<|body|>😀<|more|><|close|></s>"
    )
    assert row.n_messages == 2 and [
        row.formatted[start:end] for start, end in row.loss_spans
    ] == ["😀", ""]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("$b", "{r}", "{.}", "$+", "(\n)", "$e", ())],
)
def test_adversarial_turns_round_trip(template):
    rng = random.Random(0)
    fragments = [
        "\n",
        "😀",
        *(
            fragment
            for control in template.controls
            for fragment in (control, control[0], control[1:])
        ),
    ]

    def make_adversarial_text():
        return "".join(rng.choices([*fragments, *"\\" * 8], k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(8)
        ]
        for _ in range(60)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    formatted = col("formatted")
    parsed_df = format_chats(make_df(CHAT_SCHEMA, *rows), template).select(
        "conv_id",
        formatted,
        parse_turns(formatted, template),
        extract_loss_texts(formatted, col("loss_spans"), template),
    )
    for chat, (_, text, turns, loss_texts) in zip(
        chats, sorted(parsed_df.collect()), strict=True
    ):
        assert list(map(tuple, turns)) == chat
        assert loss_texts == [content for role, content in chat if role == "assistant"]
        assert text.count(template.end) == 1 and not any(
            control in text for control in template.reserved
        )


def test_handles_nulls_ties_and_duplicates():
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        *[(None, 1, None, None)] * 2,
    ]
    parsed_df = format_chats(make_df(CHAT_SCHEMA, *rows)).select(
        "part", parse_turns(col("formatted"))
    )
    assert collect_sorted(parsed_df) == [
        (None, [("user", "last")]),
        (0, [("user", "a"), ("user", "b"), ("", ""), ("", "")]),
    ]


@pytest.mark.parametrize("slices", [1, 7])
def test_splits_turns_with_same_turn_number_into_sections(spark, slices):
    messages = sorted(
        [("user", "again")] * 150
        + [("assistant", f"answer {number}") for number in range(55)]
    )
    hot_keys = [(None, None), (1, 3)]
    turns_df = make_df(
        CHAT_SCHEMA,
        (2, 0, "user", "alone"),
        *((*key, *message) for message in messages[::-1] for key in hot_keys),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": slices,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        parsed_df = format_chats(turns_df, turns_per_row=20).select(
            "conv_id", "section", parse_turns(col("formatted"))
        )
    expected_sections = [
        (conv_id, n, messages[20 * n : 20 * (n + 1)])
        for conv_id, _ in hot_keys
        for n in range(11)
    ]
    assert collect_sorted(parsed_df) == [
        *expected_sections,
        (2, 0, [("user", "alone")]),
    ]


@pytest.mark.parametrize("control", ["|", "<a\\>", "<<x>", "<s>x", "<s>"])
def test_rejects_templates_that_cannot_round_trip(control):
    with pytest.raises(ConfigError):
        ChatTemplate(more=control)
