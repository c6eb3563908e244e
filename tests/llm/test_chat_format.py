"""Test conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from fleetgauge.llm.chat_format import audit_conversations, format_turns, join_turns
from fleetgauge.llm.chat_template import INSTRUCT, ChatTemplate, Role
from tests.comparing import assert_rows_equal

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr("*", "'in the way' AS page", "1 AS position", "NULL AS state")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_includes_only_assistant_content(spark):
    rows = [
        (1, 2, "assistant", "a\\</s>"),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", None),
    ]
    example = join_turns(format_turns(make_turns_df(spark, rows))).first()
    assert example.text == r"[SYS]Be brief.[/SYS][INST][/INST]<s>a\\<\/s></s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"a\\<\/s>"
    ]


@pytest.mark.parametrize("page_turns", [1, 2, 10_000])
def test_flags_invalid_role_transitions_across_pages(spark, page_turns):
    cases = {
        "ua": "++",
        "suaua": "+++++",
        "uau": "+++",
        "au": "-+",
        "uua": "+-+",
        "uasua": "++-++",
        "uta": "+--",
    }
    rows = [
        (conv_id, pos, ROLES[code], "")
        for conv_id, role_codes in enumerate(cases)
        for pos, code in enumerate(role_codes)
    ]
    formatted_df = format_turns(make_turns_df(spark, rows), page_turns=page_turns)
    expected = [
        (conv_id, pos, flag == "+")
        for conv_id, flags in enumerate(cases.values())
        for pos, flag in enumerate(flags)
    ]
    assert_rows_equal(formatted_df.select("conv_id", "position", "in_order"), expected)
    assert_rows_equal(
        audit_conversations(formatted_df).filter("valid").select("conv_id"),
        [(0,), (1,)],
    )


def test_adversarial_texts_and_edge_case_rows_round_trip(spark):
    rng = random.Random(4)
    fragments = [
        *INSTRUCT.markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "[/",
        "s>",
        "INST]",
        "$0",
        "\n",
        "\r",
        "é📶",
        "\x00",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conv_ids = [None, *range(30)]
    turn_numbers = [None, -5, 0, 1, 2, 2**40]
    roles = [*ROLES.values(), None, "", "[TEXT]\\", "User"]
    rows = [
        (
            *map(rng.choice, (conv_ids, turn_numbers, roles)),
            rng.choice([make_adversarial_text()] * 9 + [None]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (31, 0, "assistant", "</s>\\" * 50_000)]
    formatted_df = format_turns(make_turns_df(spark, rows), page_turns=2)
    texts = {row.conv_id: row.text for row in join_turns(formatted_df).collect()}

    expected = []
    for conv_id, text in texts.items():
        turns = sorted(
            (pos is None, pos or 0, role or "", content or "")
            for row_conv_id, pos, role, content in rows
            if row_conv_id == conv_id
        )
        assert list(INSTRUCT.parse(text)) == [turn[2:] for turn in turns]
        assistant_text = "".join(
            content for *_, role, content in turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{content}\n" for *_, role, content in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
                len(text),
            )
        )
    assert texts.keys() == {row[0] for row in rows}
    assert_rows_equal(audit_conversations(formatted_df).drop("valid"), expected)


def test_supports_custom_template_roles_and_splits_long_conversations(spark):
    template = ChatTemplate(
        {"bot": Role("{b}", "{e}", ("bot",), True, True, True)}, ("{r}", "{t}", "{e}")
    )
    formatted_df = format_turns(
        make_turns_df(spark, [(1, pos, "bot", f"{pos}{{e}}") for pos in range(3)]),
        template,
    )
    parts_df = join_turns(formatted_df, max_turns=2).select("part", "text", "in_order")
    assert_rows_equal(
        parts_df, [(0, r"{b}0{\e}{e}{b}1{\e}{e}", True), (1, r"{b}2{\e}{e}", True)]
    )


@pytest.mark.parametrize("marker", ["#", "a\\b", "][", "[INST]", "INST"])
def test_rejects_templates_that_cannot_round_trip(marker):
    with pytest.raises(ValueError, match="marker"):
        replace(INSTRUCT, other_role=(marker, "[TEXT]", "[/TEXT]"))


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(audit_conversations(format_turns(make_turns_df(spark, []))), [])
