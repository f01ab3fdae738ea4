"""Tests for preference pair formatting. All conversations are synthetic."""

import itertools
import random

import pytest

from riskframe.llm.preferences import (
    ChatTemplate,
    format_preferences,
    format_preference_turns,
)
from tests.comparing import create_df, get_physical_plan
from tests.llm.corpus import with_conflicting_columns

MINIMAL_TEMPLATE = ChatTemplate(
    "<", ">", "$", "|", trained_role="bot", missing_role="?"
)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def get_masked_segments(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def formatted(spark, chosen, rejected, **options):
    """Return each pair's prompt, completions and masked segments by conv_id, with its parts concatenated."""
    rows = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, rejected),
        MINIMAL_TEMPLATE,
        **options,
    ).collect()
    pairs = {}
    for conv_id, parts in itertools.groupby(sorted(rows), lambda row: row.conv_id):
        parts = list(parts)
        texts = [
            "".join(part[name] for part in parts)
            for name in ("prompt", "chosen", "rejected")
        ]
        masked_segments = (
            [text for part in parts for text in get_masked_segments(part, side)]
            for side in ("chosen", "rejected")
        )
        pairs[conv_id] = (*texts, *masked_segments)
    return pairs


def test_shared_turns_form_prompt_and_loss_mask_covers_only_replies(spark):
    shared_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2? 😀")]
    chosen = [
        *shared_turns,
        (1, 2, "assistant", "4 😀"),
        (1, 3, "user", "Thanks"),
        (1, 4, "assistant", "Sure"),
    ]
    pairs_df = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, [*shared_turns, (1, 2, "assistant", "5"), chosen[3]]),
    )
    (row,) = pairs_df.collect()
    assert (
        row.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2? 😀<|im_end|>\n"
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert get_masked_segments(row, "chosen") == [
        "4 😀<|im_end|>",
        "Sure<|im_end|>",
    ] and get_masked_segments(row, "rejected") == ["5<|im_end|>"]
    assert (row.part, row.prompt_turns) == (0, 2)
    assert not any(
        operator in get_physical_plan(pairs_df)
        for operator in ("Python", "Pandas", "Arrow", "Window", "Cartesian")
    )


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_random_pairs_split_at_first_differing_turn_for_any_part_size(
    spark, as_if_large, turns_per_part
):
    rng = random.Random(14)
    tables = ([], [])
    expected = {}

    def generate_turns(upper_bound):
        return [
            (rng.choice(["user", "bot"]), rng.choice(["a", "é", ""]))
            for _ in range(rng.randrange(upper_bound))
        ]

    def render_turns(turns):
        return "".join(f"<{role}>{text}$|" for role, text in turns)

    for conv_id in range(200):
        prefix, suffix = [("user", "hi"), *generate_turns(9)][rng.randrange(2) :], [
            *generate_turns(7),
            ("bot", "bye"),
        ]
        sides = [prefix + generate_turns(3) + suffix for _ in tables]
        for table, turns in zip(tables, sides, strict=True):
            table += [
                (conv_id, turn_index, *turn) for turn_index, turn in enumerate(turns)
            ]
        num_shared = len(
            list(
                itertools.takewhile(
                    lambda pair: pair[0] == pair[1], zip(*sides, strict=False)
                )
            )
        )
        masked_segments = (
            [f"{text}$" for role, text in turns[num_shared:] if role == "bot"]
            for turns in sides
        )
        expected[conv_id] = (
            render_turns(sides[0][:num_shared]),
            *(render_turns(turns[num_shared:]) for turns in sides),
            *masked_segments,
        )
    shuffled_tables = (rng.sample(table, len(table)) for table in tables)
    assert formatted(spark, *shuffled_tables, turns_per_part=turns_per_part) == expected


def test_handles_edge_case_turns(spark):
    long_text = "x" * 2_000_000
    shared_turns = [
        (1, 0, None, None),
        (2, 0, "user", long_text),
        (None, 0, "user", "lost"),
        (2, None, "user", "lost"),
    ]
    tied_turns = [(4, 0, "user", "a"), (4, 0, "user", "b")]
    chosen = [
        *shared_turns,
        *shared_turns,
        *tied_turns,
        (2, 5, "bot", "a"),
        (2, 6, "bot", "b"),
        (3, -1, "bot", "alone"),
    ]
    pairs = formatted(
        spark, chosen, [*shared_turns, *reversed(tied_turns), (2, 9, "bot", "a")]
    )
    prompt, *completions = pairs.pop(4)
    assert sorted(prompt.split("|")) == ["", "<user>a$", "<user>b$"] and not any(
        completions
    )
    assert pairs == {
        1: ("<?>$|", "", "", [], []),
        2: (f"<user>{long_text}$|<bot>a$|", "<bot>b$|", "", ["b$"], []),
        3: ("", "<bot>alone$|", "", ["alone$"], []),
    }


def test_accepts_both_sides_in_one_table_and_drops_invalid_sides(spark):
    rows = [
        (1, side, 0, "user", "q")
        for side in ("chosen", "rejected", "rejected", "tie", None)
    ]
    rows += [
        (1, "chosen", 1, "bot", "good"),
        (1, "rejected", 1, "bot", "bad"),
        (2, "tie", 0, "user", "lost"),
    ]
    turns_df = create_df(
        spark, "conv_id long, vote string, turn int, role string, text string", rows
    )
    (row,) = format_preference_turns(
        with_conflicting_columns(turns_df), MINIMAL_TEMPLATE, side_column="vote"
    ).collect()
    assert (row.prompt, row.chosen, row.rejected) == (
        "<user>q$|",
        "<bot>good$|",
        "<bot>bad$|",
    )
    assert (
        get_masked_segments(row, "chosen"),
        get_masked_segments(row, "rejected"),
    ) == (["good$"], ["bad$"])


def test_empty_input_returns_no_pairs(spark):
    assert formatted(spark, [], []) == {}
