"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import groupby, takewhile

import pytest

from fitloom.llm.preferences import ChatTemplate, format_preferences
from fitloom.session import constant_table
from tests.helpers import assert_scalable_plan, physical_plan, collect_rows
from tests.llm.helpers import collect_tuples, with_conflicting_columns

PLAIN_TEMPLATE = ChatTemplate(
    opening="<<", after_role=":", closing=">>", between_turns="|", trained_role="bot"
)


def make_turns_df(spark, rows):
    schema = "pair_id long, is_chosen boolean, turn long, role string, text string"
    return with_conflicting_columns(constant_table(spark, rows, schema))


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_pairs_match_python_reference_for_any_part_size(spark, turns_per_part):
    rng = random.Random(0)

    def generate_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "nö 😀"]))
            for _ in range(rng.randrange(5))
        ]

    def render(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    prefixes = [[("user", "hi"), *generate_turns()] for _ in range(200)]
    pairs = [
        (prefix + generate_turns(), prefix + generate_turns()) for prefix in prefixes
    ]
    conversations = [
        (n, side == 0, pair[side]) for n, pair in enumerate(pairs) for side in (0, 1)
    ]
    rows = [
        (n, is_chosen, pos, *turn)
        for n, is_chosen, turns in conversations
        for pos, turn in enumerate(turns)
    ]
    result = format_preferences(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    )
    assert_scalable_plan(result)
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )
    formatted = [
        list(parts)
        for _, parts in groupby(
            collect_rows(result, "pair_id", "part"), lambda row: row["pair_id"]
        )
    ]
    for (chosen, rejected), parts in zip(pairs, formatted, strict=True):
        n_common = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected),
                )
            )
        )
        assert sum(part["n_prompt_turns"] for part in parts) == n_common
        assert "".join(part["prompt"] for part in parts) == render(chosen[:n_common])
        for name, completion in (
            ("chosen", chosen[n_common:]),
            ("rejected", rejected[n_common:]),
        ):
            assert "".join(part[name] for part in parts) == render(completion)
            target_texts = [
                part[name][span["start"] : span["end"]]
                for part in parts
                for span in part[f"{name}_mask"]
            ]
            assert target_texts == [
                text + "<|im_end|>" for role, text in completion if role == "assistant"
            ]


def test_handles_edge_case_turns(spark):
    long_text = "long " * 200_000
    shared_turns = [
        (1, None, "late", "first"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    shared_turns += [
        (1, 1, None, None),
        (2, 0, "bot", "same"),
        (4, 0, "user", "x>><<bot:y"),
        (None, 0, "user", "no pair"),
    ]
    rows = [
        (pair_id, is_chosen, *turn)
        for pair_id, *turn in shared_turns
        for is_chosen in (True, False)
    ]
    rows += [
        (1, True, 2, "bot", long_text + "a"),
        (1, False, 7, "bot", long_text + "b"),
        (3, True, 0, "bot", "alone"),
    ]
    rows += [
        (4, True, 1, "bot", ""),
        (4, False, 1, "user", ""),
        (5, None, 0, "user", "no side"),
    ]
    pairs = format_preferences(make_turns_df(spark, rows), PLAIN_TEMPLATE)
    assert collect_tuples(
        pairs, "pair_id", "prompt", "chosen", "rejected", "trainable"
    ) == [
        (
            1,
            "<<late:first>>|<<user:a>>|<<user:b>>|<<unknown:>>|",
            f"<<bot:{long_text}a>>|",
            f"<<bot:{long_text}b>>|",
            True,
        ),
        (2, "<<bot:same>>|", "", "", False),
        (3, "", "<<bot:alone>>|", "", False),
        (4, "<<user:x> >< <bot:y>>|", "<<bot:>>|", "<<user:>>|", False),
    ]
    assert format_preferences(make_turns_df(spark, [])).count() == 0


def test_splits_large_pair_into_bounded_parts_despite_duplicate_turn_numbers(spark):
    columns = [
        "7 AS pair_id",
        "id % 2 = 0 AS is_chosen",
        "id div 2 % 3 AS turn",
        "'bot' AS role",
        "id div 2 AS text",
    ]
    parts = format_preferences(
        spark.range(2000).selectExpr(*columns), PLAIN_TEMPLATE, turns_per_part=100
    )
    assert collect_tuples(parts, "part", "n_prompt_turns") == [
        (part, 100) for part in range(10)
    ]
