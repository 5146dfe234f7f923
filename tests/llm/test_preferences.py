"""Tests for preference pair formatting. All chat turns are synthetic."""

import os.path
import random

from dosekin.llm.preferences import ChatTemplate, format_branches, format_preferences
from tests.tables import make_df

TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, side string, place string"
)
TEMPLATE = ChatTemplate(before_role="<", after_role=">", after_text="|")


def collect_preference_examples(spark, chosen, rejected) -> dict:
    result_df = format_preferences(
        make_df(spark, TURNS_SCHEMA, chosen),
        make_df(spark, TURNS_SCHEMA, rejected),
        TEMPLATE,
    )
    return {row.conv_id: tuple(row[1:]) for row in result_df.collect()}


def test_shared_prefix_becomes_prompt(spark):
    prefix = [(1, 0, "system", "Be brief"), (1, 1, "user", "Hi 😀")]
    chosen = [
        *prefix,
        (1, 2, "assistant", "Hé"),
        (1, 3, "user", "<assistant>"),
        (1, 4, "assistant", "Bye"),
    ]
    rejected = [
        *prefix,
        *prefix,
        (1, 7, "assistant", "No"),
        (1, None, "user", "<assistant>"),
    ]
    assert collect_preference_examples(spark, chosen, rejected)[1] == (
        2,
        "<system>Be brief|<user>Hi 😀|",
        "<assistant>Hé|<user><assistant>|<assistant>Bye|",
        "<assistant>No|<user><assistant>|",
        [(11, 14), (43, 47)],
        [(11, 14)],
        "ok",
    )


def test_handles_edge_case_pairs(spark):
    long_text = "x" * 500_000
    chosen = [
        (1, 0, None, None),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    assert collect_preference_examples(spark, chosen, [(1, 5, "", "")]) == {
        1: (1, "<>|", "", "", [], [], "identical"),
        2: (0, "", f"<assistant>{long_text}|", "", [(11, 500_012)], [], "one_sided"),
    }
    assert collect_preference_examples(spark, [], []) == {}


def test_random_pairs_with_tied_turns_match_brute_force(spark):
    rng = random.Random(1)
    roles = ["user", "assistant"]
    turns = [
        (n % 60, rng.randrange(5), rng.choice(roles), rng.choice("aé"))
        for n in range(400)
    ]
    sides = [[turn for turn in turns if rng.random() < 0.85] for _ in range(2)]
    for conv_id, (n_shared, prompt, *completions, _) in collect_preference_examples(
        spark, *sides
    ).items():
        conversations = [
            [turn[2:] for turn in sorted(set(side)) if turn[0] == conv_id]
            for side in sides
        ]
        assert n_shared == len(os.path.commonprefix(conversations))
        for messages, text, mask in zip(
            conversations, completions[:2], completions[2:]
        ):
            assert prompt + text == "".join(
                f"<{role}>{content}|" for role, content in messages
            )
            assert [text[start:end] for start, end in mask] == [
                f"{content}|"
                for role, content in messages[n_shared:]
                if role == "assistant"
            ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    turns_df = make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "a"), (2, 0, "user", "b")])
    format_preferences(turns_df, turns_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_turns_with_null_side_appear_in_both_conversations(spark):
    shared = [
        (1, 0, "user", "Hi"),
        (1, 3, "user", "Bye"),
        (2, 0, None, None),
        (None, 0, "user", "lost"),
    ]
    chosen = [
        (1, 1, "assistant", "Yes"),
        (1, 2, "assistant", "Gladly"),
        (1, 0, "user", "Hi"),
    ]
    rejected = [(1, 1, "assistant", "Yes"), (1, 2, "assistant", "No")]
    turns_by_side = {
        None: shared,
        "chosen": chosen,
        "rejected": rejected,
        "draft": [(n, 0, "user", "Eh") for n in (1, 3)],
    }
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(*turn, side) for side, turns in turns_by_side.items() for turn in turns],
    )
    actual = {
        row.conv_id: tuple(row[1:])
        for row in format_branches(turns_df, TEMPLATE).collect()
    }
    assert actual == collect_preference_examples(
        spark, shared + chosen, shared + rejected
    )
    assert actual[1][:2] == (2, "<user>Hi|<assistant>Yes|")


def test_input_partitioned_by_conversation_is_not_reshuffled(spark, capsys):
    format_branches(
        make_df(
            spark, TURNS_SCHEMA, [(1, 0, "user", "a"), (2, 0, "user", "b")]
        ).repartition("conv_id")
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
