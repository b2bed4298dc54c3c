"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from linkhealth.llm import conversation_repair
from linkhealth.llm.conversation_repair import (
    explode_turns,
    repair_conversations,
    summarize_repairs,
)
from linkhealth.llm.role_viterbi import EditCosts, propagate_cost_vectors
from tests.comparison import assert_rows
from tests.frames import final_plan, make_dataframe
from tests.llm.chats import TURNS_SCHEMA, reference_summary

ROLES = (
    ["user"] * 4 + ["assistant"] * 4 + ["system", "summary", "tool", "User", "", None]
)
ENDINGS = [".", "!", "? \n", ".", ".", "", ".\u00a0"]


def random_turns(conv_id: int | None, n_turns: int) -> list[tuple]:
    rng = random.Random(conv_id or 0)

    def generate_text():
        text = f"caf\u00e9 {rng.randrange(n_turns)}{rng.choice(ENDINGS)}"
        return rng.choice([text] * 20 + [None, "", " \t\x0b"])

    turn_numbers = [None, *range(-1, 2 * n_turns)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), generate_text())
        for _ in range(n_turns)
    ]


def edge_case_turns() -> list[tuple]:
    rows = [
        row for conv_id in range(1, 400) for row in random_turns(conv_id, conv_id % 11)
    ]
    rows += (
        random_turns(None, 30)
        + random_turns(-1, 150)
        + [(-2, 1, "user", "Again?")] * 40
    )
    rows += [
        (-3, None, None, None),
        (-4, 0, "user", "x" * 300_000 + "?"),
        (-4, 1, "a", "Yes."),
    ]
    boundary_turns = {-5: (-(2**63), 2**63 - 1), -6: (0, 2**63 - 1), -7: (2**63 - 1,)}
    return rows + [
        (conv_id, turn, "user", "Far.")
        for conv_id, turns in boundary_turns.items()
        for turn in turns
    ]


def reference_summaries(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return [
        (conv_id, *reference_summary(turns, costs))
        for conv_id, turns in conversations.items()
    ]


@pytest.mark.parametrize(
    "costs, part_rows, chunk_rows",
    [
        (EditCosts(), 1_024, 16),
        (EditCosts(rerole=2, delete=3, insert=1, truncated=1), 1_024, 1),
        (EditCosts(rerole=2, delete=2, insert=1, truncated=0), 7, 3),
    ],
)
def test_edge_cases_match_reference_cost_and_tie_breaking(
    spark, costs, part_rows, chunk_rows
):
    conflicting_cols = ("conversation", "part", "copy", "audit", "cost", "last", "a.b")
    turns_df = make_dataframe(spark, edge_case_turns(), TURNS_SCHEMA).select(
        "*", *map(lit("extra").alias, conflicting_cols)
    )
    summaries_df = summarize_repairs(
        repair_conversations(turns_df, costs, part_rows, chunk_rows)
    )
    assert_rows(summaries_df, reference_summaries(edge_case_turns(), costs))


def test_repairs_turns_with_single_shuffle(spark):
    turns = [
        ("chat", 0, "system", "Be brief."),
        ("chat", 1, "user", "Hi!"),
        ("chat", 2, "user", "Hi!"),
        ("chat", 4, "user", "Hello."),
        ("chat", 5, "user", "And then"),
    ]
    parts_df = repair_conversations(
        make_dataframe(spark, turns, TURNS_SCHEMA.replace("long", "string", 1))
    )
    assert final_plan(parts_df).count("Exchange") == 1
    (part,) = parts_df.collect()
    assert part.repaired == [turns[0][1:], turns[1][1:], (4, "assistant", "Hello.")]
    assert (part.audit, part.faults, part.cost, part.gaps) == ("KKDRD", "--d-t", 5, 1)


def test_exploded_turns_are_valid_and_numbered_consecutively_across_parts(spark):
    rows = edge_case_turns()
    turns_by_conv = defaultdict(list)
    for row in explode_turns(
        repair_conversations(make_dataframe(spark, rows, TURNS_SCHEMA), part_rows=12)
    ).collect():
        turns_by_conv[row.conv_id].append(row)
    originals = {(conv_id, turn, text) for conv_id, turn, _, text in rows}
    for conv_id, *_, digest in reference_summaries(rows):
        turns = sorted(turns_by_conv[conv_id], key=lambda row: row.turn)
        assert [row.turn for row in turns] == list(range(len(turns)))
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in turns))
        transcript = "\n".join(f"{row.role}:{row.text}" for row in turns)
        assert sha256(transcript.encode()).hexdigest() == digest
        assert {
            (conv_id, row.old_turn, row.text) for row in turns if row.text
        } <= originals
        assert all(row.old_turn is None for row in turns if not row.text)


def test_non_converging_sequences_have_bounded_iterations_and_part_size(
    spark, monkeypatch
):
    user_only_rows = [(1, n, "user", f"Line {n}.") for n in range(301)]
    mostly_empty_rows = [
        (2, 0, "user", "Hello?"),
        *[(2, 1, "user", "")] * 3_000,
        (2, 2, "assistant", "Hi."),
    ]
    rows = user_only_rows + mostly_empty_rows + random_turns(3, 200)
    original_iterate = conversation_repair.iterate
    step_calls = []

    def iterate_spy(start, step, is_final):
        return original_iterate(
            start, lambda df: step_calls.append(1) or step(df), is_final
        )

    monkeypatch.setattr(conversation_repair, "iterate", iterate_spy)
    parts_df = repair_conversations(
        make_dataframe(spark, rows, TURNS_SCHEMA), part_rows=25
    )
    assert len(step_calls) <= 2 * 8
    assert parts_df.agg(F.max(length("faults"))).first()[0] == 25
    assert_rows(summarize_repairs(parts_df), reference_summaries(rows))


@pytest.mark.parametrize("chunk_rows", [1, 4, 50, 500])
def test_chunked_cost_propagation_matches_sequential(chunk_rows):
    matrices = np.random.default_rng(1).integers(0, 9, (203, 4, 4)).astype(float)
    matrices[40:170] = np.where(np.eye(4), 2, np.inf)
    vector, expected = np.zeros(4), []
    for matrix in matrices:
        vector = (matrix + vector).min(axis=1)
        expected.append(vector - vector.min())
    assert np.array_equal(propagate_cost_vectors(matrices, chunk_rows), expected)


def test_empty_input_returns_no_rows(spark):
    parts_df = repair_conversations(make_dataframe(spark, [], TURNS_SCHEMA))
    assert summarize_repairs(parts_df).isEmpty() and explode_turns(parts_df).isEmpty()


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
