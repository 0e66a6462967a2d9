"""Tests for conversation repair. All conversations are synthetic, and most are deliberately malformed."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest

from starsift.llm.edit_plans import EditCosts, EditPlanner
from starsift.llm.repair import FAULT_TYPES, repair_conversations, build_repair_report
from starsift.runtime import create_local_df
from tests.llm.corpus import TURN_SCHEMA
from tests.support import LARGE_SCALE_CONF, get_physical_plan, settings


def find_min_cost_edits(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find the cheapest edits of (role, text, fault) rows by best-first search, checking the grammar with a regex."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, turns = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if (position, role_initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((position, role_initials[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, turns
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in rows[position : position + 1]:
            edits.append((costs.delete, "D", 1, []))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op_code, rows_consumed, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op_code,
                    position + rows_consumed,
                    (*turns, *new_turns),
                ),
            )


def brute_force_repair_report(rows, conv_ids) -> dict:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    report = {}
    for conv_id in conv_ids:
        sorted_turns, labelled_turns = sorted(turns_by_conv[conv_id]), []
        for _, _, role, text in sorted_turns:
            stripped = text.strip(" \t\n\v\f\r")
            fault_flags = (
                not stripped,
                any(row[:2] == (role, text) for row in labelled_turns),
                stripped[-1:] not in ".!?",
            )
            labelled_turns.append(
                (
                    role,
                    text,
                    next(
                        (
                            fault
                            for fault, has_fault in zip(FAULT_TYPES, fault_flags)
                            if has_fault
                        ),
                        None,
                    ),
                )
            )
        turn_numbers = {turn for is_numbered, turn, _, _ in sorted_turns if is_numbered}
        cost, audit, turns = find_min_cost_edits(labelled_turns)
        report[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(sum(row[2] == fault for row in labelled_turns) for fault in FAULT_TYPES),
            sum(
                (prev[0][:1], curr[0][:1]) not in map(tuple, ("su", "ua", "au"))
                for prev, curr in pairwise(labelled_turns)
            ),
            *(
                cost,
                audit,
                sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
            ),
        )
    return report


def make_turns_df(spark, rows):
    return (
        create_local_df(spark, rows, TURN_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS part", "2 AS rows", "3 AS plan")
    )


def collect_repair_report(spark, rows, conv_ids, **options) -> dict:
    conv_ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in conv_ids], "conv_id long"
    )
    report_rows = build_repair_report(
        repair_conversations(make_turns_df(spark, rows), **options), conv_ids_df
    ).collect()
    assert len(report_rows) == len(set(conv_ids))
    return {row[0]: row[1:] for row in report_rows}


def generate_malformed_turns(
    rng: random.Random, conv_id: int | None, min_turns: int
) -> list[tuple]:
    rows = []
    while len(rows) < min_turns:
        role = rng.choice(
            [
                "user",
                "user",
                "assistant",
                "assistant",
                "system",
                "agent",
                "tool",
                "User",
                "",
                None,
            ]
        )
        suffix = rng.choice([".", "!", "?\n ", ".", "", ". "])
        for _ in range(rng.choice([1, 1, 1, 2, 7])):
            text = rng.choice(
                [f"é {rng.random()}{suffix}"] * 8 + ["Again.", " \t", None]
            )
            rows.append(
                (
                    conv_id,
                    rng.choice([len(rows) * 2] * 12 + [len(rows), None]),
                    role,
                    text,
                )
            )
    return rows


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hi!"),
        (1, 5, "assistant", " "),
        (1, 6, "user", "And th"),
    ]
    (repaired,) = repair_conversations(make_turns_df(spark, rows)).collect()
    assert repaired.turns == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hello?", "K"),
        (2, "assistant", "Hi!", "R"),
    ]
    assert repaired[3:] == ("KKDRDD", 2, 1, 1, 1, 2, 7, True)

    (padded,) = repair_conversations(
        make_turns_df(spark, rows[:2]), EditCosts(rerole=9, delete=9, insert=1)
    ).collect()
    assert (padded.audit, padded.turns[-1]) == ("KKI", (None, "assistant", "", "I"))


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 4, 1, 1), EditCosts(2, 2, 1, 2)]
)
def test_planner_matches_brute_force_on_short_sequences_and_long_runs(costs):
    rng = random.Random(3)
    planner = EditPlanner(costs)
    sequences = [
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoxUA", repeat=length)
    ]
    sequences += [
        "".join(rng.choice("suaoxSUA") * rng.randint(1, 23) for _ in range(4))
        for _ in range(60)
    ]
    for symbols in sequences:
        rows = [
            (
                symbol.lower(),
                "",
                "blank" if symbol == "x" else "truncated" if symbol.isupper() else None,
            )
            for symbol in symbols
        ]
        assert (
            planner.plan(symbols)[:2] == find_min_cost_edits(rows, costs)[:2]
        ), symbols


def test_planning_work_is_logarithmic_in_run_length():
    planner = EditPlanner(EditCosts())
    plan = planner.plan("u" * 1_000_001)
    assert (plan.cost, plan.edits) == (500_002, "D" + "KR" * 500_000)
    assert planner._power.cache_info().misses == 20
    assert planner._unrolled.cache_info().misses < 100


def test_repair_of_malformed_conversations_matches_brute_force(spark):
    rng = random.Random(8)
    rows = [
        row
        for conv_id in (None, *range(200))
        for row in generate_malformed_turns(rng, conv_id, rng.randint(1, 9))
    ]
    rows += [
        *rows[:40],
        (200, 0, "user", "long " * 300_000 + "?"),
        (200, 1, "assistant", "." + " " * 300_000),
    ]
    conv_ids = [None, *range(202), 5]
    assert collect_repair_report(spark, rows, conv_ids) == brute_force_repair_report(
        rows, conv_ids
    )


def test_splitting_long_conversations_into_parts_preserves_result(spark):
    rng = random.Random(9)
    lengths = {None: 40, 1: 400, 2: 3, 3: 30}
    rows = [
        row
        for conv_id, length in lengths.items()
        for row in generate_malformed_turns(rng, conv_id, length)
    ]
    rows += [(4, None, "user", "Same.")] * 50 + [
        (5, turn, "user", f"{turn}.") for turn in range(45)
    ]
    conv_ids = [None, *range(6)]
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_repair_report(
            spark, rows, conv_ids, part_turns=7
        ) == brute_force_repair_report(rows, conv_ids)
    parts = repair_conversations(make_turns_df(spark, rows), part_turns=7).collect()
    assert max(len(part.audit.replace("I", "")) for part in parts) == 7


def test_repairs_short_conversations_in_one_shuffle_and_handles_empty_input(spark):
    repaired_df = repair_conversations(
        create_local_df(spark, [(1, 0, "user", "Hi.")], TURN_SCHEMA)
    )
    assert get_physical_plan(repaired_df).count("Exchange") == 1
    assert collect_repair_report(spark, [], []) == {}


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)
