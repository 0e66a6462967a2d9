"""Repair conversations so that, after an optional system turn, user and assistant strictly take turns.

Faults are found by built-in functions, each row becomes one symbol, and `edit_plans` chooses the edits from the symbols
alone, so no text enters Python. Ordinary conversations take a single shuffle. A long one is cut into parts: each is
reduced to its min-plus transition, the transitions are chained to tell every part what lies ahead of it and in which
state it starts, and the parts are then repaired side by side, with the same result as in one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    regexp_count,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starsift.functions.text import null_to_empty
from starsift.llm.conversations import (
    MAX_TURNS_PER_PART,
    split_by_length,
    with_group_index,
)
from starsift.llm.edit_plans import (
    KEEP,
    OTHER_ROLE,
    START,
    STATES,
    UNUSABLE,
    EditCosts,
    EditPlanner,
    propagate_costs_backward,
)
from starsift.llm.folds import fold_groups, sha256_by_group
from starsift.runtime import checkpoint

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_PLAN_TYPE = "struct<cost: long, audit: string, turns: array<struct<row: int, edit: string, role: string>>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Repaired conversations, from rows of `conv_id`, `turn` (an integer), `role` and `text`.

    There is a row per `conv_id` and `part` of at most `part_turns` input rows; `is_whole` marks an only part. `turns`
    holds the repaired turns: the old `turn` number, `role`, `text` and `edit`. `audit` has a letter per edit: Keep,
    Rerole, Delete or Insert, which adds an empty turn. Of the edits of least `cost`, it is the first in the alphabet.

    A row's fault is the first that applies: `blank`, a `duplicate` of an earlier role and text, or `truncated`, ending
    in none of `.!?`. The first two are always deleted. These are counted, and so are the `gaps` in the turn numbers
    and the `illegal` pairs of adjacent roles. A role is known by its first letter, and a kept row keeps its spelling.

    A null role or text is empty, and texts are never cut. Rows without a turn number come first, and rows with the
    same number are ordered by role and text, so a repeated row is a duplicate. Rows without a `conv_id` are one
    conversation. Other columns are ignored, and an empty table gives no rows.
    """
    rows = turns.select(
        "conv_id",
        col("turn").cast("long"),
        null_to_empty("role"),
        null_to_empty("text"),
    )
    short, long = split_by_length(
        rows.toDF("conv_id", "turn", "role", "text"), part_turns
    )
    repaired = _repair_parts(_whole(short), costs).withColumn("is_whole", lit(True))
    if long is None:
        return repaired
    parts = _with_part_context(checkpoint(_split_into_parts(long, part_turns)), costs)
    return repaired.unionByName(
        _repair_parts(parts, costs).withColumn("is_whole", lit(False))
    )


def build_repair_report(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each `conv_id` of `conversations`: the counts and the audit of all its parts, and `repaired_sha256`.

    That is the digest of its turns as lines of `role:text`; the parts of a long conversation stream through it. A
    conversation without rows has zeros, an empty audit and the digest of the empty text.
    """
    lines = concat_ws(
        "\n", transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    )
    keyed = repaired.withColumns({"group": struct("conv_id"), "piece": lines})
    whole = keyed.where("is_whole").select(
        "group", *COUNT_COLUMNS, "audit", sha2("piece", 256).alias("sha256")
    )
    parts = keyed.where("NOT is_whole").withColumn(
        "piece", expr("make_valid_utf8(nullif(piece, ''))")
    )
    audit = expr(
        "concat_ws('', sort_array(collect_list(struct(part, audit))).audit) AS audit"
    )
    summed = parts.groupBy("group").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS), audit
    )
    reports = whole.unionByName(
        summed.join(sha256_by_group(parts, "part", "\n"), "group")
    )
    wanted = (
        conversations.select("conv_id")
        .distinct()
        .select(struct("conv_id").alias("group"))
    )
    return wanted.join(reports, "group", "left").selectExpr(
        "group.conv_id",
        *(f"coalesce({name}, 0) AS {name}" for name in COUNT_COLUMNS),
        "coalesce(audit, '') AS audit",
        "coalesce(sha256, sha2('', 256)) AS repaired_sha256",
    )


def _whole(rows: DataFrame) -> DataFrame:
    """Each conversation as one part, with nothing before it and nothing ahead."""
    copy = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    marked = rows.repartition("conv_id").withColumns(
        {"is_repeat": copy > 1, "part": expr("0L")}
    )
    context = {
        "state": lit(START),
        "ahead": expr("CAST(NULL AS array<double>)"),
        "seam": expr("array()"),
    }
    return _aggregate_parts(marked).withColumns(context)


def _split_into_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    copies = with_group_index(
        rows.withColumn("digest", sha2("text", 256)),
        ["conv_id", "role", "digest"],
        ["turn"],
    )
    marked = copies.withColumn("is_repeat", col("place") > 0).drop("digest", "place")
    placed = with_group_index(
        marked, ["conv_id"], ["turn", "role", "text", "is_repeat"]
    )
    return _aggregate_parts(placed.withColumn("part", expr(f"place DIV {part_turns}")))


def _aggregate_parts(rows: DataFrame) -> DataFrame:
    """Each part's `rows` in order, their `symbols`, and their turn numbers and role initials as `marks`."""
    text = col("text")
    initial = substring("role", 1, 1)
    fault = (
        when(~text.rlike(r"\S"), "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~text.rlike(r"[.!?]\s*+\z"), "truncated")
    )
    known = when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
    row = struct(
        "turn",
        "role",
        "text",
        "is_repeat",
        fault.alias("fault"),
        known.alias("initial"),
    )
    symbol = f"if(row.fault IS NULL, row.initial, if(row.fault = 'truncated', upper(row.initial), '{UNUSABLE}'))"
    return (
        rows.groupBy("conv_id", "part")
        .agg(sort_array(collect_list(row)).alias("rows"))
        .selectExpr(
            "*",
            f"concat_ws('', transform(rows, row -> {symbol})) AS symbols",
            "transform(rows, row -> struct(row.turn AS turn, row.initial AS initial)) AS marks",
        )
    )


def _with_part_context(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the costs `ahead` of each part but the last, the `state` that it starts in, and the last mark before it."""

    def backwards(later_first: Iterator[dict]) -> Iterator[dict]:
        ahead = None
        for part in later_first:
            yield {"part": part["part"], "ahead": ahead}
            ahead = propagate_costs_backward(part["transition"], ahead or costs.closing)

    def exits(planner: EditPlanner, symbols: str, ahead: list | None) -> list[int]:
        return [
            planner.plan(symbols, state, ahead and tuple(ahead)).state
            for state in STATES
        ]

    def forwards(in_order: Iterator[dict]) -> Iterator[dict]:
        state, seam = START, []
        for part in in_order:
            yield {
                "part": part["part"],
                "ahead": part["ahead"],
                "state": state,
                "seam": seam,
            }
            state, seam = part["exits"][state], part["last"]

    grouped = parts.withColumn("group", struct("conv_id"))
    outlines = grouped.select(
        "group", "part", "symbols", F.slice("marks", -1, 1).alias("last")
    )
    transition = _apply_planner(
        costs, EditPlanner.transition, "array<array<double>>", "symbols"
    ).alias("transition")
    columns = "part long, ahead array<double>"
    aheads = fold_groups(
        outlines.select("group", "part", transition), desc("part"), backwards, columns
    )
    leaving = outlines.join(aheads, ["group", "part"])
    leaving = leaving.withColumn(
        "exits", _apply_planner(costs, exits, "array<int>", "symbols", "ahead")
    ).drop("symbols")
    columns += ", state int, seam array<struct<turn: long, initial: string>>"
    return grouped.join(
        fold_groups(leaving, "part", forwards, columns), ["group", "part"]
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def edits(
        planner: EditPlanner, symbols: str, state: int, ahead: list | None
    ) -> tuple:
        plan = planner.plan(symbols, state, ahead and tuple(ahead))
        return plan.cost, plan.edits, plan.turns()

    def edited(turn: Column) -> Column:
        row = get("rows", turn.row)
        role = (
            when(turn.edit == KEEP, row.role)
            .when(turn.role == "u", "user")
            .otherwise("assistant")
        )
        fields = {
            "turn": row.turn,
            "role": role,
            "text": null_to_empty(row.text),
            "edit": turn.edit,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    plan = _apply_planner(costs, edits, _PLAN_TYPE, "symbols", "state", "ahead")
    planned = parts.withColumns({"plan": plan, "marks": concat("seam", "marks")})
    numbers = array_distinct(array_compact(col("marks.turn")))
    legal = regexp_count(concat_ws("", "marks.initial"), lit("s(?=u)|u(?=a)|a(?=u)"))
    counts = {
        "gaps": coalesce(
            array_max(numbers) - array_min(numbers) - (size(numbers) - 1), lit(0)
        ),
        **{
            fault: expr(f"size(filter(rows, row -> row.fault = '{fault}'))")
            for fault in FAULT_TYPES
        },
        "illegal": size("marks") - 1 - legal,
        "cost": col("plan.cost"),
    }
    return planned.select(
        *(
            "conv_id",
            "part",
            transform("plan.turns", edited).alias("turns"),
            "plan.audit",
        ),
        *(value.cast("long").alias(name) for name, value in counts.items()),
    )


def _apply_planner(
    costs: EditCosts, ask: Callable, result_type: str, *columns: str
) -> Column:
    """`ask(planner, *values)` for every row. The rows of a batch share the planner and its cached powers."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def plan_edits(*values: pa.Array) -> pa.Array:
        planner = EditPlanner(costs)
        return pa.array(
            [
                ask(planner, *row)
                for row in zip(*(column.to_pylist() for column in values))
            ],
            arrow_type,
        )

    return plan_edits(*columns)
