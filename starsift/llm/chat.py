"""Render conversations as training text that provably parses back. Built-in functions only.

Every turn is rendered, reparsed and compared with its source. Where they differ, the turn is escaped more strongly
and tried again. Most turns therefore stay verbatim, and no text can pose as a turn of its own. The finished
conversation is reparsed once more as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from re import escape

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    forall,
    instr,
    isnotnull,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from starsift.llm.conversations import (
    MAX_TURNS_PER_PART,
    split_by_length,
    with_group_index,
)
from starsift.llm.frames import bind_once


class EscapeMode(IntEnum):
    """What is escaped in a turn: nothing, its control strings, or also what looks like an escape already."""

    NONE = 0
    CONTROLS = 1
    LOOK_ALIKES = 2


@dataclass(frozen=True)
class ChatTemplate:
    r"""The grammar `(start role "\n" text end "\n")*`, in which no role or text holds a control string.

    The control strings are `start`, `end` and those `reserved`. One is escaped by a backslash after its first
    character, as in `<\|im_end|>`, and a line break in a role becomes `%0A`. The parser undoes both.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def render(self, turn: Column) -> Column:
        """A struct of `role` and `text`, as it is, between the markers."""
        return concat(
            lit(self.start), turn.role, lit("\n"), turn.text, lit(self.end + "\n")
        )

    def parse(self, rendered: Column) -> Column:
        """The turns of a text, unescaped, as structs of `role` and `text`; null if it breaks the grammar."""
        closing = self.end + "\n"

        def split_turn(body: Column) -> Column:
            role = self.unescape(substring_index(body, "\n", 1))
            text = self.unescape(substr(body, instr(body, "\n") + 1))
            plain = body.contains("\n")
            for control in (self.end, *self.reserved):
                plain &= ~body.contains(control)
            return when(
                plain,
                _turn_struct(_replace(_replace(role, "%0A", "\n"), "%25", "%"), text),
            )

        def read_turn(piece: Column) -> Column:
            return when(
                piece.endswith(closing),
                bind_once(left(piece, F.length(piece) - len(closing)), split_turn),
            )

        pieces = F.filter(
            split(rendered, escape(self.start)), lambda _, index: index > 0
        )
        turns = bind_once(
            transform(pieces, read_turn),
            lambda read: when(forall(read, isnotnull), read),
        )
        return when(rendered.startswith(self.start) | (rendered == ""), turns)

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters(r"\\+") + r"\\", "$1")

    def escape(self, turn: Column, escaping: EscapeMode) -> Column:
        if escaping == EscapeMode.NONE:
            return turn
        thorough = escaping == EscapeMode.LOOK_ALIKES
        pattern = self._first_characters(r"\\*" if thorough else "")
        role = _replace(
            _replace(turn.role, "%", "%25") if thorough else turn.role, "\n", "%0A"
        )
        return _turn_struct(
            regexp_replace(role, pattern, r"$1\\"),
            regexp_replace(turn.text, pattern, r"$1\\"),
        )

    def settle(self, turn: Column) -> Column:
        """The least escaped form of a turn that parses back to it, with the `escaping` that it needed."""

        def attempt(escaping: EscapeMode) -> Column:
            def checked(escaped: Column) -> Column:
                survives = self.parse(self.render(escaped)) == array(turn)
                return when(
                    survives, escaped.withField("escaping", lit(escaping.value))
                )

            return bind_once(self.escape(turn, escaping), checked)

        return coalesce(*map(attempt, EscapeMode), self.ambiguity_error())

    def ambiguity_error(self) -> Column:
        return raise_error(
            f"No escaping makes the text parse back; the control strings of {self} are ambiguous."
        )

    def _first_characters(self, backslashes: str) -> str:
        """A pattern that captures the first character of a control string in which `backslashes` follow it."""
        controls = (self.start, self.end, *self.reserved)
        return (
            "("
            + "|".join(
                f"{escape(text[0])}(?={backslashes}{escape(text[1:])})"
                for text in controls
            )
            + ")"
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_end: bool = False,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Rendered conversations, from rows of `conv_id`, `turn` (an integer), `role` and `text`.

    Columns: `conv_id`; `part`; `text`; `loss_spans`, the `start` (from 0) and `length` in code points of each text of
    `trained_role`, followed by its end marker if `train_on_end`; `loss_bytes`, the same in UTF-8 bytes;
    `escaped_turns`, the number of escaped turns; and `is_whole`, true of a conversation's only part. Every `part_turns`
    turns are a row of their own, however they are numbered, so that no endless conversation has to fit in one task.
    The texts of the parts, in order, are the whole conversation.

    A null role or text is empty, and broken UTF-8 is repaired. Texts are never cut. Rows with the same turn number,
    repeated ones included, all stay, ordered by role and text; those without a number come last. Rows without
    a `conv_id` are one conversation. Other columns are ignored, and an empty table gives no rows.
    """
    role, text = (make_valid_utf8(coalesce(name, lit(""))) for name in ("role", "text"))
    number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    sources = turns.select(
        "conv_id", number.alias("number"), _turn_struct(role, text).alias("source")
    )
    short, long = split_by_length(sources, part_turns)
    render = partial(
        _render_conversations,
        template=template,
        trained_role=trained_role,
        train_on_end=train_on_end,
    )
    whole = render(
        short.withColumn("part", expr("0L")).repartition("conv_id")
    ).withColumn("is_whole", lit(True))
    if long is None:
        return whole
    parts = with_group_index(long, ["conv_id"], ["number", "source"]).withColumn(
        "part", expr(f"place DIV {part_turns}")
    )
    return whole.unionByName(render(parts).withColumn("is_whole", lit(False)))


def extract_loss_texts(
    template: ChatTemplate, text: Column, loss_bytes: Column
) -> Column:
    """What lies under each span of the loss mask, unescaped. Bytes are found at once; code points would be counted."""

    def sliced(data: Column) -> Column:
        return transform(
            loss_bytes,
            lambda span: substring(data, span.start + 1, span.length).cast("string"),
        )

    return transform(bind_once(text.cast("binary"), sliced), template.unescape)


def _render_conversations(
    sources: DataFrame, template: ChatTemplate, trained_role: str, train_on_end: bool
) -> DataFrame:
    keys = ["conv_id", "part"]
    settled = sources.select(
        *keys,
        "number",
        template.settle(col("source")).alias("escaped"),
        xxhash64("source").alias("source_hash"),
        (col("source.role") == trained_role).alias("is_trained"),
    )

    rendered = template.render(col("escaped"))
    so_far = (
        Window.partitionBy(*keys)
        .orderBy("number", "escaped")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    measures = {"end": F.length, "byte_end": octet_length}
    placed = settled.withColumns(
        {
            end: F.sum(measure(rendered)).over(so_far)
            for end, measure in measures.items()
        }
    )

    def spans(end: str) -> Column:
        text = measures[end]("escaped.text")
        marker = measures[end](lit(template.end))
        start = (col(end) - marker - 1 - text).cast("int")
        length = text + marker if train_on_end else text
        span = struct(start.alias("start"), length.alias("length"))
        return sort_array(collect_list(when(col("is_trained"), span)))

    gathered = placed.groupBy(*keys).agg(
        sort_array(
            collect_list(struct("end", "source_hash", rendered.alias("rendered")))
        ).alias("turns"),
        spans("end").alias("loss_spans"),
        spans("byte_end").alias("loss_bytes"),
        count_if(col("escaped.escaping") != EscapeMode.NONE.value).alias(
            "escaped_turns"
        ),
    )

    def verified(whole: Column) -> Column:
        recovered = transform(template.parse(whole), lambda turn: xxhash64(turn))
        return when(recovered == col("turns.source_hash"), whole).otherwise(
            template.ambiguity_error()
        )

    text = bind_once(concat_ws("", "turns.rendered"), verified)
    return gathered.select(
        *keys, text.alias("text"), "loss_spans", "loss_bytes", "escaped_turns"
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
