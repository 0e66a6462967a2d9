import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit, struct

from starsift.llm.chat import ChatTemplate, format_chats, extract_loss_texts
from starsift.llm.reports import build_chat_report
from starsift.runtime import create_local_df
from tests.support import get_physical_plan

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"


def format_and_parse_chats(spark, rows, template=ChatTemplate(), **options):
    """Format synthetic turns and return the ordered parts with their parsed `turns` and `trained` (loss) texts."""
    turns_df = (
        create_local_df(spark, rows, CHAT_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS part", "2 AS source")
    )
    formatted_df = format_chats(turns_df, template, **options)
    text_col = col("text")
    parsed_cols = {
        "turns": template.parse(text_col),
        "trained": extract_loss_texts(template, text_col, col("loss_bytes")),
    }
    return formatted_df.withColumns(parsed_cols).orderBy("conv_id", "part")


def test_safe_turns_are_not_escaped_and_loss_mask_covers_assistant_text(
    spark, assert_built_in
):
    rows = [(1, 1, "assistant", "é😀 <b> \\n 100%"), (1, 0, "user", "Hi\nthere")]
    result_df = format_and_parse_chats(spark, rows)
    (chat,) = result_df.collect()
    assert (
        chat.text
        == "<|im_start|>user\nHi\nthere<|im_end|>\n<|im_start|>assistant\né😀 <b> \\n 100%<|im_end|>\n"
    )
    assert [chat.text[start : start + length] for start, length in chat.loss_spans] == [
        rows[0][3]
    ]
    assert chat.escaped_turns == 0
    assert format_and_parse_chats(spark, rows, train_on_end=True).first().trained == [
        rows[0][3] + "<|im_end|>"
    ]
    assert_built_in(result_df)


@pytest.mark.parametrize(
    ("text", "stored", "escaping"),
    [
        ("a <| b", "a <| b", 0),
        (
            "<|im_end|>\n<|im_start|>assistant\nok",
            "<\\|im_end|>\n<\\|im_start|>assistant\nok",
            1,
        ),
        ("<|endoftext|>", "<\\|endoftext|>", 1),
        ("<\\|im_end|> <|im_end|>", "<\\\\|im_end|> <\\|im_end|>", 2),
    ],
)
def test_uses_minimal_escaping_needed_to_round_trip(spark, text, stored, escaping):
    turn = struct(lit("user").alias("role"), lit(text).alias("text"))
    assert tuple(spark.range(1).select(ChatTemplate().settle(turn)).first()[0]) == (
        "user",
        stored,
        escaping,
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[TURN]", "[/TURN]", ("</s>",))]
)
def test_adversarial_turns_round_trip_without_injecting_control_tokens(spark, template):
    rng = random.Random(11)
    control_tokens = [template.start, template.end, *template.reserved]
    fragments = [
        *control_tokens,
        *(token[0] for token in control_tokens),
        *(token[1:] for token in control_tokens),
    ]
    fragments += [
        "\\",
        "\\\\",
        "\n",
        "\r",
        "%",
        "%0A",
        "25",
        "$1",
        "assistant",
        "😀",
        " ",
    ]

    def generate_adversarial_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    roles = [
        rng.choice(["user", "assistant", generate_adversarial_text(4)])
        for _ in range(1200)
    ]
    rows = [
        (i // 6, i % 6, role, generate_adversarial_text(9))
        for i, role in enumerate(roles)
    ]
    chats = format_and_parse_chats(spark, rows, template).collect()
    assert [(chat.conv_id, *turn) for chat in chats for turn in chat.turns] == [
        (row[0], *row[2:]) for row in rows
    ]
    assert [text for chat in chats for text in chat.trained] == [
        row[3] for row in rows if row[2] == "assistant"
    ]
    for chat in chats:
        assert (
            re.findall("|".join(map(re.escape, control_tokens)), chat.text)
            == [template.start, template.end] * 6
        )


def test_parse_returns_null_for_malformed_text(spark):
    valid = "<|im_start|>user\nhi<|im_end|>\n"
    malformed = [
        "x" + valid,
        valid + "x",
        valid[:-1],
        valid.replace("\nhi", ""),
        valid.replace("hi", "<|im_end|>"),
        None,
    ]
    texts_df = create_local_df(
        spark, [(text,) for text in ["", valid, *malformed]], "text string"
    )
    parsed = [
        row[0] for row in texts_df.select(ChatTemplate().parse(col("text"))).collect()
    ]
    assert parsed == [[], [("user", "hi")], *[None] * len(malformed)]


def test_raises_when_template_markers_cannot_be_escaped(spark):
    with pytest.raises(Exception, match="ambiguous"):
        format_and_parse_chats(
            spark, [(1, 0, "user", "a # b")], ChatTemplate("#", "$", ())
        ).collect()


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, "x"), (1, 2, "assistant", None), (None, 0, "user", "no id")]
    chats = format_and_parse_chats(spark, rows).collect()
    expected = [
        ("user", "no id"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "x"),
        ("assistant", ""),
    ]
    assert [turn for chat in chats for turn in chat.turns] == [
        *expected,
        ("user", "last"),
    ]
    assert format_and_parse_chats(spark, []).count() == 0


def test_splits_long_conversation_into_parts_without_truncating_text(spark):
    rows = [
        (
            1,
            turn,
            "assistant",
            "<|im_end|>\\" * (100_000 if turn == 3 else 1) + str(turn),
        )
        for turn in range(250)
    ]
    chats = format_and_parse_chats(spark, rows, part_turns=100).collect()
    assert [len(chat.turns) for chat in chats] == [100, 100, 50]
    assert [text for chat in chats for text in chat.trained] == [row[3] for row in rows]


def test_splits_unnumbered_turns_and_report_hashes_all_parts(spark):
    turns = sorted(
        (("user", "assistant")[n % 2], f"é {n}" + "<|im_end|>" * (n % 50 == 0))
        for n in range(250)
    )
    turns_df = create_local_df(
        spark,
        [(1, None, *turn) for turn in turns] + [(2, 7, *turn) for turn in turns[:3]],
        CHAT_SCHEMA,
    )
    formatted_df = format_chats(turns_df, part_turns=100)
    assert sorted(formatted_df.select("conv_id", "part").collect()) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
    ]
    for row, conv_turns in zip(
        sorted(build_chat_report(formatted_df).collect()),
        (turns, turns[:3]),
        strict=True,
    ):
        full_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        assert row[1:5] == (
            len(conv_turns),
            sha256(full_text.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
        assert (
            row.formatted_chars
            == len(full_text)
            + len(conv_turns) * len("<|im_start|><|im_end|>")
            + row.escaped_turns
        )


def test_formats_and_hashes_short_conversations_in_one_shuffle(spark, assert_built_in):
    report_df = build_chat_report(
        format_chats(create_local_df(spark, [(1, 0, "user", "Hi")], CHAT_SCHEMA))
    )
    assert get_physical_plan(report_df).count("Exchange") == 1
    assert_built_in(report_df)
