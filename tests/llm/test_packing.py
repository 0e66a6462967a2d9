import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm.packing import pack_documents, assemble_sequences
from starsift.llm.queries import packed_pieces, tokenizer_path
from starsift.llm.tokens import TokenEncoder
from tests.llm.corpus import generate_text, read_table_rows, make_texts_df
from tests.support import data_dir

END, PAD = 2, 0
# Synthetic texts that exercise whitespace, Unicode normalisation and special tokens.
EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "é ́x ΟΔΟΣ İstanbul it's 'll",
    "a b c\x1cd\x00e​f\x85g",
    "<|endoftext|> x<|startoftext|>y <|endof text|>",
    "漢字かな😀" * 300,
]


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_across_cache_evictions(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = TokenEncoder(path.read_text("utf-8"), cache_bytes=20_000)
    rng = random.Random(3)
    for texts in [
        [""],
        *(
            [*EDGE_CASE_TEXTS, *(generate_text(rng, 80) for _ in range(10))]
            for _ in range(4)
        ),
    ]:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(
                map(
                    ids_of,
                    encoder.encode(pa.array(texts, pa.large_string())).to_pylist(),
                )
            )
            == expected
        )


def test_packs_every_row_once_and_fills_all_but_the_last_sequence(spark, encode):
    rng = random.Random(4)
    rows = list(
        enumerate(
            [
                None,
                *EDGE_CASE_TEXTS,
                generate_text(rng, 3000),
                *(generate_text(rng, 20) for _ in range(30)),
            ]
        )
    )
    rows += [rows[9], (9, "the same id again"), (None, "no id")]
    docs_df = make_texts_df(spark, rows, 60).selectExpr(
        "*", "1 AS ids", "2 AS part", "3 AS offset"
    )
    sequences = (
        assemble_sequences(pack_documents(docs_df, tokenizer_path(), END, 64), PAD, 64)
        .orderBy("sequence_id")
        .collect()
    )

    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.tokens for row in sequences[:-1]} == {64}
    unpacked_docs = []
    for row in sequences:
        assert [piece.offset for piece in row.boundaries] == [
            0,
            *np.cumsum([p.length for p in row.boundaries])[:-1],
        ]
        for piece in row.boundaries:
            if piece.start == 0:
                unpacked_docs.append((piece.doc_id, []))
            assert (piece.doc_id, piece.start) == (
                unpacked_docs[-1][0],
                len(unpacked_docs[-1][1]),
            )
            unpacked_docs[-1][1].extend(
                ids_of(row.ids)[piece.offset : piece.offset + piece.length]
            )
    assert Counter((i, tuple(ids)) for i, ids in unpacked_docs) == Counter(
        (i, tuple(encode(text))) for i, text in rows
    )


@pytest.mark.parametrize(("text", "padded_length"), [("a b c d", 16), ("a b c", 4)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, encode, text, padded_length
):
    (last_sequence,) = assemble_sequences(
        pack_documents(make_texts_df(spark, [(1, text)], 1), tokenizer_path(), END, 16),
        7,
        16,
    ).collect()
    assert ids_of(last_sequence.ids) == (encode(text) + [7] * 16)[:padded_length]


def test_pack_documents_handles_empty_input(spark):
    assert pack_documents(make_texts_df(spark, []), tokenizer_path(), END).count() == 0


def test_splits_sample_documents_into_pieces_with_correct_checksums(spark, encode):
    sample_dir = data_dir("sf0.001")
    token_ids_by_doc = {
        row["doc_id"]: np.array(encode(row["text"]), "<u4")
        for row in read_table_rows(sample_dir, "documents")
    }
    pieces = packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    position = 0
    for piece in pieces:
        assert divmod(position, 4096) == (piece.sequence_id, piece.offset)
        assert piece.doc_tokens == len(token_ids_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        position += piece.length
    assert position == sum(map(len, token_ids_by_doc.values()))


def test_assemble_sequences_handles_empty_input(spark):
    schema = "doc_id long, start long, length long, ids binary, sequence_id long, offset long"
    assert (
        assemble_sequences(spark.createDataFrame([], schema), pad_id=0).collect() == []
    )
