"""Encode texts as little-endian unsigned 32-bit token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.arrays import lengths_to_offsets, iter_text_chunks

ID_TYPE = np.dtype("<u4")

# When the word cache exceeds this size, it is pruned to its most frequently used short words.
CACHE_BYTES = 36 << 20
_MAX_CACHED_WORD_LENGTH = 32
_WHITESPACE_PROBE = "  It's a\tsmall  test,\r\n\n12 . of\x0bthe \x0c spacing. "
# Letters with an optional trailing full stop or comma. Excludes the dotted capital I, which lowercasing splits in two.
_PLAIN_WORD_PATTERN = r"^[^\PLİ]+[.,]?$"
_WORDS_PER_STRING = 64


class TokenEncoder:
    """Encodes Arrow text columns as token ids.

    If the tokenizer treats whitespace purely as a separator, a text's ids are the concatenated ids of its words.
    Each distinct word is then tokenised once and cached, which produces the same ids several times faster.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        self._by_word = self._ignores_spacing()
        self._final_ids = self._word_final_ids()

    def encode(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the token ids of each text without adding special tokens. `texts` must not contain nulls."""
        if not self._by_word:
            return self._tokenise(texts)
        words = pc.ascii_split_whitespace(texts)
        ids_by_word = pa.ListArray.from_arrays(
            words.offsets, self._look_up(words.flatten())
        )
        return pc.binary_join(ids_by_word, pa.scalar(b"", pa.large_binary()))

    def _ignores_spacing(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return self._splits(_WHITESPACE_PROBE, _WHITESPACE_PROBE.split()) and all(
            text.split() == [text] for text in added_tokens
        )

    def _word_final_ids(self) -> np.ndarray:
        """Return the end-of-word token ids, or none unless the tokenizer marks both words and punctuation that way."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = (
            self._tokenizer.get_vocab()
            if suffix and self._splits("a, b.", list("a,b."))
            else {}
        )
        return np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ],
            ID_TYPE,
        )

    def _splits(self, text: str, parts: list[str]) -> bool:
        text_ids, *part_ids = self._tokenise(
            pa.array([text, *parts], pa.large_string())
        ).to_pylist()
        return text_ids == b"".join(part_ids)

    def _look_up(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        num_cached = len(self._words)
        # Cached words come first, so they keep their dictionary indices and new words are appended after them.
        encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        indices = encoded.indices[num_cached:]
        self._words = encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenise_words(self._words[num_cached:])]
        )
        use_counts = np.bincount(indices.to_numpy(), minlength=len(self._words))
        use_counts[:num_cached] += self._uses
        self._uses = use_counts
        ids = self._ids.take(indices)
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._prune()
        return ids

    def _prune(self) -> None:
        use_counts = np.where(
            pc.binary_length(self._words).to_numpy() <= _MAX_CACHED_WORD_LENGTH,
            self._uses,
            0,
        )
        keep_indices = np.flatnonzero(use_counts > np.median(use_counts))
        self._words, self._ids, self._uses = (
            self._words.take(keep_indices),
            self._ids.take(keep_indices),
            use_counts[keep_indices],
        )

    def _tokenise_words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        if not len(self._final_ids):
            return self._tokenise(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = map(
            self._tokenise_together, iter_text_chunks(words.filter(is_plain))
        )
        ids = pa.concat_arrays([self._tokenise(words.filter(~is_plain)), *plain_ids])
        return ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _tokenise_together(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Tokenise many plain words per string to amortise per-string overhead, then split at end-of-word tokens."""
        groups = pa.LargeListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_STRING), len(words)], words
        )
        strings = pc.binary_join(groups, pa.scalar(" ", words.type))
        ids = np.frombuffer(b"".join(self._tokenise(strings).to_pylist()), ID_TYPE)
        end_offsets = np.flatnonzero(np.isin(ids, self._final_ids)) + 1
        expected_ends = lengths_to_offsets(
            1 + pc.match_substring_regex(words, "[.,]$").to_numpy(zero_copy_only=False)
        )
        return (
            _to_binary_array(ids, np.append(0, end_offsets)[expected_ends])
            if len(end_offsets) == expected_ends[-1]
            else self._tokenise(words)
        )

    def _tokenise(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        arrays = [pa.array([], pa.large_binary())]
        for chunk in iter_text_chunks(texts):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            arrays.append(
                _to_binary_array(
                    np.fromiter(chain.from_iterable(ids), ID_TYPE),
                    lengths_to_offsets(list(map(len, ids))),
                )
            )
        return pa.concat_arrays(arrays)


def _to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
