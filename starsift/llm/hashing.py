"""Vectorised 64-bit hashing of the words and word shingles in an Arrow text column."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

SHINGLE_WORDS = 5
# Hash of the single shingle produced by a text with no words.
NO_WORDS = 0

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Separators(NamedTuple):
    """Word separators, defined by a flag for each byte value and a regex for non-ASCII characters."""

    byte_flags: np.ndarray
    wide: str


WHITESPACE_SEPARATORS = Separators(
    np.array([bytes([byte]).isspace() for byte in range(256)]), r"[^\PZ ]|\x{85}"
)
NON_ALPHANUMERIC_SEPARATORS = Separators(
    np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)]),
    r"[^\x00-\x7f\pL\pM\pN]",
)


class WordSpans(NamedTuple):
    """Lower-cased words stored as spans of one byte buffer. Text `i` has words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its eight-byte chunks, each mixed with its offset in the word."""
        word_hashes = self.stems(8) + self.lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(
            np.ones_like(long_word_indices), extra_chunk_counts
        )
        chunks = self._bytes(
            self.starts[word_indices] + chunk_offsets,
            np.minimum(self.lengths[word_indices] - chunk_offsets, 8),
        )
        np.add.at(
            word_hashes,
            word_indices,
            splitmix64(chunks + chunk_offsets.view(np.uint64) * _GOLDEN_GAMMA),
        )
        return word_hashes

    def stems(self, num_bytes: int) -> np.ndarray:
        """Hash the first `num_bytes` bytes (at most eight) of each word."""
        return splitmix64(self._bytes(self.starts, np.minimum(self.lengths, num_bytes)))

    def gaps(self, num_bytes: int) -> np.ndarray:
        """Hash the first `num_bytes` separator bytes (at most eight) after each word."""
        ends = self.starts + self.lengths
        return splitmix64(
            self._bytes(
                ends,
                np.minimum(
                    np.append(self.starts, len(self.data))[1:] - ends, num_bytes
                ),
            )
        )

    def _bytes(self, starts: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_windows[starts] & _LOW_BYTE_MASKS[byte_counts]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.LargeStringArray, separators: Separators) -> WordSpans:
    """Tokenise `texts` into lower-cased words. The array must be non-empty and contain no nulls."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), separators.wide, " ")
    # Pad with eight spaces to terminate each text's last word and keep eight-byte reads within the buffer.
    padded = pc.binary_join_element_wise(
        normalized, pa.scalar(" " * 8, normalized.type), pa.scalar("", normalized.type)
    )
    text_offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1)
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
    word_boundaries = np.flatnonzero(
        np.diff(separators.byte_flags.take(data), prepend=True)
    )
    starts = word_boundaries[::2].copy()
    return WordSpans(
        data,
        starts,
        word_boundaries[1::2] - starts,
        np.searchsorted(starts, text_offsets),
    )


def shingle_hashes(texts: pa.LargeStringArray, width: int) -> RaggedArray:
    """Hash every window of `width` consecutive words in each text. A text with fewer words yields a single shingle."""
    words = split_words(texts, WHITESPACE_SEPARATORS)
    word_counts = np.diff(words.offsets)
    pad_counts = np.maximum(width - word_counts, 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0
    )
    rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_GAMMA
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )
    shingle_counts = word_counts + pad_counts - width + 1
    return RaggedArray(
        lengths_to_offsets(shingle_counts),
        splitmix64(
            rolling_hashes[
                concat_ranges(
                    lengths_to_offsets(word_counts + pad_counts)[:-1], shingle_counts
                )
            ]
        ),
    )
