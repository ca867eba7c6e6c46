"""Word tokenization and shingling. Text is split as bytes on ASCII whitespace, and only A-Z are lowercased."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tierhouse.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_IS_NON_WHITESPACE = bytes(byte not in _WHITE_SPACE for byte in range(256))
_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded words or shingles for a batch of texts. Text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``.

    Two terms share a code if and only if they are equal. A term's hash, ``hashes[code]``, is stable across tasks.
    """

    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> Terms:
        """Deduplicate the terms within each text."""
        packed_pairs = np.sort(parent_indices(self.offsets) << 32 | self.codes)
        packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
        offsets = np.searchsorted(packed_pairs, np.arange(len(self.offsets)) << 32)
        return Terms(packed_pairs & 0xFFFFFFFF, offsets, self.hashes)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Terms:
    """Tokenize each text into words, preserving order. Null texts produce no words."""
    data, offsets = flatten_bytes(texts)
    content = data.tobytes()
    is_non_whitespace = np.frombuffer(content.translate(_IS_NON_WHITESPACE), bool)
    is_boundary = np.append(run_start_mask(is_non_whitespace), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_non_whitespace[boundaries[:-1]]

    word_bytes = np.frombuffer(content.translate(_LOWER_CASE, _WHITE_SPACE), np.uint8)
    words = binary_array(
        word_bytes, lengths_to_offsets(np.diff(boundaries)[is_word])
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return Terms(
        words.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_word], offsets),
        hashes,
    )


def shingle_sets(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> Terms:
    """Return each text's distinct shingles of ``shingle_size`` words. A shorter text with any words is one shingle."""
    words = split_words(texts)
    shingle_counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    padding_code = len(words.hashes)
    word_hashes = np.append(words.hashes, np.uint64(0))

    codes, hashes = words.codes[starts], words.hashes
    for position in range(1, shingle_size):
        next_codes = np.where(
            starts + position < text_ends,
            words.codes.take(starts + position, mode="clip"),
            padding_code,
        )
        ngrams = pa.array(codes.astype(np.int64) << 32 | next_codes).dictionary_encode()
        packed_pairs = ngrams.dictionary.to_numpy()
        codes = ngrams.indices.to_numpy()
        hashes = (
            mix64(hashes[packed_pairs >> 32]) + word_hashes[packed_pairs & 0xFFFFFFFF]
        )
    return Terms(codes, lengths_to_offsets(shingle_counts), hashes).distinct()
