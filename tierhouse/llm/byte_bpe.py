"""Byte-level BPE from a tokenizer file: pre-tokenization into words, applying merges, and decoding token ids."""

from __future__ import annotations

import heapq
import json
import re
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tierhouse.llm.arrays import (
    binary_array,
    run_start_mask,
    code_points,
    flatten_bytes,
    lengths_to_offsets,
    matrix_to_list_array,
    decode_strings,
)

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in a tokenizer file. The others map to U+0100 and up.
_PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))
# Batch merging is quadratic in word length, so longer words are merged individually.
_MAX_BATCH_MERGE_LENGTH = 32
_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_char_class_cache = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)


def _classify_chars(chars: np.ndarray) -> np.ndarray:
    """Return each code point's class. Unicode versions differ, so probe the tokenizers library and cache the result."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for code in np.unique(chars[_char_class_cache[chars] == _UNSEEN]).tolist():
        probes = ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!"))
        matches = (
            char_class
            for char_class, probe in probes
            if len(pre_tokenizer.pre_tokenize_str(probe + chr(code))) == 1
        )
        _char_class_cache[code] = next(matches, _SPACE)
    return _char_class_cache[chars]


def _word_start_mask(chars: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask marking each word start and the end of the input. Words never cross a boundary.

    A word is a contraction, a run of one character class with an optional leading space, or remaining whitespace.
    """
    classes = _classify_chars(chars)
    is_start = np.append(run_start_mask(classes), True) | is_boundary
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[last_space] = True
    is_start[last_space[chars[last_space] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((chars == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes[apostrophes + len(suffix) < len(chars)]
        for offset, letter in enumerate(suffix, 1):
            positions = positions[
                (chars[positions + offset] == ord(letter))
                & ~is_boundary[positions + offset]
            ]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        model.get("type") != "BPE" or spec.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "Only plain byte-level BPE tokenizers are supported, without normalizer or prefix space"
        )


class Vocabulary:
    """The tokens and merge rules loaded from a tokenizer's JSON file."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        pairs_by_rank = sorted(self._merges, key=self._merges.get)
        self._pairs = pd.Index([a << 32 | b for a, b in pairs_by_rank], np.int64)
        self._merged = np.array(
            [self._merges[pair][1] for pair in pairs_by_rank], np.int64
        )

        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(re.escape(token.decode()) for token in longest_first) or "(?!)"
        )

        id_to_bytes = {token_id: token for token, token_id in self._added.items()}
        id_to_bytes |= {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
            if token_id not in id_to_bytes
        }
        # The last entry is an empty placeholder for unknown ids.
        self._tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat array of words and per-text offsets. Each added token is a single word."""
        contents = decode_strings(texts)
        joined = "".join(contents)
        text_offsets = lengths_to_offsets([len(content) for content in contents])
        added_spans = [
            (start + match.start(), start + match.end())
            for start, content in zip(text_offsets.tolist(), contents, strict=False)
            for match in self._added_pattern.finditer(content)
        ]
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[text_offsets] = is_boundary[np.array(added_spans, int)] = True
        is_start = _word_start_mask(code_points(joined), is_boundary)
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False

        data = np.frombuffer(joined.encode(), np.uint8)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_offsets = np.flatnonzero(is_start)
        return binary_array(data, char_offsets[word_offsets]), np.searchsorted(
            word_offsets, text_offsets
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids by merging its lowest-rank pair, leftmost first, until no merge applies."""
        data, offsets = flatten_bytes(words)
        is_added = pc.is_in(words, pa.array(list(self._added), words.type)).to_numpy(
            zero_copy_only=False
        )
        lengths = np.where(is_added, 0, np.diff(offsets))
        unbatched_idx = np.flatnonzero(
            (lengths == 0) | (lengths > _MAX_BATCH_MERGE_LENGTH)
        )
        order = [unbatched_idx]
        id_lists = [
            pa.array(
                map(self._merge_one, words.take(unbatched_idx).to_pylist()),
                pa.list_(pa.int32()),
            )
        ]

        # Batch words with the same token count into a matrix. After a merge they join the batch one token shorter.
        word_idx = unbatched_idx[:0]
        ids = np.empty((0, _MAX_BATCH_MERGE_LENGTH), np.int64)
        for length in range(_MAX_BATCH_MERGE_LENGTH, 0, -1):
            new_idx = np.flatnonzero(lengths == length)
            word_idx = np.concatenate([word_idx, new_idx])
            ids = np.concatenate(
                [ids, self._byte_ids[data[offsets[new_idx, None] + np.arange(length)]]]
            )
            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            ranks = np.full(ids.shape, len(self._pairs))
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # Viewed as unsigned, an unknown pair's -1 exceeds the last column's sentinel, which marks a finished word.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            can_merge = merge_pos < length - 1
            order.append(word_idx[~can_merge])
            id_lists.append(matrix_to_list_array(ids[~can_merge].astype(np.int32)))

            rows = np.flatnonzero(can_merge)
            merge_pos = merge_pos[can_merge]
            ids[rows, merge_pos + 1] = self._merged[ranks[rows, merge_pos]]
            word_idx = word_idx[rows]
            ids = ids[rows][np.arange(length) != merge_pos[:, None]].reshape(
                len(rows), length - 1
            )
        return pa.concat_arrays(id_lists).take(np.argsort(np.concatenate(order)))

    def _merge_one(self, word: bytes) -> list[int]:
        if word in self._added:
            return [self._added[word]]
        # Doubly linked list, with None as the sentinel at both ends and as the tombstone for merged tokens.
        ids = [None, *self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        get_rule = self._merges.get
        heap = [
            (rule, pos)
            for pos in range(1, len(word))
            if (rule := get_rule((ids[pos], ids[pos + 1])))
        ]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rule((ids[pos], ids[right])) is rule:
                ids[pos], ids[right] = rule[1], None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if new_rule := get_rule((ids[left], ids[next_pos[left]])):
                        heapq.heappush(heap, (new_rule, left))
        return [token_id for token_id in ids if token_id is not None]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._tokens) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        data, token_offsets = flatten_bytes(
            self._tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pa.array(
            decode_strings(binary_array(data, token_offsets[list_offsets])), pa.string()
        )
