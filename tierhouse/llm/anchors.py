"""Winnowing fingerprints for finding duplicate byte strings in a corpus (Schleimer, Wilkerson and Aiken, 2003).

A *window* is ``window_size`` consecutive bytes of a document. Its *anchor* is the hash of its minimizer, the
lowest-ranked substring of ``kgram_size`` bytes. Identical windows share an anchor, and adjacent windows usually do too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tierhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    flatten_bytes,
    mix64,
    run_bounds,
)

_WINDOWS_PER_BATCH = 1 << 16
_RUNS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
    }
)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The halves may overlap in the last step."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = combine(values[:-shift], values[shift:])
        span = span + shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> 29) * np.uint64(GOLDEN_RATIO_64) + right


def _find_minimizers(
    data: np.ndarray, window_size: int, kgram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-gram hashes and the index of each window's minimizer, choosing the leftmost on ties."""
    hashes = mix64(_sliding_reduce(data.astype(np.uint64), kgram_size, _combine_hashes))
    index_bits = len(hashes).bit_length()
    sort_keys = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    return (
        hashes.view(np.int64),
        _sliding_reduce(sort_keys, window_size - kgram_size + 1, np.minimum)
        & (1 << index_bits) - 1,
    )


def _iter_anchor_runs(
    doc_ids: pa.Array, texts: pa.Array, window_size: int, kgram_size: int
) -> Iterator[pa.RecordBatch]:
    # Scan all documents as one buffer. Windows that cross a document boundary form separate runs, which are dropped.
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 2, bool)
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window_size + 1, 0)] = True
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes, minimizer_idx = _find_minimizers(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size,
            kgram_size,
        )
        first, last = run_bounds(
            run_start_mask(minimizer_idx)
            | is_boundary[batch_start : batch_start + len(minimizer_idx)]
        )
        doc_idx = np.searchsorted(offsets, batch_start + first, "right") - 1
        in_bounds = batch_start + first + window_size <= offsets[doc_idx + 1]
        first, last, doc_idx, anchor = (
            first[in_bounds],
            last[in_bounds],
            doc_idx[in_bounds],
            hashes[minimizer_idx[first[in_bounds]]],
        )

        # In periodic text an anchor repeats every few bytes. Keep its first run separate and merge the rest in chunks.
        is_group_start = run_start_mask(doc_idx, anchor) | (
            first != np.roll(last, 1) + 1
        )
        chunk_idx = (
            first
            - first[is_group_start][np.cumsum(is_group_start) - 1]
            + window_size
            - 1
        ) // window_size
        first_run, last_run = run_bounds(is_group_start | run_start_mask(chunk_idx))
        start = batch_start + first[first_run] - offsets[doc_idx[first_run]]
        window_counts = last[last_run] - first[first_run] + 1
        yield pa.record_batch(
            [anchor[first_run], doc_ids.take(doc_idx[first_run]), start, window_counts],
            _RUNS_SCHEMA,
        )


def compute_anchor_runs(
    doc_ids: pa.Array, texts: pa.Array, window_size: int, kgram_size: int
) -> pa.Table:
    """Group all windows of ``texts`` into runs that share an anchor, with columns anchor, doc_id, start and windows.

    If a window occurs more than once, its anchor has at least two runs.
    """
    return pa.Table.from_batches(
        _iter_anchor_runs(doc_ids, texts, window_size, kgram_size), _RUNS_SCHEMA
    ).combine_chunks()
