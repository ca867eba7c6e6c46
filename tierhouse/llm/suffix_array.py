"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays.

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An S-type suffix that follows an L-type
one is *leftmost S-type* (LMS). The order of the LMS suffixes induces the order of all others in two linear scans.
"""

from __future__ import annotations

import numpy as np

from tierhouse.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)

_PENDING_SLOT = -1
_SWEEP_BATCH_SIZE = 1 << 13
_COMPARE_BATCH_SIZE = 1 << 20


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    first, last = run_bounds(run_start_mask(symbols))
    return np.repeat(
        np.append(symbols[first[:-1]] < symbols[first[1:]], True), last - first + 1
    )


def _sweep(
    suffixes: np.ndarray, prev_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``suffixes``, appending each suffix's predecessor to the bucket given by ``prev_buckets``, if any.

    A slot is always filled before the scan reaches it, so each step can batch the suffixes up to the next pending slot.
    """
    indices = np.arange(_SWEEP_BATCH_SIZE)
    cursor = 0
    lookahead = 1
    while cursor < len(suffixes):
        batch = suffixes[cursor : cursor + lookahead]
        ready = batch[: (batch == _PENDING_SLOT).argmax() or None]
        keys = (
            np.left_shift(prev_buckets.take(ready), 32, dtype=np.int64)
            | indices[: len(ready)]
        )
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        buckets = keys >> 32
        slots = (
            bucket_heads.take(buckets)
            + indices[: len(keys)]
            - buckets.searchsorted(buckets)
        )
        suffixes[slots] = ready[keys & 0xFFFFFFFF] - 1
        np.add.at(bucket_heads, buckets, 1)
        cursor = cursor + len(ready)
        lookahead = min(4 * len(ready) + 1024, _SWEEP_BATCH_SIZE)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from ``lms_starts``, which must be sorted by first symbol.

    Suffixes with the same first symbol form a bucket, in which L-type suffixes precede S-type ones.
    """
    sizes = np.bincount(symbols)
    s_counts, lms_counts = (
        np.bincount(symbols[subset], minlength=len(sizes))
        for subset in (is_s_type, lms_starts)
    )
    is_s_slot = np.tile([False, True], len(sizes)).repeat(
        np.column_stack([sizes - s_counts, s_counts]).ravel()
    )
    # Suffix 0 has no predecessor, so it is a safe placeholder for the slots that the first scan leaves empty.
    suffixes = np.where(is_s_slot, np.int32(0), np.int32(_PENDING_SLOT))
    suffixes[concat_ranges(np.cumsum(sizes) - lms_counts, lms_counts)] = lms_starts
    _sweep(
        suffixes,
        np.insert(np.where(is_s_type[:-1], -1, symbols[:-1]), 0, -1),
        lengths_to_offsets(sizes),
    )

    # S-type suffixes are placed right to left, using the same scan with slots and buckets reversed.
    np.putmask(suffixes[1:], is_s_slot[1:], _PENDING_SLOT)
    reversed_buckets = np.insert(
        np.where(is_s_type[:-1], len(sizes) - 1 - symbols[:-1], -1), 0, -1
    )
    _sweep(suffixes[::-1], reversed_buckets, lengths_to_offsets(sizes[::-1]))
    return suffixes


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the zero-based dense ranks of sorted substrings."""
    is_new = run_start_mask(lengths)
    ties = np.flatnonzero(~is_new)
    if len(ties):
        current, previous = (
            symbols[concat_ranges(starts[idx], lengths[ties])]
            for idx in (ties, ties - 1)
        )
        is_new[ties] = np.logical_or.reduceat(
            current != previous, lengths_to_offsets(lengths[ties])[:-1]
        )
    return np.cumsum(is_new) - 1


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more symbols that end in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.insert(is_s_type[1:] & ~is_s_type[:-1], 0, False)
    lms_starts = np.flatnonzero(is_lms)

    # Inducing from unsorted LMS suffixes sorts the LMS substrings, which span from one LMS position to the next.
    partial_order = _induced_sort(
        symbols, is_s_type, lms_starts[np.argsort(symbols[lms_starts], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partial_order[is_lms[partial_order]]
    ]
    lengths = np.diff(lms_starts, append=lms_starts[-1]) + 1
    ranks = _rank_substrings(symbols, lms_starts[lms_order], lengths[lms_order])
    if ranks[-1] + 1 < len(ranks):
        reduced = np.empty(len(ranks), np.int32)
        reduced[lms_order] = ranks
        lms_order = _sort_suffixes(reduced)
    return _induced_sort(symbols, is_s_type, lms_starts[lms_order])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    if not len(data):
        return np.empty(0, np.int32)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its predecessor in ``suffixes``.

    If the same byte precedes both suffixes, the LCP is one less than at the previous position. Only the remaining
    (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    padded = np.append(data.astype(np.int16), np.int16(-1))
    predecessor = np.empty(size, np.int32)
    predecessor[suffixes] = np.insert(suffixes[:-1], 0, size)

    active = np.flatnonzero(
        np.insert(padded[: size - 1] != padded[predecessor[1:] - 1], 0, True)
    )
    match_ends = np.zeros(size, np.int64)
    match_length = 0
    while len(active):
        offsets = match_length + np.arange(
            max(1, min(match_length + 2, _COMPARE_BATCH_SIZE // len(active)))
        )
        current, previous = (
            padded.take(idx[:, None] + offsets, mode="clip")
            for idx in (active, predecessor[active])
        )
        mismatches = current != previous
        is_done = mismatches.any(axis=1)
        match_ends[active[is_done]] = (
            active[is_done] + match_length + mismatches[is_done].argmax(axis=1)
        )
        active, match_length = active[~is_done], match_length + len(offsets)
    return np.maximum.accumulate(match_ends) - np.arange(size)
