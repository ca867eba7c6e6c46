"""SuperMinHash signatures (Ertl, 2017) and LSH banding."""

from __future__ import annotations

import numpy as np

from tierhouse.llm.arrays import mix64, parent_indices

SIGNATURE_SIZE = 160
_EMPTY = np.iinfo(np.uint64).max


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, size: int = SIGNATURE_SIZE
) -> np.ndarray:
    """Compute a signature of ``size`` values per set of hashes. The match rate of two estimates Jaccard similarity.

    Each element permutes the slots and draws a value between j and j + 1 for its j-th slot; slots keep their minimum.
    An element can rank first in only one slot, so variance is lower than with independent hashes. Round j is vectorized
    over all elements, and a set exits early once its slots are filled, since later rounds only draw larger values.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY)
    set_indices = parent_indices(offsets)
    permutations = None
    for rank in range(size):
        random_bits = mix64(hashes, rank)
        slot = swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32).astype(
            np.int64
        )
        if rank:
            # One step of each element's Fisher-Yates shuffle. Positions before ``rank`` are never read again.
            slot = permutations[row_offsets + swap_index]
            permutations[row_offsets + swap_index] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_indices * size + slot,
            random_bits & 0xFFFFFFFF | rank << 32,
        )

        is_active = (signatures.max(axis=1) == _EMPTY)[set_indices]
        hashes = hashes[is_active]
        set_indices = set_indices[is_active]
        if not len(hashes):
            break
        if rank:
            row_offsets = row_offsets[is_active]
        else:
            # Large sets finish in the first round, so only the elements of small sets need a permutation.
            row_offsets = np.arange(len(hashes)) * size
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(hashes)
            )
            permutations[row_offsets + swap_index[is_active]] = 0
    return signatures


def choose_rows_per_band(
    threshold: float, miss_rate: float, size: int = SIGNATURE_SIZE
) -> int:
    """Return the largest band size whose false negative rate at similarity ``threshold`` is at most ``miss_rate``."""
    candidates = [
        rows
        for rows in range(1, size + 1)
        if (1 - threshold**rows) ** (size // rows) <= miss_rate
    ]
    if not candidates:
        raise ValueError(
            f"Signatures of {size} values miss over {miss_rate} of the pairs at similarity {threshold}"
        )
    return max(candidates)


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each band of each signature to a key. Keys are seeded by band index, so they differ across bands."""
    num_bands = signatures.shape[1] // rows_per_band
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(
            keys + signatures[:, row : num_bands * rows_per_band : rows_per_band]
        )
    return keys.view(np.int64)
