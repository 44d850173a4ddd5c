"""SuperMinHash signatures (Ertl, 2017) and LSH band keys.

Each element assigns ranks 0, 1, 2, ... plus a random fraction to the signature slots using its own
permutation, and each slot keeps the minimum value. As with MinHash, two sets match in a slot with
probability equal to their Jaccard similarity. However, one element is unlikely to supply the
minimum for multiple slots, which halves the variance for small sets.
"""

import numpy as np

from ledgerloom.llm.words import GOLDEN_RATIO_64, Ragged, splitmix64_mix

_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(sets: Ragged, num_slots: int) -> np.ndarray:
    """Compute one signature per set of distinct hashes, with values ``rank * 2**32 + fraction``.

    All elements are processed one rank at a time. Higher ranks cannot lower a slot's value, so a
    set is complete once all its slots are filled. For large sets, this happens after rank 0.
    """
    signatures = np.full((len(sets.sizes), num_slots), _EMPTY_SLOT)
    elements = sets.values
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    permutations = rows = None
    for rank in range(num_slots):
        random_bits = splitmix64_mix(
            elements + np.uint64((rank + 1) * GOLDEN_RATIO_64 % 2**64)
        )
        swap_idx = rank + (
            (random_bits >> 32) * np.uint64(num_slots - rank) >> 32
        ).astype(np.int64)
        target_slots = permutations[rows, swap_idx] if rank else swap_idx
        values = np.uint64(rank << 32) | random_bits & np.uint64(0xFFFFFFFF)
        np.minimum.at(signatures.ravel(), set_ids * num_slots + target_slots, values)

        is_active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        swap_idx = swap_idx[is_active]
        if not len(elements):
            break
        if rank:
            rows = rows[is_active]
        else:
            rows = np.arange(len(elements))
            identity = np.arange(num_slots)
            permutations = np.tile(
                identity.astype(np.min_scalar_type(num_slots)), (len(rows), 1)
            )
        # Fisher-Yates swap, skipping the write to position `rank` because it is never read again.
        permutations[rows, swap_idx] = permutations[rows, rank]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature. Equal values in different bands hash differently."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = splitmix64_mix(keys * np.uint64(GOLDEN_RATIO_64) + values)
    return keys
