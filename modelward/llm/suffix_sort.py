"""Count frequent prefixes of suffixes using multikey quicksort (Bentley and Sedgewick, 1997).

Suffixes are offsets into an array of word codes. Each range of suffixes is partitioned three ways
around a pivot word. Those equal to the pivot share one more word, so their number is the count of a
phrase, and they are then partitioned by the next word. Ranges too small to contain a frequent
phrase are pruned without sorting. Partitioning is vectorized over all ranges at the same depth.
"""

from collections.abc import Iterator

import numpy as np

# End-of-suffix sentinel. As an index, it selects the entry appended to a table of words.
END = -1

_LESS, _EQUAL, _GREATER = range(3)


def find_frequent_prefixes(
    text: np.ndarray,
    suffix_offsets: np.ndarray,
    weights: np.ndarray,
    n_exempt: np.ndarray,
    max_words: int,
    min_count: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the offsets and counts of the frequent phrases of each length from 1 to ``max_words``.

    Each suffix represents ``weights`` occurrences. Phrases within its first ``n_exempt`` words are
    reported regardless of ``min_count``.
    """
    active = np.arange(len(suffix_offsets))
    sizes = np.array([len(suffix_offsets)])
    for depth in range(max_words):
        if not len(active):
            return
        effective_weights = np.where(
            n_exempt[active] > depth, min_count, weights[active]
        )
        equal_indices, sizes = _find_equal_key_ranges(
            text[suffix_offsets[active] + depth], effective_weights, sizes, min_count
        )
        active = active[equal_indices]
        starts = sizes.cumsum() - sizes
        yield suffix_offsets[active[starts]], np.add.reduceat(weights[active], starts)


def _find_equal_key_ranges(
    keys: np.ndarray, weights: np.ndarray, sizes: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition consecutive ranges of the given sizes until only ranges of equal keys remain.

    Returns the element indices and sizes of the ranges whose total weight is at least ``min_count``
    and whose key is not ``END``.
    """
    rng = np.random.default_rng(0)
    indices = np.arange(len(keys))
    weights = weights.astype(float)
    equal_indices, equal_sizes = [], []
    while len(indices):
        pivot_candidates = (
            sizes.cumsum() - sizes + rng.integers(sizes, size=(3, len(sizes)))
        )
        pivots = np.sort(keys[pivot_candidates], axis=0)[1]
        part_ids = np.sign(keys - pivots.repeat(sizes)) + np.arange(
            1, 3 * len(sizes), 3
        ).repeat(sizes)
        part_sizes = np.bincount(part_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        is_frequent = (
            np.bincount(part_ids, weights, 3 * len(sizes)).reshape(-1, 3) >= min_count
        )
        is_frequent[:, _EQUAL] &= pivots != END

        sides = np.where(is_frequent, np.int8([_LESS, _EQUAL, _GREATER]), -1).ravel()[
            part_ids
        ]
        equal_indices.append(indices[sides == _EQUAL])
        equal_sizes.append(part_sizes[is_frequent[:, _EQUAL], _EQUAL])
        # Taking all less-than partitions before all greater-than ones keeps each contiguous.
        unsorted = np.concatenate(
            [np.flatnonzero(sides == side) for side in (_LESS, _GREATER)]
        )
        sizes = np.concatenate(
            [part_sizes[is_frequent[:, side], side] for side in (_LESS, _GREATER)]
        )
        indices = indices[unsorted]
        keys = keys[unsorted]
        weights = weights[unsorted]
    return np.concatenate(equal_indices), np.concatenate(equal_sizes)
