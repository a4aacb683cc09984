"""Shingle sets, MinHash LSH bands and odd sketches for estimating Jaccard similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared
by two sets cancel in the XOR of their sketches, so its population count depends only on the few
samples that differ. The estimate is therefore most precise for highly similar sets.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelward.functions.matrices import matrix_to_binary_column, matrix_to_list_column
from modelward.llm.tokens import (
    sizes_to_offsets,
    chain,
    mix64,
    segment_sums,
    split,
    hash_windows,
)

SKETCH_FIELDS = {
    "n_shingles": pa.int64(),
    "set_key": pa.binary(),
    "bands": pa.list_(pa.int64()),
    "sketch": pa.list_(pa.int64()),
}

# Standard deviations between the expected distance at the threshold and the sketch filter's cutoff.
_SAFETY_MARGIN = 5.0


@dataclass(frozen=True)
class Sketcher:
    """Configuration and sketching operations for near-duplicate detection.

    A pair at the ``threshold`` shares no band with probability ``miss_rate``, which is about two
    in a million by default and falls steeply as the similarity rises.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    n_bands: int = 48
    band_rows: int = 5
    sketch_words: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold is a similarity above 0 and at most 1")

    @property
    def n_samples(self) -> int:
        """The number of MinHash samples per set."""
        return self.n_bands * self.band_rows

    @property
    def miss_rate(self) -> float:
        """The probability that a pair exactly at the threshold never becomes a candidate."""
        return (1 - self.threshold**self.band_rows) ** self.n_bands

    @property
    def max_distance(self) -> int:
        """The largest plausible Hamming distance between sketches of a pair at the threshold."""
        n_bits = 64 * self.sketch_words
        n_flips = 2 * self.n_samples * (1 - self.threshold)
        slope = math.exp(-2 * n_flips / n_bits)
        sampling_variance = slope**2 * 2 * n_flips * self.threshold
        collision_variance = n_bits / 4 * (1 - slope**2) - n_flips * slope**2
        stddev = math.sqrt(max(sampling_variance + collision_variance, 0))
        return math.ceil(n_bits / 2 * (1 - slope) + _SAFETY_MARGIN * stddev)

    def distance(self, left: str, right: str) -> Column:
        """Return the Hamming distance between two sketch columns."""
        bit_counts = (
            f"bit_count({left}[{i}] ^ {right}[{i}])" for i in range(self.sketch_words)
        )
        return F.expr(" + ".join(bit_counts))

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the row-wise ``distance`` between two sketch matrices, for use inside a task."""
        return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)

    def similarity(self, distance: Column) -> Column:
        """Estimate the Jaccard similarity from a sketch distance."""
        n_bits = 64 * self.sketch_words
        n_flips = -n_bits / 2 * F.log(1 - 2 * distance / n_bits)
        return F.greatest(1 - n_flips / (2 * self.n_samples), F.lit(0.0))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

        A text shorter than a shingle yields one shingle of all its words; a wordless text has none.
        """
        (shingles, text_indices), index_range = self._shingles(texts), np.arange(
            len(texts) + 1
        )
        for text_shingles in np.split(
            shingles, np.searchsorted(text_indices, index_range[1:-1])
        ):
            text_shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return shingles[is_first], np.searchsorted(text_indices[is_first], index_range)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every shingle, in word order."""
        words = split(texts, fold_case=True)
        hashes = words.hashes()
        text_indices = words.owners()
        counts = words.counts
        pad_counts = np.where(counts > 0, np.maximum(self.shingle_words - counts, 0), 0)
        if pad_counts.any():
            ends = np.repeat(words.bounds[1:], pad_counts)
            hashes = np.insert(hashes, ends, 0)
            text_indices = np.insert(text_indices, ends, text_indices[ends - 1])
        starts, shingles = hash_windows(hashes, text_indices, self.shingle_words)
        return shingles, text_indices[starts]

    def minhashes(self, texts: pa.Array) -> np.ndarray:
        """Return one ``n_samples``-long MinHash signature per text; wordless texts share one."""
        shingles, text_indices = self._shingles(texts)
        return self._samples(
            shingles, np.bincount(text_indices, minlength=len(texts))
        ).view(np.int64)

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's ``SKETCH_FIELDS``. ``set_key`` is a 128-bit shingle set digest."""
        shingles, offsets = self.shingle_sets(texts)
        digest = [
            segment_sums(hashes, offsets) for hashes in (shingles, mix64(~shingles))
        ]
        samples = self._samples(shingles, np.diff(offsets))
        bands = mix64(
            samples.reshape(len(texts), self.n_bands, self.band_rows).sum(axis=2)
        )

        bits = (samples % np.uint64(64 * self.sketch_words)).astype(np.int64)
        sketches = np.zeros((len(texts), self.sketch_words), np.int64)
        np.bitwise_xor.at(
            sketches, (np.arange(len(texts))[:, None], bits >> 6), 1 << (bits & 63)
        )
        return {
            "n_shingles": np.diff(offsets),
            "set_key": matrix_to_binary_column(np.column_stack(digest)),
            "bands": matrix_to_list_column(bands.view(np.int64)),
            "sketch": matrix_to_list_column(sketches),
        }

    def _samples(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum under every permutation, hashed with the permutation's salt."""
        salts = mix64(
            np.arange(1, self.n_samples + 1, dtype=np.uint64)
            + np.uint64(self.seed << 20)
        )
        multipliers = salts.astype(np.uint32) | 1
        values = (shingles >> 7).astype(np.uint32) | 1
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        minima = np.zeros((self.n_samples, len(sizes)), np.uint32)
        minima[:, sizes > 0] = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        return chain(salts, np.ascontiguousarray(minima.T))

    def are_linked(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each text pair meets the threshold."""
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        shingles, offsets = self.shingle_sets(encoded.dictionary)
        sets = np.split(shingles, offsets[1:-1])
        pairs = encoded.indices.to_numpy().reshape(2, -1)
        n_shared = np.array([_intersection_size(sets[a], sets[b]) for a, b in pairs.T])
        return (
            n_shared / (np.diff(offsets)[pairs].sum(axis=0) - n_shared)
            >= self.threshold
        )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])
