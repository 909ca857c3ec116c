"""Word shingling, MinHash signatures and Bayesian candidate pruning (Satuluri and Parthasarathy, 2012)."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.batches import lengths_to_offsets, runs, text_slices

# Signatures store 16 bits per MinHash value, with four values per LSH band.
BAND_VALUES, BAND_BYTES = 4, 8
STEP_VALUES = 32
# Number of bins in the higher-resolution sketch, which stores 4 bits of each bin's minimum.
BINS = 512
_TEXT_BYTES_PER_BATCH = 4 << 20
_SHINGLES_PER_BATCH = 2048
_PAIRS_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `shingle_size` lowercased words, as sorted 64-bit hashes.

    A shorter or empty text produces a single shingle.
    """
    for chunk in text_slices(texts, _TEXT_BYTES_PER_BATCH):
        # Trim first, because Arrow does not reliably split on whitespace at the very end of an array.
        tokens = pc.utf8_split_whitespace(
            pc.utf8_rtrim_whitespace(pc.utf8_lower(texts[chunk]))
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        word_counts = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
            minlength=len(tokens),
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )

        offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
        padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded[runs(offsets[:-1], word_counts)] = vocab_hashes[words.indices.to_numpy()]
        hashes = np.zeros(offsets[-1], np.uint64)
        for position in range(shingle_size):
            hashes = (hashes + padded[position : position - shingle_size]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            hashes ^= hashes >> 32
        for start, end in zip(
            offsets[:-1].tolist(), (offsets[1:] - shingle_size + 1).tolist()
        ):
            sorted_hashes = np.sort(hashes[start:end])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


class MinHasher:
    """Computes MinHash signatures from a fixed family of `size` permutations."""

    def __init__(self, size: int):
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(b"", seed) for seed in range(size)], np.uint64
        )[:, None]
        self.factors = hashes.astype(np.uint32) | 1
        self.shifts = (hashes >> 32).astype(np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Values match with probability equal to the sets' Jaccard similarity, or by a 1 in 65,536 collision.
        """
        hashes = shingles.astype(np.uint32)
        chunks = (
            hashes[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
        )
        minima = np.minimum.reduce(
            [(chunk * self.factors + self.shifts).min(axis=1) for chunk in chunks]
        )
        return (minima ^ minima >> 16).astype("<u2")


def binned_minima(shingles: np.ndarray) -> np.ndarray:
    """Compute a one-permutation sketch (Li, Owen and Zhang, 2012), two values per byte. 0 marks an empty bin."""
    bins = (shingles // np.uint64(2**64 // BINS)).astype(np.intp)
    is_bin_min = np.append(True, bins[1:] != bins[:-1])
    values = np.zeros(BINS, np.uint8)
    values[bins[is_bin_min]] = shingles[is_bin_min] % 15 + 1
    return values[::2] << 4 | values[1::2]


def posterior_tail_probability(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least `threshold`, given a uniform prior.

    This is the upper tail of Beta(n_matches + 1, n_compared - n_matches + 1), computed as a binomial sum.
    """
    n_trials = n_compared + 1
    return sum(
        math.comb(n_trials, k) * threshold**k * (1 - threshold) ** (n_trials - k)
        for k in range(n_matches + 1)
    )


def required_matches(threshold: float, tolerance: float, size: int) -> list[int]:
    """Return the minimum match count with a posterior of at least `tolerance` after each comparison step."""
    return [
        next(
            (
                m
                for m in range(n_compared)
                if posterior_tail_probability(threshold, m, n_compared) >= tolerance
            ),
            n_compared,
        )
        for n_compared in range(STEP_VALUES, size + 1, STEP_VALUES)
    ]


def required_bin_matches(threshold: float, tolerance: float) -> np.ndarray:
    """Return the minimum match count with a posterior of at least `tolerance` for each number of compared bins."""
    min_matches = [0]
    bernoulli_pmf = [1 - threshold, threshold]
    binomial_pmf = np.array(bernoulli_pmf)
    for n_compared in range(1, BINS + 1):
        binomial_pmf = np.convolve(binomial_pmf, bernoulli_pmf)
        min_matches.append(
            min(binomial_pmf.cumsum().searchsorted(tolerance), n_compared)
        )
    return np.array(min_matches)


def screen_pairs_by_bins(
    minima: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs with enough matching `binned_minima` values. Bins empty on both sides are skipped."""

    def count_nonzero_bins(values: np.ndarray) -> np.ndarray:
        values = values | values >> 2
        return np.bitwise_count((values | values >> 1) & 0x1111111111111111).sum(
            axis=1, dtype=np.int64
        )

    keep_mask = np.empty(len(left), bool)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        left_minima = minima[left[chunk]]
        right_minima = minima[right[chunk]]
        n_compared = count_nonzero_bins(left_minima | right_minima)
        keep_mask[chunk] = (
            n_compared - count_nonzero_bins(left_minima ^ right_minima)
            >= min_matches[n_compared]
        )
    return keep_mask


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    band: np.ndarray,
    min_matches: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare `signatures` incrementally and return the candidate pairs that reach `min_matches` at every step.

    `band` is the LSH band that produced each pair. Pairs that also match in an earlier band are handled there instead.
    """
    n_matches = np.zeros(len(left), np.int16)
    for step, n_required in enumerate(min_matches):
        values = np.ascontiguousarray(
            signatures[:, step * STEP_VALUES : (step + 1) * STEP_VALUES]
        )
        match_bits = np.packbits(
            values.take(left, axis=0) == values.take(right, axis=0), bitorder="little"
        ).view("<u4")
        n_matches += np.bitwise_count(match_bits)
        matching_bands = (
            match_bits
            & match_bits >> 1
            & match_bits >> 2
            & match_bits >> 3
            & 0x11111111
        )
        earlier_bands = (
            1
            << np.clip(
                band.astype(np.int64) * BAND_VALUES - step * STEP_VALUES, 0, STEP_VALUES
            )
        ) - 1
        keep_mask = (n_matches >= n_required) & (matching_bands & earlier_bands == 0)
        left = left[keep_mask]
        right = right[keep_mask]
        band = band[keep_mask]
        n_matches = n_matches[keep_mask]
    return left, right


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sorted sets."""
    n_common = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return n_common / (len(left) + len(right) - n_common)


def jaccard_matrix(
    sets: Sequence[np.ndarray], rows: slice, columns: slice
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between `sets[rows]` and `sets[columns]`."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    order = shingles.argsort()
    equals_next = np.diff(shingles[order]) == 0
    is_duplicate = np.append(False, equals_next)
    is_shared = is_duplicate | np.append(equals_next, False)
    set_ids = set_ids[order][is_shared]
    shingle_ids = np.cumsum(~is_duplicate[is_shared]) - 1

    n_common = np.zeros((len(sizes[rows]), len(sizes[columns])))
    for start in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
        chunk = slice(*shingle_ids.searchsorted([start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros(
            (len(sets), shingle_ids[chunk][-1] - start + 1), np.float32
        )
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        n_common += incidence[rows] @ incidence[columns].T
    return n_common / (sizes[rows, None] + sizes[columns] - n_common)
