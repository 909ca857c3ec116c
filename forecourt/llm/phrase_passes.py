"""Task-level logic for one counting pass of phrase mining: tokenise, select candidates and pack their counts.

Hashes only determine which phrases are counted and in which bucket. Counts are keyed by the phrase text.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.batches import (
    build_binary_array,
    matrix_to_binary,
    flatten_binary_array,
)

# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_SPACE, _BREAK = b" \n"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    (f"{string.ascii_lowercase} " + "\n" * len(PHRASE_DELIMITERS)).encode(),
)
# Offsets of the three 6-bit fields in a phrase hash that select its bits within one Bloom filter word.
BLOOM_SHIFTS = (45, 51, 57)
_UNREACHABLE_DISTANCE = 1 << 10


class Pass(NamedTuple):
    """A counting pass over the phrases in the Bloom filter `sieve` and those up to `reach` words longer.

    With `reach` = 1, the extra phrases are the negative border: not in the filter, but with all subphrases in it.
    """

    sieve: np.ndarray
    reach: int

    def proposes(self, hashes: np.ndarray) -> np.ndarray:
        bloom_words = self.sieve[hashes & len(self.sieve) - 1]
        first, second, third = (
            bloom_words >> (hashes >> shift & 63) for shift in BLOOM_SHIFTS
        )
        return (first & second & third & 1).astype(bool)


class Words(NamedTuple):
    """Dictionary-encoded text: `ids` index into the `distinct` words, each of which has a trailing space."""

    distinct: pa.Array
    ids: np.ndarray
    continues: np.ndarray
    """Whether the next word follows with no phrase delimiter or text boundary in between."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        data = np.frombuffer(
            flatten_binary_array(terminated)[0]
            .tobytes()
            .translate(_NORMALISATION_TABLE),
            np.uint8,
        )
        keep_mask = (data != _SPACE) & (data != _BREAK)
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        continues = np.ones(len(word_ends) + 1, bool)
        continues[
            word_ends.searchsorted(np.flatnonzero(data == _BREAK), side="right")
        ] = False
        keep_mask[word_ends] = True
        word_bytes = data[keep_mask]
        word_bytes[word_bytes == _BREAK] = _SPACE
        encoded = _split_phrases(word_bytes, 1).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), continues[1:])

    def codes(self, lang: str) -> np.ndarray:
        """Return a 63-bit hash of each word, seeded by the language."""
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        hashes = [
            xxhash.xxh3_64_intdigest(word, seed) >> 1
            for word in self.distinct.to_numpy(zero_copy_only=False)
        ]
        return np.array(hashes, np.int64)[self.ids]


def packed_counts(
    texts: pa.Array, lang: str, passes: Sequence[Pass], max_words: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count phrases covered only by the last of `passes`, yielding one row per length (`words`) and `bucket`."""
    words = Words.of(texts)
    for length, starts, hashes in _find_occurrences(words, lang, passes, max_words):
        ids = np.stack([words.ids[starts + offset] for offset in range(length)], axis=1)
        phrase_ids = (
            matrix_to_binary(ids).dictionary_encode().indices.to_numpy()
            if length > 1
            else ids[:, 0]
        )
        counts = np.bincount(phrase_ids).astype(np.int32)
        representatives = np.empty(len(counts), np.intp)
        representatives[phrase_ids] = np.arange(len(phrase_ids))

        bucket_ids = (hashes[representatives] % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = bucket_ids.argsort(kind="stable")
        bounds = np.append(
            np.flatnonzero(np.diff(bucket_ids[order].astype(np.int64), prepend=-1)),
            len(order),
        )
        phrase_bytes, offsets = flatten_binary_array(
            words.distinct.take(ids[representatives[order]].ravel())
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(bounds) - 1),
                "words": np.full(len(bounds) - 1, length, np.int32),
                "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32),
                "phrases": build_binary_array(
                    phrase_bytes, offsets[bounds * length]
                ).cast(pa.binary()),
                "counts": build_binary_array(
                    counts[order], bounds * counts.itemsize
                ).cast(pa.binary()),
            }
        )


def merge_packed_counts(
    batches: Iterator[pa.RecordBatch], length: int
) -> tuple[pa.Array, np.ndarray]:
    """Merge `packed_counts` rows into distinct phrases, each with a trailing space, and their total counts."""
    partials = [
        _sum_by_phrase(
            _split_phrases(flatten_binary_array(batch["phrases"])[0], length),
            flatten_binary_array(batch["counts"])[0].view(np.int32),
        )
        for batch in batches
    ]
    phrases, counts = zip(*partials)
    return (
        partials[0]
        if len(partials) == 1
        else _sum_by_phrase(pa.concat_arrays(phrases), np.concatenate(counts))
    )


def phrase_codes(phrases: pa.Array, lang: str, length: int) -> np.ndarray:
    """Hash phrases of `length` words the same way they are hashed when scanning documents."""
    hashes, *remaining = Words.of(phrases).codes(lang).reshape(-1, length).T
    for word_hashes in remaining:
        hashes = _extend_codes(hashes, word_hashes)
    return hashes


def _find_occurrences(
    words: Words, lang: str, passes: Sequence[Pass], max_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each phrase length with the start positions and hashes of the phrases to count.

    A phrase's distance in a pass is the number of words by which it extends the phrases in that pass's filter.
    It is derived from its two longest subphrases, so selection depends only on the phrase, not its position.
    """
    word_hashes = words.codes(lang)
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    distances = np.zeros((len(passes), len(starts)), np.int16)
    for length in range(1, max_words + 1):
        was_counted = is_new = np.zeros(len(starts), bool)
        for distance, pass_ in zip(distances, passes):
            is_new = (distance < pass_.reach) & ~was_counted
            candidates = np.flatnonzero(distance == 0)
            distance += 1
            # A later pass's filter holds every phrase found frequent, so any other counted phrase is infrequent.
            distance[was_counted] = _UNREACHABLE_DISTANCE
            distance[candidates[pass_.proposes(hashes[candidates])]] = 0
            was_counted = was_counted | is_new
        if is_new.any():
            yield length, starts[is_new], hashes[is_new]

        distances = np.maximum(distances[:, :-1], distances[:, 1:])
        is_in_reach = np.logical_or.reduce(
            [distance < pass_.reach for distance, pass_ in zip(distances, passes)]
        )
        extendable = np.flatnonzero(
            is_in_reach & (np.diff(starts) == 1) & words.continues[starts[:-1]]
        )
        starts, distances = starts[extendable], distances.take(extendable, axis=1)
        hashes = _extend_codes(hashes[extendable], word_hashes[starts + length])


def _extend_codes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    mixed = prefix_hashes * 0x5851F42D4C957F2D
    return (mixed ^ mixed >> 29) + word_hashes & (1 << 63) - 1


def _split_phrases(data: np.ndarray, length: int) -> pa.Array:
    return build_binary_array(
        data, np.append(0, np.flatnonzero(data == _SPACE)[length - 1 :: length] + 1)
    )


def _sum_by_phrase(
    phrases: pa.Array, counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    encoded = phrases.dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), counts.astype(np.int64))
    return encoded.dictionary, totals
