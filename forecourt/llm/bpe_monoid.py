"""Vectorized byte-level BPE, implemented as a tree reduction.

Encodings form a monoid: joining the encodings of `a` and `b` gives the encoding of `a + b`. A byte
sequence can therefore be encoded by encoding its halves and joining them. Matches of the split
pattern are encoded independently, so a join between two matches is a plain concatenation. Within a
match, a join re-encodes a window around the boundary.

Why a window is sufficient: a token sequence is a valid encoding if and only if every adjacent pair is
the encoding of its own bytes, since a merge across two tokens would also occur for that pair in
isolation. If the re-encoded window keeps its first and last tokens, every adjacent pair in the result
comes from one of three valid encodings (left, window or right), so the result is valid. Otherwise the
window size is doubled.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    pre_tokenize,
    runs,
    text_slices,
)
from forecourt.llm.splitting import SPLIT_PATTERN, Splitter

ID_BYTES = 4
_MAX_LEAF_IDS = 1 << 12
_RUN_BYTES_PER_BATCH = 1 << 19
_INSIDE_TOKEN = -1
_NO_MERGE = np.iinfo(np.int32).max


class Codec:
    """BPE encoder and decoder whose token ids are merge ranks, serialized as little-endian uint32.

    Matches of `pattern` must not extend from a word into the following space. `leaf_bytes` does not
    affect results.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = 12,
    ):
        id_to_token = dict(zip(ranks.values(), ranks))
        self.splitter = Splitter(pattern)
        self.leaf_bytes = leaf_bytes
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._sizes = np.diff(
            flatten_binary_array(self._tokens.fill_null(b""))[1]
        ).astype(np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if ranks.get(token[:split], rank) < rank
            and ranks.get(token[split:], rank) < rank
        }
        self._pairs = pd.Index(merges, dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)

        data, offsets = flatten_binary_array(pa.array(ranks))
        if self._merge(data, offsets)[offsets[:-1]].tolist() != list(ranks.values()):
            raise ValueError(
                "Not a BPE vocabulary: some token is not merged from two tokens of lower rank"
            )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids. Each distinct word is split and encoded only once."""
        words = pre_tokenize(texts)
        encoded_chunks = [
            self._encode_words(words.distinct[chunk])
            for chunk in text_slices(words.distinct, _RUN_BYTES_PER_BATCH)
        ]
        encoded = pa.chunked_array(encoded_chunks, pa.large_binary()).combine_chunks()
        return concatenate(encoded.take(words.indices), words.offsets)

    def encode_runs(self, values: pa.Array) -> pa.Array:
        """Encode each byte sequence to token ids without applying the split pattern."""
        data, offsets = flatten_binary_array(values)
        aligned_ids = np.full(len(data), _INSIDE_TOKEN, np.int32)
        self._encode_halves(data, aligned_ids, offsets[:-1], offsets[1:])
        token_offsets = np.flatnonzero(aligned_ids != _INSIDE_TOKEN)
        return build_binary_array(
            aligned_ids[token_offsets].astype("<u4"),
            token_offsets.searchsorted(offsets) * ID_BYTES,
        )

    def join_parts(self, parts: Sequence[bytes]) -> bytes:
        """Combine the token ids of one or more non-empty parts into the encoding of the full byte sequence."""
        if len(parts) == 1:
            return parts[0]
        left = self.join_parts(parts[: len(parts) // 2])
        right = self.join_parts(parts[len(parts) // 2 :])
        ids = np.frombuffer(left + right, "<u4")
        data = np.frombuffer(self._spell(ids), np.uint8)
        token_offsets = lengths_to_offsets(self._sizes[ids])
        aligned_ids = np.full(len(data), _INSIDE_TOKEN, np.int32)
        aligned_ids[token_offsets[:-1]] = ids
        self._join(
            data,
            aligned_ids,
            token_offsets[[0]],
            token_offsets[[len(left) // ID_BYTES]],
            token_offsets[[-1]],
        )
        return aligned_ids[aligned_ids != _INSIDE_TOKEN].astype("<u4").tobytes()

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of token ids to bytes."""
        data, offsets = flatten_binary_array(encoded)
        ids = data.view("<u4")
        decoded = np.frombuffer(self._spell(ids), np.uint8)
        return build_binary_array(
            decoded, lengths_to_offsets(self._sizes[ids])[offsets // ID_BYTES]
        )

    def _spell(self, ids: np.ndarray) -> bytes:
        if len(ids) > _MAX_LEAF_IDS:
            return self._spell(ids[: len(ids) // 2]) + self._spell(ids[len(ids) // 2 :])
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("An id has no token in this vocabulary")
        return flatten_binary_array(tokens)[0].tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_single_match = self.splitter.is_one_match(words)
        matches = self.splitter.split(words.filter(pc.invert(is_single_match)))
        parts = [
            pa.array(list(chain.from_iterable(matches)), pa.large_string()),
            words.filter(is_single_match),
        ]
        match_counts = np.ones(len(words), np.int64)
        match_counts[: len(matches)] = list(map(len, matches))
        reordered_ids = concatenate(
            self.encode_runs(pa.concat_arrays(parts)), lengths_to_offsets(match_counts)
        )
        return reordered_ids.take(pc.subtract(pc.rank(is_single_match), 1))

    # In the methods below, `aligned_ids` has one entry per byte: the id of the token starting there, or _INSIDE_TOKEN.

    def _encode_halves(
        self,
        data: np.ndarray,
        aligned_ids: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        is_leaf = ends - starts <= self.leaf_bytes
        positions, leaf_ids = self._encode_windows(data, starts[is_leaf], ends[is_leaf])
        aligned_ids[positions] = leaf_ids
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            midpoints = (starts + ends) // 2
            self._encode_halves(
                data,
                aligned_ids,
                np.append(starts, midpoints),
                np.append(midpoints, ends),
            )
            self._join(data, aligned_ids, starts, midpoints, ends)

    def _join(
        self,
        data: np.ndarray,
        aligned_ids: np.ndarray,
        *starts_boundaries_ends: np.ndarray,
    ) -> None:
        token_offsets = np.append(
            np.flatnonzero(aligned_ids != _INSIDE_TOKEN), len(data)
        )
        pending = token_offsets.searchsorted(starts_boundaries_ends)
        radius = 1
        while pending.size:
            first, boundary, stop = pending
            low = np.maximum(boundary - radius, first)
            high = np.minimum(boundary + radius, stop)
            begin = token_offsets[low]
            last_start = token_offsets[high - 1]
            end = token_offsets[high]
            positions, window_ids = self._encode_windows(data, begin, end)
            window_offsets = lengths_to_offsets(end - begin)[:-1]
            left_valid = (low == first) | (
                window_ids[window_offsets] == aligned_ids[begin]
            )
            right_valid = (high == stop) | (
                window_ids[window_offsets + last_start - begin]
                == aligned_ids[last_start]
            )
            is_valid = np.repeat(left_valid & right_valid, end - begin)
            aligned_ids[positions[is_valid]] = window_ids[is_valid]
            pending = pending[:, ~(left_valid & right_valid)]
            radius = 2 * radius

    def _encode_windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each window independently and return the byte positions and their aligned token ids."""
        positions = runs(starts, ends - starts)
        windows = build_binary_array(
            data[positions], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        distinct_data, offsets = flatten_binary_array(windows.dictionary)
        aligned_ids = build_binary_array(
            self._merge(distinct_data, offsets), offsets * ID_BYTES
        )
        return positions, flatten_binary_array(aligned_ids.take(windows.indices))[
            0
        ].view(np.int32)

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply standard BPE to each window, merging the lowest-ranked adjacent pairs until no merges remain.

        A merge only creates pairs of higher rank, so all pairs of the lowest rank can be merged in one step.
        """
        aligned_ids = np.full(len(data), _INSIDE_TOKEN, np.int32)
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        sizes = np.diff(offsets)
        while len(ids):
            sizes = sizes[sizes > 0]
            bounds = lengths_to_offsets(sizes)
            ranks = self._merged[
                self._pairs.get_indexer(ids.astype(np.int64) << 32 | np.roll(ids, -1))
            ]
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks = np.repeat(np.minimum.reduceat(ranks, bounds[:-1]), sizes)
            is_active = min_ranks != _NO_MERGE
            aligned_ids[positions[~is_active]] = ids[~is_active]
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[merge_indices], is_active[merge_indices + 1] = (
                ranks[merge_indices],
                False,
            )
            ids = ids[is_active]
            positions = positions[is_active]
            sizes = np.add.reduceat(is_active, bounds[:-1], dtype=np.int64)
        return aligned_ids


def concatenate(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the `values` between each pair of consecutive offsets into one binary value."""
    data, byte_offsets = flatten_binary_array(values)
    return build_binary_array(data, byte_offsets[offsets])


def _drop_overlapping_pairs(pair_indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_indices, prepend=-2) > 1, pair_indices, 0)
    )
    return pair_indices[(pair_indices - run_starts) % 2 == 0]
