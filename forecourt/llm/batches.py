"""Array helpers for processing Arrow batches in bounded-size chunks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most `limit`. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about `max_bytes` without splitting any text, releasing unused Arrow memory after each."""
    for chunk in bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes):
        yield chunk
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` for the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a non-null string or binary array."""
    large_values = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_values.buffers()
    if not len(values) or not data:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_values.offset : large_values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0] if offsets[0] else offsets
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at the given byte offsets. Inverse of `flatten_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return build_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * row_bytes
    ).cast(pa.binary())


def binary_to_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of `matrix_to_binary` into a matrix. Requires at least one row."""
    return flatten_binary_array(rows)[0].view(dtype).reshape(len(rows), -1)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens. Text `i` is the concatenation of `distinct[indices[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def pre_tokenize(texts: pa.Array) -> PreTokens:
    """Split texts before each space that follows a word. Tokens in a word-based vocabulary never span these splits."""
    data, offsets = flatten_binary_array(texts)
    split_offsets = _find_split_offsets(data, offsets)
    encoded = build_binary_array(data, split_offsets).dictionary_encode()
    return PreTokens(
        encoded.dictionary.cast(pa.large_string()),
        encoded.indices.to_numpy(),
        split_offsets.searchsorted(offsets),
    )


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.append(data == ord(" "), False)
    space_offsets = np.flatnonzero(is_boundary)
    is_boundary[space_offsets] = ~_whitespace_suffix_table()[
        np.roll(data, 2)[space_offsets], np.roll(data, 1)[space_offsets]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of whether each byte pair can mark the end of a UTF-8 whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x3001))):
        *leading_bytes, last_byte = character.encode()
        is_suffix[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return is_suffix


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column `key` so that no group spans batches. Group sizes must be bounded."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(keys.searchsorted(keys[-1])):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
