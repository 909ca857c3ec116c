"""Byte-level BPE encoding and decoding of documents, using the tree reduction in `bpe_monoid`.

Texts that fit in one block are encoded map-side. Longer texts are split into blocks, which are
distributed across tasks as subtrees of the reduction and then merged per document. Token ids are stored
in a binary column of little-endian unsigned 32-bit integers, matching the training shard format.

Edge cases: a null text is treated as empty and produces no ids; null ids decode to empty bytes. A very
long text is distributed across tasks even if it is a single word. Ties between merges are broken left
to right. Every row produces a result, including duplicates and rows with a null id. Empty input
produces empty output. `encode` ignores extra columns, and `decode` passes them through.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import bounded_slices, flatten_binary_array, text_slices
from forecourt.llm.bpe_monoid import Codec
from forecourt.llm.frames import repartition_if_small, text_or_empty

_TEXT_BYTES_PER_BATCH = 8 << 20
_ID_BYTES_PER_BATCH = 2 << 20


def encode(documents: DataFrame, codec: Codec, block_bytes: int = 1 << 16) -> DataFrame:
    """Return `doc_id` and token `ids` for each document, with no special tokens. `block_bytes` does not affect results."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    is_single_block = F.octet_length("text") <= block_bytes

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids = codec.encode_texts(batch["text"][chunk])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": ids.cast(pa.binary())}
                )

    encoded_short_docs = repartition_if_small(texts.filter(is_single_block)).mapInArrow(
        encode_texts, "doc_id long, ids binary"
    )
    blocks = _split_into_blocks(texts.filter(~is_single_block), codec, block_bytes)
    return encoded_short_docs.unionByName(
        _merge_blocks(_encode_blocks(blocks, codec), codec)
    )


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Decode `ids` into the binary column `decoded`. Fails on ids that are not in the vocabulary."""

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        decoded_chunks = [
            codec.decode(ids[chunk]).cast(pa.binary())
            for chunk in text_slices(ids, _ID_BYTES_PER_BATCH)
        ]
        return pa.concat_arrays(decoded_chunks)

    return encoded.withColumn("decoded", decode_ids(F.coalesce("ids", F.lit(b""))))


def _split_into_blocks(texts: DataFrame, codec: Codec, block_bytes: int) -> DataFrame:
    """Split texts into blocks of whole matches, keyed by first `match` index. Oversized matches are split into `part`s."""
    splitter = codec.splitter

    def iter_blocks(text: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
        matches = [match.encode() for match in splitter.split(text)[0]] or [b""]
        for block in bounded_slices(np.array(list(map(len, matches))), block_bytes):
            for offset in range(0, len(matches[block.start]) or 1, block_bytes):
                yield block.start, offset, [
                    match[offset : offset + block_bytes] for match in matches[block]
                ]

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                match_indices, part_offsets, contents = zip(
                    *iter_blocks(batch["text"].slice(row_index, 1))
                )
                keys = {
                    name: batch[name].take([row_index] * len(part_offsets))
                    for name in ("doc_id", "digest")
                }
                runs = pa.array(contents, pa.list_(pa.binary()))
                yield pa.record_batch(
                    {
                        **keys,
                        "match": list(match_indices),
                        "part": list(part_offsets),
                        "runs": runs,
                    }
                )

    keyed_texts = texts.select("doc_id", F.sha2("text", 256).alias("digest"), "text")
    blocks = keyed_texts.mapInArrow(
        split_texts,
        "doc_id long, digest string, match long, part long, runs array<binary>",
    )
    # This shuffle distributes blocks across tasks and deduplicates the blocks of duplicate rows.
    return blocks.groupBy("doc_id", "digest", "match", "part").agg(
        F.count("*").alias("copies"), F.first("runs").alias("runs")
    )


def _encode_blocks(blocks: DataFrame, codec: Codec) -> DataFrame:
    @F.arrow_udf("binary")
    def encode_runs(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                flatten_binary_array(codec.encode_runs(runs.values))[0].tobytes()
                for runs in contents
            ],
            pa.binary(),
        )

    return blocks.withColumn("ids", encode_runs("runs")).drop("runs")


def _merge_blocks(blocks: DataFrame, codec: Codec) -> DataFrame:
    """Merge encoded blocks per document as the final reduction step. Each group holds only its output row's data."""

    def join_blocks(doc_blocks: list[dict]) -> bytes:
        by_match = groupby(doc_blocks, itemgetter("match"))
        return b"".join(
            codec.join_parts([part["ids"] for part in parts]) for _, parts in by_match
        )

    @F.arrow_udf("binary")
    def join_documents(documents: pa.Array) -> pa.Array:
        return pa.array(
            [join_blocks(document.as_py()) for document in documents], pa.binary()
        )

    sorted_blocks = F.sort_array(F.collect_list(F.struct("match", "part", "ids")))
    documents = blocks.groupBy("doc_id", "digest", "copies").agg(
        sorted_blocks.alias("blocks")
    )
    encoded_docs = documents.select(
        "doc_id", "copies", join_documents("blocks").alias("ids")
    )
    return encoded_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("doc_id", "ids")
