"""Pack tokenized documents into fixed-capacity training sequences.

`split_into_pieces` tokenizes, `place_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates the token IDs. IDs are stored in binary columns as little-endian
uint32 values, matching the training shard format. Only the length histogram is passed to the planner.

Edge cases: null or empty text produces only the end-of-document token. Texts of any length are split
into pieces. Every row is packed, including duplicates and rows with a null ID. Pieces of equal length
are placed in a deterministic order. Empty input produces empty output. Other document columns
are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    runs,
    text_slices,
)
from forecourt.llm.bpe_monoid import ID_BYTES, Codec
from forecourt.llm.frames import lane, repartition_if_small, text_or_empty
from forecourt.llm.pack_plan import Slot, plan_slots
from forecourt.workspace import materialize, get_shuffle_partitions

CAPACITY = 2048
_TEXT_BYTES_PER_BATCH = 8 << 20


def pack_documents(
    documents: DataFrame, codec: Codec, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Return training sequences with `sequence_id`, `ids`, and the ordered `doc_ids` and `lengths` of their pieces."""
    return assemble_sequences(
        place_pieces(split_into_pieces(documents, codec, capacity, eos_id), capacity)
    )


def split_into_pieces(
    documents: DataFrame, codec: Codec, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces: `doc_id`, `piece`, `start`, `length`, `ids`.

    Only documents longer than `capacity` are split, and only the first piece can be shorter than `capacity`.
    Special token strings in the input are encoded as ordinary text.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                yield _build_piece_batch(
                    batch["doc_id"][chunk],
                    codec.encode_texts(batch["text"][chunk]),
                    capacity,
                    eos_id,
                )

    texts = repartition_if_small(
        documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`. Every `length` must be between 1 and `capacity`.

    Sequences are numbered from 0 and have no gaps. Pieces and planned slot positions are both
    ordered by length, and each piece is assigned the position with the same rank.
    """
    spark = pieces.sparkSession
    # Lengths can be heavily skewed, so salt them with `lane` and rank the salt buckets in parallel.
    keyed = pieces.select(
        F.struct("*").alias("row"), "length", F.xxhash64("*").alias("lot")
    )
    keyed = materialize(
        keyed.withColumn("lane", lane(get_shuffle_partitions(pieces), "lot"))
    )
    bucket_counts = materialize(keyed.groupBy("length", "lane").count())

    slots = np.array(
        plan_slots(_collect_length_histogram(bucket_counts, capacity)), np.int64
    ).reshape(-1, len(Slot._fields))
    broadcast_plan = spark.sparkContext.broadcast(slots.T)

    @F.arrow_udf("sequence_id long, offset long")
    def find_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, first_sequence, n_sequences, offset, per_sequence = broadcast_plan.value
        slot_starts = lengths_to_offsets(n_sequences * per_sequence)
        global_ranks = (
            slot_starts[length.searchsorted(lengths.to_numpy())] + ranks.to_numpy()
        )
        slot = slot_starts.searchsorted(global_ranks, side="right") - 1
        sequence, position = np.divmod(
            global_ranks - slot_starts[slot], per_sequence[slot]
        )
        fields = [
            pa.array(first_sequence[slot] + sequence),
            pa.array(offset[slot] + position * length[slot]),
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    # Pieces are already sorted by the join keys, so a sort-merge join is cheap. A broadcast would grow
    # with the number of buckets.
    placed = (
        keyed.withColumn("in_own_lane", rank_in_bucket)
        .join(
            bucket_counts.withColumn("in_earlier_lanes", bucket_offset).hint("merge"),
            ["length", "lane"],
        )
        .select(
            "row",
            find_slot("length", F.col("in_earlier_lanes") + F.col("in_own_lane")).alias(
                "slot"
            ),
        )
    )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("slot.sequence_id"))
        .withField("offset", F.col("slot.offset"))
    )
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into one row per sequence. Group size is bounded by the sequence capacity."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, eos_id: int
) -> pa.RecordBatch:
    data, offsets = flatten_binary_array(encoded)
    token_ids = np.insert(data.view("<u4"), offsets[1:] // ID_BYTES, eos_id)
    doc_lengths = np.diff(offsets) // ID_BYTES + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = runs(0, piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": build_binary_array(
                token_ids, lengths_to_offsets(end - start) * ID_BYTES
            ).cast(pa.binary()),
        }
    )


def _collect_length_histogram(bucket_counts: DataFrame, capacity: int) -> np.ndarray:
    """Collect the length histogram. Invalid lengths map to 0, so at most `capacity` + 1 rows reach the driver."""
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for piece_length, n_pieces in (
        bucket_counts.groupBy(length).agg(F.sum("count")).collect()
    ):
        histogram[piece_length] = n_pieces
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram
