"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Nodes whose MinHash signatures match in an LSH band become candidate pairs.
3. Candidate signatures are compared incrementally. A pair is pruned as soon as the posterior
   probability that it meets the threshold falls below a tolerance. Remaining pairs must have
   compatible set sizes and pass the same test on up to 512 additional hash values.
4. Texts are fetched only for the remaining pairs, and their exact similarity is computed pairwise.
   Dense nodes (those with many candidate neighbours) are instead verified in bulk by matrix multiplication.

Pruning and verification both run on tiles. A tile compares a bounded block of nodes with itself or with
one other block, so buckets and groups of any size are distributed across executors without being capped.
There are no false positives. With the default settings, the false negative rate is a few per million for
pairs exactly at the threshold, and far lower for more similar pairs.

Edge cases: text is lowercased and split on whitespace. A text shorter than one shingle is treated as a
single shingle, so it only matches texts with the same words. Null, empty and blank texts are duplicates
of each other. Texts are never truncated. The threshold is inclusive. Every row is a document, so repeated
rows count as duplicates. Null ids sort last. Empty input produces empty output. Other columns are ignored
by the join and preserved by `drop_near_duplicates`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import minhash
from forecourt.llm.batches import bounded_slices, binary_to_matrix, runs, rebatch_by_key
from forecourt.llm.frames import lane, repartition_if_small, text_or_empty
from forecourt.llm.links import (
    LINK_COUNT_SCHEMA,
    cluster_nodes,
    assign_node_ids,
    build_link_counts,
)
from forecourt.llm.sieve import bloom_might_contain
from forecourt.workspace import (
    materialize,
    get_shuffle_partitions,
    prepare_lookup_for_join,
)

# Which side of a tile a node is on: the lower block, both (a block compared with itself), or the higher block.
_LOWER, _BOTH, _HIGHER = range(3)
_PAIRS_PER_BATCH = 1 << 17
# Above this many neighbours in a tile, matrix multiplication verifies a node more cheaply than pairwise comparison.
_MAX_LISTED_PARTNERS = 4
_SHINGLES_PER_SLOT = 1024
_SKETCH_SCHEMA = "fingerprint binary, shingles long, signature binary, minima binary"
_CANDIDATE_PAIRS_SCHEMA = (
    "node long, block long, partner_block long, in_crowd boolean, partners array<long>"
)


@dataclass(frozen=True)
class JoinSettings:
    """`hashes` is the signature length (a multiple of 32). `block_size`, in nodes, bounds memory per task."""

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    hashes: int = 128
    block_size: int = 1024

    def __post_init__(self):
        if (
            self.hashes <= 0
            or self.hashes % minhash.STEP_VALUES
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"Unusable settings: {self}")


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id`, `n_links` and `kept` for each document.

    `class_id` is the smallest id in the document's connected component. `n_links` is the number of other
    documents it matches directly. `kept` marks each cluster's representative.
    """
    return _cluster_documents(documents, settings).select(
        "member.doc_id",
        F.col("leader.doc_id").alias("class_id"),
        "n_links",
        (F.col("member") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest id."""
    matched = materialize(_cluster_documents(documents, settings).filter("n_links > 0"))
    keyed_rows = documents.select(
        F.struct("*").alias("row"), _member_key().alias("member")
    )
    might_have_match = bloom_might_contain(F.col("member"), matched.select("member"))
    duplicate_keys = matched.filter("member != leader").select("member")
    deduplicated = (
        keyed_rows.filter(might_have_match)
        .dropDuplicates(["member"])
        .join(duplicate_keys, "member", "left_anti")
    )
    return (
        keyed_rows.filter(~might_have_match).unionByName(deduplicated).select("row.*")
    )


def _member_key() -> Column:
    """Build a key that identifies and orders rows, even when ids are null or duplicated."""
    return F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _cluster_documents(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = documents.select(
        _member_key().alias("member"), text_or_empty().alias("text")
    )
    sketches = materialize(_compute_sketches(repartition_if_small(texts), settings))
    nodes = assign_node_ids(
        sketches.groupBy("fingerprint", "shingles", "signature", "minima").agg(
            F.min("member").alias("first"), F.count("*").alias("copies")
        )
    )
    candidate_pairs = (
        _prune_candidates(_find_candidates(nodes, settings), settings)
        .groupBy("node", "block", "partner_block")
        .agg(
            F.bool_or("in_crowd").alias("in_crowd"),
            F.flatten(F.collect_set("partners")).alias("partners"),
        )
    )
    tile_assignments = materialize(
        candidate_pairs.join(nodes.select("node", "first", "copies"), "node")
    )
    clusters = cluster_nodes(nodes, _verify(tile_assignments, texts, settings))
    return sketches.join(clusters, "fingerprint", "left").select(
        "member",
        F.coalesce("leader", "member").alias("leader"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    @F.arrow_udf(_SKETCH_SCHEMA)
    def compute_sketch(batch: pa.Array) -> pa.Array:
        hasher = minhash.MinHasher(settings.hashes)
        rows = [
            (
                xxhash.xxh3_128_digest(shingles),
                len(shingles),
                hasher.signature(shingles).tobytes(),
                minhash.binned_minima(shingles).tobytes(),
            )
            for shingles in minhash.shingle_sets(batch, settings.words)
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, zip(*rows))), _SKETCH_SCHEMA.split()[::2]
        )

    return texts.select("member", compute_sketch("text").alias("sketch")).select(
        "member", "sketch.*"
    )


def _find_candidates(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return nodes that share an LSH bucket, with their `signature`, shared `buckets` and assigned `block`.

    Near-duplicates tend to have the same largest bucket (`home`), so it is used as the blocking key. Each
    text is then shuffled once per neighbouring block rather than once per neighbour.
    """
    band_starts = range(1, 2 * settings.hashes, minhash.BAND_BYTES)
    bucket_keys = [
        F.xxhash64(F.lit(start), F.substring("signature", start, minhash.BAND_BYTES))
        for start in band_starts
    ]
    bands = nodes.select(
        "node", F.posexplode(F.array(bucket_keys)).alias("band", "bucket")
    )
    shared_buckets = prepare_lookup_for_join(
        bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    node_buckets = (
        bands.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.collect_list(F.struct("size", "bucket", "band")).alias("buckets"))
        .withColumn("home", F.array_max("buckets").bucket)
    )
    candidates = materialize(
        nodes.select("node", "shingles", "signature", "minima").join(
            node_buckets, "node"
        )
    )

    slots = F.greatest(F.col("shingles") / _SHINGLES_PER_SLOT, F.lit(1.0))
    block_counts = prepare_lookup_for_join(
        candidates.groupBy("home").agg(
            F.ceil(F.sum(slots) / settings.block_size).alias("blocks")
        )
    )
    return candidates.join(block_counts, "home").withColumn(
        "block", F.xxhash64("home", lane(F.col("blocks"), "node"))
    )


def _partition_by_tile(
    rows: DataFrame, block_col: str, other_col: str, *group_cols: str
) -> DataFrame:
    """Repartition rows by block pair and sort each partition by `tile` and `side`."""
    side = (
        F.when(F.col(block_col) < F.col(other_col), _LOWER)
        .when(F.col(block_col) > F.col(other_col), _HIGHER)
        .otherwise(_BOTH)
    )
    tiled = rows.withColumns(
        {
            "tile": F.xxhash64(
                *group_cols,
                F.least(block_col, other_col),
                F.greatest(block_col, other_col),
            ),
            "side": side,
        }
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    return tiled.repartition(get_shuffle_partitions(rows), "tile").sortWithinPartitions(
        "tile", "side"
    )


def _prune_candidates(candidates: DataFrame, settings: JoinSettings) -> DataFrame:
    """Prune unlikely pairs and return at least one row per remaining (`node`, `block`, `partner_block`).

    For each remaining pair, one node lists the other in `partners`, unless both are dense (`in_crowd`).
    """
    min_matches = minhash.required_matches(
        settings.threshold, settings.tolerance, settings.hashes
    )
    threshold = settings.threshold
    min_bin_matches = minhash.required_bin_matches(
        settings.threshold, settings.tolerance
    )

    def prune_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile, side, band, node, block, sizes = (
                column.to_numpy() for column in batch.columns[:6]
            )
            signatures = binary_to_matrix(batch["signature"], np.uint16)
            minima = binary_to_matrix(batch["minima"], np.uint64)
            candidate_pairs = _CandidatePairs(node, block)
            for left, right in _tile_pairs(tile, side):
                left, right = minhash.prune_pairs(
                    signatures, left, right, band[left], min_matches
                )
                keep_mask = (
                    np.minimum(sizes[left], sizes[right])
                    / np.maximum(sizes[left], sizes[right])
                    >= threshold
                )
                keep_mask &= minhash.screen_pairs_by_bins(
                    minima, left, right, min_bin_matches
                )
                candidate_pairs.add(np.stack([left[keep_mask], right[keep_mask]]))
            yield candidate_pairs.rows()

    num_parts = F.ceil(F.col("size") / settings.block_size).cast("int")
    replicated = (
        candidates.select(
            "node", "block", "shingles", "signature", "minima", F.inline("buckets")
        )
        .withColumn("part", lane(num_parts, "node"))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
    )
    tiles = _partition_by_tile(replicated, "part", "other_part", "bucket")
    projected = tiles.select(
        "tile", "side", "band", "node", "block", "shingles", "signature", "minima"
    )
    return projected.mapInArrow(prune_tiles, _CANDIDATE_PAIRS_SCHEMA)


class _CandidatePairs:
    """Collect the pairs that pass pruning, storing a pair explicitly only if one of its rows has a low degree."""

    def __init__(self, node: np.ndarray, block: np.ndarray):
        self.node, self.block = node, block
        self.blocks, self.codes = np.unique(block, return_inverse=True)
        self.degree = np.zeros(len(node), np.int64)
        self.visits = [np.empty(0, np.int64)]
        self.named = np.empty((2, 0), np.int64)

    def add(self, pairs: np.ndarray) -> None:
        self.visits.append(np.unique(self._visit(pairs, pairs[::-1])))
        self.degree += np.bincount(pairs.ravel(), minlength=len(self.node))
        listed_pairs = np.hstack([self.named, pairs])
        self.named = listed_pairs[
            :, self.degree[listed_pairs].min(axis=0) <= _MAX_LISTED_PARTNERS
        ]

    def rows(self) -> pa.RecordBatch:
        assignment_keys = np.unique(np.concatenate(self.visits))
        listed_keys = self._visit(*self.named)
        order = listed_keys.argsort()
        offsets = np.append(
            listed_keys[order].searchsorted(assignment_keys), len(order)
        )
        neighbours = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.node[self.named[1, order]]
        )
        row_idx, block_idx = np.divmod(assignment_keys, len(self.blocks))
        columns = [
            self.node[row_idx],
            self.block[row_idx],
            self.blocks[block_idx],
            self.degree[row_idx] > _MAX_LISTED_PARTNERS,
            neighbours,
        ]
        return pa.record_batch(columns, _CANDIDATE_PAIRS_SCHEMA.split()[::2])

    def _visit(self, row_idx: np.ndarray, neighbour_idx: np.ndarray) -> np.ndarray:
        return row_idx * len(self.blocks) + self.codes[neighbour_idx]


def _tile_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare, in bounded batches. Tiles must be complete and sorted."""
    row_idx = np.arange(len(tile))
    lower_cumsum = np.append(0, np.cumsum(side == _LOWER))
    start = tile.searchsorted(tile)
    stop = tile.searchsorted(tile, side="right")
    right_start = np.maximum(
        row_idx + 1, start + lower_cumsum[stop] - lower_cumsum[start]
    )
    pair_counts = np.where(side == _HIGHER, 0, stop - right_start)
    for chunk in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(row_idx[chunk], pair_counts[chunk]), runs(
            right_start[chunk], pair_counts[chunk]
        )


def _verify(visits: DataFrame, texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Verify candidates by exact Jaccard similarity and return link counts.

    Each node pair is compared in at most one tile, so no link is counted twice.
    """

    def count_tile_links(
        tile: pa.RecordBatch, sets: list[np.ndarray]
    ) -> pa.RecordBatch:
        links = np.hstack(
            [
                verify_pairs(tile, sets, settings.threshold)
                for verify_pairs in (_verify_listed_pairs, _verify_dense_pairs)
            ]
        )
        counts = np.bincount(
            links.ravel(), tile["copies"].to_numpy()[links[::-1].ravel()], len(tile)
        )
        return build_link_counts(
            tile["node"].to_numpy(), counts.astype(np.int64), *links
        )

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            sets = minhash.shingle_sets(batch["text"], settings.words)
            _, starts, sizes = np.unique(
                batch["tile"].to_numpy(), return_index=True, return_counts=True
            )
            tiles = map(batch.slice, starts, sizes)
            yield pa.concat_batches(
                [
                    count_tile_links(tile, list(islice(sets, len(tile))))
                    for tile in tiles
                ]
            )

    candidate_texts = texts.filter(
        bloom_might_contain(F.col("member"), visits.select("first"))
    ).dropDuplicates(["member"])
    tiles = _partition_by_tile(
        visits.join(candidate_texts, F.col("first") == F.col("member")),
        "block",
        "partner_block",
    )
    projected = tiles.select(
        "tile", "side", "node", "copies", "in_crowd", "partners", "text"
    )
    return projected.mapInArrow(verify_tiles, LINK_COUNT_SCHEMA)


def _verify_listed_pairs(
    tile: pa.RecordBatch, sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the tile's listed row pairs that meet the threshold, skipping pairs where both nodes are dense."""
    node = tile["node"].to_numpy()
    neighbours = tile["partners"]
    order = node.argsort()
    source_idx = np.repeat(np.arange(len(tile)), np.diff(neighbours.offsets.to_numpy()))
    pairs = np.stack(
        [
            source_idx,
            order[node.searchsorted(neighbours.flatten().to_numpy(), sorter=order)],
        ]
    )
    pairs = pairs[
        :, ~tile["in_crowd"].to_numpy(zero_copy_only=False)[pairs].all(axis=0)
    ]
    return pairs[
        :,
        np.array([minhash.jaccard(sets[left], sets[right]) for left, right in pairs.T])
        >= threshold,
    ]


def _verify_dense_pairs(
    tile: pa.RecordBatch, sets: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return the row pairs among the tile's dense nodes that meet the threshold."""
    dense_idx = np.flatnonzero(tile["in_crowd"].to_numpy(zero_copy_only=False))
    if len(dense_idx) < 2:
        return np.empty((2, 0), np.int64)
    right_start, left_stop = (
        tile["side"].to_numpy()[dense_idx].searchsorted([_BOTH, _HIGHER])
    )
    similarity = minhash.jaccard_matrix(
        [sets[row_idx] for row_idx in dense_idx],
        slice(left_stop),
        slice(right_start, None),
    )
    left, right = np.nonzero(np.triu(similarity >= threshold, 1 - right_start))
    return np.stack([dense_idx[left], dense_idx[right + right_start]])
