"""Size-balanced sharding that co-locates linked documents, using only Spark SQL functions.

The algorithm is balanced label propagation (Ugander and Backstrom, WSDM 2013):

1. Linked documents are distributed evenly, ignoring their links.
2. In each round, joins count every document's neighbours per shard, and a move to the best shard
   is proposed. Moves are accepted in order of gain, subject to the shard quotas.
3. Unlinked documents have no preferred shard. They are assigned last to balance shard sizes.

A link connects any number of documents, each a neighbour of all the others. It is aggregated to a count per
shard, so its pairs are never enumerated, and its members are salted to avoid skew. Texts are read once and
never shuffled. The driver collects only byte totals per move bucket, whose number depends on the shard count.

Edge cases: a null text is treated as empty, with size 1. Texts are never truncated, and no shard deviates from
the target size by more than `slack` plus its largest documents; with fewer documents than shards, some stay empty.
A group larger than a shard spans several. Ties are broken by hash. Every row gets a slot, including
duplicates and rows with a null id. Empty input gives an empty result. Other columns are ignored.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import lane, with_running_total
from forecourt.llm.shard_quotas import Move, Quotas, compute_balancing_splits
from forecourt.operators.joins import join_null_safe
from forecourt.workspace import materialize

_MEMBERS_PER_SALT = 256
_BUCKETS_PER_TARGET = 512
_NEARLY_FULL_RATIO = 0.9
_MOVE_KEY = ["priority", "lot", "shard", "target"]


@dataclass(frozen=True)
class ShardSettings:
    """Sharding settings. `slack` is the relative size imbalance allowed in order to co-locate linked documents."""

    shards: int = 16
    slack: float = 0.005
    max_rounds: int = 12

    def __post_init__(self):
        if self.shards < 1 or self.slack < 0 or self.max_rounds < 0:
            raise ValueError(f"Unusable settings: {self}")


def assign_shards(
    documents: DataFrame,
    links: DataFrame | None = None,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Return a manifest of each document's `doc_id`, `fingerprint`, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the text's byte length plus one for a separator. Slots start at 0 in each shard, and identical
    texts are adjacent. `links` has one (`link`, `doc_id`) row for each member of each link, such as the
    two ends of a hyperlink or the pages of a site. If it is omitted, identical texts are linked.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    nodes = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("node"),
            "doc_id",
            _fingerprint(),
            (F.length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("draw", F.xxhash64("doc_id", "fingerprint"))
    )
    node_links = (
        nodes.withColumn("link", F.col("fingerprint"))
        if links is None
        else _explicit_link_members(nodes, links)
    )
    members = materialize(_salt_link_members(node_links.select("node", "link")))
    linked_nodes = members.select("node", F.lit(True).alias("is_linked")).distinct()

    # Assign small documents last to correct the imbalance left by large ones.
    total_size, mean_size = nodes.select(
        F.zeroifnull(F.sum("size")), F.avg("size")
    ).first()
    kind = (
        F.when(F.col("is_linked"), "linked")
        .when(F.col("size") > F.lit(mean_size), "large")
        .otherwise("small")
    )
    classified = nodes.join(linked_nodes, "node", "left").withColumn("kind", kind)
    with_offsets = materialize(
        with_running_total(classified, "kind", ["draw", "node"], F.col("size"))
    )
    size_by_kind = Counter(dict(with_offsets.groupBy("kind").sum("size").collect()))

    def assign_by_offset(kind_name: str, loads: Sequence[int]) -> DataFrame:
        splits = F.lit(compute_balancing_splits(loads, size_by_kind[kind_name])).cast(
            "array<double>"
        )
        shard = F.size(
            F.filter(splits, lambda split: split <= F.col("before") + F.col("size") / 2)
        )
        return with_offsets.filter(F.col("kind") == kind_name).withColumn(
            "shard", shard
        )

    quotas = Quotas(
        total_size / settings.shards,
        settings.slack,
        ballast=total_size - size_by_kind["linked"],
    )
    assigned = _propagate_labels(
        assign_by_offset("linked", [0] * settings.shards), members, quotas, settings
    )
    for kind_name in ("large", "small"):
        assigned = assigned.unionByName(
            assign_by_offset(kind_name, _collect_shard_loads(assigned, settings.shards))
        )
    with_slots = with_running_total(
        assigned.drop("before"), "shard", ["fingerprint", "doc_id", "node"], F.lit(1)
    )
    return with_slots.select(
        "doc_id",
        "fingerprint",
        "size",
        "text_crc32",
        "shard",
        F.col("before").alias("slot"),
    )


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write `slot`, `doc_id` and `text` to a new Parquet directory, partitioned by shard and sorted by slot."""
    join_keys = ["doc_id", "fingerprint"]
    texts = documents.select("doc_id", "text", _fingerprint()).dropDuplicates(join_keys)
    assigned = join_null_safe(manifest, texts, join_keys).select(
        "shard", "slot", "doc_id", "text"
    )
    assigned.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def edge_cut_ratio(members: DataFrame) -> float:
    """Return the fraction of row pairs with the same `link` whose `shard` differs, or 0 if there are no pairs."""
    shard_counts = members.groupBy("link", "shard").agg(
        F.count("*").cast("double").alias("size")
    )
    sizes = shard_counts.groupBy("link").agg(
        F.sum("size").alias("size"), F.sum(F.expr("size * size")).alias("inner")
    )
    ratio = F.try_divide(
        F.sum(F.expr("size * size - inner")), F.sum(F.expr("size * (size - 1)"))
    )
    return sizes.select(F.zeroifnull(ratio)).first()[0]


def _fingerprint() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("fingerprint")


def _explicit_link_members(nodes: DataFrame, links: DataFrame) -> DataFrame:
    hashed_links = links.dropna(subset="link").select(
        "doc_id", F.xxhash64("link").alias("link")
    )
    return nodes.join(hashed_links.distinct(), "doc_id")


def _salt_link_members(members: DataFrame) -> DataFrame:
    """Drop single-member links and give each remaining member a salt (`lane`) and its link's salt count (`lanes`).

    Link sizes are joined back through ranges of consecutive node ids, so no task receives all of a large link.
    """
    members = members.withColumn(
        "run", F.call_function("div", "node", F.lit(_MEMBERS_PER_SALT))
    )
    node_ranges = members.groupBy("link", "run").count()
    link_sizes = (
        node_ranges.groupBy("link")
        .agg(F.sum("count").alias("members"))
        .filter("members > 1")
    )
    num_salts = F.ceil(F.col("members") / _MEMBERS_PER_SALT).cast("int").alias("lanes")
    joined = members.join(
        node_ranges.join(link_sizes, "link").select("link", "run", num_salts),
        ["link", "run"],
    )
    return joined.select(
        "node", "link", "lanes", lane(F.col("lanes"), "node").alias("lane")
    )


def _collect_shard_loads(assigned: DataFrame, shards: int) -> list[int]:
    size_by_shard = dict(assigned.groupBy("shard").sum("size").collect())
    return [size_by_shard.get(shard, 0) for shard in range(shards)]


def _propagate_labels(
    assigned: DataFrame, members: DataFrame, quotas: Quotas, settings: ShardSettings
) -> DataFrame:
    """Iteratively move documents between shards until convergence or `max_rounds` is reached."""
    columns, loads, full_shards = (
        assigned.columns,
        _collect_shard_loads(assigned, settings.shards),
        set(),
    )
    num_buckets = max(_BUCKETS_PER_TARGET // settings.shards, 1)
    for iteration in range(settings.max_rounds):
        proposals = assigned.join(
            _propose_moves(assigned, members, full_shards, iteration), "node", "left"
        )
        bucketed = materialize(
            proposals.withColumn("lot", lane(num_buckets, "before", F.lit(iteration)))
        )
        moves = [
            Move(*row)
            for row in bucketed.dropna(subset="target")
            .groupBy(_MOVE_KEY)
            .sum("size")
            .collect()
        ]
        rejected, loads = quotas.refuse(moves, loads)
        assigned = _apply_moves(bucketed, rejected).select(columns)

        previous_full_shards = full_shards
        full_shards = {
            shard
            for shard in previous_full_shards
            | _find_oversubscribed_shards(moves, rejected)
            if loads[shard] >= _NEARLY_FULL_RATIO * quotas.share
        }
        if len(rejected) == len(moves) and full_shards == previous_full_shards:
            break
    return assigned


def _propose_moves(
    assigned: DataFrame,
    members: DataFrame,
    full_shards: Collection[int],
    iteration: int,
) -> DataFrame:
    """Return a `target` for each `node` that would gain neighbours by moving. Larger gains get higher `priority`."""
    member_shards = members.join(assigned.select("node", "shard", "before"), "node")
    shard_counts = (
        member_shards.groupBy("link", "lanes", F.col("shard").alias("target"))
        .count()
        .select(
            "link",
            "target",
            "count",
            F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
        )
    )
    is_current_shard = F.col("target") == F.col("shard")
    neighbour_counts = (
        member_shards.join(shard_counts, ["link", "lane"])
        .groupBy("node", "shard", "before", "target")
        .agg(
            F.sum(F.col("count") - is_current_shard.cast("int")).alias("neighbours"),
            F.count("*").alias("links"),
            F.max(F.xxhash64("link", "target", F.lit(iteration))).alias("luck"),
        )
    )
    # A document counts itself in its current shard, and the tie-breaker (`luck`) is hashed per link, so all members
    # of a link rank shards identically and converge on one. Otherwise two documents could swap shards indefinitely.
    score = F.struct(
        ~F.col("target").isin(*full_shards),
        F.col("neighbours") + is_current_shard.cast("int"),
        "luck",
    )
    best_targets = neighbour_counts.groupBy("node", "before").agg(
        F.max_by("target", score).alias("target"),
        (
            F.max_by("neighbours", score)
            - F.max(F.when(is_current_shard, F.col("neighbours")))
        ).alias("gain"),
        F.max("links").alias("links"),
    )
    # Documents with several links can still oscillate in lockstep, so skip some of them in each round.
    is_skipped = (F.col("links") > 1) & (lane(4, F.lit(iteration), "before") == 0)
    priority = F.floor(F.log2("gain")).cast("int").alias("priority")
    return best_targets.filter((F.col("gain") > 0) & ~is_skipped).select(
        "node", "target", priority
    )


def _apply_moves(proposals: DataFrame, rejected: Sequence[Move]) -> DataFrame:
    if rejected:
        encoded_keys = F.lit(
            ";".join(",".join(map(str, move[: len(_MOVE_KEY)])) for move in rejected)
        )
        rejections = proposals.sparkSession.range(1).select(
            F.explode(F.split(encoded_keys, ";")).alias("refusal")
        )
        proposals = proposals.join(
            F.broadcast(rejections),
            F.concat_ws(",", *_MOVE_KEY) == F.col("refusal"),
            "left",
        )
        proposals = proposals.withColumn(
            "target", F.when(F.isnull("refusal"), F.col("target"))
        )
    return proposals.withColumn("shard", F.coalesce("target", "shard"))


def _find_oversubscribed_shards(
    moves: Sequence[Move], rejected: Sequence[Move]
) -> set[int]:
    """Return the shards that rejected most of their incoming bytes, so documents can try their next-best shard."""
    net_accepted: Counter[int] = Counter()
    for move in moves:
        net_accepted[move.target] += move.size
    for move in rejected:
        net_accepted[move.target] -= 2 * move.size
    return {shard for shard, size in net_accepted.items() if size < 0}
