"""Corpus-wide line deduplication using only Spark SQL functions.

Only line fingerprints are sorted, never the text. They are range-partitioned and ordered by
document and position, so the first row for each fingerprint identifies the document that keeps
the line. The results are joined back to the documents as run-length encoded bitmaps.

The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Lines whose key
has at least `min_chars` code points are kept only in the lowest `doc_id` containing that key,
including any repeats within that document. Shorter lines are always kept.

Edge cases: null or empty text counts as one empty line and is left unchanged. Rows that share a
`doc_id` are treated as one document, but each produces an output row. Null IDs sort last. Runtime
is linear in text length. Empty input produces empty output, and other columns pass through
regardless of their names.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.frames import lane, repartition_if_small
from forecourt.workspace import (
    materialize,
    get_shuffle_partitions,
    prepare_lookup_for_join,
)

MIN_CHARS = 10
_FINGERPRINT_COLUMNS = ("high", "low")


def build_keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return `doc_id`, `text_hash` and `keep_edges` for each document that has lines to drop.

    The bitmap has one bit per line and starts as "keep". `keep_edges` lists the zero-based line numbers
    where it flips, so [2, 5] drops lines 2, 3 and 4. `text_hash` identifies the text it applies to.
    """
    # Range partitioning scans its input twice, so materialize the fingerprints first.
    fingerprints = materialize(_fingerprint_lines(documents, min_chars))

    # A line may appear in every document, so salt the key with `lane` to avoid skew. Deduplicate within
    # each salt bucket first, then across buckets using only the first document from each.
    local_flags = _flag_duplicates(
        fingerprints.withColumn(
            "lane", lane(get_shuffle_partitions(documents), "doc_id")
        ),
        "lane",
    )
    global_flags = _flag_duplicates(local_flags.filter("NOT is_repeat"))
    duplicates = local_flags.filter("is_repeat").unionByName(
        global_flags.filter("is_repeat")
    )

    starts = F.col("positions")
    ends = F.transform("positions", lambda position: position + 1)
    edges = F.sort_array(
        F.concat(F.array_except(starts, ends), F.array_except(ends, starts))
    )
    return (
        duplicates.groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
        .select("doc_id", "text_hash", edges.alias("keep_edges"))
    )


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Filter each document's `text` to the lines that its bitmap keeps.

    `with_counts` adds `n_lines` (before filtering) and `n_dropped`, overwriting any columns with those names.
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.hash("text").alias("own_hash")
    )
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("own_hash") == F.col("text_hash")
    )
    joined = rows.join(
        prepare_lookup_for_join(bitmaps), join_condition, "left"
    ).withColumn("lines", _split_lines(F.col("row.text")))

    def slice_kept_run(run_index: Column) -> Column:
        start = F.coalesce(F.get("keep_edges", 2 * run_index - 1), F.lit(0))
        end = F.coalesce(F.get("keep_edges", 2 * run_index), F.size("lines"))
        return F.slice("lines", start + 1, end - start)

    is_unchanged = F.col("keep_edges").isNull()
    kept_runs = F.transform(
        F.sequence(F.lit(0), F.shiftright(F.size("keep_edges"), 1)), slice_kept_run
    )
    joined = joined.withColumn(
        "kept", F.when(is_unchanged, F.col("lines")).otherwise(F.flatten(kept_runs))
    )

    row = F.col("row").withField(
        "text",
        F.when(is_unchanged, F.col("row.text")).otherwise(F.array_join("kept", "\n")),
    )
    if with_counts:
        n_lines = F.size("lines").cast("long")
        row = row.withField("n_lines", n_lines).withField(
            "n_dropped", n_lines - F.size("kept")
        )
    return joined.select(row.alias("row")).select("row.*")


def dedup_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, with_counts: bool = False
) -> DataFrame:
    """Remove lines that appear in an earlier document, using `build_keep_bitmaps` and `apply_bitmaps`."""
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_chars), with_counts
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _fingerprint_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Compute a 128-bit fingerprint per line of at least `min_chars`. 64 bits would collide in a large corpus."""
    texts = repartition_if_small(documents.select("doc_id", "text")).withColumn(
        "text_hash", F.hash("text")
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(_split_lines(F.col("text"))).alias("position", "line"),
    )
    line = F.col("line")
    # `lower` is much faster than `translate` but also changes non-ASCII letters, so use it only on ASCII lines.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    hash_columns = [
        F.xxhash64(F.lit(name), "key").alias(name) for name in _FINGERPRINT_COLUMNS
    ]
    return (
        lines.withColumn("line", F.btrim(line, F.lit(string.whitespace)))
        .filter(F.length(line) >= min_chars)
        .withColumn("key", key)
        .select(*hash_columns, "doc_id", "text_hash", "position")
    )


def _flag_duplicates(fingerprints: DataFrame, *extra_keys: str) -> DataFrame:
    """Set `is_repeat` on rows outside the first document for each key. The window adds no extra shuffle."""
    keys = [*_FINGERPRINT_COLUMNS, *extra_keys]
    order = [F.asc_nulls_last("doc_id"), F.asc("position")]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        fingerprints.repartitionByRange(*keys)
        .sortWithinPartitions(*keys, *order)
        .withColumn(
            "is_repeat", ~F.col("doc_id").eqNullSafe(F.first("doc_id").over(window))
        )
    )
