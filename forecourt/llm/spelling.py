"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

These neighbours are found with bidirectional FM-indexes: one half of a word is matched exactly, and the match
is extended across the other half with one edit. No task holds the whole vocabulary. Two words that differ
within one range share the prefix and suffix around it, so words are partitioned into indexes by that blocking
key (`surrounding`). If too many words share a key, the edit range is bisected again. Each word therefore
goes to four indexes, or a few more for skewed keys, and pairs exist only inside tasks.

Edge cases: a null or empty text has no words, and null words are ignored. Texts and words are never
truncated. Ties between equally frequent neighbours are broken by code-point order. Duplicate rows are all
counted, ids may be null, and empty input gives an empty result. Other columns are ignored.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.fm_index import WordIndex
from forecourt.llm.frames import lane, repartition_if_small
from forecourt.workspace import materialize, get_shuffle_partitions

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"A-Za-zÀ-ÿ"
_SEARCHES_PER_BATCH = 8192
_SMALL_GROUP_SIZE = 16


@dataclass(frozen=True)
class SpellingSettings:
    """Minimum word length in code points, word count, and frequency `ratio` of a preferred form to its variant."""

    min_length: int = 6
    min_count: int = 5
    ratio: float = 5
    index_size: int = 250_000
    """Approximate number of code points per index. Bounds task memory and does not affect the result."""

    def __post_init__(self):
        if self.min_length < 1 or self.index_size < 1 or self.ratio <= 1:
            raise ValueError(f"Unusable settings: {self}")


def word_occurrences(
    documents: DataFrame,
    min_length: int = SpellingSettings.min_length,
    letters: str = LETTERS,
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for every maximal run of at least `min_length` `letters`, lowercasing A-Z."""
    matches = F.explode(
        F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), 0)
    )
    raw_word = F.col("run")
    # `lower` is much faster, but would also change non-ASCII letters.
    word = F.when(
        F.length(raw_word) == F.octet_length(raw_word), F.lower(raw_word)
    ).otherwise(F.translate(raw_word, string.ascii_uppercase, string.ascii_lowercase))
    extracted = repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id", matches.alias("run")
    )
    return extracted.select("doc_id", word.alias("word"))


def group_spellings(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Return the `form`, `root`, count `n`, `n_near` and `form_n` of each distinct `word` in `occurrences`.

    Neighbours differ by one inserted, deleted or substituted code point. A word's `form` is its most frequent
    neighbour if that is frequent enough, and null otherwise. Following forms transitively gives the `root`.
    """
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(counts.filter(F.col("n") >= settings.min_count))
    # Filter after materialising, or Spark would push the predicate down and evaluate it on every occurrence.
    vocabulary = vocabulary.filter(F.length("word") >= settings.min_length)
    has_form = F.col("best_n") >= settings.ratio * F.col("n")
    forms = vocabulary.join(
        find_near_words(vocabulary, settings.index_size), "word", "left"
    ).select(
        "word",
        F.when(has_form, F.col("best")).alias("form"),
        F.when(has_form, F.col("best")).otherwise(F.col("word")).alias("root"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(has_form, F.col("best_n")).alias("form_n"),
    )
    return _resolve_roots(materialize(forms))


def find_near_words(
    vocabulary: DataFrame, index_size: int = SpellingSettings.index_size
) -> DataFrame:
    """Return each word's neighbour count `n_near`, most frequent neighbour `best` and its count `best_n`.

    `vocabulary` holds distinct words with counts `n`. Words without neighbours are omitted.
    """
    ranges = _build_search_ranges(vocabulary, index_size)
    total_length = ranges.select(F.zeroifnull(F.sum(F.length("word")))).first()[0]
    num_partitions = get_shuffle_partitions(ranges)
    bucketed = ranges.withColumn(
        "index",
        lane(max(total_length // index_size, 2 * num_partitions), "surrounding"),
    )
    # Indexes are compute-heavy for their byte size, so their partitions must not be coalesced by size.
    grouped = bucketed.repartition(num_partitions, "index").groupBy("index")
    partials = grouped.applyInArrow(
        _search_ranges, "word string, n_near long, best string, best_n long"
    )
    best = F.min(F.struct(-F.col("best_n"), "best"))["best"].alias("best")
    return partials.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best, F.max("best_n").alias("best_n")
    )


def _build_search_ranges(vocabulary: DataFrame, index_size: int) -> DataFrame:
    """Return one row per word and range [`low`, `high`) in which it may differ from a word of length `span`.

    Each word appears both as the longer or equal-length side of a pair and as the shorter side. Both sides
    get the same blocking key (`surrounding`) for the range that contains their edit.
    """
    spans = vocabulary.select(
        "word",
        "n",
        F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("span"),
    )
    ranges = _bisect_ranges(spans.withColumns({"low": F.lit(0), "high": F.col("span")}))
    finalised = None
    while True:
        # A range of one code point cannot be bisected, and its group size is bounded by the alphabet size.
        group_sizes = (
            ranges.filter("high - low > 1").groupBy("surrounding", "span").count()
        )
        is_skewed = (F.col("count") * F.col("span") > index_size) & (
            F.col("count") > _SMALL_GROUP_SIZE
        )
        skewed_keys = materialize(group_sizes.filter(is_skewed).select("surrounding"))
        if skewed_keys.isEmpty():
            return ranges if finalised is None else finalised.unionByName(ranges)
        non_skewed = ranges.join(skewed_keys, "surrounding", "left_anti")
        finalised = (
            non_skewed if finalised is None else finalised.unionByName(non_skewed)
        )
        ranges = materialize(
            _bisect_ranges(ranges.join(skewed_keys, "surrounding", "left_semi"))
        )


def _bisect_ranges(seats: DataFrame) -> DataFrame:
    low = F.col("low")
    high = F.col("high")
    middle = F.shiftright(F.col("low") + F.col("high"), 1)
    halves = F.array(
        F.struct(low, middle.alias("high")), F.struct(middle.alias("low"), high)
    )
    blocking_key = F.xxhash64(
        "span", low, high, F.left("word", low), F.right("word", F.col("span") - high)
    )
    return (
        seats.select("word", "n", "span", F.inline(halves))
        .filter(low < high)
        .withColumn("surrounding", blocking_key)
    )


def _search_ranges(seats: pa.Table) -> pa.Table:
    """Index the words of complete `surrounding` groups and count the pairs that differ within the given ranges."""
    _, group_ids, group_sizes = np.unique(
        seats["surrounding"].to_numpy(), return_inverse=True, return_counts=True
    )
    seats = seats.filter(group_sizes[group_ids] > 1)
    distinct = seats.group_by(["word", "n"], use_threads=False).aggregate([])
    # With this sort order, a word's best neighbour is the one with the lowest id.
    words = distinct.sort_by([("n", "descending"), ("word", "ascending")])
    n_near = np.zeros(len(words), np.int64)
    best_ids = np.full(len(words), len(words))
    if len(words):
        index = WordIndex(words["word"].to_pylist())
        word_ids = pc.index_in(seats["word"], words["word"]).to_numpy()
        span, low, high = (seats[name].to_numpy() for name in ("span", "low", "high"))
        query_rows = np.flatnonzero(span == index.lengths[word_ids])
        for batch in np.split(
            query_rows, range(_SEARCHES_PER_BATCH, len(query_rows), _SEARCHES_PER_BATCH)
        ):
            query_ids, match_ids = index.near(word_ids[batch], low[batch], high[batch])
            # Equal-length pairs are found in both directions. For shorter matches, add the reverse pair.
            is_shorter = index.lengths[match_ids] < index.lengths[query_ids]
            src_ids = np.append(query_ids, match_ids[is_shorter])
            dst_ids = np.append(match_ids, query_ids[is_shorter])
            np.add.at(n_near, src_ids, 1)
            np.minimum.at(best_ids, src_ids, dst_ids)
    result_ids = np.flatnonzero(n_near)
    best_neighbours = words.take(best_ids[result_ids])
    columns = [
        words["word"].take(result_ids),
        n_near[result_ids],
        best_neighbours["word"],
        best_neighbours["n"],
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer jumping. Chains are short because counts grow geometrically along them."""
    variants = forms.dropna(subset="form").select("word", "root")
    while True:
        next_hops = variants.selectExpr("word AS root", "root AS onward")
        joined = materialize(variants.join(next_hops, "root", "left"))
        variants = joined.selectExpr("word", "coalesce(onward, root) AS root")
        if joined.dropna(subset="onward").isEmpty():
            resolved = forms.drop("root").join(variants, "word", "left")
            return resolved.withColumn("root", F.coalesce("root", "word")).select(
                forms.columns
            )
