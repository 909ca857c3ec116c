"""Collocations: frequent phrases whose words co-occur far more often than expected by chance.

Frequent phrases are mined with Toivonen's algorithm (VLDB 1996):

1. Mine a sample of the documents at a lowered support threshold to generate candidate phrases.
2. Count the candidates and their negative border exactly in one pass over all documents. The border is
   implicit: a phrase in the text belongs to it if its subphrases are candidates and it is not.
3. A frequent phrase on the border is a miss, and longer phrases may have been missed with it. Further
   passes expand from the misses until every frequent phrase is guaranteed to have been counted.

The sample therefore affects only the cost, never the result. Candidates are broadcast as a Bloom filter
of bounded size; false positives only cause extra phrases to be counted. Counts are pre-aggregated in
each task before the shuffle, so even a very common phrase produces just one entry per chunk of text.

Tokenisation: lower-case A-Z, split into segments at `.,;:!?` and line ends, then into words at spaces and tabs.
Edge cases: a null or empty text has no words, and a null `lang` becomes `und`. Texts are never truncated.
Duplicate rows are all counted, ids may be null, and ties are broken by count and then by phrase. Empty
input gives an empty result. Other columns are ignored.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import text_slices
from forecourt.llm.frames import (
    lane,
    repartition_if_small,
    with_running_total,
    text_or_empty,
)
from forecourt.llm.phrase_passes import (
    BLOOM_SHIFTS,
    Pass,
    packed_counts,
    phrase_codes,
    merge_packed_counts,
)
from forecourt.workspace import (
    materialize,
    get_shuffle_partitions,
    prepare_lookup_for_join,
)

_TEXT_BYTES_PER_BATCH = 4 << 20
_TEXT_BYTES_PER_BUCKET = 16 << 20
_PHRASES_PER_BLOOM_WORD = 6
_SAMPLING_BUCKETS = 1 << 20
_PHRASE_COUNT_SCHEMA = (
    "lang string, words int, phrase string, count long, code long, was_proposed boolean"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MiningSettings:
    """Frequent phrases have at most `max_words` words and at least `min_count` occurrences. Other fields affect only cost."""

    min_count: int = 100
    max_words: int = 5
    sample_share: float = 0.1
    lowering: float = 0.5
    """Support threshold for the sample, as a fraction of `min_count * sample_share`."""
    reach: int = 4
    """Number of words by which an expansion pass extends missed phrases. Lower values may need more passes."""
    max_sieve_bytes: int = 32 << 20

    def __post_init__(self):
        if (
            min(self.min_count, self.max_words, self.reach, self.max_sieve_bytes // 8)
            < 1
        ):
            raise ValueError(f"Unusable settings: {self}")


def find_frequent_phrases(
    documents: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return each frequent word or `phrase` per `lang`, with its length in `words` and its exact `count`.

    The row with the empty phrase holds the total word count for its language.
    """
    lang = F.make_valid_utf8(F.coalesce(F.col("lang").cast("string"), F.lit("und")))
    texts = documents.select(
        "doc_id", lang.alias("lang"), text_or_empty().alias("text")
    )
    sample = materialize(
        texts.filter(
            lane(_SAMPLING_BUCKETS, "doc_id", "text")
            < settings.sample_share * _SAMPLING_BUCKETS
        )
    )
    sample_min_count = max(
        math.ceil(settings.min_count * settings.sample_share * settings.lowering), 1
    )
    # Starting from an empty Bloom filter, the first pass over the sample counts unigrams and bigrams.
    candidates = _count_until_converged(
        sample, np.zeros(1, np.int64), 2, sample_min_count, settings
    )
    phrase_counts = _count_until_converged(
        texts,
        _build_bloom_filter(candidates, settings),
        1,
        settings.min_count,
        settings,
    )

    totals = (
        phrase_counts.filter("words = 0")
        .groupBy("lang", "phrase", "words")
        .agg(F.sum("count").alias("count"))
    )
    return phrase_counts.filter("words > 0").select(totals.columns).union(totals)


def score_collocations(phrases: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score multi-word phrases from `find_frequent_phrases`, returning `lang`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    A phrase occurs `a` times among `n` words. For each split, its left and right parts occur `l` and `r` times,
    and the score is floor(1000 a n / (l r)) in exact arithmetic. The lowest-scoring split is used, the first on ties.
    A phrase is dropped if one longer frequent phrase accounts for at least `subsumption_percent` of its occurrences.
    """
    candidates = phrases.filter("words > 1").withColumnRenamed("count", "a")
    totals = phrases.filter("words = 0").select("lang", F.col("count").alias("n"))
    # A phrase is never more frequent than its subphrases, so checking one-word extensions is sufficient.
    longest_subphrases = F.explode(
        F.array(_slice_phrase(F.col("words") - 1), _slice_phrase(1 - F.col("words")))
    )
    extensions = (
        candidates.filter("words > 2")
        .select("lang", longest_subphrases.alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("extended"))
    )
    retained_phrases = candidates.join(extensions, ["lang", "phrase"], "left").filter(
        F.isnull("extended")
        | (100 * F.col("extended") < subsumption_percent * F.col("a"))
    )

    split_parts = F.posexplode(
        F.array(
            _slice_phrase(F.col("cut")), _slice_phrase(F.col("cut") - F.col("words"))
        )
    ).alias("side", "part")
    left_count, right_count = (
        F.max(F.when(F.col("side") == side, F.col("count"))) for side in (0, 1)
    )
    splits = (
        retained_phrases.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
        )
        .select("lang", "phrase", "a", "cut", split_parts)
        .join(phrases.selectExpr("lang", "phrase AS part", "count"), ["lang", "part"])
        .join(prepare_lookup_for_join(totals), "lang")
        .groupBy("lang", "phrase", "a", "n", "cut")
        .agg(left_count.alias("l"), right_count.alias("r"))
    )
    score = F.call_function(
        "div", _decimal_product("a", "n") * 1000, _decimal_product("l", "r")
    ).alias("score")
    min_scores = splits.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    return min_scores.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def top_collocations(
    documents: DataFrame, top_n: int = 2000, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return the `top_n` rows of `score_collocations` per language, with a 1-based `rank`."""
    scored = materialize(score_collocations(find_frequent_phrases(documents, settings)))
    ranked = with_running_total(
        scored, "lang", [F.desc("score"), F.desc("a"), "phrase"], F.lit(1)
    )
    return ranked.filter(F.col("before") < top_n).select(
        "lang", (F.col("before") + 1).alias("rank"), *scored.columns[1:]
    )


def _slice_phrase(num_words: Column) -> Column:
    """Take `num_words` words from the start of `phrase`, or from its end if negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), num_words)


def _decimal_product(left_col: str, right_col: str) -> Column:
    return F.col(left_col).cast("decimal(19)") * F.col(right_col).cast("decimal(19)")


def _count_until_converged(
    texts: DataFrame,
    bloom_filter: np.ndarray,
    expansion_depth: int,
    min_count: int,
    settings: MiningSettings,
) -> DataFrame:
    """Find all phrases with at least `min_count` occurrences in `texts`, starting from the candidates in `bloom_filter`."""
    total_bytes = texts.select(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    num_buckets = max(
        get_shuffle_partitions(texts), total_bytes // _TEXT_BYTES_PER_BUCKET
    )
    texts = repartition_if_small(texts.select("lang", "text"))
    passes = []
    all_counts = None
    while True:
        passes.append(
            texts.sparkSession.sparkContext.broadcast((bloom_filter, expansion_depth))
        )
        pass_counts = materialize(
            _count_phrases(
                texts, tuple(passes), min_count, settings.max_words, num_buckets
            )
        )
        all_counts = (
            pass_counts if all_counts is None else all_counts.union(pass_counts)
        )
        num_misses, min_miss_length = (
            pass_counts.filter("NOT was_proposed")
            .select(F.count("*"), F.min("words"))
            .first()
        )
        _log.info(
            "Pass %d found %d phrases of %d or more beyond its proposals",
            len(passes),
            num_misses,
            min_count,
        )
        if not num_misses or min_miss_length + expansion_depth > settings.max_words:
            return all_counts
        bloom_filter = _build_bloom_filter(all_counts, settings)
        expansion_depth = settings.reach


def _count_phrases(
    texts: DataFrame,
    passes: Sequence[Broadcast],
    min_count: int,
    max_words: int,
    num_buckets: int,
) -> DataFrame:
    """Count the frequent phrases of the latest pass. Each unigram bucket also emits its total as an empty phrase."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_passes = [Pass(*broadcast.value) for broadcast in passes]
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in text_slices(lang_texts, _TEXT_BYTES_PER_BATCH):
                    yield from packed_counts(
                        lang_texts[chunk], lang, local_passes, max_words, num_buckets
                    )

    def aggregate_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lang, num_words = key[0].as_py(), key[1].as_py()
        phrases, counts = merge_packed_counts(batches, num_words)
        frequent = (
            pc.binary_slice(phrases.filter(counts >= min_count), 0, -1)
            .cast(pa.large_string())
            .cast(pa.string())
        )
        hashes = phrase_codes(frequent, lang, num_words)
        yield _rows(
            lang,
            num_words,
            frequent,
            counts[counts >= min_count],
            hashes,
            Pass(*passes[-1].value).proposes(hashes),
        )
        if num_words == 1:
            yield _rows(lang, 0, [""], [counts.sum()], [0], [True])

    partial_counts = texts.mapInArrow(
        count_partition,
        "lang string, words int, bucket int, phrases binary, counts binary",
    )
    # Buckets are expensive to process relative to their size, so AQE must not coalesce these partitions.
    keys = ["lang", "words", "bucket"]
    return (
        partial_counts.repartition(get_shuffle_partitions(texts), *keys)
        .groupBy(keys)
        .applyInArrow(aggregate_bucket, _PHRASE_COUNT_SCHEMA)
    )


def _rows(
    lang: str, num_words: int, phrases: Sequence, *value_columns: Sequence
) -> pa.RecordBatch:
    constant_columns = [
        pa.repeat(lang, len(phrases)),
        np.full(len(phrases), num_words, np.int32),
    ]
    return pa.record_batch(
        [*constant_columns, phrases, *value_columns], _PHRASE_COUNT_SCHEMA.split()[::2]
    )


def _build_bloom_filter(phrases: DataFrame, settings: MiningSettings) -> np.ndarray:
    """Build a Bloom filter of the phrase hashes in the format `Pass` expects. Its length is a power of two."""
    target_length = min(
        2 * phrases.count() // _PHRASES_PER_BLOOM_WORD + 1,
        settings.max_sieve_bytes // 8,
    )
    bloom_filter = np.zeros(1 << target_length.bit_length() - 1, np.int64)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(code, {shift}) & 63))"
            for shift in BLOOM_SHIFTS
        )
    )
    index = F.col("code").bitwiseAND(len(bloom_filter) - 1).cast("int").alias("index")
    bits_by_index = (
        phrases.groupBy(index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    bloom_filter[bits_by_index["index"].to_numpy()] = bits_by_index["bits"].to_numpy()
    return bloom_filter
