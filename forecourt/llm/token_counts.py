"""Count tokens under a unigram language model without producing the tokens.

A text's tokens are the pieces of its most probable segmentation. The Viterbi forward score of a prefix (the
log-probability of its best segmentation) does not depend on what follows. Each task therefore inserts the
distinct pre-tokens of its texts into a trie, computes every node's score once for all words with that
prefix, and stores each word's count at its terminal node. A document's count is the
sum over its pre-tokens. No text is shuffled.

Edge cases: a null or empty text has 0 tokens. An out-of-vocabulary character counts as one
token per UTF-8 byte. Runtime is linear in text length, even for a single long word. Ties between
equally probable segmentations go to the one with the longer last piece. Every row gets its
own result, including duplicates and rows with a null id. Empty input gives an empty result, and
other columns pass through unless their names collide with the two output columns.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import pre_tokenize, text_slices
from forecourt.llm.frames import repartition_if_small, text_or_empty

# Log-probability penalty for an unknown character relative to the rarest piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
_SCORE_KEY = ""
_TEXT_BYTES_PER_TRIE = 16 << 20
_WORDS_PER_BATCH = 1 << 14
_MAX_CACHED_DEPTH = 4096


def count_tokens(documents: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Add the token count `n_tokens` and log-probability `log_prob` of each document's best segmentation.

    Non-empty texts are prefixed with a space so that the first word is tokenised like any other.
    """

    @F.arrow_udf("n_tokens long, log_prob double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = ScoreTrie(scores)
        for texts in batches:
            totals = np.vstack(
                [
                    _score_texts(texts[chunk], trie)
                    for chunk in text_slices(texts, _TEXT_BYTES_PER_TRIE)
                ]
            )
            columns = [pa.array(totals[:, 1].astype(np.int64)), pa.array(totals[:, 0])]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "log_prob"])

    text = F.when(
        F.octet_length("text") > 0, F.concat(F.lit(" "), text_or_empty())
    ).otherwise("")
    scored = repartition_if_small(documents).select(
        F.struct("*").alias("row"), score_batches(text).alias("found")
    )
    row = (
        F.col("row")
        .withField("n_tokens", F.col("found.n_tokens"))
        .withField("log_prob", F.col("found.log_prob"))
    )
    return scored.select(row.alias("row")).select("row.*")


def token_totals(token_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate `n_documents` and `n_tokens` by `group_cols`, such as source and language."""
    return token_counts.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )


class ScoreTrie:
    """A trie of words whose nodes hold the forward score and token count of their prefix.

    Inserting words in sorted order never revisits a branch, so only the path to the latest word
    is cached. Each node also lists the partial piece matches active at its prefix, each as a node in
    the vocabulary trie with the score and count at the start of the match. Nodes deeper than any
    realistic word are computed but not cached, which bounds memory for arbitrarily long words.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._vocabulary: dict = {}
        for piece, score in scores.items():
            node = self._vocabulary
            for char in piece:
                node = node.setdefault(char, {})
            node[_SCORE_KEY] = score
        self._known = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._latest = ""
        self._path = [(0.0, 0, [(self._vocabulary, 0.0, 0)])]

    def insert(self, word: str) -> tuple[float, int]:
        """Insert `word`, reusing its common prefix with the previous word, and return its score and token count."""
        prefix_length = 0
        for char, previous_char in zip(word, self._latest):
            if char != previous_char:
                break
            prefix_length += 1
        self._latest, path = word[:_MAX_CACHED_DEPTH], self._path
        del path[prefix_length + 1 :]

        score, count, active_matches = path[-1]
        for char in word[prefix_length:]:
            if char in self._known:
                score = -math.inf
            else:
                score = score + self._unknown_score
                count = count + len(char.encode())
            next_matches = []
            for node, start_score, start_count in active_matches:
                if node := node.get(char):
                    next_matches.append((node, start_score, start_count))
                    if (
                        _SCORE_KEY in node
                        and (candidate_score := start_score + node[_SCORE_KEY]) > score
                    ):
                        score, count = candidate_score, start_count + 1
            next_matches.append((self._vocabulary, score, count))
            active_matches = next_matches
            if len(path) <= _MAX_CACHED_DEPTH:
                path.append((score, count, active_matches))
        return score, count


def _score_texts(texts: pa.Array, trie: ScoreTrie) -> np.ndarray:
    """Return the score and token count of each text."""
    words = pre_tokenize(texts)
    order = pc.sort_indices(words.distinct).to_numpy()
    word_results = np.empty((len(order), 2))
    for start in range(0, len(order), _WORDS_PER_BATCH):
        batch = order[start : start + _WORDS_PER_BATCH]
        batch_results = map(
            trie.insert, words.distinct.take(batch).to_numpy(zero_copy_only=False)
        )
        word_results[batch] = np.fromiter(
            chain.from_iterable(batch_results), np.float64
        ).reshape(-1, 2)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    sums = [
        np.bincount(text_indices, values[words.indices], len(texts))
        for values in word_results.T
    ]
    return np.column_stack(sums).astype(np.float64)
