import random
import tracemalloc

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from forecourt.llm.token_counts import ScoreTrie, count_tokens, token_totals
from forecourt.llm.vocabularies import read_unigram_scores, vocabulary_path
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    sort_rows,
    documents,
    generate_text,
    with_clashing_columns,
)

SCORES = {
    " ": -2.0,
    "a": -3.0,
    "b": -3.0,
    "ab": -6.0,
    " a": -4.0,
    "bab": -5.0,
    "c": -1.0,
    "cc": -4.0,
    "xa": -6.0,
}


def enumerate_segmentations(word: str) -> list[tuple[float, int]]:
    """Return the score and token count of every possible segmentation of a word."""
    if not word:
        return [(0.0, 0)]
    prefixes = [
        (piece, score, 1) for piece, score in SCORES.items() if word.startswith(piece)
    ]
    if word[0] not in SCORES:
        prefixes.append((word[0], -16.0, len(word[0].encode())))
    return [
        (score + suffix_score, count + suffix_count)
        for piece, score, count in prefixes
        for suffix_score, suffix_count in enumerate_segmentations(word[len(piece) :])
    ]


@given(st.lists(st.text(" abcxé", max_size=8)))
def test_trie_finds_best_segmentation_for_words_with_shared_prefixes(words):
    trie = ScoreTrie(SCORES)
    for word in sorted(words):
        actual = trie.insert(word)
        assert (
            actual in enumerate_segmentations(word)
            and actual[0] == max(enumerate_segmentations(word))[0]
        )


def test_peak_memory_is_bounded_for_long_runs_with_shared_prefix():
    trie = ScoreTrie(SCORES)
    runs = ["c" * 100_000, "c" * 100_000 + "ab"]
    tracemalloc.start()
    try:
        assert list(map(trie.insert, runs)) == [
            (-100_000, 100_000),
            (-100_006, 100_001),
        ]
        assert tracemalloc.get_traced_memory()[1] < 4 << 20
    finally:
        tracemalloc.stop()


def test_counts_match_hand_computed_values_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "abab"),
        (3, "abab"),
        (None, "cab"),
        (5, "cc 字"),
        (6, "c" * 300_000),
    ]
    counts_df = count_tokens(with_clashing_columns(documents(spark, rows)), SCORES)
    assert sort_rows(counts_df.select("doc_id", "n_tokens", "log_prob")) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
        (3, 2, -9.0),
        (3, 2, -9.0),
        (5, 7, -22.0),
        (6, 300_001, -300_002.0),
        (None, 3, -9.0),
    ]
    assert counts_df.columns == [
        "doc_id",
        "text",
        *CLASHING_COLUMNS,
        "n_tokens",
        "log_prob",
    ]
    assert sort_rows(token_totals(counts_df, ["row"])) == [("row", 7, 300_015)]
    assert count_tokens(documents(spark, []), SCORES).count() == 0


def test_document_counts_match_reference_unigram_model_and_approximate_bpe(spark):
    rng = random.Random(6)
    path = vocabulary_path("piece_bpe_32k.model")
    scores = read_unigram_scores(path)
    texts = [
        f"{generate_text(rng, 200, lang)}   {generate_text(rng, 50, lang)}. "
        for lang in ("en", "de", "fr", "ru") * 5
    ]
    counts = [
        row.n_tokens
        for row in count_tokens(documents(spark, enumerate(texts)), scores)
        .sort("doc_id")
        .collect()
    ]
    unigram = Unigram(list(scores.items()))
    assert counts == [len(unigram.tokenize(f" {text}")) for text in texts]
    bpe_tokens = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert sum(counts) == pytest.approx(sum(map(len, bpe_tokens)), rel=0.05)
