import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.llm import spelling
from forecourt.llm.fm_index import WordIndex
from forecourt.llm.spelling import SpellingSettings, group_spellings, word_occurrences
from tests.llm.corpus import sort_rows, documents, with_clashing_columns


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def compute_reference_groups(counts: dict[str, int]) -> list[tuple]:
    matches = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in matches.items()
        if others
    }
    parents = {
        word: other for word, other in best.items() if counts[other] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    pairs = ((word, parents.get(word)) for word in counts)
    return sort_rows(
        (w, parent, find_root(w), counts[w], len(matches[w]), counts.get(parent))
        for w, parent in pairs
    )


def make_occurrences_df(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.selectExpr("explode(array_repeat(word, n)) AS word")


@given(
    st.lists(
        st.text("ab\0é🚗", min_size=1, max_size=5), min_size=1, max_size=60, unique=True
    )
)
@settings(max_examples=200, deadline=None)
def test_index_finds_each_substitution_and_deletion_once(words):
    index = WordIndex(words)
    word_ids = np.arange(len(words))
    midpoints = index.lengths // 2
    actual = index.near(
        np.tile(word_ids, 2),
        np.append(0 * midpoints, midpoints),
        np.append(midpoints, index.lengths),
    )
    pairs = [
        (a, b) for a, b in product(word_ids, repeat=2) if len(words[a]) >= len(words[b])
    ]
    assert sorted(zip(*actual)) == [
        (a, b) for a, b in pairs if is_one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize("index_size", [250_000, 100])
def test_spelling_groups_match_brute_force(spark, index_size):
    rng = random.Random(1)
    words = {
        rng.choice(["", "aaaa"]) + "".join(rng.choices("abé", k=rng.randint(3, 7)))
        for _ in range(900)
    }
    counts = {
        word: rng.choice([1, 2, 2, 2, 3, 10, 10, 50, 250]) for word in sorted(words)
    }
    result_df = group_spellings(
        make_occurrences_df(spark, counts),
        SpellingSettings(4, 2, index_size=index_size),
    )
    expected = compute_reference_groups(
        {word: n for word, n in counts.items() if len(word) >= 4 and n >= 2}
    )
    assert sort_rows(result_df) == expected and any(
        parent not in (None, root) for _, parent, root, *_ in expected
    )


def test_words_with_common_prefix_are_distributed_across_indexes(spark):
    words = [("prefix" + "".join(letters), 5) for letters in product("abcd", repeat=6)]
    vocabulary_df = spark.createDataFrame(words, "word string, n long")
    ranges_df = spelling._build_search_ranges(vocabulary_df, index_size=1000)
    assert ranges_df.groupBy("surrounding").count().agg(F.max("count")).first()[0] == 64
    assert ranges_df.count() <= 8 * len(words)
    assert sort_rows(
        spelling.find_near_words(vocabulary_df, 1000).groupBy("n_near").count()
    ) == [(18, len(words))]


def test_handles_edge_case_rows_long_words_and_ties(spark):
    long_word = "".join(random.Random(2).choices("abc", k=3000))
    rows = [
        (1, None),
        (2, ""),
        (None, "Colour colour1COLOUR Écoles écoles short"),
        (3, "dolour"),
        (3, "dolour"),
    ]
    rows += [
        (4, "bolour " * 200_000 + "aolour " * 200_000),
        (5, f"{long_word} " * 5 + long_word[:-1]),
    ]
    df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS word", "1 AS run", "1 AS n"
    )
    counts = {
        "colour": 3,
        "dolour": 2,
        "Écoles": 1,
        "écoles": 1,
        "aolour": 200_000,
        "bolour": 200_000,
    }
    counts |= {long_word: 5, long_word[:-1]: 1}
    assert sort_rows(
        group_spellings(word_occurrences(df), SpellingSettings(min_count=1))
    ) == compute_reference_groups(counts)
    assert group_spellings(word_occurrences(documents(spark, []))).isEmpty()
