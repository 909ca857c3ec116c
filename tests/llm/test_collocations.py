import logging
import random
import re
import string
from collections import Counter

import pytest

from forecourt.llm.collocations import (
    MiningSettings,
    find_frequent_phrases,
    score_collocations,
    top_collocations,
)
from tests.llm.corpus import sort_rows, with_clashing_columns

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def count_ngrams(rows) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWERCASE_MAP)
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                ends = range(start, min(start + 5, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, tuple(words[start:end]))
                    for end in ends
                )
    return counts


def compute_reference_ranking(rows, min_count, top):
    counts = count_ngrams(rows)
    candidates = [
        (lang, words, count)
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= min_count
    ]
    scored = []
    for lang, words, count in candidates:
        phrase, total_words = " ".join(words), counts[lang, ()]
        longer_ngrams = (
            other
            for other_lang, other, other_count in candidates
            if other_lang == lang and len(other) > len(words) and other_count >= count
        )
        if not any(f" {phrase} " in f" {' '.join(other)} " for other in longer_ngrams):
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * total_words // (pair[0] * pair[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    count,
                    left,
                    right,
                    total_words,
                    1000 * count * total_words // (left * right),
                )
            )
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    ranks, ranked = Counter(), []
    for lang, *rest in scored:
        ranks[lang] += 1
        ranked.append((lang, ranks[lang], *rest))
    return sort_rows(row for row in ranked if row[1] <= top)


@pytest.fixture(scope="module")
def chatter():
    """Return random documents, plus one holding every occurrence of a long frequent phrase that sampling may miss."""
    rng = random.Random(1)
    tokens = [
        *"the Of a É é cat dog 万 x\xa0y".split(" "),
        *(f"w{i}" for i in range(40)),
    ]
    tokens += [",", ".\n", "\t", "?!"]
    weights = [1 / rank for rank in range(1, len(tokens) + 1)]
    texts = [
        " ".join(rng.choices(tokens, weights, k=rng.randint(0, 120)))
        for _ in range(400)
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "de", None]))
        for doc_id, text in enumerate(texts)
    ]
    return [*rows, (400, "only here and now and again. " * 15, "en")]


@pytest.mark.parametrize(
    "effort",
    [
        {},
        {"sample_share": 0.5, "lowering": 2, "reach": 2},
        {"sample_share": 1},
        {"max_sieve_bytes": 256},
    ],
    ids=["standard", "many failures", "no failure", "overfull filter"],
)
def test_counts_are_exact_regardless_of_sampling(spark, chatter, effort):
    expected = (
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in count_ngrams(chatter).items()
        if count >= 12
    )
    assert sort_rows(
        find_frequent_phrases(table(spark, chatter), MiningSettings(12, **effort))
    ) == sort_rows(expected)


@pytest.mark.parametrize(("sample_share", "passes"), [(0, 5), (1, 1)])
def test_only_negative_border_failures_trigger_extra_passes(
    spark, chatter, caplog, sample_share, passes
):
    with caplog.at_level(logging.INFO, "forecourt.llm.collocations"):
        actual = top_collocations(
            table(spark, chatter),
            60,
            MiningSettings(12, sample_share=sample_share, reach=1),
        )
    assert (
        max(record.args[0] for record in caplog.records if record.args[-1:] == (12,))
        == passes
    )
    assert sort_rows(actual) == compute_reference_ranking(chatter, 12, top=60)


def test_handles_edge_case_rows_overlaps_and_ties(spark):
    rows = [
        (1, None, "en"),
        (2, "", None),
        (3, " .\t, ", "fr"),
        (None, "B a\vb A\fc d;c d", None),
    ]
    rows += [(4, "la " * 2_000_000, "it"), *[(5, "x y", "und")] * 2]
    input_df = with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "1 AS phrase", "1 AS words", "1 AS before"
    )
    actual = sort_rows(top_collocations(input_df, settings=MiningSettings(2)))
    assert [row for row in actual if row[0] != "it"] == compute_reference_ranking(
        rows[:4] + rows[5:], 2, top=2000
    )
    assert {row[2:4] for row in actual if row[0] == "it"} == {
        (("la " * k).strip(), 2_000_001 - k) for k in range(2, 6)
    }
    assert top_collocations(table(spark, [])).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 10**15 + 7
    count = 10**12 + 1
    left = 3 * 10**12 + 5
    right = 7 * 10**12 + 3
    rows = [
        ("en", "", 0, total_words),
        ("en", "p", 1, left),
        ("en", "q", 1, right),
        ("en", "p q", 2, count),
    ]
    phrases = spark.createDataFrame(
        rows, "lang string, phrase string, words int, count long"
    )
    assert sort_rows(score_collocations(phrases)) == [
        (
            "en",
            "p q",
            count,
            left,
            right,
            total_words,
            1000 * count * total_words // (left * right),
        )
    ]
