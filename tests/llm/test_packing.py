import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.bpe_monoid import Codec
from forecourt.llm.pack_plan import count_sequences, fit_patterns, plan_slots
from forecourt.llm.packing import split_into_pieces, pack_documents, place_pieces
from forecourt.llm.vocabularies import read_tokenizer_ranks, vocabulary_path
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    sort_rows,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def codec() -> Codec:
    return Codec(read_tokenizer_ranks(vocabulary_path("byte_bpe_50k.json")))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_placements(placements: list[tuple[int, int, int]], capacity: int) -> int:
    """Assert that (sequence, offset, length) triples have no gaps, overlaps or overflow; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert all(size <= capacity for size in sequence_lengths.values()) and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=24))
def test_plan_places_each_piece_exactly_once(counts):
    placements = [
        (
            slot.first_sequence + sequence,
            slot.offset + position * slot.length,
            slot.length,
        )
        for slot in plan_slots(np.array([0, *counts]))
        for sequence in range(slot.sequences)
        for position in range(slot.side_by_side)
    ]
    assert Counter(length for *_, length in placements) == +Counter(
        dict(enumerate(counts, start=1))
    )
    check_placements(placements, len(counts))


def compute_min_sequences(lengths: list[int], capacity: int) -> int:
    """Solve bin packing exactly with a bitmask DP that minimises (sequence count, last sequence's fill) per subset."""
    best = {0: (1, 0)}
    for subset in range(1, 1 << len(lengths)):
        states = (
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(lengths)
            if subset >> item & 1
        )
        best[subset] = min(
            (n, fill + size) if fill + size <= capacity else (n + 1, size)
            for n, fill, size in states
        )
    return best[max(best)][0]


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    rng = random.Random(12)
    samples = [rng.choices(range(1, 15), k=10) for _ in range(100)]
    planned_counts = (
        count_sequences(plan_slots(np.bincount(lengths, minlength=21)))
        for lengths in samples
    )
    excess = Counter(
        count - compute_min_sequences(lengths, 20)
        for count, lengths in zip(planned_counts, samples)
    )
    assert excess.keys() <= {0, 1} and excess[0] >= 95


def test_fit_patterns_finds_exact_packing_missed_by_best_fit():
    histogram = np.zeros(11, int)
    histogram[[3, 4]] = 2000, 1000
    patterns, repeats = fit_patterns(histogram)
    assert patterns.tolist() == [[4, 3, 3]] and repeats == pytest.approx([1000])
    assert count_sequences(plan_slots(histogram)) == 1000


@pytest.mark.parametrize("scale", [1, 10**6])
def test_padding_overhead_is_negligible_for_realistic_lengths(scale):
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    slots = plan_slots(np.bincount(lengths, minlength=2049) * scale)
    assert count_sequences(slots) < 1.001 * lengths.sum() * scale / 2048


def test_pieces_match_reference_token_ids_and_only_first_piece_is_partial(
    spark, codec, library_ids
):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        "<|endoftext|> it's  \xa0 x\n\n",
        generate_text(rng, 30_000, "fr"),
        "字" * 500,
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, "twice"), (9, "twice")]
    expected = []
    for doc_id, text in rows:
        ids = library_ids(text)
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            start = max(end - 64, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    assert sort_rows(
        split_into_pieces(
            with_clashing_columns(documents(spark, rows)), codec, capacity=64
        )
    ) == sort_rows(expected)


def test_placement_is_contiguous_and_deterministic_with_skew_and_duplicate_rows(
    spark, nothing_is_small
):
    rng = random.Random(3)
    rows = [(doc_id, rng.randint(1, 100)) for doc_id in range(2000)] + [
        (None, 7)
    ] * 1000
    pieces_df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, length long")
    )
    placements = sort_rows(place_pieces(pieces_df, capacity=100))
    assert [row[:-2] for row in placements] == sort_rows(pieces_df) and placements[0][
        2:-2
    ] == tuple(CLASHING_COLUMNS)
    sequence_count = check_placements([(*row[-2:], row[1]) for row in placements], 100)
    assert sequence_count <= 1.01 * sum(length for _, length in rows) / 100
    assert sort_rows(place_pieces(pieces_df.repartition(5), capacity=100)) == placements


def test_packed_sequences_preserve_document_token_ids(spark, codec, library_ids):
    rng = random.Random(4)
    texts = {doc_id: generate_text(rng, rng.randint(0, 15)) for doc_id in range(60)}
    token_ids_by_doc = {}
    for sequence in pack_documents(
        documents(spark, texts.items()), codec, capacity=128
    ).collect():
        pieces = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        token_ids_by_doc.update(
            zip(sequence.doc_ids, (piece.tolist() for piece in pieces))
        )
    assert token_ids_by_doc == {
        doc_id: library_ids(text) for doc_id, text in texts.items()
    }


def test_empty_input_returns_no_sequences(spark, codec):
    assert pack_documents(documents(spark, []), codec).count() == 0


def test_rejects_invalid_lengths_and_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        place_pieces(
            spark.createDataFrame([(0,), (None,), (11,), (10,)], "length long"),
            capacity=10,
        )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_ranks(vocabulary_path("word_bpe_49k.json"))
