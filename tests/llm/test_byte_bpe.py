import random
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.bpe_monoid import Codec
from forecourt.llm.byte_bpe import decode, encode
from forecourt.llm.splitting import SPLIT_PATTERN
from forecourt.llm.vocabularies import read_ranks, vocabulary_path
from tests.llm.corpus import sort_rows, documents, generate_text, with_clashing_columns

FRAGMENTS = [
    *"aaeéßth'sldm01²!=-字😀",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "　",
    "ing",
    "'ll",
    "\0",
]
tricky_text = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@cache
def ranks() -> dict[bytes, int]:
    return read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@cache
def codec(leaf_bytes: int = 12) -> Codec:
    return Codec(ranks(), leaf_bytes=leaf_bytes)


@cache
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


def library_ids(text: str | None) -> bytes:
    return np.array(library().encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        tricky_text | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=1,
    ),
    st.sampled_from([1, 12]),
)
def test_encoding_matches_tiktoken_and_round_trips(texts, leaf_bytes):
    encoded = codec(leaf_bytes).encode_texts(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert codec(leaf_bytes).decode(encoded).to_pylist() == [
        text.encode() for text in texts
    ]


def test_splitting_matches_tiktoken_for_all_unicode_letters_and_digits():
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"{character}'s a{character}" for character in characters]
    encoded = codec().encode_texts(pa.array(texts)).to_pylist()
    assert sum(ids != library_ids(text) for text, ids in zip(texts, encoded)) == 0


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text("aaab=e ", min_size=1, max_size=40).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_join_parts_matches_encoding_of_concatenated_bytes(parts):
    *encoded_parts, expected = (
        codec().encode_runs(pa.array([*parts, b"".join(parts)])).to_pylist()
    )
    assert codec().join_parts(encoded_parts) == expected


@pytest.mark.parametrize("block_bytes", [257, 1 << 16])
def test_documents_round_trip_for_any_block_size(spark, block_bytes):
    rng = random.Random(5)
    long_text = generate_text(rng, 12_000, "de")
    long_word = generate_text(rng, 9000, "ru").replace(" ", "")
    texts = [
        None,
        "",
        "<|endoftext|>",
        long_text,
        f"x {long_word} y",
        "a" * 70_001,
        " " * 3000 + "z",
    ]
    texts.append("\U000323b0's ideograph is a recent one. " * 20)
    rows = [
        *enumerate(texts),
        (3, long_text),
        (3, long_text + "!"),
        (None, long_text),
        (2, "<|endoftext|>"),
    ]
    encoded_df = encode(
        with_clashing_columns(documents(spark, rows)), codec(), block_bytes
    )
    expected = [
        (doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert sort_rows(decode(encoded_df, codec())) == sort_rows(expected)


def test_handles_empty_table_and_null_ids(spark):
    assert decode(encode(documents(spark, []), codec()), codec()).count() == 0
    assert sort_rows(
        decode(spark.createDataFrame([(None,)], "ids binary"), codec())
    ) == [(None, b"")]


def test_rejects_unknown_ids_and_unreachable_tokens():
    with pytest.raises(ValueError, match="no token"):
        codec().decode(pa.array([np.array([60_000], "<u4").tobytes()]))
    with pytest.raises(ValueError, match="Not a BPE"):
        Codec({**{bytes([byte]): byte for byte in range(256)}, b"abc": 256})
