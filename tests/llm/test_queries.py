import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.splitting import SPLIT_PATTERN
from forecourt.llm.vocabularies import read_ranks, vocabulary_path
from forecourt.statements import load_sql
from tests.comparison import assert_same_rows, run_sql, write_tables
from tests.llm.corpus import sort_rows

QUERIES_WITH_SQL = [
    "line_dedup",
    "nearest_vectors",
    "embedding_duplicates",
    "similar_documents",
    "collocations",
]


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, data_dir), run_sql(data_dir, load_sql(name))
    )


def test_language_id_classifies_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = dict(df.select("doc_id", "lang").collect())
    predictions = sort_rows(queries.language_id(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)

    relabelled_df = df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 5 = 0, 'zz', lang) AS lang"
    )
    relabelled_predictions = sort_rows(
        queries.language_id(spark, write_tables(tmp_path, documents=relabelled_df))
    )
    assert [row[:3] for row in relabelled_predictions] == [
        row[:3] for row in predictions
    ]


def test_bpe_round_trip_digests_match_source_texts(spark, small_dir, texts):
    digests = dict(
        queries.bpe_round_trip(spark, small_dir)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_token_counts_and_digests_match_reference_tokenizers(spark, small_dir, texts):
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row in queries.bpe_round_trip(spark, small_dir).collect():
        ids = np.array(encoding.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )

    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for row in queries.sequence_packing(spark, small_dir).collect():
        ids = np.array(
            [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])


def test_licence_scan_flags_exactly_the_documents_that_mention_a_licence(
    spark, data_dir
):
    expected_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "text RLIKE '(?i)licens|rights reserved'"
    )
    result_df = queries.licence_scan(spark, data_dir).filter(
        "category NOT IN ('none', 'unknown')"
    )
    assert (
        sort_rows(result_df.select("doc_id"))
        == sort_rows(expected_df.select("doc_id"))
        != []
    )


def test_queries_cover_all_documents_and_pages(spark, small_dir, texts):
    assert {
        row.doc_id for row in queries.sequence_packing(spark, small_dir).collect()
    } == texts.keys()
    token_counts_df = queries.token_counts(spark, small_dir).filter("n_tokens > 0")
    assert {row.doc_id for row in token_counts_df.collect()} == texts.keys()
    clean_pages_df = queries.page_texts(spark, small_dir).filter(
        "text != '' AND NOT text RLIKE '<p>|track[(]|&copy;'"
    )
    assert (
        clean_pages_df.count()
        == spark.read.parquet(f"{small_dir}/pages.parquet").count()
    )
