import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm.vocabularies import vocabulary_path
from tests.comparison import write_tables
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    sort_rows,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "The thing that the other thing ends with"


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(11)
    langs = ["en", "de", "fr"] * 10
    texts = [generate_text(rng, 200, lang) for lang in langs]
    rows = [
        (doc_id, f"{text}\n{FOOTER}", lang)
        for doc_id, (text, lang) in enumerate(zip(texts, langs))
    ]
    rejected = [(40, None, "en"), (41, "", "en"), (42, "1234 5678 ?!", None)]
    exact_duplicates = [(50, rows[1][1], "de"), (51, rows[2][1], "fr")]
    near_duplicates = [
        (60, f"{texts[3]} ending", "en"),
        (None, f"opening {texts[3]}", "en"),
    ]
    paragraphs = "\n".join(generate_text(rng, 60) for _ in range(5))
    near_duplicates += [(61, paragraphs, "en"), (62, f"{paragraphs} ending", "en")]
    edge_cases = [
        (70, generate_text(rng, 20_000), None),
        *[(71, generate_text(rng, 50), "fr")] * 2,
    ]
    rows += rejected + exact_duplicates + near_duplicates + edge_cases
    return with_clashing_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    )


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=corpus), output_dir=str(tmp_path)
    )
    filtered_df, line_deduped_df, doc_deduped_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert (
        filtered_df.dtypes
        == line_deduped_df.dtypes
        == doc_deduped_df.dtypes
        == corpus.dtypes
    )
    assert sort_rows(filtered_df) == sort_rows(
        corpus.filter("doc_id IS NULL OR doc_id NOT BETWEEN 40 AND 42")
    )

    assert (
        line_deduped_df.count()
        == filtered_df.count()
        == line_deduped_df.filter("n_chars = length(text)").count()
    )
    assert sort_rows(
        line_deduped_df.filter(f"contains(text, '{FOOTER}')").select("doc_id")
    ) == [(0,)]
    assert sort_rows(line_deduped_df.filter("text = ''").select("doc_id")) == [
        (50,),
        (51,),
    ]

    expected_ids = [*range(30), 61, 70, 71]
    assert sort_rows(doc_deduped_df.select("doc_id", *CLASHING_COLUMNS)) == sort_rows(
        (doc_id, *CLASHING_COLUMNS) for doc_id in expected_ids
    )
    assert sort_rows(packed_df.filter("piece = 0").select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )
    assert sort_rows(
        packed_df.filter("piece > 0").select("doc_id", "length").distinct()
    ) == [(70, 2048)]


def test_packed_sequences_decode_to_retained_texts(spark, corpus, tmp_path):
    folder = write_tables(tmp_path, documents=corpus.filter("doc_id != 70"))
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    decoded = []
    for sequence in corpus_pipeline.run(spark, folder, folder, with_ids=True).collect():
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        decoded += [
            (doc_id, tokenizer.decode(ids[:-1].tolist()))
            for doc_id, ids in zip(sequence.doc_ids, chunks)
        ]
    assert (
        sort_rows(decoded)
        == sort_rows(
            spark.read.parquet(f"{folder}/jaccard_join.parquet").select(
                "doc_id", "text"
            )
        )
        != []
    )


@pytest.mark.parametrize(
    ("stage", "doc_ids"),
    [
        ("language_id", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("jaccard_join", [3, 4]),
        ("packing", [1, 2, 3, 3, *[4] * 49, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, doc_ids
):
    rows = [
        (1, None, None),
        (2, "", "en"),
        *[(3, FOOTER, "en")] * 2,
        (4, " the" * 100_000, None),
        (None, FOOTER, "en"),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    )
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, write_tables(tmp_path, documents=docs)
    )
    assert sort_rows(result.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id in doc_ids
    )
    assert stage == "packing" or result.dtypes == docs.dtypes


def test_pipeline_handles_empty_input(spark, corpus, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=corpus.limit(0))
        ).count()
        == 0
    )
