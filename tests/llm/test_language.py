import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.language import Spectrum, fit_language_model
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    sort_rows,
    documents,
    generate_text,
    with_clashing_columns,
)

LANGUAGES = ("de", "en", "fr", "ru")


def make_labelled_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, text string, lang string")


def generate_examples(seed: int, count: int) -> list[tuple[int, str, str]]:
    rng = random.Random(seed)
    return [
        (doc_id, generate_text(rng, rng.randint(5, 150), lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "xx"),
        (1, "123 !?", "yy"),
        (2, "unlabelled words", None),
    ]
    return fit_language_model(
        with_clashing_columns(
            make_labelled_df(spark, generate_examples(1, 120) + invalid_rows)
        ),
        rows_per_language=80,
    )


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == LANGUAGES
    predictions = model.predict(
        make_labelled_df(spark, generate_examples(2, 50))
    ).collect()
    assert all(
        row.lang == row.lang_pred and 0.9 < row.score <= 1 for row in predictions
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text: str) -> set[str]:
        padded = f" {text} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    def compute_kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
        left_sets = list(map(extract_ngrams, left_texts))
        right_sets = list(map(extract_ngrams, right_texts))
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_sets]
                for a in left_sets
            ]
        )

    rows = generate_examples(3, 4)
    spectrum = Spectrum(longest=3, bits=19)
    train_texts = [text for _, text, _ in rows]
    test_texts = [text for _, text, _ in generate_examples(4, 2)]
    model = fit_language_model(
        make_labelled_df(spark, rows), landmarks=16, ridge=0.1, spectrum=spectrum
    )
    features = next(spectrum.presence(pa.array(test_texts)))
    outputs = features @ model.weights / np.sqrt(features.sum(axis=1, keepdims=True))
    dual_coef = np.linalg.solve(
        compute_kernel(train_texts, train_texts) + 0.1 * np.eye(16),
        np.tile(np.eye(4), (4, 1)),
    )
    assert outputs == pytest.approx(
        compute_kernel(test_texts, train_texts) @ dual_coef, abs=0.01
    )


def test_handles_edge_case_rows(spark, model):
    french_with_long_prefix = "- " * 200_000 + generate_text(
        random.Random(5), 100, "fr"
    )
    docs = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, french_with_long_prefix),
        (None, "schungkeit"),
        (None, "schungkeit"),
    ]
    docs = with_clashing_columns(documents(spark, docs))
    predictions = sort_rows(model.predict(docs).select("doc_id", "lang_pred", "score"))
    assert predictions[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert [row[:2] for row in predictions[3:]] == [
        (4, "fr"),
        (None, "de"),
        (None, "de"),
    ]
    assert predictions[4] == predictions[5]
    assert sort_rows(model.accepted(docs).drop("text")) == [
        (4, *CLASHING_COLUMNS),
        (None, *CLASHING_COLUMNS),
        (None, *CLASHING_COLUMNS),
    ]
    assert model.predict(docs.limit(0)).count() == 0


def test_rejects_text_in_unknown_language(spark, model):
    assert (
        model.accepted(
            documents(
                spark, [(1, "这是一段用来测试的中文文字，它不属于任何已知的语言。" * 3)]
            )
        ).count()
        == 0
    )


def test_breaks_ties_by_language_order(spark):
    labelled_df = make_labelled_df(
        spark, [(1, "same text", "nl"), (2, "same text", "af")]
    )
    assert (
        sort_rows(
            fit_language_model(labelled_df)
            .predict(labelled_df)
            .select("lang_pred", "score")
        )
        == [("af", pytest.approx(0.5))] * 2
    )


def test_learns_language_from_single_duplicated_row(spark):
    labelled_df = make_labelled_df(
        spark, [(1, "schungkeit", "de")] * 5000 + [(2, "the thing", "en")]
    )
    predictions_df = fit_language_model(labelled_df, rows_per_language=2).predict(
        labelled_df.distinct()
    )
    assert sort_rows(predictions_df.select("doc_id", "lang_pred")) == [
        (1, "de"),
        (2, "en"),
    ]


def test_model_without_labels_predicts_undetermined_and_accepts_text_with_words(spark):
    unlabelled_df = make_labelled_df(spark, [(1, "some words", None), (2, "42", None)])
    for model in (
        fit_language_model(unlabelled_df),
        fit_language_model(unlabelled_df.limit(0)),
    ):
        assert (
            sort_rows(model.predict(unlabelled_df).select("lang_pred", "score"))
            == [("und", 0.0)] * 2
        )
        assert sort_rows(model.accepted(unlabelled_df)) == [(1, "some words", None)]


def test_learns_and_accepts_many_languages(spark):
    rng = random.Random(6)

    def make_text(language_index: int) -> str:
        alphabet = [chr(0x4E00 + 20 * language_index + offset) for offset in range(20)]
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(60)
        )

    labelled_df = make_labelled_df(
        spark, ((i, make_text(i % 300), f"l{i % 300:03}") for i in range(1800))
    )
    model = fit_language_model(labelled_df.filter("doc_id < 1500"))
    assert len(model.languages) == 300 and model.accepted(labelled_df).count() == 1800
    assert model.predict(labelled_df).filter("lang != lang_pred").isEmpty()
    assert model.accepted(documents(spark, [(1, make_text(400))])).isEmpty()


def test_accepts_bilingual_text_and_monolingual_model_rejects_other_languages(
    spark, model
):
    rng = random.Random(7)
    assert (
        model.accepted(
            documents(
                spark,
                [
                    (
                        1,
                        f"{generate_text(rng, 100, 'de')}\n{generate_text(rng, 100, 'ru')}",
                    )
                ],
            )
        ).count()
        == 1
    )
    english_model = fit_language_model(
        make_labelled_df(
            spark, (row for row in generate_examples(8, 10) if row[2] == "en")
        )
    )
    docs_df = documents(
        spark, [(1, generate_text(rng, 30)), (2, generate_text(rng, 30, "ru"))]
    )
    assert sort_rows(english_model.accepted(docs_df).select("doc_id")) == [(1,)]
