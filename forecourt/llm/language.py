"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, EMNLP 2014): the
number of character n-grams, up to a maximum length, shared by two texts, normalised so that
self-similarity is 1. N-grams are hashed into a fixed-size bit vector per text, so each kernel block
is a matrix product. The Nystroem approximation restricts the one-vs-rest regressions to a few
landmark texts, making model size independent of corpus size.

Edge cases: texts that are null or contain no letters are predicted as `und` with score 0. They are
excluded from training, as are rows with a null `lang`. A model fitted on no data always predicts `und`.
Texts are never truncated. Ties go to the language that sorts first. Duplicate rows get the same
prediction, ids may be null, and empty input produces empty output. Other columns pass through;
existing `lang_pred` and `score` columns are overwritten.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.batches import matrix_to_binary, binary_to_matrix
from forecourt.llm.frames import lane, repartition_if_small, text_or_empty
from forecourt.workspace import materialize

UNDETERMINED = "und"
_TEXTS_PER_MATMUL = 64
_TRAINING_TASKS = 8
_SAMPLING_BUCKETS = 1 << 30
# Inverse softmax temperature for the regression outputs (near 1 for the true language, near 0 for the rest).
_SOFTMAX_SCALE = 10.0
# Number of top-scoring languages in the softmax, so scores are not diluted as more languages are added.
_LANDMARK_OVERSAMPLING = 4
_MIN_LANDMARKS_PER_LANGUAGE = 4


@dataclass(frozen=True)
class Spectrum:
    """Kernel features: character n-grams of length 1 to `longest`, hashed to `bits` bits."""

    longest: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield binary n-gram presence matrices in small batches, with one row per text."""
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            chunk = texts[start : start + _TEXTS_PER_MATMUL].to_pylist()
            features = np.zeros((len(chunk), 1 << self.bits), np.uint8)
            for row, text in zip(features, chunk):
                code_points = np.frombuffer(
                    f" {text.lower()} ".encode("utf-32-le"), "<u4"
                )
                hashes = np.zeros(len(code_points) + 1, np.uint32)
                for offset in range(self.longest):
                    hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(
                        0x9E3779B1
                    )
                    row[(hashes >> (32 - self.bits)).astype(np.intp)] = 1
            yield features


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language classifier.

    `weights` is the product of the landmark features and their dual coefficients, with one column per
    language. Precomputing it gives the same scores as evaluating the kernel against every landmark.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    spectrum: Spectrum

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred` and its confidence `score` (0 to 1), using only the `text` column."""
        scored = repartition_if_small(documents).select(
            F.struct("*").alias("row"), self._verdict().alias("verdict")
        )
        row = (
            F.col("row")
            .withField("lang_pred", F.col("verdict.lang"))
            .withField("score", F.col("verdict.score"))
        )
        return scored.select(row.alias("row")).select("row.*")

    def accepted(self, documents: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Filter to documents in a known language. The default `min_score` also accepts a mix of two.

        If the model has no languages, keep every document that contains a letter.
        """
        if not self.languages:
            return documents.filter(_has_letter())
        candidates = repartition_if_small(documents.filter(_has_letter()))
        scored = candidates.select(
            F.struct("*").alias("row"), self._verdict().alias("verdict")
        )
        return scored.filter(F.col("verdict.support") >= min_score).select("row.*")

    def _verdict(self) -> Column:
        """Build the prediction struct of `lang`, `score` and `support`.

        `support` is `score` with the top-k softmax padded with zero logits if the model has fewer than k languages.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"),
            F.lit(0.0).alias("score"),
            F.lit(0.0).alias("support"),
        )
        if not self.languages:
            return undetermined

        @F.arrow_udf("lang string, score double, support double")
        def classify(texts: pa.Array) -> pa.Array:
            logit_chunks = [
                _normalise_rows(features) @ self.weights
                for features in self.spectrum.presence(texts)
            ]
            logits = np.concatenate(logit_chunks).astype(np.float64)
            top_logits = np.sort(logits, axis=1)[:, -_LANDMARK_OVERSAMPLING:]
            exp_sum = np.exp(_SOFTMAX_SCALE * (top_logits - top_logits[:, -1:])).sum(
                axis=1
            )
            padding_sum = (_LANDMARK_OVERSAMPLING - top_logits.shape[1]) * np.exp(
                -_SOFTMAX_SCALE * top_logits[:, -1]
            )
            predictions = pa.array(self.languages).take(logits.argmax(axis=1))
            return pa.StructArray.from_arrays(
                [predictions, 1 / exp_sum, 1 / (exp_sum + padding_sum)],
                ["lang", "score", "support"],
            )

        # Mark the UDF nondeterministic so a score filter neither re-evaluates it nor pushes it below the repartition.
        return F.when(
            _has_letter(), classify.asNondeterministic()(text_or_empty())
        ).otherwise(undetermined)


def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = 4000,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: Spectrum = Spectrum(),
) -> LanguageModel:
    """Fit a classifier that predicts `lang` from `text`.

    Each language contributes a deterministic sample of about `rows_per_language` distinct rows (or all its
    rows, if fewer) and an equal share of the `landmarks`, with a minimum of four. Beyond 64 languages, memory
    therefore grows with the language count: a task needs about 200 MB for 300 languages.
    """
    sample_key = (lane(_SAMPLING_BUCKETS, "doc_id", "text") / _SAMPLING_BUCKETS).alias(
        "lot"
    )
    labelled = labelled.select("text", F.col("lang").cast("string"), sample_key).filter(
        F.isnotnull("lang") & _has_letter()
    )
    row_counts = dict(
        sorted(labelled.groupBy("lang").agg(F.approx_count_distinct("lot")).collect())
    )
    if not row_counts:
        return LanguageModel(
            (), np.zeros((1 << spectrum.bits, 0), np.float32), spectrum
        )

    languages = tuple(row_counts)
    label = F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
    # Approximate rank of the row within its language, ordered by sample key.
    approx_rank = F.col("lot") * F.get(F.lit(list(row_counts.values())), "label")
    sample = (
        labelled.withColumn("label", label)
        .withColumn("turn", approx_rank)
        .filter(F.col("turn") < rows_per_language)
    )
    examples = materialize(
        _pack_features(sample.repartition(_TRAINING_TASKS), spectrum)
    )

    landmark_bits = _choose_landmarks(
        examples, max(landmarks // len(languages), _MIN_LANDMARKS_PER_LANGUAGE)
    )
    gram, moments = _normal_equations(examples, landmark_bits, len(languages))
    features = _normalise_rows(np.unpackbits(landmark_bits, axis=1))
    dual_coef = np.linalg.lstsq(
        gram + ridge * (features @ features.T), moments, rcond=1e-12
    )[0]
    return LanguageModel(languages, features.T @ dual_coef.astype(np.float32), spectrum)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _normalise_rows(features: np.ndarray) -> np.ndarray:
    """L2-normalise binary feature rows. No row is all zeros, since every text is padded with spaces."""
    nonzero_counts = np.array([np.count_nonzero(row) for row in features], np.float32)
    return features * (1 / np.sqrt(nonzero_counts))[:, None]


def _pack_features(sample: DataFrame, spectrum: Spectrum) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.concatenate(
                [
                    np.packbits(features, axis=1)
                    for features in spectrum.presence(batch["text"])
                ]
            )
            yield batch.drop_columns("text").append_column(
                "bits", matrix_to_binary(bits)
            )

    texts = sample.select("label", "turn", text_or_empty().alias("text"))
    return texts.mapInArrow(pack_batches, "label int, turn double, bits binary")


def _choose_landmarks(examples: DataFrame, landmarks_per_language: int) -> np.ndarray:
    """Select the first examples per language, prefiltering on approximate rank (`turn`) to keep the window small."""
    candidates = examples.filter(
        F.col("turn") < 1.5 * landmarks_per_language + 30
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("turn", "bits"))
    selected = candidates.withColumn("draw", rank).filter(
        F.col("draw") <= landmarks_per_language
    )
    return binary_to_matrix(
        pa.array(sorted({bytes(row.bits) for row in selected.collect()})), np.uint8
    )


def _normal_equations(
    examples: DataFrame, landmark_bits: np.ndarray, num_labels: int
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the example-landmark kernel matrix and Y holds the one-vs-rest targets."""
    shape = (len(landmark_bits), len(landmark_bits) + num_labels)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmarks = _normalise_rows(np.unpackbits(landmark_bits, axis=1))
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_MATMUL):
                chunk = batch.slice(start, _TEXTS_PER_MATMUL)
                features = _normalise_rows(
                    np.unpackbits(binary_to_matrix(chunk["bits"], np.uint8), axis=1)
                )
                kernel = (features @ landmarks.T).astype(np.float64)
                sums += kernel.T @ np.hstack(
                    [kernel, np.eye(num_labels)[chunk["label"].to_numpy()]]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        examples.coalesce(_TRAINING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    return np.hsplit(
        sum(np.frombuffer(row.sums) for row in partial_sums).reshape(shape), [shape[0]]
    )
