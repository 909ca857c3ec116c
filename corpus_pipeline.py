"""Process raw documents into packed training sequences in four stages.

Each stage takes `(spark, docs, sf_dir)` and consumes the full output of the previous stage. All stages
except the last preserve the schema of `documents`.

In every stage, texts are never truncated, empty input produces empty output, and all columns are
nullable. Extra columns, regardless of name, pass through the first three stages and are ignored by
the last. Each stage documents how it handles null and empty texts, ties and duplicate rows.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.jaccard_join import drop_near_duplicates, jaccard_join
from forecourt.llm.language import fit_language_model
from forecourt.llm.line_dedup import dedup_lines
from forecourt.llm.queries import packing_manifest, training_sequences
from forecourt.session import build_session
from forecourt.workspace import materialize_table, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop documents that match no known language.

    Null texts and texts with no letters are also dropped. A missing or incorrect `lang` is left unchanged
    and does not cause a row to be dropped. If there are no labels, every document containing a letter is
    kept. Documents that are ambiguous between two languages are kept, and duplicate rows get the same result.
    """
    return fit_language_model(docs).accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`.

    All rows are kept, even if the text is null, empty or becomes empty. Rows with the same id are treated
    as one document, and null ids sort last.
    """
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each group of exact or near duplicates.

    Line deduplication removes much of the overlap that identifies a duplicate, so documents are compared
    twice: on the original text in `documents` and on the current text. Texts that are null, empty or have
    become empty are dropped. Duplicate rows are reduced to one. Rows with a null id sort last and are
    compared only on their current text.
    """
    source_docs = _read_documents(spark, sf_dir).filter("doc_id IS NOT NULL")
    # Dropped ids are usually far fewer than retained ids. If they can be broadcast, the anti join shuffles no text.
    dropped_ids = materialize(
        source_docs.select("doc_id").join(docs.select("doc_id"), "doc_id", "left_anti")
    )
    retained_source_docs = source_docs.join(dropped_ids, "doc_id", "left_anti")
    duplicate_ids = materialize(
        jaccard_join(retained_source_docs).filter("doc_id != class_id").select("doc_id")
    )
    non_blank_docs = docs.filter(F.col("text").rlike(r"\S"))
    return drop_near_duplicates(
        non_blank_docs.join(duplicate_ids, "doc_id", "left_anti").select(
            non_blank_docs["*"]
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per chunk with a checksum of its token ids.

    A null or empty text counts as one token. All rows are packed, including duplicates and rows with a
    null id. Chunks of equal length are ordered deterministically.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Run the pipeline on the `documents` table and return the output of the last stage.

    Each stage's output is written to `<stage>.parquet` in `output_dir` (default: the session's shared
    scratch directory) and read back by the next stage. If `with_ids` is set, the last stage also shuffles
    the token ids and writes the full sequences to `sequences.parquet`.
    """
    docs = _read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1] if with_ids else STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name, output_dir)
    return (
        materialize_table(training_sequences(docs), "sequences", output_dir)
        if with_ids
        else docs
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output_dir", help="folder for each stage's result")
    parser.add_argument(
        "--with-ids",
        action="store_true",
        help="write the sequences' token ids, ready for training",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    options = parser.parse_args(argv)
    run(
        build_session(options.master),
        options.data_dir,
        options.output_dir,
        options.with_ids,
    )


if __name__ == "__main__":
    main()
