"""Queries that run each corpus operator on a full table in a data directory, using production settings.

`tokenizer_dir` is the directory of vocabulary files. It defaults to the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import byte_bpe
from forecourt.llm.bpe_monoid import ID_BYTES, Codec
from forecourt.llm.collocations import top_collocations
from forecourt.llm.embedding_dedup import find_near_duplicates
from forecourt.llm.frames import is_finite
from forecourt.llm.html_text import extract_text
from forecourt.llm.jaccard_join import jaccard_join
from forecourt.llm.language import fit_language_model
from forecourt.llm.licences import scan_licences
from forecourt.llm.line_dedup import dedup_lines
from forecourt.llm.packing import split_into_pieces, pack_documents, place_pieces
from forecourt.llm.sharding import assign_shards
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.top_k import top_inner_products
from forecourt.llm.vocabularies import (
    read_ranks,
    read_tokenizer_ranks,
    read_unigram_scores,
    vocabulary_path,
)

FOLDS = 5
QUERY_EVERY = 50
QUANTISATION_STEPS = 256


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that appear in an earlier document, and hash its deduplicated text."""
    deduplicated = dedup_lines(_read_texts(spark, data_dir), with_counts=True)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    return packing_manifest(_read_texts(spark, data_dir), tokenizer_dir)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each piece of `documents`, with its token ids replaced by a checksum."""
    pieces = split_into_pieces(documents, _training_codec(tokenizer_dir))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the token ids of `documents` into sequences of up to 2,048 tokens."""
    return pack_documents(documents, _training_codec(tokenizer_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (fold == 0).alias("held_out")
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, the most restrictive one and the evidence, as plain strings."""
    scanned = scan_licences(_read_texts(spark, data_dir))
    return scanned.withColumns(
        {name: F.array_join(name, " ") for name in ("licences", "sentence_ids")}
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product after quantisation."""
    quantised = F.transform(
        "embedding",
        lambda x: F.when(is_finite(x), F.floor(QUANTISATION_STEPS * x.cast("double"))),
    )
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("embedding")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's near-duplicate links and component within its label, at cosine similarity 0.93."""
    return find_near_duplicates(_read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate links and cluster, at Jaccard similarity 0.8 over five-word shingles."""
    return jaccard_join(_read_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return extract_text(
        _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    codec = Codec(
        read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    )
    return byte_bpe.decode(
        byte_bpe.encode(_read_texts(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens using a 32,000-piece vocabulary."""
    scores = read_unigram_scores(vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
    return count_tokens(_read_texts(spark, data_dir), scores).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts."""
    return assign_shards(_read_texts(spark, data_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return top_collocations(_read_table(spark, data_dir, "documents"))


def _training_codec(tokenizer_dir: str | None) -> Codec:
    return Codec(
        read_tokenizer_ranks(vocabulary_path("byte_bpe_50k.json", tokenizer_dir)),
        leaf_bytes=32,
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")
