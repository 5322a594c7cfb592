"""Queries that run the operators with production settings on a directory of corpus tables.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding). The tokenizer directory
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.embedding_dedup import find_embedding_near_duplicates
from corkboard.llm.jaccard_join import jaccard_join
from corkboard.llm.license_scan import scan_licenses
from corkboard.llm.mixing import MixPlan, mix_sources
from corkboard.llm.quality_classifier import fit_quality_model, predict_quality_scores
from corkboard.llm.repeated_passages import remove_repeated_passages
from corkboard.llm.sentence_pieces import encode_and_verify, load_piece_model
from corkboard.llm.token_encoding import TokenEncoding
from corkboard.llm.token_store import read_token_store, write_token_store
from corkboard.llm.top_k_search import top_k_search
from corkboard.llm.vectors import quantize
from corkboard.workspace import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 2
MIN_QUALITY_SCORE = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with 5:2:1 source weights and at most two epochs."""
    return mix_sources(docs, (5, 2, 1), total_share=1.5, max_epochs=2)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to piece ids and check that they decode to the original text."""
    model = load_piece_model(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = encode_and_verify("text", model).alias("encoded")
    n_tokens = F.size("encoded.ids").cast("long").alias("n_tokens")
    docs = table(spark, data_dir, "documents").select("doc_id", encoded)
    return docs.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the standard mix."""
    allocations = build_standard_mix(
        table(spark, data_dir, "documents")
    ).taken_per_document()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back and return per-document checksums."""
    encoding = TokenEncoding.from_file(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), EOS_ID
    )
    store_path = f"{scratch_folder(spark)}/tokens"
    write_token_store(table(spark, data_dir, "documents"), store_path, encoding)
    tokens_df = read_token_store(spark, store_path, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_join(
        table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.9 and pick one to keep per cluster."""
    return find_embedding_near_duplicates(
        table(spark, data_dir, "embeddings"), threshold=0.9
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th vector, after quantizing to steps of 1/64."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_passages(
        table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence that each document declares or, given a ``path`` column, inherits."""
    docs = table(spark, data_dir, "documents")
    if "path" not in docs.columns:
        docs = docs.withColumn("path", F.lit(None).cast("string"))
    return scan_licenses(docs)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined and per-view quality scores, with a ``keep`` flag."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality_model(docs, table(spark, data_dir, "labels"))
    return docs.select("doc_id", predict_quality_scores(model).alias("scores")).select(
        "doc_id", "scores.*", (F.col("scores.score") >= MIN_QUALITY_SCORE).alias("keep")
    )
