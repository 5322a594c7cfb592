"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and tokenize.

Each stage takes (spark, docs, sf_dir) and returns the next stage's ``docs``. All but the last
preserve the ``documents`` schema. ``sf_dir`` contains the ``documents`` and ``labels`` tables.
See each operator's docstring for edge-case handling. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.llm.jaccard_join import drop_near_duplicates
from corkboard.llm.mixing import apply_mix
from corkboard.llm.quality_classifier import fit_quality_model, predict_quality_scores
from corkboard.llm.queries import (
    MIN_QUALITY_SCORE,
    PIECE_MODEL,
    build_standard_mix,
    table,
    get_tokenizer_path,
)
from corkboard.llm.secret_scan import redact_secrets, tagger_for
from corkboard.llm.sentence_pieces import encode_pieces, load_piece_model
from corkboard.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects or that have null text or no words."""
    model = fit_quality_model(docs, table(spark, sf_dir, "labels"))
    return docs.filter(predict_quality_scores(model)["score"] >= MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders. No rows are dropped, and null text stays null."""
    return _update_char_counts(
        docs.withColumn("text", redact_secrets("text", tagger_for(docs)))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixture weights, keeping only the sampled words.

    A document sampled in two epochs appears twice with the same ID. Documents with no words are
    dropped.
    """
    return _update_char_counts(apply_mix(docs, build_standard_mix(docs)))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row to (doc_id, lang, source, ids, n_tokens). Null or empty text has no IDs."""
    token_ids = encode_pieces("text", load_piece_model(get_tokenizer_path(PIECE_MODEL)))
    encoded = docs.select("doc_id", "lang", "source", token_ids.alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` where both are non-null."""
    length = F.when(
        F.col("n_chars").isNotNull(), F.coalesce(F.length("text"), "n_chars")
    )
    return docs.withColumn("n_chars", length.cast("long"))
