"""Compare queries with production settings against plain Python references on the sample tables."""

import hashlib
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from corkboard.llm import queries
from corkboard.llm.__main__ import parse_arguments
from corkboard.llm.quality_classifier import fit_quality_model, predict_quality_scores
from tests.llm import brute_force


@pytest.fixture(scope="module")
def texts(medium_data) -> list[str]:
    return (
        pq.read_table(f"{medium_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def vectors(medium_data) -> np.ndarray:
    table = pq.read_table(f"{medium_data}/embeddings.parquet").sort_by("vec_id")
    return np.array(table["embedding"].to_pylist())


@pytest.fixture
def run(spark, medium_data):
    return lambda query: sorted(query(spark, medium_data).collect())


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_piece_round_trip(run, texts):
    reference = SentencePieceProcessor(
        model_file=str(queries.get_tokenizer_path(queries.PIECE_MODEL))
    )
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in enumerate(reference.encode(texts))
    ]
    assert run(queries.piece_round_trip) == expected


def test_stored_tokens(run, texts):
    reference = Tokenizer.from_file(
        str(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    )
    token_ids = [
        reference.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(range(len(token_ids)), offsets, map(len, token_ids), checksums)
    assert run(queries.stored_tokens) == list(expected)


def test_similar_documents(run, texts):
    assert run(queries.similar_documents) == brute_force.jaccard_clusters(texts, 3, 90)


def test_deduplicated_passages(run, texts):
    assert run(queries.deduplicated_passages) == [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force.strip_repeated_passages(
            texts, 50
        )
    ]


def test_similar_embeddings(run, vectors):
    actual = [
        (row.component_id, row.n_links) for row in run(queries.similar_embeddings)
    ]
    assert actual == brute_force.cosine_clusters(vectors)


def test_best_matches(run, vectors):
    quantized = np.floor(64 * vectors).astype(np.int64)
    expected = brute_force.top_k_inner_products(
        quantized, range(0, len(quantized), 20), k=20
    )
    assert run(queries.best_matches) == expected


def test_source_mix(run):
    rows = run(queries.source_mix)
    total_words = sum(row.size for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * total_words, rel=1e-4)


def test_license_report(run, texts):
    mentions_license = [
        bool(re.search("[Ll]icense|rights reserved", text)) for text in texts
    ]
    assert [
        row.license is not None for row in run(queries.license_report)
    ] == mentions_license


def test_quality_on_held_out_labels(spark, medium_data):
    docs_df, labels_df = (
        queries.table(spark, medium_data, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    rows = held_out_df.select(
        "quality", predict_quality_scores(model)["score"] >= 0.5
    ).collect()
    assert np.mean([label == prediction for label, prediction in rows]) > 0.97


def test_cli_resolves_query_by_name():
    args = parse_arguments(["similar_documents", "--data-dir", "tables"])
    assert (args.query, args.data_dir) == (queries.similar_documents, "tables")
