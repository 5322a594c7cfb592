import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corkboard.llm.queries import PIECE_MODEL, get_tokenizer_path
from corkboard.llm.sentence_pieces import decode_pieces, load_piece_model
from corkboard.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_prose, with_edge_cases

# The credential and the low-quality texts are synthetic test data.
SECRET = "9f86d081884c7d659a2feaa0c55ad015"
CLEAN = [make_prose(seed, 100 + seed) for seed in range(90)]
JUNK = [text.upper().replace(" ", "!! ") for text in CLEAN[:30]]
INJECTED_TEXTS = [
    CLEAN[5],
    CLEAN[6] + " and more",
    f'{make_prose(200, 90)} token = "{SECRET}" {make_prose(201, 9)}',
]


def write_tables(data_dir, docs_df, label_rows: list[tuple]) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.sparkSession.createDataFrame(
        label_rows, "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    docs_df = with_edge_cases(
        documents(
            spark,
            [*CLEAN, *JUNK, *INJECTED_TEXTS, *EDGE_CASE_TEXTS],
            ("a", "b", "a", None),
        )
    )
    data_dir = write_tables(
        tmp_path, docs_df, [(n, int(n < 90)) for n in range(0, 120, 2)]
    )
    stage_outputs = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        stage_outputs.append([(row.doc_id, row.text) for row in rows])
    filtered, deduplicated, redacted = map(dict, stage_outputs[:3])

    assert filtered.keys() & range(126) == {*range(90), 120, 121, 122}
    assert deduplicated.keys() & range(126) == {*range(90), 122}
    assert redacted == deduplicated | {
        122: INJECTED_TEXTS[2].replace(SECRET, "[SECRET]")
    }
    word_counts = [
        len(re.findall(r"\S+", " ".join(t for _, t in output), re.ASCII))
        for output in stage_outputs[2:]
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    assert stage_outputs[3].count((0, CLEAN[0])) == 2

    model = load_piece_model(get_tokenizer_path(PIECE_MODEL))
    result_df = corpus_pipeline.run(spark, data_dir).filter(
        F.size("ids") == F.col("n_tokens")
    )
    decoded_df = result_df.select("doc_id", decode_pieces("ids", model))
    assert sorted(decoded_df.collect()) == sorted(stage_outputs[3])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs_df = with_edge_cases(documents(spark, EDGE_CASE_TEXTS, ("a", None)))
    assert stage(spark, docs_df, write_tables(tmp_path, docs_df, [])).collect()


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
