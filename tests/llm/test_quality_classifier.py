import numpy as np
import pytest

from corkboard.llm.quality_classifier import (
    PageColumns,
    fit_quality_model,
    predict_quality_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    make_prose,
    with_edge_cases,
)

LABEL_SCHEMA = "doc_id long, quality int"
# Every fourth document is low quality (synthetically corrupted prose) and has a dedicated source.
SOURCES = ("farm", "news", "books", None)


def make_corpus(num_docs: int, corrupt_text) -> list[str]:
    texts = [make_prose(doc_id, 60 + doc_id % 90) for doc_id in range(num_docs)]
    return [
        text if doc_id % 4 else corrupt_text(doc_id, text)
        for doc_id, text in enumerate(texts)
    ]


def scores(docs_df, model) -> np.ndarray:
    scored_df = (
        docs_df.select("doc_id", predict_quality_scores(model).alias("scores"))
        .dropna()
        .distinct()
    )
    return np.array([doc_scores for _, doc_scores in sorted(scored_df.collect())])


def test_held_out_accuracy_and_calibration(spark):
    def corrupt_text(doc_id: int, text: str) -> str:
        return [text.upper(), text.replace(" ", " | "), text[:20] * 30][doc_id % 3]

    docs_df = with_edge_cases(
        documents(
            spark,
            [*make_corpus(600, corrupt_text), make_prose(1, 30_000), *EDGE_CASE_TEXTS],
        )
    )
    edge_case_labels = [(1, None), (4, 1), (None, 1), (9999, 0)]
    label_rows = [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)
    ] + edge_case_labels
    model = fit_quality_model(docs_df, spark.createDataFrame(label_rows, LABEL_SCHEMA))
    predictions = scores(docs_df, model)[:, 0]
    true_labels = np.arange(200, 600) % 4 > 0
    assert ((predictions[200:600] >= 0.5) == true_labels).mean() > 0.98
    assert abs(predictions[200:600].mean() - true_labels.mean()) < 0.03
    assert predictions[600] > 0.5 and predictions[601:604].tolist() == [0, 0, 0]
    assert ((predictions >= 0) & (predictions <= 1)).all()
    assert "Exchange" not in get_executed_plan(
        docs_df.select(predict_quality_scores(model))
    )


def test_co_training_with_metadata_lets_content_view_detect_unlabeled_corruption(spark):
    def corrupt_text(doc_id: int, text: str) -> str:
        return text.upper() if doc_id < 400 else text.replace(" ", "<> ")

    docs_df = documents(spark, make_corpus(1000, corrupt_text), SOURCES)
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(400)], LABEL_SCHEMA
    )
    baseline, co_trained = (
        fit_quality_model(docs_df, labels_df, rounds=rounds) for rounds in (0, 3)
    )
    assert min(co_trained.taught) > 0
    assert (scores(docs_df, baseline)[400::4, 1] < 0.5).mean() < 0.1
    assert (scores(docs_df, co_trained)[400::4, :2] < 0.5).mean() > 0.9


@pytest.mark.parametrize(
    "texts, given, expected",
    [([], [], []), (["a b", None], [], [0.5, 0]), (["a b", "c"], [(0, 1)], [0.5, 0.5])],
)
def test_handles_insufficient_training_data(spark, texts, given, expected):
    docs_df = documents(spark, texts)
    model = fit_quality_model(docs_df, spark.createDataFrame(given, LABEL_SCHEMA))
    assert [doc_scores[0] for doc_scores in scores(docs_df, model)] == expected


def test_fits_with_two_labels_and_no_page_columns(spark):
    docs_df = documents(spark, [make_prose(1, 50), "BUY!! " * 50]).select(
        "doc_id", "text"
    )
    labels_df = spark.createDataFrame([(0, 1), (1, 0)], LABEL_SCHEMA)
    assert np.isfinite(
        scores(docs_df, fit_quality_model(docs_df, labels_df, PageColumns((), ())))
    ).all()
