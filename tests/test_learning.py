"""Test model quality on the holdout set and check for data leakage."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from corkboard.learning.categories import predict_categories
from corkboard.learning.downloads import predict_failures
from corkboard.learning.tag_suggestions import suggest
from corkboard.learning.themes import NO_THEME, discover_themes
from corkboard.queries import models
from corkboard.workspace import materialize
from tests import brute_force, odd_rows
from tests.support import to_multiset, make_df, make_pin, write_data_folder


def held_out(unique_id: str) -> bool:
    return hashlib.md5(unique_id.encode()).hexdigest()[0] in "012"


def label(row: dict) -> str | None:
    return (row["category"] or "").strip(" ").lower() or None


@pytest.fixture(scope="module")
def source(medium_data, tmp_path_factory) -> tuple[str, list[dict]]:
    rows = (
        pq.read_table(f"{medium_data}/pin_source.parquet").to_pylist()
        + odd_rows.source_rows()
    )
    data_dir = write_data_folder(tmp_path_factory.mktemp("source"), pin_source=rows)
    return data_dir, [row for row in rows if row["unique_id"] is not None]


def test_category_prediction_accuracy(spark, source, capsys):
    data_dir, rows = source
    result = models.predict_category(spark, data_dir).collect()
    inference_rows = [
        row for row in rows if held_out(row["unique_id"]) or not label(row)
    ]
    assert to_multiset(row[:3] for row in result) == to_multiset(
        (row["pin_index"], row["unique_id"], label(row)) for row in inference_rows
    )
    train_labels = {label(row) for row in rows if not held_out(row["unique_id"])} - {
        None
    }
    assert {row.predicted for row in result} <= train_labels
    hits = [row.label == row.predicted for row in result if row.label]
    assert sum(hits) / len(hits) >= 0.8
    assert f"accuracy: {sum(hits) / len(hits):.3f}" in capsys.readouterr().out


def test_tag_suggestion_hit_rate(spark, source, capsys):
    data_dir, rows = source
    pin_tags = brute_force.tags_by_pin(rows)
    suggested = defaultdict(list)
    for unique_id, rank, tag in sorted(models.suggest_tags(spark, data_dir).collect()):
        suggested[unique_id].append(tag)
        assert rank == len(suggested[unique_id])
    assert suggested.keys() == {
        pin_id for pin_id, tags in pin_tags.items() if held_out(pin_id) or not tags
    }
    train_tags = set().union(
        *(tags for pin_id, tags in pin_tags.items() if not held_out(pin_id))
    )
    assert all(
        len(tags) == len(train_tags.intersection(tags)) == 3
        for tags in suggested.values()
    )
    hits = [
        not pin_tags[pin_id].isdisjoint(tags)
        for pin_id, tags in suggested.items()
        if pin_tags[pin_id]
    ]
    assert sum(hits) / len(hits) >= 0.45
    assert f"hit rate: {sum(hits) / len(hits):.3f}" in capsys.readouterr().out


def test_download_failure_auc(spark, source, capsys):
    data_dir, rows = source
    result = models.predict_download_failure(spark, data_dir).collect()
    outcomes = (
        (row["pin_index"], row["unique_id"], {0: True, 1: False}.get(row["downloaded"]))
        for row in rows
    )
    inference_rows = [row for row in outcomes if held_out(row[1]) or row[2] is None]
    assert to_multiset(row[:3] for row in result) == to_multiset(inference_rows)
    assert all(0 <= row.risk <= 1 for row in result)
    positive_scores = [row.risk for row in result if row.failed]
    negative_scores = [row.risk for row in result if row.failed is False]
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    auc = u_statistic / (len(positive_scores) * len(negative_scores))
    assert auc >= 0.72
    assert f"curve: {auc:.3f}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("model", "answer", "wrong", "prediction"),
    [
        (predict_categories, "category", "planted", "predicted"),
        (suggest, "tag_list", "planted", "tag"),
        (predict_failures, "downloaded", 0, "risk"),
    ],
    ids=["categories", "tags", "downloads"],
)
def test_holdout_labels_do_not_leak(spark, model, answer, wrong, prediction):
    pins = [
        make_pin(
            unique_id=f"id{n}",
            category=f"subject{n % 3}",
            title=f"word{n % 3} planted",
            tag_list=f"word{n % 3},tag{n % 5}",
            downloaded=int(n % 6 > 0),
        )
        for n in range(120)
    ]
    relabeled_pins = [
        row | {answer: wrong} if held_out(row["unique_id"]) else row for row in pins
    ]
    baseline_df = model(make_df(spark, pins)).select("unique_id", prediction)
    relabeled_df = model(make_df(spark, relabeled_pins)).select("unique_id", prediction)
    assert to_multiset(baseline_df) == to_multiset(relabeled_df) != Counter()


def test_single_class_training_data(spark):
    pins_df = make_df(spark, (make_pin(unique_id=f"id{n}") for n in range(20)))
    assert {row.predicted for row in predict_categories(pins_df).collect()} == {"art"}
    assert all(0 < row.risk < 0.1 for row in predict_failures(pins_df).collect())


def test_recovers_synthetic_themes(spark):
    rng = random.Random(6)
    true_themes = {"food": ["soup", "cake", "salad"], "garden": ["pond", "rose"]}
    pins = [
        make_pin(
            unique_id="mute",
            category=" Food",
            title=None,
            description=None,
            tag_list=None,
        )
    ]
    for category, themes in true_themes.items():
        for n, theme in enumerate(themes * 60):
            words = [f"{theme}{k}" for k in rng.sample(range(8), 4)]
            noise_word = f"{rng.choice(themes)}{rng.randrange(8)}"
            text = " ".join(["the", "and", noise_word, *words])
            pins.append(
                make_pin(unique_id=f"{theme}-{n}", category=category, title=text)
            )
    result = {
        row.unique_id: row for row in discover_themes(make_df(spark, pins)).collect()
    }
    assert result.pop("mute")[1:] == ("food", NO_THEME, 1, None)
    cluster_counts = Counter(
        (pin_id.partition("-")[0], *row[1:]) for pin_id, row in result.items()
    )
    assert len(cluster_counts) == 5
    for (theme, category, _, size, words), pin_count in cluster_counts.items():
        assert theme in true_themes[category] and size == pin_count == 60
        assert sorted(words.split(", ")) == [f"{theme}{k}" for k in range(8)]


def make_pins_with_titles(count: int, words_per_title: int) -> list[dict]:
    rng = random.Random(7)
    titles = (
        " ".join(f"w{k}" for k in rng.sample(range(50), words_per_title))
        for _ in range(count)
    )
    null_fields = {"description": None, "tag_list": None}
    return [
        make_pin(unique_id=f"id{n}", title=title, **null_fields)
        for n, title in enumerate(titles)
    ]


def test_theme_discovery_does_not_materialize_pin_word_pairs(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("corkboard.learning.themes.materialize", materialize_spy)
    assert (
        discover_themes(
            make_df(spark, make_pins_with_titles(1_000, 30)), rounds=1
        ).count()
        == 1_000
    )
    assert max(row_counts) <= 1_000


def test_themes_are_independent_of_block_size(spark):
    long_title_pin = make_pin(
        unique_id="id0", title=" ".join(f"w{k}" for k in range(400))
    )
    pins_df = make_df(spark, [*make_pins_with_titles(200, 4), long_title_pin])
    baseline = to_multiset(discover_themes(pins_df, rounds=2))
    assert len(baseline) == 200 and len({row[2] for row in baseline}) > 1
    assert to_multiset(discover_themes(pins_df, rounds=2, block_words=10)) == baseline


def test_pins_with_text_get_a_theme_with_keywords(spark, source):
    data_dir, rows = source
    result = models.discover_pin_themes(spark, data_dir).collect()
    pins_with_text = set()
    for row in rows:
        texts = (row[name] for name in ("title", "description", "tag_list"))
        valid_texts = (
            text
            for text in texts
            if text and text not in brute_force.PLACEHOLDERS.values()
        )
        if any(character.isalnum() for character in "".join(valid_texts)):
            pins_with_text.add((row["unique_id"], label(row)))
    assert to_multiset(row[:2] for row in result) == to_multiset(
        {(row["unique_id"], label(row)) for row in rows}
    )
    assert pins_with_text <= {
        row[:2] for row in result if row.theme_no != NO_THEME and row.typical_words
    }


def test_category_prediction_handles_high_cardinality_labels(spark):
    pins = (
        make_pin(
            unique_id=f"id{n}", category=f"subject{n % 2_000}", title=f"word{n % 2_000}"
        )
        for n in range(12_000)
    )
    result = predict_categories(make_df(spark, pins)).collect()
    assert sum(row.label == row.predicted for row in result) > 0.95 * len(result)
