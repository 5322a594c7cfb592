import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corkboard.functions import python_cleaners
from corkboard.functions.text import split_tags
from corkboard.operators.cleaning import CleaningRules, clean
from corkboard.operators.custom_cleaning import apply_batch_cleaner, apply_value_cleaner
from corkboard.sources import dataset
from tests import brute_force
from tests.odd_rows import COUNTS, TEXTS
from tests.support import to_multiset, make_df, make_pin


def test_parses_follower_counts(spark):
    pins_df = make_df(
        spark, (make_pin(title=text, follower_count=text) for text in COUNTS)
    )
    assert dict(clean(pins_df).select("title", "follower_count").collect()) == COUNTS


@given(texts=st.lists(st.text("0129 +-.kKM\n", max_size=5), min_size=150, max_size=300))
def test_native_and_batch_count_cleaners_match_reference(spark, texts):
    pins_df = make_df(
        spark, (make_pin(title=text, follower_count=text) for text in texts)
    )
    expected = {text: brute_force.parse_follower_count(text) for text in texts}
    batch_cleaned_df = apply_batch_cleaner(
        pins_df, "follower_count", python_cleaners.parse_count_batch, "int"
    )
    assert dict(clean(pins_df).select("title", "follower_count").collect()) == expected
    assert (
        dict(batch_cleaned_df.select("title", "follower_count").collect()) == expected
    )


def test_cleaning_preserves_all_rows_and_columns(spark, odd_data):
    pins_df = dataset.source_pins(spark, odd_data)
    assert to_multiset(clean(pins_df)) == to_multiset(
        brute_force.clean(row.asDict()) for row in pins_df.collect()
    )


def test_split_tags_matches_reference(spark):
    tag_lists = [
        *TEXTS,
        " DIY, diy ,,Déco\xa0,a b",
        "ΟΔΟΣ,İ",
        None,
        brute_force.NO_TAGS,
    ]
    pins_df = make_df(spark, (make_pin(tag_list=text) for text in tag_lists))
    for text, tags in pins_df.select(
        "tag_list", split_tags(F.col("tag_list"))
    ).collect():
        assert sorted(tags) == sorted(brute_force.parse_tags(text))


def test_custom_rules_replace_defaults_and_compose(spark):
    rules = CleaningRules(
        placeholders={"follower_count": ["0"]},
        removals={"follower_count": " fans"},
        count_suffixes={"follower_count": {"n": 10, "bn": 10**9, ".": 2}},
    )
    counts = {
        "0": None,
        "3n fans": 30,
        "2bn": 2 * 10**9,
        "4.": 8,
        "4x": None,
        "1k": None,
    }
    pins_df = make_df(
        spark, (make_pin(title=text, follower_count=text) for text in counts)
    )
    result_df = clean(pins_df, rules)
    assert dict(result_df.select("title", "follower_count").collect()) == counts
    assert to_multiset(result_df.drop("follower_count")) == to_multiset(
        pins_df.drop("follower_count")
    )


def test_invalid_rules_are_rejected(spark):
    with pytest.raises(TypeError):
        CleaningRules(placeholders={"title": "not a list"})
    with pytest.raises(ValueError, match="titel"):
        clean(make_df(spark, [make_pin()]), CleaningRules(removals={"titel": "x"}))


@pytest.mark.parametrize(
    ("text", "count"),
    [
        ("1.5k", 1_500),
        ("5 K", 5_000),
        ("1,300", 1_300),
        ("1.9", 1),
        ("1.005k", 1_005),
        ("0.9999999999999999999999999999999b", 999_999_999),
        ("9223372036.854775807B", 2**63 - 1),
        ("9223372036.854775808B", None),
        pytest.param("9" * 5_000, None, id="huge"),
        *((text, None) for text in ("-5k", "k", "", "1.", ".5", "5k\n", "5\u212a")),
    ],
)
def test_lenient_count_parsing(text, count):
    assert python_cleaners.read_count_leniently(text) == count


def test_value_cleaner_skips_nulls_and_preserves_bigint_precision(spark):
    pins_df = make_df(spark, [make_pin(title="a"), make_pin(title=None)]).coalesce(1)
    result_df = apply_value_cleaner(
        pins_df, "title", lambda text: 2**62 + len(text), "bigint"
    )
    assert to_multiset(result_df.select("title")) == to_multiset(
        [(2**62 + 1,), (None,)]
    )


@pytest.mark.parametrize("batch_size", ["1", "1000"])
def test_batch_cleaners_are_independent_of_arrow_batch_size(
    spark, configure, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    flags = (1, 0, 2, None)
    pins_df = make_df(
        spark, (make_pin(follower_count=c, downloaded=f) for c in COUNTS for f in flags)
    )
    result_df = apply_batch_cleaner(
        pins_df, "follower_count", python_cleaners.parse_count_batch, "int"
    )
    result_df = apply_batch_cleaner(
        result_df, "downloaded", python_cleaners.parse_flag_batch, "boolean"
    )
    columns = ["follower_count", "downloaded"]
    assert (
        result_df.select(*columns).collect()
        == clean(pins_df).select(*columns).collect()
    )


def test_batch_cleaner_preserves_bigint_precision_with_nulls(spark):
    def decrement(values: pd.Series) -> pd.Series:
        return values - 1

    pins_df = make_df(
        spark, [make_pin(index=2**62 + 2), make_pin(index=None)]
    ).coalesce(1)
    result_df = apply_batch_cleaner(
        pins_df, "index", decrement, "bigint", output="before"
    )
    assert to_multiset(result_df.select("before")) == to_multiset(
        [(2**62 + 1,), (None,)]
    )
