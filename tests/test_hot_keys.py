"""Check that all rows of a hot key are isolated and that reports are correct on skewed data."""

import itertools
from collections import Counter

import pytest

from corkboard.operators.hot_keys import HOT_KEY_THRESHOLD, split_hot_keys
from corkboard.queries import audience, tags
from tests.brute_force import NO_TAGS
from tests.support import (
    assert_equals_sql,
    to_multiset,
    make_df,
    make_pin,
    make_source_row,
    write_data_folder,
)


@pytest.mark.parametrize("about_rows", [0, 2_000, 10**12])
def test_split_is_disjoint_by_key_and_isolates_keys_above_threshold(spark, about_rows):
    ids = [
        *["viral", None] * (HOT_KEY_THRESHOLD + 1),
        *(f"pin-{n // 2}" for n in range(1_500)),
    ]
    pins_df = make_df(spark, (make_pin(unique_id=pin_id) for pin_id in ids))
    normal_df, hot_df = split_hot_keys(pins_df, "unique_id", about_rows)
    assert to_multiset(normal_df) + to_multiset(hot_df) == to_multiset(pins_df)
    normal_ids, hot_ids = (
        {row.unique_id for row in df.collect()} for df in (normal_df, hot_df)
    )
    assert {"viral", None} <= hot_ids and not normal_ids & hot_ids
    assert about_rows == 0 or len(hot_ids) < 100


@pytest.mark.parametrize("size", [0, HOT_KEY_THRESHOLD])
def test_hot_split_is_empty_when_no_key_exceeds_threshold(spark, size):
    pins_df = make_df(spark, [make_pin()] * size)
    normal_df, hot_df = split_hot_keys(pins_df, "unique_id", size)
    assert (to_multiset(normal_df), to_multiset(hot_df)) == (
        to_multiset(pins_df),
        Counter(),
    )


@pytest.fixture(
    scope="module", params=[1, HOT_KEY_THRESHOLD], ids=["ordinary", "with_a_hot_pin"]
)
def conflicting_pins(request, tmp_path_factory) -> str:
    """Write synthetic pins with duplicates, nulls and conflicting category, media type and tags."""
    placeholder_halves = [NO_TAGS[:7], NO_TAGS[8:]]
    tag_lists = ["diy,home", " DIY ,diy,,new", "", None, NO_TAGS, *placeholder_halves]
    variants = [
        {"category": category, "is_image_or_video": media, "tag_list": tag_list}
        for category, media, tag_list in itertools.product(
            ["art", "Art", "", None], ["image", "video", None], tag_lists
        )
    ]
    ids_with_all_variants = ["a", "a", "", None, *["viral"] * request.param]
    rows = [
        *(
            make_source_row(unique_id=pin_id, **variant)
            for pin_id in ids_with_all_variants
            for variant in variants
        ),
        *(
            make_source_row(unique_id=f"single-{n}", **variant)
            for n, variant in enumerate(variants)
        ),
        *(
            make_source_row(unique_id=f"mixed-{n % 25}", **variant)
            for n, variant in enumerate(variants)
        ),
        make_source_row(unique_id=None, category="unnamed"),
        make_source_row(
            unique_id="bare", category="untagged", tag_list=None, downloaded=0
        ),
    ]
    return write_data_folder(tmp_path_factory.mktemp("conflicting"), pin_source=rows)


def test_top_tags_count_distinct_pins_per_category_and_tag(spark, conflicting_pins):
    result_df = tags.top_tags_per_category(spark, conflicting_pins)
    assert_equals_sql(result_df, tags.TOP_TAGS_PER_CATEGORY_SQL, conflicting_pins)


def test_summary_counts_distinct_pins_at_each_grain(spark, conflicting_pins):
    result_df = audience.category_media_summary(spark, conflicting_pins)
    assert_equals_sql(result_df, audience.CATEGORY_MEDIA_SUMMARY_SQL, conflicting_pins)
