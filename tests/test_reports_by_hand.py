"""Test reports and streaming aggregates against hand-computed results on a small dataset."""

from datetime import date

import pytest

from corkboard.queries.catalog import all_queries
from tests.brute_force import NO_TAGS, PLACEHOLDERS
from tests.support import (
    make_archive_object,
    time_at,
    to_multiset,
    body,
    make_message,
    make_request,
    make_source_row,
    write_data_folder,
)

MONDAY = date(2024, 5, 6)
TUESDAY = date(2024, 5, 7)
IMAGE = "https://img.example/1.jpg"
OTHER_IMAGE = "https://img.example/2.jpg"
NEAR_PLACEHOLDER_TITLE = "no title data available."
NOT_DOWNLOADED_FIELDS = {"index": 2, "image_src": OTHER_IMAGE, "downloaded": 0}

SOURCE_ROWS = [
    *[make_source_row(unique_id="a", follower_count="1k")] * 2,
    make_source_row(
        unique_id="b",
        follower_count="1.5k",
        tag_list=" DIY",
        title=NEAR_PLACEHOLDER_TITLE,
        **NOT_DOWNLOADED_FIELDS,
    )
    | {"is_image_or_video": "video"},
    make_source_row(
        unique_id="c",
        follower_count="30",
        tag_list=NO_TAGS,
        title=" ",
        **NOT_DOWNLOADED_FIELDS,
    )
    | {"category": None},
]
LATE_BODY = body(
    unique_id="a", title=PLACEHOLDERS["title"], follower_count="n/a", downloaded=0
)
MESSAGES = [
    make_message(0, body(unique_id="a"), time_at(minutes=10)),
    make_message(1, body(unique_id="a", follower_count="5"), time_at(minutes=40)),
    make_message(4, LATE_BODY, time_at(minutes=20)),
    make_message(5, "{cut", time_at(minutes=50)),
    make_message(6, body(unique_id="b", tag_list="diy,new"), time_at(days=1)),
    make_message(7, None, time_at(days=1)),
]
MESSAGE_SIZES = [len(row["msg_value"] or b"") for row in MESSAGES]
REQUESTS = [body(unique_id="a"), body(unique_id="b"), body(without="title"), "[]"]
ARCHIVE = [
    make_archive_object("consumer1.json", body(unique_id="a"), time_at(minutes=41)),
    make_archive_object("consumer2.json", body(unique_id="z"), time_at(hours=1)),
    make_archive_object(
        "consumer3.json", body(unique_id="b"), time_at(days=1, seconds=2)
    ),
]
ALWAYS_VALID_FIELDS = [
    "title",
    "description",
    "image_src",
    "downloaded",
    "save_location",
]
TEXTS = ("A title", "A description")
MEDIA = ("image", IMAGE, True, "/data/art")

EXPECTED_RESULTS = {
    "rejection_summary": [
        (MONDAY, "title", "missing", 1, 0.25, 3),
        (MONDAY, "", "not_object", 1, 0.25, 4),
    ],
    "cleaning_audit": [
        ("art", "follower_count", 0, 1, 2, 2 / 3),
        (None, "tag_list", 0, 1, 0, 0.0),
        *(("art", name, 0, 0, 3, 1.0) for name in (*ALWAYS_VALID_FIELDS, "tag_list")),
        *(
            (None, name, 0, 0, 1, 1.0)
            for name in (*ALWAYS_VALID_FIELDS, "follower_count")
        ),
    ],
    "unparsed_follower_counts": [("9.9k", 1, 1, "1.5k")],
    "missed_placeholders": [
        ("title", NEAR_PLACEHOLDER_TITLE, "variant", 1),
        ("title", " ", "blank", 1),
    ],
    "profile_source_columns": [
        ("pin_index", 4, 0, 0, 2, 1, 1, "1", 2),
        ("unique_id", 4, 0, 0, 3, 1, 1, "a", 2),
        ("category", 4, 1, 0, 1, 3, 3, "art", 3),
        ("title", 4, 0, 0, 3, 1, 24, "A title", 2),
        ("description", 4, 0, 0, 1, 13, 13, "A description", 4),
        ("follower_count", 4, 0, 0, 3, 2, 4, "1k", 2),
        ("tag_list", 4, 0, 0, 3, 4, 33, "diy,home", 2),
        ("is_image_or_video", 4, 0, 0, 2, 5, 5, "image", 3),
        ("image_src", 4, 0, 0, 2, 25, 25, IMAGE, 2),
        ("downloaded", 4, 0, 0, 2, 1, 1, "0", 2),
        ("save_location", 4, 0, 0, 1, 23, 23, "Local save in /data/art", 4),
    ],
    "conflicting_pin_ids": [
        ("unique_id", "a", 2, 1, 1),
        ("pin_index", "1", 2, 1, 1),
        ("pin_index", "2", 2, 2, 2),
    ],
    "topic_dead_letters": [(0, 5, "malformed", "", 4), (0, 7, "no_value", "", 0)],
    "topic_offset_gaps": [(0, 2, 3, 2, time_at(minutes=40), time_at(minutes=20))],
    "topic_lateness": [(0, "on_time", 5, 0), (0, "hour", 1, 1_200_000)],
    "reconcile_stages": [("a", 1, 3, 1, 2, -2), ("z", 0, 0, 1, 0, 1)],
    "archive_latency": [(MONDAY, 2, 1, *[60_000] * 3), (TUESDAY, 1, 0, *[2_000] * 3)],
    "category_media_summary": [
        ("media", "art", "image", 2, 1, 1.0, 1_000.0, 1_000),
        ("media", "art", "video", 1, 1, 0.0, None, None),
        ("media", None, "image", 1, 1, 0.0, 30.0, 30),
        ("category", "art", None, 3, 2, 2 / 3, 1_000.0, 1_000),
        ("category", None, None, 1, 1, 0.0, 30.0, 30),
        ("all", None, None, 4, 3, 0.5, 2_030 / 3, 1_000),
    ],
    "top_pins_per_category": [("art", 1, "a", 1_000), (None, 1, "c", 30)],
    "follower_quantiles": [("art", 2, 1, *[1_000] * 4), (None, 1, 0, *[30] * 4)],
    "download_backlog": [(OTHER_IMAGE, 2, 30, "/data/art")],
    "most_posted_pins": [
        (1, "a", 3, time_at(minutes=10), time_at(minutes=40), 12_000, 5),
        (2, "b", 1, time_at(days=1), time_at(days=1), 12_000, 12_000),
    ],
    "daily_new_pins": [(MONDAY, 3, 1, 1, 1, 1 / 3), (TUESDAY, 1, 1, 1, 2, 2 / 3)],
    "top_tags_per_category": [("art", 1, "diy", 2, 1.0), ("art", 2, "home", 1, 0.5)],
    "trending_tags": [
        (MONDAY, 1, "diy", 1, 0, 1),
        (MONDAY, 2, "home", 1, 0, 1),
        (TUESDAY, 1, "new", 1, 0, 1),
    ],
    "stream_category_counts": [
        (time_at(), "art", 3, 2, 12_005),
        (time_at(days=1), "art", 1, 1, 12_000),
    ],
    "stream_tag_windows": [
        (time_at(hours=hour), time_at(hours=hour + 6), tag, 3)
        for hour in (-4, -2, 0)
        for tag in ("diy", "home")
    ],
    "stream_quality_monitor": [
        (time_at(), 4, sum(MESSAGE_SIZES[:4]), 1, 3, 1, 1),
        (time_at(days=1), 2, MESSAGE_SIZES[4], 1, 1, 0, 0),
    ],
    "stream_repost_bursts": [("a", time_at(minutes=10), time_at(minutes=40), 3)],
    "stream_upsert_latest": [
        ("art", 1, "a", *TEXTS, 5, "diy,home", *MEDIA, time_at(minutes=40), 3),
        ("art", 1, "b", *TEXTS, 12_000, "diy,new", *MEDIA, time_at(days=1), 1),
    ],
}


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("feed"),
        pin_source=SOURCE_ROWS,
        pin_requests=[
            make_request(request_id, text)
            for request_id, text in enumerate(REQUESTS, 1)
        ],
        pin_messages=MESSAGES,
        pin_archive=ARCHIVE,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, feed, name):
    assert to_multiset(all_queries()[name](spark, feed)) == to_multiset(
        EXPECTED_RESULTS[name]
    )
