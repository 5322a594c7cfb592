"""Test that sketch estimates match exact results within their error bounds."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from corkboard.queries.audience import approx_distinct_pins, approx_follower_quantiles
from corkboard.queries.tags import approx_frequent_tags
from corkboard.schema import MESSAGE_SCHEMA
from tests import brute_force
from tests.support import time_at, make_message, write_rows


@pytest.fixture(scope="module")
def feed(odd_tables, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write the edge-case messages plus enough pins and tags to exceed every sketch's capacity."""
    rng = random.Random(4)
    messages = list(odd_tables["pin_messages"])
    for n in range(40_000):
        record = {
            "unique_id": f"id{rng.randrange(25_000)}",
            "category": rng.choice(["art", "art", None]),
            "follower_count": str(int(rng.paretovariate(0.4))),
            "tag_list": f"ré🌿{int(rng.paretovariate(0.5))},rare{n}",
        }
        messages.append(
            make_message(n, json.dumps(record), time_at(days=n % 2), partition=9)
        )
    data_dir = tmp_path_factory.mktemp("feed")
    for part in range(3):
        write_rows(
            data_dir / f"pin_messages.parquet/{part}", messages[part::3], MESSAGE_SCHEMA
        )
    records = [
        (m["msg_ts"].date(), r)
        for m in messages
        for r in brute_force.decode(m["msg_value"])
    ]
    return str(data_dir), records


def test_approx_distinct_pins(spark, feed):
    data_dir, records = feed
    ids_by_group = defaultdict(list)
    for day, record in records:
        category = record["category"]
        if record["unique_id"] is not None:
            for key in (
                ("day", day, category),
                ("category", None, category),
                ("all", None, None),
            ):
                ids_by_group[key].append(record["unique_id"])
    rows = approx_distinct_pins(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(ids_by_group.keys())
    for row in rows:
        ids = ids_by_group[row[:3]]
        assert row.posts == len(ids)
        assert row.pins_estimate == pytest.approx(len(set(ids)), rel=0.05)


def test_approx_follower_quantiles(spark, feed):
    data_dir, records = feed
    counts_by_day = defaultdict(list)
    for day, record in records:
        if (
            count := brute_force.parse_follower_count(record["follower_count"])
        ) is not None:
            counts_by_day[day].append(count)
    rows = approx_follower_quantiles(spark, data_dir).collect()
    assert {row.post_day: row.known for row in rows} == {
        day: len(v) for day, v in counts_by_day.items()
    }
    for row in rows:
        values = sorted(counts_by_day[row.post_day])
        tolerance = 0.01 * row.known + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.known <= max_rank + tolerance
            )


def test_approx_frequent_tags(spark, feed):
    data_dir, records = feed
    counts = Counter(
        tag
        for _, record in records
        for tag in brute_force.parse_tags(record["tag_list"])
    )
    total = counts.total()
    rows = approx_frequent_tags(spark, data_dir).collect()
    heavy_hitters = {tag for tag in counts if counts[tag] >= total / 200}
    assert heavy_hitters and heavy_hitters <= {row.tag for row in rows}
    for row in rows:
        assert row.total_uses == total and counts[row.tag] >= total / 400
        assert 0 <= row.posts_estimate - counts[row.tag] <= total / 1_000
