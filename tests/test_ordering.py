"""Test that distributed ordering operators match a global sort regardless of partitioning."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from corkboard.operators import ordering, sampling
from corkboard.operators.quantiles import exact_percentiles
from corkboard.queries.topic import PIN_VERSION_HISTORY_SQL, pin_version_history
from tests.support import (
    assert_equals_sql,
    time_at,
    to_multiset,
    body,
    make_message,
    write_data_folder,
)

RNG = random.Random(3)
ROWS = [
    (RNG.choice([1, 1, 2, 3, None]), RNG.choice(["a", "B", "é", None]))
    for _ in range(300)
]
SORTED_ROWS = sorted(ROWS, key=lambda row: [(value is None, value) for value in row])


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "number int, text string")


def test_row_numbers_follow_sort_order(rows):
    numbered_df = ordering.with_row_number(rows, "n", ["number", "text"])
    assert to_multiset(numbered_df) == to_multiset(
        (*row, n) for n, row in enumerate(SORTED_ROWS)
    )


def test_row_numbers_are_consecutive_per_flag_value(rows):
    flagged_df = rows.withColumn("is_one", F.col("number") == 1)
    numbered_rows = ordering.with_row_number(flagged_df, "n", flag="is_one").collect()
    for flag_value, values in {True: [1], False: [2, 3], None: [None]}.items():
        row_numbers = sorted(row.n for row in numbered_rows if row.is_one is flag_value)
        assert row_numbers == list(range(sum(number in values for number, _ in ROWS)))


def test_identical_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 7_000, numPartitions=14).select(
        F.lit("same").alias("text")
    )
    sizes_df = (
        ordering.partition_by_range(duplicates_df, ["text"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) <= 2_000


def test_running_aggregates_span_bucket_boundaries(spark):
    rng = random.Random(5)
    data = [
        (rng.choice(["x", None]), n, rng.choice([None, -n, n])) for n in range(-60, 60)
    ]
    df = spark.createDataFrame(data, "key string, n int, value int")
    window_args = {
        "keys": ["key"],
        "slices": [F.floor(F.col("n") / w) for w in (25, 7)],
        "order": "n",
    }
    df = ordering.with_preceding_sum(df, "total", F.col("value"), **window_args)
    result = ordering.with_preceding_max(
        df, "peak", F.col("value"), **window_args
    ).collect()
    assert len(result) == len(data)
    for row in result:
        preceding = [
            v for key, n, v in data if key == row.key and n < row.n and v is not None
        ]
        assert (row.total, row.peak) == (sum(preceding), max(preceding, default=None))


def test_exact_percentiles(spark):
    rng = random.Random(9)
    values = sorted(rng.choice([7, rng.randint(-(10**9), 10**9)]) for _ in range(501))
    data = [(None, value) for value in values] + [(None, None), ("empty", None)]
    percentiles = {f"p{percent}": percent for percent in (1, 25, 50, 99, 100)}
    df = spark.createDataFrame(data, "key string, x int")
    assert to_multiset(
        exact_percentiles(df, ["key"], F.col("x"), percentiles)
    ) == to_multiset(
        [
            (
                None,
                501,
                1,
                *(values[math.ceil(p * 501 / 100) - 1] for p in percentiles.values()),
            ),
            ("empty", 0, 1, *[None] * 5),
        ]
    )


def test_get_rows_at_positions(rows):
    result_df = sampling.get_rows_at_positions(
        rows, ["number", "text"], [-1, 0, 0, 1, 150, 299, 300]
    )
    assert to_multiset(result_df) == to_multiset(
        (n, *SORTED_ROWS[n]) for n in (0, 1, 150, 299)
    )


def test_seeded_sampling_is_deterministic(rows):
    def get_sample_index(draw_no: int) -> int:
        return int(hashlib.md5(f"42:{draw_no}".encode()).hexdigest()[:15], 16) % len(
            ROWS
        )

    sample_df = sampling.random_sample_with_replacement(
        rows, ["number", "text"], draws=1_000, seed=42
    )
    assert to_multiset(sample_df) == to_multiset(
        (n, get_sample_index(n), *SORTED_ROWS[get_sample_index(n)])
        for n in range(1_000)
    )


def test_hot_key_versions_are_merged_across_range_partitions(spark, tmp_path):
    rng = random.Random(11)
    messages = []
    for _ in range(12):
        for title in [rng.choice(["A", None])] * rng.choice([1, 90]):
            text = body(unique_id=rng.choice(["viral"] * 9 + ["a", "z"]), title=title)
            messages.append(
                make_message(len(messages), text, time_at(hours=len(messages) // 200))
            )
    data_dir = write_data_folder(tmp_path, pin_messages=messages)
    assert_equals_sql(
        pin_version_history(spark, data_dir), PIN_VERSION_HISTORY_SQL, data_dir
    )
