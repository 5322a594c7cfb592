"""Test physical plan properties that affect job scalability."""

import pytest
from pyspark.sql import functions as F

from corkboard.operators.joins import join_skewed
from corkboard.queries.catalog import all_queries
from tests.support import (
    final_plan,
    count_shuffled_rows,
    make_source_row,
    write_data_folder,
)

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", ["clean_pins", "curated_pins", "decode_topic", "encoded_payloads"]
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(
    spark, odd_data, large_data, name
):
    large_data_plan = (
        QUERIES[name](spark, large_data)._jdf.queryExecution().executedPlan().toString()
    )
    for plan in (final_plan(QUERIES[name](spark, odd_data)), large_data_plan):
        assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "accepted_records",
        "rejection_summary",
        "flat_records",
        "most_posted_pins",
        "daily_new_pins",
        "trending_tags",
        "infer_archive_schema",
    ],
)
def test_json_is_parsed_by_one_operator(spark, odd_data, name):
    operators = (
        final_plan(QUERIES[name](spark, odd_data)).replace(":- ", "+- ").split("+- ")
    )
    assert sum("from_json" in operator for operator in operators) == 1


def test_offset_audits_do_not_read_payloads(spark, odd_data):
    for name in ("topic_offset_gaps", "topic_lateness"):
        assert "msg_value" not in final_plan(QUERIES[name](spark, odd_data))


def test_replay_pushes_down_offset_filter(spark, odd_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(QUERIES["replay_topic_from_time"](spark, odd_data))
    assert "GreaterThanOrEqual(msg_offset," in plan


@pytest.mark.parametrize(
    "name", ["top_pins_per_category", "top_tags_per_category", "trending_tags"]
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, odd_data, name):
    operators = final_plan(QUERIES[name](spark, odd_data)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in operators)


@pytest.mark.parametrize("name", ["top_tags_per_category", "category_media_summary"])
def test_counting_distinct_pins_shuffles_each_row_once(spark, tmp_path, name):
    source_rows = [make_source_row(unique_id=f"pin-{n}") for n in range(1_000)]
    data_dir = write_data_folder(tmp_path, pin_source=source_rows)
    assert (
        len(source_rows)
        <= count_shuffled_rows(QUERIES[name](spark, data_dir))
        < 1.1 * len(source_rows)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_when_lookup_cannot_be_broadcast(
    spark, configure, how
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(60_000).select(
        join_key.alias("key"), F.xxhash64("id").alias("load")
    )
    lookup_df = spark.range(30_000).groupBy((F.col("id") * 2).alias("key")).count()
    assert "skew=true" in final_plan(join_skewed(skewed_df, lookup_df, "key", how))
