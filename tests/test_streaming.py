"""Test that streams match batch results regardless of input batching and recover from failures."""

import itertools
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from corkboard.queries import streams
from corkboard.schema import MESSAGE_SCHEMA
from corkboard.sources import dataset
from corkboard.sources.folders import Folder
from corkboard.sources.outputs import BatchTable
from corkboard.sources.topic import FolderTopic
from corkboard.streaming import aggregates, feed, matching
from tests.support import (
    TABLE_SCHEMAS,
    assert_equals_sql,
    to_multiset,
    body,
    make_message,
    count_shuffled_rows,
    make_source_row,
    write_data_folder,
    write_rows,
)

TOPIC_JOBS = {
    feed.start_cleaning: streams.STREAM_CLEAN_PINS_SQL,
    feed.start_watching: streams.STREAM_CONSOLE_RECORDS_SQL,
    feed.start_deduplicating: streams.STREAM_DISTINCT_PINS_SQL,
    aggregates.start_category_counts: streams.STREAM_CATEGORY_COUNTS_SQL,
    aggregates.start_tag_windows: streams.STREAM_TAG_WINDOWS_SQL,
    aggregates.start_quality_monitor: streams.STREAM_QUALITY_MONITOR_SQL,
    aggregates.start_latest_pins: streams.STREAM_UPSERT_LATEST_SQL,
    aggregates.start_burst_detection: streams.STREAM_REPOST_BURSTS_SQL,
}


class Arrivals:
    """Deliver requests and messages in random order across three batches."""

    def __init__(self, spark, tables: dict[str, list[dict]], folder: Path, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.output = f"{folder}/output"
        self.rows = {
            name: random.Random(name).sample(tables[name], len(tables[name]))
            for name in ("pin_requests", "pin_messages")
        }

    def messages(self):
        return dataset.topic(str(self.folder)).stream(self.spark)

    def requests(self):
        return dataset.request_log(str(self.folder)).stream(self.spark)

    def run_with_a_crash(self, start, fatal_write: int = 1):
        """Run the job after each batch, failing the second run between a write and its checkpoint."""
        add_once = Folder.add_once
        write_counter = itertools.count(1)

        def add_then_fail(folder, name, write):
            added = add_once(folder, name, write)
            if next(write_counter) == fatal_write:
                raise InterruptedError("power cut")
            return added

        self._deliver(0)
        start().query.awaitTermination()
        self._deliver(1)
        with self.monkeypatch.context() as patch:
            patch.setattr(Folder, "add_once", add_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start().query.awaitTermination()
        self._deliver(2)
        return start().result()

    def _deliver(self, index: int) -> None:
        for name, rows in self.rows.items():
            write_rows(
                self.folder / f"{name}.parquet/{index}",
                rows[index::3],
                TABLE_SCHEMAS[name],
            )


@pytest.fixture
def arrivals(spark, odd_tables, tmp_path, monkeypatch) -> Arrivals:
    return Arrivals(spark, odd_tables, tmp_path, monkeypatch)


@pytest.mark.parametrize("start", TOPIC_JOBS, ids=lambda start: start.__name__)
def test_topic_jobs_match_batch_sql_after_restart(arrivals, odd_data, start):
    result_df = arrivals.run_with_a_crash(
        lambda: start(arrivals.messages(), arrivals.output)
    )
    assert_equals_sql(result_df, TOPIC_JOBS[start], odd_data)


def test_sequential_ingest_streams_append_to_same_topic(spark, odd_data, tmp_path):
    topic = FolderTopic(f"{tmp_path}/published")
    for name in ("first", "second"):
        requests_df = dataset.request_log(odd_data).stream(spark)
        outcomes_df = feed.start_ingest(
            requests_df, topic, f"{tmp_path}/{name}"
        ).result()
    assert topic.read(spark).count() == 2 * outcomes_df.filter("published").count()


def test_archiving_matches_batch_sql_after_restart(arrivals, odd_data):
    entries_df = arrivals.run_with_a_crash(
        lambda: feed.start_archiving(arrivals.messages(), arrivals.output)
    )
    expected = f"SELECT msg_partition, msg_offset, body FROM ({streams.STREAM_ARCHIVE_TOPIC_SQL})"
    assert_equals_sql(
        entries_df.select("msg_partition", "msg_offset", "body"), expected, odd_data
    )
    assert set(to_multiset(entries_df.select("object_key").dropna()).values()) == {1}


def test_change_detection_matches_batch_sql_after_restart(spark, arrivals, odd_data):
    source_df = dataset.source_pins(spark, odd_data)
    result_df = arrivals.run_with_a_crash(
        lambda: matching.start_change_detection(
            arrivals.messages(), source_df, arrivals.output
        )
    )
    assert_equals_sql(result_df, streams.STREAM_SOURCE_CHANGES_SQL, odd_data)


@pytest.mark.parametrize("unposted", [0, 500], ids=["backlog", "small_batch"])
def test_change_detection_handles_nulls_and_duplicates(spark, tmp_path, unposted):
    source_rows = [
        *[make_source_row(unique_id="a")] * 2,
        make_source_row(unique_id="a", title=None),
        make_source_row(unique_id=""),
        make_source_row(unique_id=None),
        *(make_source_row(unique_id=f"unposted-{i}") for i in range(unposted)),
    ]
    payloads = [
        body(unique_id="a"),
        body(unique_id="a", without="title"),
        *[body(unique_id="a", title="")] * 2,
        f"[{body(unique_id='b')}, null, {body(unique_id='b')}, {body(unique_id='')}]",
        body(unique_id="", index=2),
        body(unique_id=None, index=2),
        None,
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    data_dir = write_data_folder(
        tmp_path, pin_source=source_rows, pin_messages=messages
    )
    assert sorted(streams.stream_source_changes(spark, data_dir).collect()) == [
        (0, 2, 0, "a", "changed"),
        (0, 3, 0, "a", "changed"),
        (0, 4, 0, "b", "new"),
        (0, 4, 2, "b", "new"),
        (0, 5, 0, "", "changed"),
    ]


@pytest.mark.parametrize(
    ("posted", "broadcast_limit", "most_shuffled"),
    [(1_000, "-1", 4_100), (10, "10m", 100)],
    ids=["backlog", "small_batch"],
)
def test_change_detection_shuffle_scales_with_batch_size(
    spark, tmp_path, configure, monkeypatch, posted, broadcast_limit, most_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    source_rows = [make_source_row(unique_id=f"pin-{i}") for i in range(1, 1_001)]
    messages = [make_message(i, body(unique_id=f"pin-{i}")) for i in range(posted)]
    data_dir = write_data_folder(
        tmp_path, pin_source=source_rows, pin_messages=messages
    )
    materialize = matching.materialize
    append = BatchTable.append
    shuffle_counts = []

    def track_shuffle(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return df

    monkeypatch.setattr(
        matching, "materialize", lambda df: materialize(track_shuffle(df))
    )
    monkeypatch.setattr(
        BatchTable,
        "append",
        lambda table, df, batch_id: append(table, track_shuffle(df), batch_id),
    )
    assert streams.stream_source_changes(spark, data_dir).collect() == [
        (0, 0, 0, "pin-0", "new")
    ]
    assert posted <= sum(shuffle_counts) <= most_shuffled


@pytest.mark.parametrize(
    "fatal_write", [1, 3], ids=["after_postings", "after_all_tables"]
)
def test_delivery_check_matches_batch_sql_after_restart(
    arrivals, odd_data, fatal_write
):
    def start():
        requests_df = arrivals.requests()
        messages_df = arrivals.messages()
        return matching.start_delivery_check(requests_df, messages_df, arrivals.output)

    result_df = arrivals.run_with_a_crash(start, fatal_write)
    assert_equals_sql(result_df, streams.STREAM_UNPUBLISHED_REQUESTS_SQL, odd_data)


def test_follow_mode_passes_each_batch_to_writer(spark, tmp_path):
    follower_counts_by_batch = {}

    def capture_batch(batch_df, batch_id):
        follower_counts_by_batch[batch_id] = [
            row.follower_count for row in batch_df.collect()
        ]

    for offset in range(2):
        rows = [make_message(offset, body(follower_count="1k"))]
        write_rows(tmp_path / f"topic/{offset}", rows, MESSAGE_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/topic", options={"maxFilesPerTrigger": "1"})
    messages_df = topic.stream(spark)
    query = feed.start_cleaning(
        messages_df, f"{tmp_path}/out", follow=True, write=capture_batch
    ).query
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert follower_counts_by_batch == {0: [1_000], 1: [1_000]}


def test_console_stream_prints_schema_and_rows(spark, odd_data, capsys):
    streams.stream_console_records(spark, odd_data)
    stdout = capsys.readouterr().out
    assert "|-- is_image_or_video: string" in stdout
    assert "Batch 0" in stdout and "only showing top 20 rows" in stdout


def test_mirroring_preserves_messages_and_session_config(spark, odd_data):
    original_conf = spark.conf.getAll
    assert to_multiset(streams.stream_messages(spark, odd_data)) == to_multiset(
        dataset.messages(spark, odd_data)
    )
    assert spark.conf.getAll == original_conf


def test_state_store_defaults_to_rocksdb_and_one_partition_per_core(
    spark, odd_data, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    job = aggregates.start_category_counts(
        dataset.topic(odd_data).stream(session), str(tmp_path)
    )
    job.query.awaitTermination()
    state_operator = job.query.lastProgress.stateOperators[0]
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
