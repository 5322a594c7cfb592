"""Test that data round-trips unchanged through sources and output tables."""

import json
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from corkboard.schema import MESSAGE_SCHEMA, OBJECT_SCHEMA, PIN_FIELDS
from corkboard.sources import dataset
from corkboard.sources.archive import (
    ListedArchive,
    LooseArchive,
    key_matches,
    write_loose_objects,
)
from corkboard.sources.csv_files import read_pins_csv, write_pins_csv
from corkboard.sources.files import FileSource
from corkboard.sources.folders import COMMIT_SETTING, Folder
from corkboard.sources.object_store import open_store
from corkboard.sources.outputs import BatchTable, DailyTable, KeyedTable
from corkboard.sources.topic import KafkaTopic, from_kafka_rows, to_kafka_rows
from corkboard.streaming.runner import start_appending
from corkboard.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tests.support import (
    make_archive_object,
    to_multiset,
    make_df,
    make_pin,
    write_rows,
)


def test_csv_round_trip(spark, odd_data, tmp_path):
    pins_df = dataset.source_pins(spark, odd_data)
    write_pins_csv(pins_df.repartition(3), f"{tmp_path}/csv")
    assert to_multiset(read_pins_csv(spark, f"{tmp_path}/csv")) == to_multiset(pins_df)


def test_csv_reader_handles_lf_and_crlf(spark, tmp_path):
    last_field_cases = {'"a,b"': "a,b", " plain ": " plain ", '""': "", "": None}
    base_pin = make_pin(title="one\r\ntwo\nthree\r")
    prefix = ",".join(f'"{value}"' for value in list(base_pin.values())[:-1])
    lines = [
        ",".join(PIN_FIELDS),
        *(f"{prefix},{last_field}" for last_field in last_field_cases),
    ]
    for name, line_end in (("unix.csv", "\n"), ("from windows+é.csv", "\r\n")):
        (tmp_path / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    expected = [
        base_pin | {"save_location": value} for value in last_field_cases.values()
    ]
    assert to_multiset(read_pins_csv(spark, str(tmp_path))) == to_multiset(expected * 2)


def test_csv_reader_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "pins.csv").write_text(
        ",".join(sorted(PIN_FIELDS)) + "\n" + "1," * 10 + "1\n"
    )
    with pytest.raises(Exception, match="header"):
        read_pins_csv(spark, str(tmp_path)).collect()


@pytest.fixture(scope="module")
def database(spark, odd_data, tmp_path_factory) -> str:
    """Create an embedded Derby database, which runs in the Spark JVM and opens no port."""
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:pins;create=true"
    source_df = dataset.source_table(spark, odd_data)
    source_df.write.jdbc(url, "pins")
    source_df.limit(0).write.jdbc(url, "nothing")
    outliers_df = spark.createDataFrame(
        [(-(2**63),), (2**63 - 1,), (5 * 10**9,)], "id bigint"
    )
    spark.range(-1_000, 3_000).union(outliers_df).toDF("ID").write.jdbc(url, "lopsided")
    return url


def test_loose_archive_round_trip(spark, tmp_path):
    keys = ["consumer1.json", "backup/2024/consumer2.json", "a b+%20é.gz", "day=1/x"]
    objects = [
        make_archive_object(key, json.dumps(make_pin(title=key), indent=4))
        for key in keys
    ]
    location = f"{tmp_path}/the bucket"
    assert write_loose_objects(make_df(spark, objects, OBJECT_SCHEMA), location) == len(
        keys
    )
    assert (tmp_path / "the bucket/consumer1.json").read_text() == objects[0]["body"]
    result_df = LooseArchive(location).read(spark).select("object_key", "body")
    assert dict(result_df.collect()) == {
        item["object_key"]: item["body"] for item in objects
    }
    with pytest.raises(FileExistsError):
        write_loose_objects(make_df(spark, objects, OBJECT_SCHEMA), location)


def test_loose_archive_reads_hidden_and_empty_files(spark, tmp_path):
    bodies = {
        "consumer1.json": "{}",
        "_old.json": "{}",
        ".x.json": "",
        "_retry/deep/c.json": "{}",
    }
    objects_df = make_df(
        spark, (make_archive_object(*item) for item in bodies.items()), OBJECT_SCHEMA
    )
    write_loose_objects(objects_df, f"{tmp_path}/bucket")
    result_df = LooseArchive(f"file://{tmp_path}/bucket/").read(spark)
    assert dict(result_df.select("object_key", "body").collect()) == bodies
    assert not any("bucket" in path for path in result_df.inputFiles())


def test_loose_archive_fetches_only_matching_keys(spark, tmp_path):
    (tmp_path / "small.json").write_text("{}")
    (tmp_path / "gone.bin").write_bytes(bytes(100))
    objects_df = LooseArchive(str(tmp_path)).read(spark).filter(key_matches("*.json"))
    (tmp_path / "gone.bin").unlink()
    assert objects_df.select("body").collect() == [("{}",)]


def test_object_store_config_is_serialized_for_executors(spark, configure):
    # These are dummy credentials.
    configure({"fs.s3a.endpoint": "store.example:9000", "fs.s3a.access.key": "session"})
    overrides = {
        "fs.s3a.access.key": "id",
        "fs.s3a.secret.key": "hush",
        "fs.s3a.endpoint.region": "r1",
    }
    store, root = open_store("s3a://bucket/pins/", overrides)
    _, (pickle_state,) = store.__reduce__()
    actual = [
        pickle_state[name]
        for name in ("endpoint_override", "access_key", "secret_key", "region")
    ]
    assert (root, actual) == ("bucket/pins", ["store.example:9000", "id", "hush", "r1"])


def test_listed_archive_reads_hidden_files_via_inventory(spark, tmp_path):
    objects = [
        make_archive_object(key, f"é {key}")
        for key in ("consumer1.json", "export/_SUCCESS", ".x.gz")
    ]
    write_loose_objects(make_df(spark, objects, OBJECT_SCHEMA), f"{tmp_path}/bucket")
    write_rows(tmp_path / "inventory/1", objects, OBJECT_SCHEMA[:2])
    archive = ListedArchive(f"{tmp_path}/bucket", f"{tmp_path}/inventory")
    assert to_multiset(archive.read(spark)) == to_multiset(objects)
    assert to_multiset(
        start_appending(archive.stream(spark), f"{tmp_path}/copy").result()
    ) == to_multiset(objects)


def test_rejects_path_traversal_in_object_keys(spark, tmp_path):
    with pytest.raises(Exception, match="out of the target folder"):
        write_loose_objects(
            make_df(spark, [make_archive_object("../x", "{}")], OBJECT_SCHEMA),
            f"{tmp_path}/b",
        )
    assert not (tmp_path / "x").exists()


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("a*.json", {"a.json", "a1.json"}),
        ("a?.json", {"a1.json"}),
        ("**.json", {"a.json", "a1.json", "A1.json", "a/b.json"}),
    ],
)
def test_key_matches_glob_patterns(spark, pattern, expected):
    keys = ["a.json", "a1.json", "A1.json", "a/b.json", "a1.json.tmp", "a1xjson"]
    objects_df = make_df(
        spark, (make_archive_object(key, "") for key in keys), OBJECT_SCHEMA
    )
    assert {
        row.object_key for row in objects_df.filter(key_matches(pattern)).collect()
    } == expected


SENT_AT = datetime(2024, 3, 10, 2, 30, 0, 1000)


def make_kafka_df(spark, header_lists: list):
    """Build a DataFrame in the Kafka source schema with identical payloads and the given headers."""
    sent_at = SENT_AT.replace(tzinfo=UTC)
    return spark.createDataFrame(
        [
            (None, b"{}", "pins", 2, 37 + n, sent_at, 0, headers)
            for n, headers in enumerate(header_lists)
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,"
        " timestampType int, headers array<struct<key: string, value: binary>>",
    )


def test_kafka_columns_map_to_message_schema(spark):
    messages_df = from_kafka_rows(make_kafka_df(spark, [None]))
    assert messages_df.schema == MESSAGE_SCHEMA
    assert messages_df.first() == (37, 2, "pins", None, b"{}", SENT_AT, 0)


def test_resent_kafka_messages_are_deduplicated(spark, tmp_path):
    def make_headers(request_id: int, msg_no: int) -> list:
        schema = "request_id bigint, msg_no bigint, msg_value binary"
        outbox_df = spark.createDataFrame([(request_id, msg_no, b"{}")], schema)
        return to_kafka_rows(outbox_df, "d1").first().headers

    kafka_df = make_kafka_df(
        spark, [make_headers(5, 0), make_headers(6, 1), make_headers(5, 1), None, []]
    )
    assert to_multiset(from_kafka_rows(kafka_df).select("msg_offset")) == to_multiset(
        [[37], [38], [40], [41]]
    )
    kafka_df.write.parquet(f"{tmp_path}/log")
    stream_df = from_kafka_rows(
        spark.readStream.schema(kafka_df.schema).parquet(f"{tmp_path}/log")
    )
    assert start_appending(stream_df, f"{tmp_path}/copy").result().count() == 4


def test_kafka_reader_options_set_starting_position(spark):
    topic = KafkaTopic("broker.example:9092")
    options = topic.reader_options(spark)
    assert (options["subscribe"], options["startingOffsets"]) == ("pins", "earliest")
    assert options["includeHeaders"] == "true"
    offsets = json.loads(topic.reader_options(spark, {1: 70})["startingOffsets"])
    assert offsets == {"pins": {"0": -2, "1": 70, "2": -2}}
    assert (
        topic.reader_options(spark, datetime(1970, 1, 2))["startingTimestamp"]
        == "86400000"
    )


@pytest.fixture(params=["rename", "marker"])
def either_commit(request, configure):
    configure({COMMIT_SETTING: request.param})


def test_write_interrupted_before_commit_marker_is_invisible_and_retryable(
    spark, tmp_path
):
    df = spark.range(10)
    location = f"{tmp_path}/table"
    table = BatchTable(spark, location, df.schema, {COMMIT_SETTING: "marker"})
    source = FileSource(location, df.schema)

    def write_and_fail(path: str) -> None:
        df.write.parquet(path)
        raise InterruptedError

    def get_row_counts() -> set[int]:
        streamed_df = start_appending(source.stream(spark), f"{tmp_path}/copy").result()
        return {
            result_df.count()
            for result_df in (table.read(), source.read(spark), streamed_df)
        }

    with pytest.raises(InterruptedError):
        table.folder.add_once("batch=0", write_and_fail)
    uncommitted_files = set(tmp_path.glob("table/**/*.parquet"))
    assert uncommitted_files and get_row_counts() == {0}
    assert table.append(df, 0) and get_row_counts() == {10}
    assert uncommitted_files < set(tmp_path.glob("table/**/*.parquet"))


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, either_commit):
    df = spark.range(10)
    table = BatchTable(spark, f"{tmp_path}/table", df.schema)
    assert table.read().count() == 0
    with pytest.raises(Exception, match="lost"):
        table.append(df.filter(F.assert_true(F.col("id") < 9, "lost").isNull()), 0)
    assert table.read().count() == 0
    assert [table.append(df, 0), table.append(df, 0), table.append(df)] == [
        True,
        False,
        True,
    ]
    assert (table.read().count(), table.read([1]).count()) == (20, 10)


def test_keyed_table_applies_upserts_across_snapshots(spark, tmp_path, either_commit):
    table = KeyedTable(spark, str(tmp_path), ["key"], check_every=3)
    expected = {}
    for version, keys in enumerate(
        [["a", None], ["b"], [None, "b"], [], ["a"], ["c", "a"]], 8
    ):
        updates_df = spark.createDataFrame(
            [(key, version) for key in keys], "key string, value int"
        )
        assert table.upsert(updates_df, version)
        assert not table.upsert(updates_df.withColumn("value", F.lit(-1)), version)
        expected |= dict.fromkeys(keys, version)
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert to_multiset(table.read_first()) == to_multiset([("a", 8), (None, 8)])
    assert BatchTable(spark, f"{tmp_path}/snapshots").batch_numbers() == [8, 12]


def test_replace_day_overwrites_only_target_partition_even_with_empty_input(
    spark, tmp_path, either_commit
):
    first_day = date(2024, 5, 6)
    second_day = date(2024, 5, 7)
    df = spark.createDataFrame([(first_day, 1), (second_day, 2)], "day date, value int")
    table = DailyTable(spark, str(tmp_path), df.schema, "day")
    table.replace_days(df)
    first_day_files = table.read(first_day).inputFiles()
    table.replace_day(df.withColumn("value", F.lit(9)), second_day)
    assert to_multiset(table.read()) == to_multiset([(first_day, 1), (second_day, 9)])
    table.replace_day(df.limit(0), second_day)
    assert to_multiset(table.read()) == to_multiset([(first_day, 1)])
    assert table.read(first_day).inputFiles() == first_day_files


def test_materialize_writes_to_shared_storage(spark):
    materialized_df = materialize(spark.range(3))
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_dir = scratch_folder(spark)
    with scratch_scope():
        inner_dir = scratch_folder(spark)
        assert Folder(spark, inner_dir).exists()
    assert Folder(spark, outer_dir).exists() and not Folder(spark, inner_dir).exists()
