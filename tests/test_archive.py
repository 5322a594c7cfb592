import hashlib
import json
import os
import re
from datetime import date

import pytest

from corkboard.plans import (
    archiving,
    compaction,
    curation,
    incremental,
    pin_state,
    reprocessing,
)
from corkboard.queries.archive import (
    backfill_archive,
    curate_archive,
    inventory_archive,
    restore_topic_from_archive,
    scan_documents,
)
from corkboard.schema import MESSAGE_SCHEMA, OBJECT_SCHEMA, REQUEST_SCHEMA
from corkboard.sources import dataset
from corkboard.sources.archive import LooseArchive, PackedArchive, write_loose_objects
from corkboard.sources.files import FileSource
from corkboard.sources.folders import COMMIT_SETTING
from corkboard.sources.outputs import BatchTable
from tests import brute_force
from tests.support import (
    make_archive_object,
    time_at,
    to_multiset,
    body,
    make_df,
    make_message,
    make_pin,
    make_request,
    write_data_folder,
    write_rows,
)


def position(row) -> tuple[int, int]:
    return row["msg_partition"], row["msg_offset"]


def assert_documents(documents_df, messages: list[dict], first_number: int) -> None:
    """Assert that the documents match the messages, numbered in (partition, offset) order."""
    actual = [
        (row.object_key, position(row), json.loads(row.body))
        for row in documents_df.collect()
    ]
    assert sorted(actual, key=lambda item: item[1]) == [
        (f"consumer{number}.json", position(row), json.loads(row["msg_value"]))
        for number, row in enumerate(sorted(messages, key=position), first_number)
    ]


def test_archiving_numbers_documents_and_quarantines_invalid_json(
    spark, odd_data, odd_tables, tmp_path
):
    valid_rows, malformed_rows = [], []
    for row in odd_tables["pin_messages"]:
        is_json = brute_force.load(row["msg_value"]) is not brute_force.NOT_JSON
        (valid_rows if is_json else malformed_rows).append(row)
    for num_partitions in (5, 1):
        messages_df = dataset.messages(spark, odd_data).repartition(num_partitions)
        archiving.archive_messages(messages_df, str(tmp_path))
        assert_documents(archiving.read_documents(spark, str(tmp_path)), valid_rows, 1)
    quarantined_rows = (
        archiving.read_entries(spark, str(tmp_path))
        .filter("object_key IS NULL")
        .collect()
    )
    assert to_multiset(
        (position(row), row["msg_value"]) for row in quarantined_rows
    ) == to_multiset((position(row), row["msg_value"]) for row in malformed_rows)
    assert PackedArchive(str(tmp_path)).read(spark).count() == len(valid_rows)


def test_archiving_new_messages_preserves_existing_object_keys(spark, tmp_path):
    old = [
        make_message(5, body(index=1), partition=1),
        make_message(6, "{cut", partition=1),
    ]
    new = [make_message(0, body(index=2)), make_message(7, body(index=3), partition=1)]
    for messages in (old, old + new):
        archiving.archive_messages(
            make_df(spark, messages, MESSAGE_SCHEMA), str(tmp_path)
        )
    documents_df = archiving.read_documents(spark, str(tmp_path)).select(
        "object_key", "body"
    )
    assert sorted(documents_df.collect()) == [
        (f"consumer{n}.json", json.dumps(make_pin(index=n), indent=4))
        for n in (1, 2, 3)
    ]


def test_backfill_writes_messages_for_unarchived_pins(spark, odd_data, odd_tables):
    def extract_ids(payload) -> set[str]:
        return {record["unique_id"] for record in brute_force.decode(payload)} - {None}

    archived_ids = set().union(
        *(extract_ids(row["body"]) for row in odd_tables["pin_archive"])
    )
    missing = [
        row
        for row in odd_tables["pin_messages"]
        if extract_ids(row["msg_value"]) - archived_ids
    ]
    keys = {row["object_key"] for row in odd_tables["pin_archive"]}
    max_number = max(
        number for number in range(20_000) if f"consumer{number}.json" in keys
    )
    assert missing
    assert_documents(backfill_archive(spark, odd_data), missing, max_number + 1)


def test_backfill_is_idempotent(spark, tmp_path):
    messages = [
        make_message(0, body()),
        make_message(1, f"[{body(unique_id='a')}, {body(unique_id='b')}]"),
    ]
    objects_df = make_df(
        spark, [make_archive_object("backup/consumer7.json", body())], OBJECT_SCHEMA
    )
    for _ in range(2):
        archiving.backfill(
            make_df(spark, messages, MESSAGE_SCHEMA), objects_df, str(tmp_path)
        )
        assert_documents(
            archiving.read_documents(spark, str(tmp_path)), messages[1:], 1
        )


def test_curation_quarantines_only_malformed_documents(spark, tmp_path):
    objects = [
        make_archive_object("consumer1.json", body()),
        make_archive_object("consumer2.json", "{cut"),
        make_archive_object("other.json", "{cut"),
    ]
    curated_df = curation.curate_objects(
        make_df(spark, objects, OBJECT_SCHEMA), str(tmp_path)
    )
    assert [row.follower_count for row in curated_df.collect()] == [12_000]
    assert to_multiset(BatchTable(spark, str(tmp_path)).read()) == to_multiset(
        objects[1:2]
    )


def test_curation_shows_twenty_rows(spark, odd_data, capsys):
    curate_archive(spark, odd_data)
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_curation_with_inferred_schema(spark, tmp_path):
    bodies = [
        body(without="title", index="7", follower_count=5, downloaded="yes"),
        body(without="title", index=8, follower_count=6),
    ]
    rows = (
        make_archive_object(f"consumer{n}.json", text) for n, text in enumerate(bodies)
    )
    curated_df = curation.curate_objects(
        make_df(spark, rows, OBJECT_SCHEMA), str(tmp_path), infer=True
    )
    result_df = curated_df.select("index", "title", "follower_count", "downloaded")
    assert to_multiset(result_df) == to_multiset(
        [("7", None, 5, None), ("8", None, 6, True)]
    )


def test_scan_casts_pin_fields_and_preserves_extra_fields(spark, tmp_path):
    extra_fields = {f"key{n}": str(n) for n in range(5_000)}
    bodies = [
        '{"index": 1, "title": "a", "Title": "b", "x.y": 1, "x.y": 1e-4, "downloaded": true}',
        '[{"index": 2, "list": [1, 2], "none": null}, null]',
        json.dumps({"index": 3, **extra_fields}),
    ]
    objects = [
        make_archive_object(f"consumer{n}.json", text) for n, text in enumerate(bodies)
    ]
    data_dir = write_data_folder(
        tmp_path, pin_archive=[*objects, make_archive_object("other.json", '{"z": 1}')]
    )
    result_df = scan_documents(spark, data_dir).select(
        "index", "title", "downloaded", "other_fields"
    )
    assert result_df.orderBy("index").collect() == [
        (None, None, None, {}),
        (1, "a", True, {"Title": "b", "x.y": "0.0001"}),
        (2, None, None, {"list": "[1,2]", "none": None}),
        (3, None, None, extra_fields),
    ]


def test_inferred_double_preserves_integer_and_fractional_values(spark, tmp_path):
    objects = [
        make_archive_object("consumer1.json", '[{"index": 1}, {"index": 2.5e-1}]')
    ]
    result_df = scan_documents(spark, write_data_folder(tmp_path, pin_archive=objects))
    assert to_multiset(result_df.select("index")) == to_multiset([(1.0,), (0.25,)])


def test_loose_archive_matches_packed_archive(spark, medium_data, tmp_path):
    packed_df = dataset.read_archive_objects(spark, medium_data)
    write_loose_objects(packed_df, f"{tmp_path}/bucket")
    results = []
    for name, objects_df in (
        ("a", packed_df),
        ("b", LooseArchive(f"{tmp_path}/bucket").read(spark)),
    ):
        counts_df = curation.extract_follower_counts(objects_df, f"{tmp_path}/{name}")
        quarantined_df = (
            BatchTable(spark, f"{tmp_path}/{name}").read().select("object_key", "body")
        )
        results.append((to_multiset(counts_df), to_multiset(quarantined_df)))
    assert results[0] == results[1] and any(text == "" for _, text in results[1][1])


def is_document(row: dict) -> bool:
    return bool(re.fullmatch(r"consumer[^/]*\.json", row["object_key"]))


def test_inventory(spark, odd_data, odd_tables):
    def build_expected_entry(row: dict) -> tuple:
        data = row["body"].encode()
        record_count = len(brute_force.decode(row["body"]))
        status = "readable" if record_count else "no_records"
        if brute_force.load(data) is brute_force.NOT_JSON:
            status = "malformed" if data else "empty"
        metadata = (
            len(data),
            hashlib.md5(data).hexdigest(),
            is_document(row),
            record_count,
            status,
        )
        return row["object_key"], row["modified_at"], *metadata

    assert to_multiset(inventory_archive(spark, odd_data)) == to_multiset(
        map(build_expected_entry, odd_tables["pin_archive"])
    )


def test_restored_topic_contains_documents_in_order(spark, odd_data, odd_tables):
    documents = (row for row in odd_tables["pin_archive"] if is_document(row))
    values = {row["object_key"]: brute_force.load(row["body"]) for row in documents}
    rows = sorted(restore_topic_from_archive(spark, odd_data).collect(), key=position)
    assert len(rows) == len({position(row) for row in rows})
    assert {row.object_key: json.loads(row.payload) for row in rows} == {
        key: value for key, value in values.items() if value is not brute_force.NOT_JSON
    }
    assert rows == sorted(rows, key=lambda row: (row.msg_partition, row.modified_at))
    for row in rows:
        raw_id = isinstance(value := values[row.object_key], dict) and value.get(
            "unique_id"
        )
        assert row.unique_id == (raw_id if isinstance(raw_id, str) else None)
        assert row.payload.isascii() and not re.search("[\r\n]", row.payload)


def test_compaction_merges_objects_into_few_json_lines_files(spark, tmp_path):
    objects = [
        make_archive_object(f"k{n}", json.dumps(make_pin(title="a\nb"), indent=4))
        for n in range(100)
    ]
    repartitioned_df = make_df(
        spark, [*objects, make_archive_object("bad", "oops")], OBJECT_SCHEMA
    ).repartition(8)
    compaction.compact(
        repartitioned_df, f"{tmp_path}/packed", f"{tmp_path}/aside", records_per_file=50
    )
    files = list((tmp_path / "packed").glob("*.json"))
    lines = [line for path in files for line in path.read_text().splitlines()]
    assert len(files) == 2
    assert [json.loads(line)["title"] for line in lines] == ["a\nb"] * 100
    assert to_multiset(BatchTable(spark, f"{tmp_path}/aside").read()) == to_multiset(
        [make_archive_object("bad", "oops")]
    )


def test_incremental_curation_processes_each_object_once(spark, tmp_path):
    bucket = tmp_path / "bucket"
    bucket.mkdir()
    archive = LooseArchive(str(bucket))

    def run() -> list[str]:
        curated_df = incremental.curate_new_objects(spark, archive, f"{tmp_path}/out")
        return sorted(row.object_key for row in curated_df.collect())

    assert run() == []
    (bucket / "consumer2.json").write_text(body())
    assert run() == run() == ["consumer2.json"]
    (bucket / "consumer3.json").write_text("{cut")
    (bucket / "consumer1.json").write_text(body())
    os.utime(bucket / "consumer1.json", (10**9, 10**9))
    assert run() == ["consumer1.json", "consumer2.json"]
    assert BatchTable(spark, f"{tmp_path}/out/unreadable").read().count() == 1


@pytest.mark.parametrize("commit", ["rename", "marker"])
def test_batch_route_resumes_after_interruption(
    spark, tmp_path, monkeypatch, configure, commit
):
    configure({COMMIT_SETTING: commit})
    request_source = FileSource(f"{tmp_path}/log", REQUEST_SCHEMA)

    def run() -> list[int]:
        curated_df = incremental.run_batch_route(
            spark, request_source, f"{tmp_path}/route"
        )
        return sorted(row["index"] for row in curated_df.collect())

    def interrupt(*_):
        raise InterruptedError

    write_rows(
        tmp_path / "log/1",
        [make_request(1, body()), make_request(2, body())],
        REQUEST_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "curate_new_objects", interrupt)
        run()
    assert run() == [1, 1]
    write_rows(
        tmp_path / "log/2",
        [make_request(3, body(index=3)), make_request(4, "")],
        REQUEST_SCHEMA,
    )
    assert run() == [1, 1, 3]


def test_reprocessing_one_day_preserves_other_partitions(spark, tmp_path):
    def make_messages_df(title: str):
        rows = (
            make_message(day, body(title=title), time_at(days=day)) for day in range(3)
        )
        return make_df(spark, rows, MESSAGE_SCHEMA)

    reprocessing.rebuild(make_messages_df("old"), str(tmp_path))
    reprocessing.rebuild(make_messages_df("new"), str(tmp_path), date(2024, 5, 7))
    curated_df = (
        reprocessing.curated_table(spark, str(tmp_path)).read().orderBy("post_day")
    )
    assert [row.title for row in curated_df.collect()] == ["old", "new", "old"]


def test_upsert_is_idempotent(spark, odd_data, tmp_path):
    table = pin_state.current_pins_table(spark, str(tmp_path))
    results = []
    for _ in range(2):
        pin_state.initialize_from_source(table, dataset.source_pins(spark, odd_data))
        pin_state.upsert_latest_records(table, dataset.messages(spark, odd_data))
        results.append(to_multiset(table.read()))
    assert results[0] == results[1]
    assert {row[-1] for row in results[0]} == {"inserted", "updated", "unchanged"}
