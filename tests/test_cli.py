import json

import pytest

from corkboard import cli
from corkboard.plans.pin_state import current_pins_table
from corkboard.sources.outputs import BatchTable
from corkboard.sources.topic import FolderTopic
from tests.support import (
    make_archive_object,
    body,
    make_message,
    make_request,
    make_source_row,
    write_data_folder,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""

    def run(line: str) -> None:
        cli.run(
            spark,
            cli.parse_arguments(
                [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
            ),
        )

    write_data_folder(
        tmp_path,
        pin_requests=[
            make_request(1, body(follower_count="5K")),
            make_request(2, "{cut"),
        ],
        pin_messages=[make_message(0, body(unique_id="posted", title="Posted"))],
        pin_archive=[make_archive_object("consumer1.json", body(title="Stored"))],
        pin_source=[make_source_row(unique_id=pin_id) for pin_id in "abc"],
    )
    return run


def test_batch_pipeline_end_to_end(spark, command, tmp_path):
    rules = {"count_suffixes": {"follower_count": {"K": 1000}}}
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    command("ingest --requests @pin_requests.parquet --topic @topic --rejects @rejects")
    command("archive --topic @topic --archive @archive")
    command("unpack --archive @archive --output @bucket")
    command(
        "curate --archive @bucket --loose --quarantine @bad --rules @rules.json --save-to @out"
    )
    assert (
        json.loads((tmp_path / "bucket/consumer1.json").read_text())["follower_count"]
        == "5K"
    )
    assert spark.read.parquet(f"{tmp_path}/out").select("follower_count").collect() == [
        (5_000,)
    ]


def test_streaming_pipeline_end_to_end(spark, command, tmp_path):
    command(
        "publish --source @pin_source.parquet --topic @topic --rejects @rejects --draws 10"
    )
    command("stream-clean --topic @topic --output @clean")
    command("upsert --source @pin_source.parquet --topic @topic --output @current")
    assert FolderTopic(f"{tmp_path}/topic").read(spark).count() == 10
    assert (
        BatchTable(spark, f"{tmp_path}/clean").read().filter("downloaded").count() == 10
    )
    assert current_pins_table(spark, f"{tmp_path}/current").read().count() == 3


REQUESTS = "--requests @pin_requests.parquet"
TOPIC = "--topic @pin_messages.parquet"
ARCHIVE = "--archive @pin_archive.parquet"
SOURCE = "--source @pin_source.parquet"


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("query validate_requests --data-dir @", "malformed"),
        (f"erase {ARCHIVE} --ids @pin_source.parquet --output @erased", "kept"),
        (f"fetch {SOURCE} --positions 1 9", " b|"),
        (f"curate {ARCHIVE} --quarantine @bad --infer-schema", "Stored"),
        (f"curate-new {ARCHIVE} --output @out", "consumer1.json"),
        (f"follower-counts {ARCHIVE} --quarantine @bad", "12000"),
        (f"route {REQUESTS} --output @out", "/data/art"),
        (f"rebuild {TOPIC} --output @out --day 2024-05-06", "Posted"),
        (f"replay {TOPIC} --start 2024-05-06T02:00+02:00", "Posted"),
        (f"stream latest {TOPIC} --output @out", "Posted"),
        (f"stream-ingest {REQUESTS} --topic @topic --output @out", "false"),
        (f"stream-changes {TOPIC} {SOURCE} --output @out", "new"),
        (f"stream-unpublished {REQUESTS} {TOPIC} --output @out", "pin-1"),
    ],
    ids=lambda text: text.split()[0],
)
def test_commands_print_results(command, capsys, line, shown):
    command(line)
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        f"redrive {REQUESTS} --topic @topic --rejects @out",
        f"backfill {TOPIC} {ARCHIVE} --output @out",
        f"compact {ARCHIVE} --quarantine @bad --output @out",
    ],
    ids=lambda text: text.split()[0],
)
def test_commands_write_output_files(command, tmp_path, line):
    command(line)
    assert list((tmp_path / "out").rglob("part-*"))


@pytest.mark.parametrize(
    "line",
    ["", "archive --topic t", "query nonsense --data-dir d", "route --conf novalue"],
)
def test_invalid_arguments_are_rejected(line):
    with pytest.raises(SystemExit):
        cli.parse_arguments(line.split())
