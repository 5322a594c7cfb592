import json
from pathlib import Path
from urllib.parse import urlparse

from corkboard.plans.takedown import WorkingCopy
from corkboard.queries.archive import erase_archived_pins
from corkboard.schema import OBJECT_SCHEMA
from tests import brute_force
from tests.support import make_archive_object, to_multiset, make_df

# Synthetic record covering JSON syntax that a parse/serialize round trip would alter.
EDGE_CASE_JSON = (
    r'{"unique_id": "Gone", "n": 1.10e400, "n": [{}, [1, 2]], "s": "\ud800 \"], {\\"}'
)
TAKEDOWN_PIN_JSON = '{"unique_id": "gone"}'
BODIES = {
    "consumer1.json": TAKEDOWN_PIN_JSON,
    "backup/consumer1.json": f"[{TAKEDOWN_PIN_JSON}, {TAKEDOWN_PIN_JSON}]",
    "mixed": f' [{TAKEDOWN_PIN_JSON},null,{EDGE_CASE_JSON},{{"unique_id": 7}},{{}},{TAKEDOWN_PIN_JSON}]\n',
    "other": EDGE_CASE_JSON,
    "cut-off": TAKEDOWN_PIN_JSON[:-1],
    "empty": "",
}


def make_working_copy(spark) -> WorkingCopy:
    return WorkingCopy(
        make_df(
            spark,
            [make_archive_object(*item) for item in BODIES.items()],
            OBJECT_SCHEMA,
        )
    )


def make_ids_df(spark, *ids):
    return spark.createDataFrame(
        [(unique_id,) for unique_id in ids], "unique_id string"
    )


def test_erase_removes_matching_records_and_preserves_others_verbatim(spark):
    report_df = make_working_copy(spark).erase(
        make_ids_df(spark, "gone", "gone", "7", None)
    )
    assert to_multiset(report_df) == to_multiset(
        [
            ("consumer1.json", "deleted", 1, 0, None),
            ("backup/consumer1.json", "deleted", 2, 0, None),
            ("mixed", "rewritten", 3, 3, f"[null,{EDGE_CASE_JSON},{{}}]"),
            ("other", "kept", 0, 1, EDGE_CASE_JSON),
            ("cut-off", "no_records", 0, 0, TAKEDOWN_PIN_JSON[:-1]),
            ("empty", "no_records", 0, 0, ""),
        ]
    )


def test_erase_deletes_previous_version_and_is_idempotent(spark):
    working_copy = make_working_copy(spark)
    files_before = working_copy.read().inputFiles()
    working_copy.erase(make_ids_df(spark, "gone"))
    assert files_before and not any(
        Path(urlparse(uri).path).exists() for uri in files_before
    )

    files_after = working_copy.read().inputFiles()
    rerun_rows = working_copy.erase(make_ids_df(spark, "gone")).collect()
    assert working_copy.read().inputFiles() == files_after
    assert [row.erased for row in rerun_rows] == [0] * 4


def test_erase_matches_brute_force_on_sample_archive(spark, odd_data, odd_tables):
    placeholder = brute_force.PLACEHOLDERS["image_src"]
    takedown_ids = {
        row["unique_id"]
        for row in odd_tables["pin_source"]
        if row["image_src"] == placeholder
    }
    takedown_ids.discard(None)
    bodies_by_key = {
        row["object_key"]: row["body"] for row in odd_tables["pin_archive"]
    }
    rows = erase_archived_pins(spark, odd_data).collect()
    assert sorted(row.object_key for row in rows) == sorted(bodies_by_key)
    assert any(row.erased for row in rows)
    for row in rows:
        raw_body = bodies_by_key[row.object_key]
        keep_mask = [
            record["unique_id"] not in takedown_ids
            for record in brute_force.decode(raw_body)
        ]
        assert (row.erased, row.remaining) == (
            keep_mask.count(False),
            keep_mask.count(True),
        )
        if all(keep_mask):
            assert (row.outcome, row.body) == (
                "kept" if keep_mask else "no_records",
                raw_body,
            )
        elif not any(keep_mask):
            assert (row.outcome, row.body) == ("deleted", None)
        else:
            retained = [
                element
                for element, keep in zip(json.loads(raw_body), keep_mask)
                if keep
            ]
            assert (row.outcome, json.loads(row.body)) == ("rewritten", retained)
