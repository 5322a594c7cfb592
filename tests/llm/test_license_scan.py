import math
import re
import textwrap
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from corkboard.llm.license_matcher import LicenseMatcher
from corkboard.llm.license_scan import detect_license, scan_licenses
from corkboard.llm.license_templates import TEMPLATES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    with_clashing_columns,
)

FILE_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_detects_license_headers_regardless_of_wrapping(spark):
    cases = [(text, None) for text in EDGE_CASE_TEXTS]
    for license_id, template in dict(TEMPLATES).items():
        header = textwrap.indent(textwrap.fill(template, 60), " * ")
        notice = "/* Copyright (c) 2020 A. Person. All rights reserved.\n *\n"
        cases.append((f"{notice}{header}\n */\n{make_prose(1, 200)}", license_id))
    cases += [
        (
            f"{make_prose(2, 30_000)}\nLicensed under CC BY-NC 4.0.\n{make_prose(3, 99)}",
            "CC-BY-NC-4.0",
        ),
        ("   GNU GENERAL PUBLIC LICENSE\n     Version 3\n\nPreamble", "GPL-3.0"),
        ("# SPDX-License-Identifier: BSD-3-Clause\nimport os", "BSD-3-Clause"),
        (
            "The general public has the right to work under a new version of the software.",
            None,
        ),
        ("Sie kommt mit.\nMit.\nThe mit.", None),
        ("The license.\nThis work is under the bed.", None),
    ]
    result_df = documents(spark, [text for text, _ in cases]).select(
        "doc_id", detect_license("text")
    )
    assert [detected.license for _, detected in sorted(result_df.collect())] == [
        license_id for _, license_id in cases
    ]


def test_cosine_similarities_match_brute_force():
    def count_terms(text: str) -> Counter:
        return Counter(re.findall("[a-z0-9]+", text.lower()))

    doc_freq = Counter(
        term for _, term in {(n, t) for n, text in TEMPLATES for t in count_terms(text)}
    )

    def compute_tfidf(text: str) -> dict:
        weights = {
            term: math.sqrt(count)
            * (1 + math.log(len(dict(TEMPLATES)) / max(doc_freq[term], 1)))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(a: dict, b: dict) -> float:
        shared = a.keys() & b.keys()
        return (
            sum(a[term] * b[term] for term in shared)
            if len(shared) >= min(3, len(b))
            else 0
        )

    rng = Random(0)
    template_vectors = [compute_tfidf(template) for _, template in TEMPLATES]
    texts = [
        " ".join(
            term if rng.random() < 0.8 else "other"
            for term in count_terms(template).elements()
        )
        for _, template in TEMPLATES
    ]
    best_scores = [
        max(
            cosine_similarity(compute_tfidf(text), vector)
            for vector in template_vectors
        )
        for text in texts
    ]
    matches = LicenseMatcher(TEMPLATES, 0.8).matches(pa.array(texts))
    expected = {row: score for row, score in enumerate(best_scores) if score >= 0.8}
    assert {row: score for row, _, score, _ in matches} == pytest.approx(expected)
    assert 10 < len(expected) < len(texts)


def test_inherits_from_nearest_license_file(spark):
    cases = [
        ("repo/LICENSE", MIT, ("MIT", "declared", 0)),
        ("repo/src/deep/a.py", "code", ("MIT", "inherited", 0)),
        ("repo/src/b.py", APACHE, ("Apache-2.0", "declared", 2)),
        ("repo/vendor/COPYING.txt", APACHE, ("Apache-2.0", "declared", 3)),
        ("repo/vendor/LICENSE-MIT", MIT, ("MIT", "declared", 4)),
        ("/repo/./vendor//x/c.py", None, ("Apache-2.0", "inherited", 3)),
        ("repo/vendored/d.py", "", ("MIT", "inherited", 0)),
        ("repo/own/licence.md", "Ask us first", ("NOASSERTION", "inherited", 7)),
        ("repo/own/e.py", "code", ("NOASSERTION", "inherited", 7)),
        ("other/license.py", MIT, ("MIT", "declared", 9)),
        ("other/f.py", "code", (None, "none", None)),
        (None, MIT, ("MIT", "declared", 11)),
        (None, None, (None, "none", None)),
        ("", "code", (None, "none", None)),
    ]
    rows = [(doc_id, path, text) for doc_id, (path, text, _) in enumerate(cases)]
    files_df = with_clashing_columns(
        spark.createDataFrame([*rows, rows[0]], FILE_SCHEMA)
    )
    result_df = (
        scan_licenses(files_df)
        .orderBy("doc_id")
        .select("license", "origin", "licensed_by")
    )
    assert result_df.collect() == [expected for _, _, expected in [cases[0], *cases]]


def test_handles_root_license_and_empty_input(spark):
    files_df = spark.createDataFrame(
        [(1, "LICENSE", MIT), (None, "a/b", "code")], FILE_SCHEMA
    )
    assert [row.license for row in scan_licenses(files_df).collect()] == ["MIT", "MIT"]
    assert scan_licenses(files_df.limit(0)).collect() == []
