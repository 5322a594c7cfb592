"""Detect each file's license, either declared in it or inherited from the nearest license file."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import map_chunks, encode_utf8
from corkboard.llm.license_matcher import LicenseMatcher
from corkboard.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from corkboard.operators.joins import join_skewed
from corkboard.workspace import materialize

# Matches the names of files whose license applies to their whole directory.
LICENSE_FILE_PATTERN = (
    r"(?i)\A(licen[cs]e|copying|unlicense)([-_][\w.-]+)?(\.(txt|md|rst|lesser))?\z"
)
UNRECOGNIZED = "NOASSERTION"

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "similarity": pa.float64(),
        "mentioned": pa.list_(pa.string()),
    }
)


def detect_license(
    text: Column | str,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> Column:
    """Detect licenses anywhere in ``text`` and return a (license, similarity, mentioned) struct.

    A passage matches if its cosine similarity to one of the (license, text) ``templates`` is at
    least ``threshold``. ``mentioned`` lists all matched licenses. ``license`` is the one with the
    highest evidence score, with ties broken by name; any license grant takes precedence over "All
    rights reserved". If nothing matches, as for null or empty text, both ``license`` and
    ``similarity`` are null.
    """

    def setup():
        matcher = LicenseMatcher(templates, threshold)

        def match_chunk(texts: pa.Array) -> pa.Array:
            matches_by_row = [[] for _ in range(len(texts))]
            for row, name, cosine, evidence in matcher.matches(texts):
                matches_by_row[row].append(
                    (name == ALL_RIGHTS_RESERVED, -evidence, name, cosine)
                )
            best_matches = (
                min(matches)[2:] if matches else (None, None)
                for matches in matches_by_row
            )
            mentioned = (
                sorted({name for _, _, name, _ in matches})
                for matches in matches_by_row
            )
            return pa.array(
                [(*best, names) for best, names in zip(best_matches, mentioned)],
                _MATCH_TYPE,
            )

        return match_chunk

    schema = "license string, similarity double, mentioned array<string>"
    return map_chunks(setup, schema, encode_utf8(text))


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return (doc_id, path, license, origin, similarity, licensed_by, mentioned) for each file.

    ``files`` must have ``doc_id``, ``text`` and a ``/``-separated ``path``. If a file declares its
    own license, ``origin`` is "declared". Otherwise the license comes from the nearest ancestor
    directory with a license file: ``origin`` is "inherited" and ``licensed_by`` is that file's
    ``doc_id``. A license file that matches no template propagates NOASSERTION instead of falling
    back to a parent directory. If a directory has several license files, the highest similarity
    wins, with ties broken by the smallest ``doc_id``.

    If neither applies, ``license`` is null and ``origin`` is "none". A null or empty text declares
    no license, and a null path inherits none. Duplicate rows each get the same result, other
    columns are ignored, and empty input returns no rows. Texts are read once and never shuffled.
    """
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    scanned = materialize(
        files.select(
            "doc_id",
            "path",
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "directory"
            ),
            F.try_element_at(path_parts, F.lit(-1))
            .rlike(LICENSE_FILE_PATTERN)
            .alias("governs"),
            detect_license("text", templates, threshold).alias("own"),
        )
    )
    inherited = _find_nearest_license_files(scanned)
    has_declared_license = F.col("own.license").isNotNull()

    def prefer_declared(declared: Column, fallback: Column) -> Column:
        return F.when(has_declared_license, declared).otherwise(fallback)

    fallback_origin = F.when(F.col("file").isNotNull(), "inherited").otherwise("none")
    return join_skewed(scanned, inherited, "directory", "left").select(
        "doc_id",
        "path",
        prefer_declared(F.col("own.license"), F.col("file.license")).alias("license"),
        prefer_declared(F.lit("declared"), fallback_origin).alias("origin"),
        prefer_declared(F.col("own.similarity"), F.col("file.similarity")).alias(
            "similarity"
        ),
        prefer_declared(F.col("doc_id"), F.col("file.doc_id")).alias("licensed_by"),
        "own.mentioned",
    )


def _find_nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Return (directory, file) rows mapping each directory to its nearest license file.

    Directories are deduplicated on both sides of the join, so its size does not depend on how many
    files they contain.
    """
    license_file = F.struct(
        F.coalesce(-F.col("own.similarity"), F.lit(0.0)).alias("distance"),
        "doc_id",
        F.coalesce("own.license", F.lit(UNRECOGNIZED)).alias("license"),
        "own.similarity",
    )
    licensed_dirs = (
        scanned.filter("governs")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(license_file).alias("file"))
    )
    ancestors = (
        scanned.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, F.col("depth")))
    )
    return (
        join_skewed(ancestors, licensed_dirs, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("file", "depth").alias("file"))
    )
