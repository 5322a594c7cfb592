"""Takedowns: erase the requested pins from every archive object, including backups."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corkboard.functions.json_text import STRING_PATTERN
from corkboard.operators.decoding import pin_schema, with_records
from corkboard.operators.joins import join_skewed
from corkboard.schema import OBJECT_SCHEMA
from corkboard.workspace import discard, materialize

_JSON_TOKEN_PATTERN = re.compile(rf"{STRING_PATTERN}|[\[\]{{}},]")


class WorkingCopy:
    """A materialized copy of an archive that erases pins without retaining previous versions.

    The copy is stored in the shared scratch folder and the source archive is never modified. To
    persist the result, write ``read()`` to a new location, verify it, then retire the original.
    """

    def __init__(self, objects: DataFrame):
        self._objects = materialize(objects.select(*OBJECT_SCHEMA.names))

    def read(self) -> DataFrame:
        """Return the current objects. Erasing more pins invalidates the returned DataFrame."""
        return self._objects

    def erase(self, takedown_ids: DataFrame) -> DataFrame:
        """Erase records whose ``unique_id`` is in ``takedown_ids``, ignoring nulls and duplicates.

        Returns one row (object_key, outcome, erased, remaining, body) per object present before
        the call, read back from the copy. The outcome is ``deleted`` if all of an object's records
        are erased and ``rewritten`` if only some are. Other objects are unchanged and reported as
        ``kept`` or ``no_records``. If nothing matches, as on a rerun, the copy is not rewritten.
        """
        matches = materialize(_find_affected_objects(self._objects, takedown_ids))
        if not matches.isEmpty():
            previous_objects = self._objects
            self._objects = materialize(
                _remove_matched_records(previous_objects, matches)
            )
            discard(previous_objects)
        return _build_erasure_report(self._objects, matches)


def _find_affected_objects(objects: DataFrame, takedown_ids: DataFrame) -> DataFrame:
    """Return (object_key, places, emptied) for each object containing a pin in ``takedown_ids``."""
    records = with_records(objects, "body", pin_schema(["unique_id"])).select(
        "object_key",
        F.size("records").alias("held"),
        F.posexplode("records.unique_id").alias("place", "unique_id"),
    )
    return (
        join_skewed(
            records,
            takedown_ids.select("unique_id").distinct(),
            "unique_id",
            "left_semi",
        )
        .groupBy("object_key", "held")
        .agg(F.collect_set("place").alias("places"))
        .select(
            "object_key", "places", (F.size("places") == F.col("held")).alias("emptied")
        )
    )


def _remove_matched_records(objects: DataFrame, matches: DataFrame) -> DataFrame:
    rewritten = objects.join(matches.filter("NOT emptied"), "object_key").withColumn(
        "body", _remove_array_elements(F.col("body"), F.col("places"))
    )
    unchanged = objects.join(matches, "object_key", "left_anti")
    return unchanged.unionByName(rewritten.select(*objects.columns))


def _remove_array_elements(json_array: Column, indices: Column) -> Column:
    """Remove the elements at ``indices`` from a well-formed JSON array, keeping the rest verbatim.

    Parsing and reserializing with Spark would round numbers and corrupt unpaired surrogates.
    """

    def split_elements(text: str) -> Iterator[str]:
        depth, start = 0, text.index("[") + 1
        for token in _JSON_TOKEN_PATTERN.finditer(text, start):
            if depth == 0 and token[0] in (",", "]"):
                yield text[start : token.start()]
                start = token.end()
            depth += (token[0] in ("[", "{")) - (token[0] in ("]", "}"))

    def remove_elements(text: str, drop_indices: set[int]) -> str:
        remaining = (
            element
            for i, element in enumerate(split_elements(text))
            if i not in drop_indices
        )
        return f"[{','.join(remaining)}]"

    def remove_elements_batch(texts: pa.Array, drop_indices: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_elements, texts.to_pylist(), map(set, drop_indices.to_pylist())),
            pa.string(),
        )

    return F.arrow_udf(remove_elements_batch, "string")(json_array, indices)


def _build_erasure_report(objects: DataFrame, matches: DataFrame) -> DataFrame:
    retained = with_records(objects, "body", StructType()).select(
        "object_key", F.size("records").cast("bigint").alias("remaining"), "body"
    )
    deleted = matches.filter("emptied").select(
        "object_key", F.lit(0).alias("remaining")
    )
    erased_count = F.coalesce(F.array_size("places"), F.lit(0)).cast("bigint")
    outcome = (
        F.when(F.col("emptied"), "deleted")
        .when(erased_count > 0, "rewritten")
        .when(F.col("remaining") > 0, "kept")
        .otherwise("no_records")
    )
    return (
        retained.unionByName(deleted, allowMissingColumns=True)
        .join(matches, "object_key", "left")
        .select(
            "object_key",
            outcome.alias("outcome"),
            erased_count.alias("erased"),
            "remaining",
            "body",
        )
    )
