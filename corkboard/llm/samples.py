"""Deterministic, size-limited samples for fitting models and indexes."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.llm.batches import encode_utf8


def collect_sample(
    df: DataFrame, size: int, row_count: int | None = None
) -> dict[str, pa.Array]:
    """Collect up to ``size`` rows as Arrow columns, sampled and ordered by a hash of ``id``.

    Pass ``row_count``, if known, to skip counting. Rows are pre-filtered within their partitions,
    so the cost of the final sort does not grow with the table.
    """
    row_count = df.count() if row_count is None else row_count
    sample_hash = F.xxhash64("id", F.lit("sample"))
    candidates = df.filter(F.pmod(sample_hash, max(row_count, 1)) < 2 * size + 50)
    table = candidates.orderBy(sample_hash).limit(size).toArrow()
    return {name: table[name].combine_chunks() for name in table.column_names}


def collect_excerpts(docs: DataFrame, size: int, max_chars: int) -> pa.Array:
    """Sample up to ``size`` documents and collect a UTF-8 excerpt of up to ``max_chars`` from each.

    The start offset is derived from a hash of ``doc_id``, so that models are not trained only on
    headers. Null texts are treated as empty, and rows with a null id are dropped.
    """
    n_positions = F.greatest(F.length("text") - max_chars + 1, F.lit(1))
    start = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), n_positions).cast("int") + 1
    excerpts = docs.select("doc_id", encode_utf8(F.substring("text", start, max_chars)))
    return collect_sample(excerpts.toDF("id", "text").dropna(subset="id"), size)["text"]
