"""Preprocessing of embedding tables for the vector operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one (id, vector) row per ``vec_id``, dropping rows with a null id.

    A vector is set to null unless all its components are finite. Duplicate ids are resolved by
    keeping the lexicographically greatest vector.
    """
    all_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (
        embeddings.select(
            F.col("vec_id").cast("long").alias("id"),
            F.when(all_finite, F.col("embedding")).alias("vector"),
        )
        .dropna(subset="id")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def quantize(embedding: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or null if it is non-finite or overflows."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)
