"""Helpers for columns that are expensive to compute, such as parsed JSON or tokenized text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is not re-evaluated by downstream filters.

    Predicate pushdown copies expressions through a projection, but not through a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
