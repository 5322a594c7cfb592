"""Feature extraction from raw pins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import normalize_label, distinct_words
from corkboard.operators.cleaning import cleaned


def drop_null_ids(pins: DataFrame) -> DataFrame:
    """Drop rows with a null ``unique_id``."""
    return pins.filter(F.col("unique_id").isNotNull())


def extract_words(*fields: str) -> Column:
    """Return a ``words`` column with the distinct words in ``fields``, ignoring placeholders."""
    return distinct_words(*map(cleaned, fields)).alias("words")


def category_key() -> Column:
    """Return the ``subject`` join key: the normalized category, or an empty string if missing."""
    return F.coalesce(normalize_label(F.col("category")), F.lit("")).alias("subject")
