"""Tokenization, label normalization, URL checks and fingerprinting for raw pin fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from corkboard.functions.cleaners import PLACEHOLDERS, null_if_placeholder


def split_tags(tag_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase tags.

    Return an empty array for null or the placeholder.
    """
    text = F.coalesce(
        null_if_placeholder(tag_list, [PLACEHOLDERS["tag_list"]]), F.lit("")
    )
    tags = F.transform(F.split(F.lower(text), ","), lambda tag: F.trim(tag))
    return F.array_remove(F.array_distinct(tags), "")


def distinct_words(*texts: Column) -> Column:
    """Tokenize text columns into distinct lowercase words of Unicode letters and digits."""
    combined_text = F.lower(F.concat_ws(" ", *texts))
    return F.array_distinct(
        F.regexp_extract_all(combined_text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def normalize_label(text: Column) -> Column:
    """Trim spaces and convert to lowercase, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def is_http_url(text: Column) -> Column:
    return text.startswith("http://") | text.startswith("https://")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a null-safe, 32-byte SHA-256 digest of the column values.

    The digest replaces the full record in shuffles and streaming state.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
