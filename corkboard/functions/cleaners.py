"""Standard cleaning functions, implemented as native column expressions.

Matching is exact: case-sensitive, with no trimming. Nulls propagate and invalid values never raise.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that the feed sends for missing values.
PLACEHOLDERS = {
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "tag_list": "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "image_src": "Image src error.",
}
# Prefix that the feed adds to each save location.
SAVE_LOCATION_LABEL = "Local save in "
# Multiplier for each suffix used in abbreviated follower counts.
COUNT_SUFFIXES = {"k": 1_000, "M": 1_000_000}


def parse_count(text: Column, suffixes: Mapping[str, int] = COUNT_SUFFIXES) -> Column:
    """Parse a count such as ``840``, ``12k`` or ``3M`` as an int.

    A number with a suffix may be signed and padded with spaces. Return null for any other format
    (``1.5k``, ``5K``, ``-5``) and for counts that overflow an int.
    """
    count = F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    for suffix in sorted(suffixes, key=len):
        number = F.regexp_extract(text, rf"\A *([+-]?[0-9]+) *{re.escape(suffix)}\z", 1)
        scaled = F.try_multiply(
            F.nullif(number, F.lit("")).try_cast("bigint"), F.lit(suffixes[suffix])
        )
        count = F.when(text.endswith(suffix), scaled).otherwise(count)
    return count.try_cast("int")


def parse_flag(number: Column) -> Column:
    """Map 1 to true, 0 to false and any other number to null (a cast would return true)."""
    return F.when(number.isin(0, 1), number == 1)


def null_if_placeholder(text: Column, placeholders: Iterable[str]) -> Column:
    return F.when(~text.isin(*placeholders), text)


def remove_text(text: Column, substring: str) -> Column:
    """Remove every occurrence of ``substring`` in one pass."""
    return F.replace(text, F.lit(substring), F.lit(""))
