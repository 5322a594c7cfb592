"""Built-in Python cleaners for the hooks in ``corkboard.operators.custom_cleaning``."""

import re
import sys

import pandas as pd
from pyspark import cloudpickle

from corkboard.functions.cleaners import COUNT_SUFFIXES

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LENIENT_COUNT_PATTERN = re.compile(r"([0-9]+)(?:\.([0-9]+))?([kKmMbB]?)")
_SUFFIX_EXPONENTS = {"": 0, "k": 3, "m": 6, "b": 9}
_BIGINT_MAX = 2**63 - 1
_INT_RANGE = (-(2**31), 2**31 - 1)


def read_count_leniently(text: str) -> int | None:
    """Parse a human-readable count (``1.5k``, ``5K``, ``1,300``), truncating to an integer."""
    match = _LENIENT_COUNT_PATTERN.fullmatch(text.replace(",", "").replace(" ", ""))
    if not match:
        return None
    integer_part, fraction, suffix = match.groups(default="")
    # Shifting the decimal point in the string is exact for any number of digits.
    exponent = _SUFFIX_EXPONENTS[suffix.lower()]
    digits = (integer_part + fraction.ljust(exponent, "0")[:exponent]).lstrip(
        "0"
    ) or "0"
    fits_bigint = len(digits) <= len(str(_BIGINT_MAX)) and int(digits) <= _BIGINT_MAX
    return int(digits) if fits_bigint else None


def parse_count_batch(texts: pd.Series) -> pd.Series:
    """Parse a batch of follower counts using the standard cleaning rules."""
    suffixes = "".join(COUNT_SUFFIXES)
    pattern = rf"(?:[0-9]+| *[+-]?[0-9]+ *[{suffixes}])"
    valid_texts = texts.where(texts.str.fullmatch(pattern, na=False))
    multipliers = valid_texts.str[-1].map(COUNT_SUFFIXES).astype("Float64").fillna(1)
    # Doubles represent every 32-bit int exactly; larger values only need to fail the range check.
    counts = valid_texts.str.strip(f" +{suffixes}").astype("Float64") * multipliers
    return counts.where(counts.between(*_INT_RANGE)).astype("Int32")


def parse_flag_batch(numbers: pd.Series) -> pd.Series:
    """Parse a batch of download flags using the standard cleaning rules."""
    return (numbers == 1).where(numbers.isin([0, 1]))
