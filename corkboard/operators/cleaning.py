"""Cleaning of raw pins as a single projection, for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions import cleaners
from corkboard.schema import CURATED_FIELDS, PIN_FIELDS


@dataclass(frozen=True)
class CleaningRules:
    """Per-column cleaning rules. The fields are plain data, so they can be loaded from JSON.

    Multiple rules for the same column are applied in field order.
    """

    placeholders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    removals: Mapping[str, str] = field(default_factory=dict)
    count_suffixes: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    flags: Sequence[str] = ()

    def __post_init__(self) -> None:
        if any(
            isinstance(values, str)
            for values in (*self.placeholders.values(), self.flags)
        ):
            raise TypeError(
                "placeholders and flags take lists of texts, not a single text"
            )

    @property
    def columns(self) -> list[str]:
        return sorted(
            {*self.placeholders, *self.removals, *self.count_suffixes, *self.flags}
        )

    def cleaned(self, name: str) -> Column:
        """Return the expression that cleans the column ``name``."""
        value = F.col(name)
        if name in self.placeholders:
            value = cleaners.null_if_placeholder(value, self.placeholders[name])
        if name in self.removals:
            value = cleaners.remove_text(value, self.removals[name])
        if name in self.count_suffixes:
            value = cleaners.parse_count(value, self.count_suffixes[name])
        if name in self.flags:
            value = cleaners.parse_flag(value)
        return value


STANDARD_RULES = CleaningRules(
    placeholders={name: [text] for name, text in cleaners.PLACEHOLDERS.items()},
    removals={"save_location": cleaners.SAVE_LOCATION_LABEL},
    count_suffixes={"follower_count": cleaners.COUNT_SUFFIXES},
    flags=["downloaded"],
)


def cleaned(name: str) -> Column:
    """Return the expression that cleans the raw pin field ``name`` with the standard rules."""
    return STANDARD_RULES.cleaned(name)


def clean(pins: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Apply ``rules`` to their columns, keeping every row and column.

    ``pins`` may contain a subset of the pin fields. A rule for any other missing column raises
    ``ValueError``.
    """
    input_cols = pins.columns
    unknown_cols = [
        name for name in rules.columns if name not in (*input_cols, *PIN_FIELDS)
    ]
    if unknown_cols:
        raise ValueError(f"cleaning rules name unknown columns: {unknown_cols}")
    cols_to_clean = [name for name in rules.columns if name in input_cols]
    return pins.withColumns({name: rules.cleaned(name) for name in cols_to_clean})


def curate(
    pins: DataFrame, keep: Sequence[str] = (), rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Clean raw pins and select the columns in ``keep`` followed by the ten curated columns."""
    return clean(pins, rules).select(*keep, *CURATED_FIELDS)
