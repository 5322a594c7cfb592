"""Data quality reports on raw pins and the effect of the cleaning rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.cleaners import PLACEHOLDERS
from corkboard.functions.text import fingerprint
from corkboard.operators.cleaning import STANDARD_RULES, CleaningRules, cleaned


def audit_cleaning(pins: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Count already null, newly nulled and usable values per category and cleaned column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_before"),
            (F.count(name) - F.count(rules.cleaned(name))).alias("nulled"),
            F.count(rules.cleaned(name)).alias("usable"),
        )
        for name in rules.columns
    ]
    row_count = F.col("null_before") + F.col("nulled") + F.col("usable")
    return (
        pins.groupBy("category")
        .agg(F.array(*column_stats).alias("tallies"))
        .select("category", F.inline_outer("tallies"))
        .withColumn("usable_share", F.col("usable") / row_count)
    )


def unparsed_count_shapes(pins: DataFrame) -> DataFrame:
    """Group unparseable follower counts by format pattern (e.g. ``9.9k`` for ``12.5k``)."""
    raw = F.col("follower_count")
    return (
        pins.groupBy(raw)
        .count()
        .filter(raw.isNotNull() & cleaned("follower_count").isNull())
        .groupBy(F.regexp_replace(raw, "[0-9]+", "9").alias("shape"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.min(raw).alias("example"),
        )
    )


def placeholder_lookalikes(pins: DataFrame) -> DataFrame:
    """Find values that represent missing data but do not exactly match a placeholder.

    A ``blank`` is empty or only spaces. A ``variant`` differs from its column's placeholder only in
    case, surrounding spaces or trailing periods.
    """
    candidates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            _lookalike_kind(F.col(name), placeholder).alias("kind"),
        )
        for name, placeholder in PLACEHOLDERS.items()
    ]
    return (
        pins.select(F.inline(F.array(*candidates)))
        .filter(F.col("kind").isNotNull())
        .groupBy("column_name", "raw_value", "kind")
        .agg(F.count("*").alias("row_count"))
    )


def _lookalike_kind(value: Column, placeholder: str) -> Column:
    def normalize(text: Column) -> Column:
        return F.lower(F.rtrim(F.trim(text), F.lit(".")))

    is_variant = (value != placeholder) & (
        normalize(value) == normalize(F.lit(placeholder))
    )
    return F.when(F.trim(value) == "", "blank").when(is_variant, "variant")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, empty and distinct counts, min/max length and the mode of each column.

    Values are compared as strings. An unusually frequent value is often an unknown placeholder.
    """
    columns = df.columns
    str_values = F.array(*(df[name].cast("string") for name in columns))
    value, row_count = F.col("value"), F.col("count")
    counts = (
        df.select(F.posexplode(str_values).alias("id", "value"))
        .groupBy("id", value)
        .count()
    )
    # Add a zero-count null row per column so empty input still produces a profile.
    dummy_rows = df.sparkSession.range(len(columns), numPartitions=1).withColumn(
        "count", F.lit(0)
    )
    mode = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("minus_rows"), value))
    )
    return (
        counts.unionByName(dummy_rows, allowMissingColumns=True)
        .groupBy(F.get(F.lit(columns), F.col("id").cast("int")).alias("column_name"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_count"),
            F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_values"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            (-mode["minus_rows"]).alias("top_count"),
        )
    )


def find_id_conflicts(df: DataFrame, first_id: str, second_id: str) -> DataFrame:
    """Find duplicate values in each of two ID columns.

    ``versions`` counts the distinct rows with that value, so 1 means harmless exact duplicates.
    ``other_ids`` counts the distinct values those rows have in the other ID column.
    """
    id_pairs = [
        F.struct(
            F.lit(id_col).alias("id_kind"),
            F.col(id_col).cast("string").alias("id_value"),
            F.col(other_id_col).cast("string").alias("other_id"),
        )
        for id_col, other_id_col in ((first_id, second_id), (second_id, first_id))
    ]
    return (
        df.groupBy(first_id, second_id, fingerprint(df.columns))
        .count()
        .groupBy(first_id, second_id)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .select(F.inline(F.array(*id_pairs)), "row_count", "versions")
        .filter(F.col("id_value").isNotNull())
        .groupBy("id_kind", "id_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("versions").alias("versions"),
            F.count("other_id").alias("other_ids"),
        )
        .filter(F.col("row_count") > 1)
    )
