"""Per-column comparisons of raw and cleaned source values, for spot-checking cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.operators.cleaning import cleaned
from corkboard.queries import sql_parts as sql
from corkboard.sources import dataset


def _compare_raw_and_cleaned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    pins = dataset.source_pins(spark, data_dir)
    return pins.select(
        "unique_id", F.col(name).alias("raw_value"), cleaned(name).alias(name)
    )


def _compare_raw_and_cleaned_sql(name: str) -> str:
    pins_sql = sql.cleaned(f"(SELECT *, {name} AS raw_value FROM pin_source)")
    return f"SELECT unique_id, raw_value, {name} FROM {pins_sql}"


def cleaned_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw follower count with its parsed integer value."""
    return _compare_raw_and_cleaned(spark, data_dir, "follower_count")


CLEANED_FOLLOWER_COUNTS_SQL = _compare_raw_and_cleaned_sql("follower_count")


def cleaned_download_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw download flag with its parsed boolean value."""
    return _compare_raw_and_cleaned(spark, data_dir, "downloaded")


CLEANED_DOWNLOAD_FLAGS_SQL = _compare_raw_and_cleaned_sql("downloaded")


def cleaned_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag list before and after replacing the placeholder with null."""
    return _compare_raw_and_cleaned(spark, data_dir, "tag_list")


CLEANED_TAG_LISTS_SQL = _compare_raw_and_cleaned_sql("tag_list")


def cleaned_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title before and after replacing the placeholder with null."""
    return _compare_raw_and_cleaned(spark, data_dir, "title")


CLEANED_TITLES_SQL = _compare_raw_and_cleaned_sql("title")


def cleaned_image_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image URL before and after replacing the placeholder with null."""
    return _compare_raw_and_cleaned(spark, data_dir, "image_src")


CLEANED_IMAGE_SOURCES_SQL = _compare_raw_and_cleaned_sql("image_src")


def cleaned_save_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each save location before and after stripping its label."""
    return _compare_raw_and_cleaned(spark, data_dir, "save_location")


CLEANED_SAVE_LOCATIONS_SQL = _compare_raw_and_cleaned_sql("save_location")


def cleaned_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description before and after replacing the placeholder with null."""
    return _compare_raw_and_cleaned(spark, data_dir, "description")


CLEANED_DESCRIPTIONS_SQL = _compare_raw_and_cleaned_sql("description")
