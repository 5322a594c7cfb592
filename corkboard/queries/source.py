"""Jobs that clean, preview and sample the source table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions import python_cleaners
from corkboard.functions.cleaners import PLACEHOLDERS, SAVE_LOCATION_LABEL
from corkboard.functions.json_text import to_ascii_json
from corkboard.operators import sampling
from corkboard.operators.cleaning import CleaningRules, clean, curate
from corkboard.operators.custom_cleaning import apply_batch_cleaner, apply_value_cleaner
from corkboard.queries import sql_parts as sql
from corkboard.schema import CURATED_FIELDS, PIN_FIELDS, SOURCE_ORDER
from corkboard.sources import dataset

# Example rules for another feed, with additional placeholders and count suffixes.
WIDER_RULES = CleaningRules(
    placeholders={
        "title": [PLACEHOLDERS["title"], ""],
        "description": [PLACEHOLDERS["description"], "No description available", ""],
    },
    removals={"save_location": f"{SAVE_LOCATION_LABEL}/data/"},
    count_suffixes={
        "follower_count": {"k": 10**3, "K": 10**3, "m": 10**6, "M": 10**6, "B": 10**9}
    },
)


def clean_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven standard cleaners to every source row, replacing the raw values."""
    return clean(dataset.source_pins(spark, data_dir))


CLEAN_PINS_SQL = f"SELECT * FROM {sql.cleaned(sql.SOURCE)}"


def curated_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every source row and select the ten curated columns."""
    return curate(dataset.source_pins(spark, data_dir))


CURATED_PINS_SQL = f"SELECT {sql.CURATED_COLUMNS} FROM {sql.cleaned(sql.SOURCE)}"


def clean_with_custom_rules(
    spark: SparkSession, data_dir: str, rules: CleaningRules = WIDER_RULES
) -> DataFrame:
    """Clean every source row with ``rules`` and return the id and free-text columns."""
    return clean(dataset.source_pins(spark, data_dir), rules).select(
        "index",
        "unique_id",
        "title",
        "description",
        "follower_count",
        "tag_list",
        "save_location",
    )


CLEAN_WITH_CUSTOM_RULES_SQL = """
SELECT pin_index AS index, unique_id,
    if(title IN ('No Title Data Available', ''), NULL, title) AS title,
    if(description IN ('No description available Story format', 'No description available', ''),
        NULL, description) AS description,
    TRY_CAST(CASE
        WHEN regexp_full_match(follower_count, '[0-9]+') THEN TRY_CAST(follower_count AS BIGINT)
        WHEN regexp_full_match(follower_count, ' *[+-]?[0-9]+ *[kKmMB]')
        THEN TRY_CAST(left(follower_count, -1) AS INTEGER)::BIGINT * CASE
            lower(right(follower_count, 1)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000
            ELSE 1000000000 END
        END AS INTEGER) AS follower_count,
    tag_list, replace(save_location, 'Local save in /data/', '') AS save_location
FROM pin_source"""


def apply_custom_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw follower count with the value parsed by a lenient Python cleaner."""
    pins = dataset.source_pins(spark, data_dir).select(
        "index", "unique_id", "follower_count"
    )
    cleaner = python_cleaners.read_count_leniently
    return apply_value_cleaner(
        pins, "follower_count", cleaner, "bigint", output="followers"
    )


APPLY_CUSTOM_CLEANER_SQL = r"""
WITH split AS (
    SELECT *, regexp_extract(replace(replace(follower_count, ',', ''), ' ', ''),
        '^([0-9]+)(?:(\.[0-9]{1,9})[0-9]*)?([kKmMbB]?)$', ['whole', 'fraction', 'suffix']) AS part
    FROM pin_source
)
SELECT pin_index AS index, unique_id, follower_count,
    try(floor(TRY_CAST(part.whole || part.fraction AS DECIMAL(28, 9)) * CASE lower(part.suffix)
        WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'b' THEN 1000000000 ELSE 1 END)::BIGINT)
    AS followers
FROM split"""


def apply_vectorized_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean follower counts and download flags with vectorized pandas functions."""
    pins = dataset.source_pins(spark, data_dir)
    pins = apply_batch_cleaner(
        pins, "follower_count", python_cleaners.parse_count_batch, "int"
    )
    pins = apply_batch_cleaner(
        pins, "downloaded", python_cleaners.parse_flag_batch, "boolean"
    )
    return pins.select("index", "unique_id", "follower_count", "downloaded")


APPLY_VECTORIZED_CLEANERS_SQL = f"""
SELECT index, unique_id, follower_count, downloaded FROM {sql.cleaned(sql.SOURCE)}"""


def encoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each source row as an ASCII JSON message payload."""
    payload = to_ascii_json(F.struct(*PIN_FIELDS)).cast("string")
    return dataset.source_pins(spark, data_dir).select(payload.alias("payload"))


def preview_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show and return the first 20 curated pins, sorted by all columns."""
    return sampling.preview(curated_pins(spark, data_dir), CURATED_FIELDS)


PREVIEW_CURATED_SQL = f"{CURATED_PINS_SQL} ORDER BY ALL NULLS LAST LIMIT 20"


def fetch_at_offset(
    spark: SparkSession, data_dir: str, positions: Iterable[int] | None = None
) -> DataFrame:
    """Return the source rows at zero-based ``positions``; the default positions span the table."""
    pins = dataset.source_pins(spark, data_dir)
    if positions is None:
        row_count = pins.count()
        positions = [0, 11_000, row_count // 2, row_count - 1, row_count]
    return sampling.get_rows_at_positions(pins, SOURCE_ORDER, positions)


_NUMBERED = f"""numbered AS (
    SELECT row_number() OVER (ORDER BY {sql.SOURCE_ORDER}) - 1 AS row_position, *,
        count(*) OVER () AS size
    FROM {sql.SOURCE})"""
FETCH_AT_OFFSET_SQL = f"""
WITH {_NUMBERED}
SELECT * EXCLUDE (size) FROM numbered WHERE row_position IN (0, 11000, size // 2, size - 1, size)"""


def sample_with_replacement(
    spark: SparkSession,
    data_dir: str,
    draws: int | None = None,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of source rows; ``draws`` defaults to the row count."""
    pins = dataset.source_pins(spark, data_dir)
    return sampling.random_sample_with_replacement(pins, SOURCE_ORDER, draws, seed)


SAMPLE_WITH_REPLACEMENT_SQL = f"""
WITH {_NUMBERED}, draws AS (
    SELECT row_position AS draw_no, ('0x' || md5('100:' || draw_no)[:15])::BIGINT % size AS drawn
    FROM numbered
)
SELECT draw_no, row_position, {sql.PIN_COLUMNS} FROM draws JOIN numbered ON drawn = row_position"""
