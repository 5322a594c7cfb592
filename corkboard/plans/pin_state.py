"""Current state and version history of each pin."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corkboard.operators.cleaning import clean
from corkboard.operators.decoding import decode_postings
from corkboard.operators.ordering import partition_by_range, top_per_group
from corkboard.schema import PIN_FIELDS, RECORD_ORDER, SOURCE_ORDER
from corkboard.sources.outputs import KeyedTable
from corkboard.workspace import materialize

TRACKED_FIELDS = ("title", "tag_list", "follower_count", "downloaded")


def current_pins_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the current-state table, which holds one cleaned row per ``unique_id``."""
    return KeyedTable(spark, location, ["unique_id"])


def initialize_from_source(table: KeyedTable, source: DataFrame) -> None:
    """Seed the table with each pin's first row in source order; no-op if already initialized."""
    order = [F.col(name).asc_nulls_last() for name in SOURCE_ORDER]
    seed_rows = top_per_group(
        source.filter(F.col("unique_id").isNotNull()), ["unique_id"], order, 1
    )
    table.upsert(
        clean(seed_rows).select(*PIN_FIELDS, F.lit("unchanged").alias("outcome")), 0
    )


def upsert_latest_records(table: KeyedTable, messages: DataFrame) -> None:
    """Upsert the latest record for each pin in ``messages``.

    ``outcome`` (inserted, updated or unchanged) is relative to the table's initial version, so
    merging the same messages again is idempotent.
    """
    latest_first = [F.col(name).desc() for name in RECORD_ORDER]
    latest = clean(
        top_per_group(decode_postings(messages), ["unique_id"], latest_first, 1)
    )
    baseline = table.read_first().select(
        "unique_id", F.struct(*PIN_FIELDS).alias("starting")
    )
    outcome = (
        F.when(F.col("starting").isNull(), "inserted")
        .when(F.col("starting") == F.struct(*PIN_FIELDS), "unchanged")
        .otherwise("updated")
    )
    joined = latest.join(baseline, "unique_id", "left")
    table.upsert(
        joined.select(*PIN_FIELDS, outcome.alias("outcome")), table.version() + 1
    )


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per pin and period of unchanged ``TRACKED_FIELDS``.

    A hot key has too many records for one window partition. Instead, records are split into equally
    sized range partitions, runs of equal values are found in each, and runs that span a partition
    boundary are merged.
    """
    runs = materialize(_aggregate_runs_by_range(messages))
    numbered_runs = runs.join(
        _count_preceding_versions(runs), ["unique_id", "range_no"]
    )
    version = F.col("versions_before") + F.col("run_no")
    # Emit each run for its own version and the previous one, which ends when the next one starts.
    is_own_version = F.col("own")
    return (
        numbered_runs.withColumn("own", F.explode(F.lit([True, False])))
        .groupBy(
            "unique_id",
            F.when(is_own_version, version).otherwise(version - 1).alias("version_no"),
        )
        .agg(
            F.min(F.when(is_own_version, F.col("first_ts"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("first_ts"))).alias("valid_to"),
            F.min(F.when(is_own_version, F.col("state"))).alias("state"),
            F.sum(F.when(is_own_version, F.col("records"))).alias("records"),
        )
        .filter(F.col("version_no") > 0)
        .select(
            "unique_id", "version_no", "valid_from", "valid_to", "state.*", "records"
        )
    )


def _aggregate_runs_by_range(messages: DataFrame) -> DataFrame:
    records = clean(decode_postings(messages, TRACKED_FIELDS))
    states = records.select(
        "unique_id", *RECORD_ORDER, F.struct(*TRACKED_FIELDS).alias("state")
    )
    # Materialize first, because computing the range boundaries requires a separate pass.
    partitioned = partition_by_range(materialize(states), ["unique_id", *RECORD_ORDER])
    range_window = Window.partitionBy("unique_id", "range_no").orderBy(*RECORD_ORDER)
    has_changed = ~F.col("state").eqNullSafe(F.lag("state").over(range_window))
    return (
        partitioned.withColumn("range_no", F.spark_partition_id())
        .withColumn("changed", has_changed.cast("int"))
        .withColumn("run_no", F.sum("changed").over(range_window))
        .groupBy("unique_id", "range_no", "run_no", "state")
        .agg(F.min("msg_ts").alias("first_ts"), F.count("*").alias("records"))
    )


def _count_preceding_versions(runs: DataFrame) -> DataFrame:
    """For each pin and range, count the versions that ended before the range's first run."""
    ranges = runs.groupBy("unique_id", "range_no").agg(
        F.max("run_no").alias("runs"),
        F.min_by("state", "run_no").alias("first_state"),
        F.max_by("state", "run_no").alias("last_state"),
    )
    pin_window = Window.partitionBy("unique_id").orderBy("range_no")
    is_continued = (
        F.col("first_state")
        .eqNullSafe(F.lag("last_state").over(pin_window))
        .cast("int")
    )
    versions_before = F.sum("new_versions").over(pin_window) - F.col("runs")
    return ranges.withColumn("new_versions", F.col("runs") - is_continued).select(
        "unique_id", "range_no", versions_before.alias("versions_before")
    )
