"""Streaming jobs that reconcile the topic against the source table or the request log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import fingerprint
from corkboard.functions.times import floor_time
from corkboard.operators.decoding import decode_postings
from corkboard.operators.joins import join_skewed
from corkboard.operators.validation import is_accepted, validate_bodies
from corkboard.schema import MESSAGE_POSITION, PIN_FIELDS
from corkboard.sources.outputs import BatchTable
from corkboard.streaming.runner import StreamJob, start_stream
from corkboard.workspace import materialize

_CHANGE_COLUMNS = (*MESSAGE_POSITION, "element_no", "unique_id")
# Prefiltering the source for a micro-batch shuffles each posted pin about four more times, so it
# only pays off if the source has more than that many rows per batch record.
_NARROWING_COST = 4


def start_change_detection(
    messages: DataFrame, source: DataFrame, location: str, follow: bool = False
) -> StreamJob:
    """Append the position of each record that has no exact match in ``source``.

    ``change_kind`` is ``new`` if the pin is missing from the source, otherwise ``changed``. The
    source is fingerprinted at job startup, so source updates are picked up on restart.
    """
    content_hash = fingerprint(PIN_FIELDS).alias("content")
    source_hashes = materialize(
        source.select("unique_id", content_hash).filter(F.col("unique_id").isNotNull())
    )
    source_count = source_hashes.count()
    records = decode_postings(messages).select(*_CHANGE_COLUMNS, content_hash)
    schema = records.select(*_CHANGE_COLUMNS, F.lit("").alias("change_kind")).schema
    table = BatchTable(messages.sparkSession, location, schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_records = materialize(batch_df)
        is_small = batch_records.count() * _NARROWING_COST < source_count
        lookup = (
            _filter_source_by_pins(batch_records, source_hashes)
            if is_small
            else source_hashes
        )
        table.append(_changes(batch_records, lookup), batch_id)

    return StreamJob(start_stream(records, write_batch, location, follow), table.read)


def _filter_source_by_pins(records: DataFrame, source: DataFrame) -> DataFrame:
    """Filter ``source`` to the pins in ``records``. Spark broadcasts a small batch for this join,
    which avoids shuffling the whole source on every micro-batch.
    """
    pin_ids = records.select("unique_id").distinct()
    return materialize(join_skewed(source, pin_ids, "unique_id", "left_semi"))


def _changes(records: DataFrame, source: DataFrame) -> DataFrame:
    """Classify records with no matching fingerprint in ``source`` as new or changed.

    The fingerprint includes the ID, so only unmatched records need an ID lookup.
    """
    # Materialize so that Spark has size statistics and skips the shuffle when few records differ.
    new_hashes = materialize(_find_unknown_values(records, source, "content"))
    changed = materialize(
        records.join(new_hashes, "content", "left_semi").select(*_CHANGE_COLUMNS)
    )
    new_pins = _find_unknown_values(changed, source, "unique_id").withColumn(
        "change_kind", F.lit("new")
    )
    return (
        join_skewed(changed, new_pins, "unique_id", "left")
        .fillna({"change_kind": "changed"})
        .select(*_CHANGE_COLUMNS, "change_kind")
    )


def _find_unknown_values(
    records: DataFrame, source: DataFrame, column: str
) -> DataFrame:
    """Return the distinct values of ``column`` that are in ``records`` but not in ``source``.

    Unlike an anti join, the aggregation deduplicates both inputs map-side before a single shuffle.
    """
    record_values = records.select(column, F.lit(False).alias("is_known"))
    all_values = record_values.union(source.select(column, F.lit(True)))
    distinct_values = all_values.groupBy(column).agg(
        F.bool_or("is_known").alias("is_known")
    )
    return distinct_values.filter(~F.col("is_known")).select(column)


def start_delivery_check(
    requests: DataFrame,
    messages: DataFrame,
    location: str,
    follow: bool = False,
    deadline: timedelta = timedelta(minutes=1),
) -> StreamJob:
    """Track accepted requests whose pin was not posted within ``deadline`` of the request.

    A stream-stream outer join would need a watermark and would produce every request-post pair for
    a hot key. Instead, the job appends to three tables: ``postings`` (posts aggregated by pin and
    time bucket), ``raised`` (requests unmatched on arrival) and ``cleared`` (requests matched
    later). The output is ``raised`` minus ``cleared``. All three are partitioned by day, and each
    micro-batch reads only the partitions its rows can match.
    """
    accepted = validate_bodies(requests).filter(is_accepted())
    accepted = accepted.select("request_id", "unique_id", "received_at")
    posts = decode_postings(messages, []).select("unique_id", "msg_ts")
    postings = _DailyLogTable(
        f"{location}/postings", _summarize_postings(posts, deadline), "period"
    )
    raised = _DailyLogTable(f"{location}/raised", accepted, "received_at")
    cleared = _DailyLogTable(f"{location}/cleared", accepted, "received_at")

    def read_pending(days: list[date] | None = None) -> DataFrame:
        return raised.read(days).join(cleared.read(days), "request_id", "left_anti")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        is_request = F.col("request_id").isNotNull()
        summaries = _summarize_postings(events.filter(~is_request), deadline)
        postings.append(summaries, batch_id)
        if batch_id > 0:
            pending = read_pending(_days_around(events, "msg_ts", deadline))
            still_pending = _find_undelivered_requests(pending, summaries, deadline)
            cleared.append(
                pending.join(still_pending, "request_id", "left_anti"), batch_id
            )
        new_requests = events.filter(is_request).select(*accepted.columns)
        candidates = postings.read(_days_around(new_requests, "received_at", deadline))
        raised.append(
            _find_undelivered_requests(new_requests, candidates, deadline), batch_id
        )

    event_stream = accepted.unionByName(posts, allowMissingColumns=True)
    return StreamJob(
        start_stream(event_stream, write_batch, location, follow), read_pending
    )


class _DailyLogTable:
    """An append-only table with ``template_df``'s schema, partitioned by the date of ``ts_col``."""

    def __init__(self, location: str, template_df: DataFrame, ts_col: str):
        self._day = F.col(ts_col).cast("date")
        schema = template_df.withColumn("day", self._day).schema
        self._table = BatchTable(template_df.sparkSession, location, schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        rebalanced_df = df.withColumn("day", self._day).hint("rebalance", "day")
        self._table.append(rebalanced_df, batch_id, partition_by=["day"])

    def read(self, days: list[date] | None) -> DataFrame:
        df = self._table.read(with_partitions=True)
        if days is not None:
            df = df.filter(F.col("day").isin(days))
        return df.select(*self._table.schema.names[:-1])


def _days_around(df: DataFrame, ts_col: str, margin: timedelta) -> list[date]:
    """Return the distinct dates within ``margin`` of any timestamp in ``ts_col``."""
    start, end = (
        (F.col(ts_col) + F.lit(offset)).cast("date") for offset in (-margin, margin)
    )
    days = df.select(F.explode(F.sequence(start, end))).distinct()
    return [day for (day,) in days.collect()]


def _summarize_postings(posts: DataFrame, deadline: timedelta) -> DataFrame:
    return posts.groupBy(
        F.col("unique_id").alias("pin"),
        floor_time(F.col("msg_ts"), deadline).alias("period"),
    ).agg(F.min("msg_ts").alias("first_ts"), F.max("msg_ts").alias("last_ts"))


def _find_undelivered_requests(
    requests: DataFrame, postings: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return the requests with no matching post within ``deadline``.

    Time buckets are ``deadline`` long, so a request is delivered if and only if the last post in
    its bucket is at or after it, or the first post in the next bucket is within the deadline.
    """
    received_at = F.col("received_at")
    timeout = F.lit(deadline)
    candidates = F.array(
        F.struct(F.col("period").alias("serves"), F.col("last_ts").alias("posted_at")),
        F.struct(
            (F.col("period") - timeout).alias("serves"),
            F.col("first_ts").alias("posted_at"),
        ),
    )
    is_delivered = (
        (F.col("unique_id") == F.col("pin"))
        & (floor_time(received_at, deadline) == F.col("serves"))
        & F.col("posted_at").between(received_at, received_at + timeout)
    )
    return requests.join(
        postings.select("pin", F.inline(candidates)), is_delivered, "left_anti"
    )
