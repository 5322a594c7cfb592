"""Run streaming queries that write to an output directory exactly once, even across restarts.

The checkpoint is stored in the output directory to keep the two in sync. By default, a job stops
after processing all available data; with ``follow``, it runs until stopped.

These jobs use no watermarks because late messages must always be processed. State is therefore
never evicted, and is kept on disk in RocksDB unless the session configures another state store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corkboard.session import session_defaults
from corkboard.sources.outputs import BatchTable, KeyedTable, empty_dataframe
from corkboard.workspace import is_local, scratch_scope

BatchWriter = Callable[[DataFrame, int], object]

_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a ``read`` function that returns its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()

    def viewed_as(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a job for the same query that applies ``transform`` to the output on read."""
        return StreamJob(self.query, lambda: transform(self.read()))


def start_stream(
    rows: DataFrame,
    write: BatchWriter,
    location: str,
    follow: bool = False,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write`` with each micro-batch and its ID. The last batch may replay after a failure.

    ``write`` returns False if it skipped a batch. That batch is still evaluated against a no-op
    sink, because Spark only commits state while computing the rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            if write(batch_df, batch_id) is False:
                batch_df.write.format("noop").mode("append").save()

    writer = rows.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{location}/_checkpoint")
    if not follow:
        writer = writer.trigger(availableNow=True)
    with session_defaults(rows.sparkSession, _state_defaults(rows.sparkSession)):
        return writer.start()


def start_appending(rows: DataFrame, location: str, follow: bool = False) -> StreamJob:
    """Append the stream's rows to the table at ``location``."""
    table = BatchTable(rows.sparkSession, location, rows.schema)
    return StreamJob(start_stream(rows, table.append, location, follow), table.read)


def start_upserting(
    agg_df: DataFrame, keys: Sequence[str], location: str, follow: bool = False
) -> StreamJob:
    """Upsert the changed rows of a streaming aggregation into the table at ``location``."""
    spark = agg_df.sparkSession
    table = KeyedTable(spark, location, keys)

    def read() -> DataFrame:
        return (
            empty_dataframe(spark, agg_df.schema)
            if table.version() is None
            else table.read()
        )

    query = start_stream(agg_df, table.upsert, location, follow, mode="update")
    return StreamJob(query, read)


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults that a query captures at startup unless already configured.

    AQE never resizes state partitions, and each is a database that commits on every micro-batch,
    so the default is one per core. On a cluster, some executors may not have registered yet.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local(spark) else max(cores, int(spark.conf.get(_PARTITIONS)))
    )
    return {**_STATE_SETTINGS, _PARTITIONS: str(num_partitions)}
