"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from corkboard.session import session_defaults
from corkboard.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_callbacks: ContextVar[list[Callable[[], None]]] = ContextVar("removals")
_table_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="corkboard-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory in shared storage and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise at application exit.
    """
    return _new_folder(spark)[0]


def _new_folder(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    folder = Folder(spark, _shared_folder(spark)) / f"corkboard-{uuid.uuid4().hex}"
    cleanup = folder.create_temporary()
    _cleanup_callbacks.get([]).append(cleanup)
    return folder.location, cleanup


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running jobs don't accumulate them.

    DataFrames that read from them must not be used afterwards. Can also be used as a decorator.
    """
    callbacks = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for cleanup in callbacks:
            cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and avoids recomputation across consumers. Unlike a checkpoint, the
    table supports column pruning and has accurate size statistics, so Spark only broadcasts it if
    it is actually below ``spark.sql.autoBroadcastJoinThreshold``. Upstream shuffle files are
    cleaned up as soon as the write completes.
    """
    spark = rows.sparkSession
    scratch_dir, cleanup = _new_folder(spark)
    with session_defaults(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.parquet(f"{scratch_dir}/rows")
    table = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _table_cleanup_callbacks[table] = cleanup
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed."""
    for table in tables:
        _table_cleanup_callbacks.pop(table)()
