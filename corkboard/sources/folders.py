"""Directory operations for any Hadoop-compatible file system."""

import logging
import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

# Set to "marker" to force commit markers, as used on object stores that lack atomic rename.
COMMIT_SETTING = "corkboard.commit"
COMMIT_MARKER_DIR = "_commits"
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs")

_log = logging.getLogger(__name__)


class Folder:
    """A directory such as ``/data/pins`` or ``hdfs:///pins``, which may not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._settings = settings or {}
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for name, value in self._settings.items():
            hadoop_conf.set(name, str(value))
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.location}/"
        )
        self._files = self._path.getFileSystem(hadoop_conf)
        self._asked_for_markers = hadoop_conf.get(COMMIT_SETTING) == "marker"

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}", self._settings)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the ``column=value`` partitions, sorted lexicographically."""
        if not self.exists():
            return []
        # Fetch the listing as a single "{path,path}" string. A stream has thousands of batches, so
        # one JVM call per path would take seconds.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(re.findall(rf"/{re.escape(column)}=([\w.-]+)[,}}]", listing))

    def create_temporary(self) -> Callable[[], None]:
        """Create this directory, which must not exist, and return a callback that deletes it.

        If the callback is never called, the directory is deleted when the application exits.
        """
        if self.exists():
            raise FileExistsError(self.location)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

        def cleanup() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return cleanup

    def has_markers(self) -> bool:
        """Return whether this directory uses marker files to track committed partitions."""
        return self._files.exists(self._path.suffix(f"/{COMMIT_MARKER_DIR}"))

    def added(self, column: str) -> dict[str, str]:
        """Map each partition value committed by ``add_once`` to its data location."""
        if not self.has_markers():
            return {
                v: f"{self.location}/{column}={v}"
                for v in self.partition_values(column)
            }
        markers = (
            name.rpartition(".")
            for name in (self / COMMIT_MARKER_DIR).partition_values(column)
        )
        return {
            v: f"{self.location}/{column}={v}/attempt={attempt}"
            for v, _, attempt in markers
        }

    def add_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Write the ``column=value`` partition with ``write_fn(location)`` unless it is committed.

        The commit is atomic and never overwrites data. On a file system, files are written to a
        hidden staging directory that is then renamed. On an object store, each attempt writes to a
        unique path and commits by creating a small marker file. Returns whether the partition was
        added.
        """
        target, (column, _, value) = self / name, name.partition("=")
        lacks_atomic_rename = (
            self._files.getUri().getScheme() not in _ATOMIC_RENAME_SCHEMES
        )
        use_markers = (
            self._asked_for_markers or lacks_atomic_rename or self.has_markers()
        )
        if value in self.added(column) if use_markers else target.exists():
            _log.warning(
                "%s was written by an earlier run and is kept", target.location
            )
            return False
        if use_markers:
            self._add_by_marker(column, value, write_fn)
            return True
        staging_dir = self / f".draft-{uuid.uuid4().hex}"
        write_fn(staging_dir.location)
        if target.exists() or not self._files.rename(staging_dir._path, target._path):
            raise OSError(
                f"cannot commit {target.location}; is another job writing to it?"
            )
        return True

    def _add_by_marker(
        self, column: str, value: str, write_fn: Callable[[str], None]
    ) -> None:
        marker_dir = self / COMMIT_MARKER_DIR
        attempt = f"x{uuid.uuid4().hex}"
        if not marker_dir.exists():
            if self.partition_values(column):
                raise OSError(
                    f"{self.location} was begun without markers, which would hide it"
                )
            # Once this directory exists, readers ignore data that has no commit marker.
            self._files.mkdirs(marker_dir._path)
        attempt_path = f"{column}={value}/attempt={attempt}"
        write_fn(f"{self.location}/{attempt_path}")
        marker_dir.put(f"{column}={value}.{attempt}", attempt_path)

    def put(self, name: str, text: str) -> None:
        """Create a small ASCII file, failing if it already exists."""
        stream = self._files.create((self / name)._path, False)
        stream.writeBytes(text)
        stream.close()
