"""File utilities that resolve the file system from the path (local, HDFS, S3, ...)."""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from pyarrow import NativeFile, RecordBatch
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

# Suffix of temporary files that a task is still writing.
TEMP_SUFFIX = ".fleetmotion-draft"

# Maps Hadoop S3 config keys, without the "fs.s3a." prefix, to PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SSL_KEY = "connection.ssl.enabled"
_S3_CONFIG_PATTERN = (
    rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join([*_S3_OPTIONS, _S3_SSL_KEY])})$"
)


class SharedPath:
    """A path accessed through the session's Hadoop configuration. Only usable on the driver."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The absolute path with its scheme, not URL-encoded."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_empty_folder(self) -> None:
        """Create the directory if needed. Raise if it is not empty, to avoid overwriting data."""
        self.make_folder()
        if self._fs.listStatusIterator(self._path).hasNext():
            raise FileExistsError(f"{self.qualified} is not empty")

    def child_names(self) -> list[str]:
        return [child.getPath().getName() for child in self._fs.listStatus(self._path)]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last child path that matches a glob pattern, if any."""
        matches = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to the file, which must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, path: str) -> None:
        """Rename to ``path``, which must not exist yet."""
        target = SharedPath(self._spark, path)
        if target.exists():
            raise FileExistsError(path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.qualified} to {path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


@dataclass(frozen=True)
class TaskStorage:
    """A serialisable copy of the session's storage settings, for opening files on executors."""

    settings: Mapping[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "TaskStorage":
        hadoop_conf = spark._jsc.hadoopConfiguration()
        overrides = spark._jsc.sc().conf().getAllWithPrefix("spark.hadoop.")
        keys = {
            *(pair._1() for pair in overrides),
            *hadoop_conf.getValByRegex(_S3_CONFIG_PATTERN),
        }
        return cls({key: hadoop_conf.get(key) for key in keys})

    def open(self, qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve a ``SharedPath.qualified`` value to a PyArrow file system and a path in it."""
        scheme, _, rest = qualified_path.partition(":")
        if scheme == "file":
            return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
        authority, _, path = rest.removeprefix("//").partition("/")
        if scheme in ("s3", "s3a", "s3n"):
            return (
                arrow_fs.S3FileSystem(**self.s3_options(authority)),
                f"{authority}/{path}",
            )
        if scheme in ("hdfs", "viewfs"):
            name_node = f"{scheme}://{authority}"
            extra_conf = dict(self.settings)
            return (
                arrow_fs.HadoopFileSystem(name_node, 0, extra_conf=extra_conf),
                f"/{path}",
            )
        return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")

    def s3_options(self, bucket: str) -> dict[str, str]:
        """Return PyArrow's S3 options for a bucket. Per-bucket settings override global ones."""

        def get_setting(key: str) -> str | None:
            default = self.settings.get(f"fs.s3a.{key}")
            return self.settings.get(f"fs.s3a.bucket.{bucket}.{key}", default)

        options = {
            option: get_setting(key)
            for key, option in _S3_OPTIONS.items()
            if get_setting(key)
        }
        return options | {
            "scheme": "http" if get_setting(_S3_SSL_KEY) == "false" else "https"
        }


@contextmanager
def replacing(system: arrow_fs.FileSystem, path: str) -> Iterator[NativeFile]:
    """Write via a temporary file, so failed or duplicate tasks never leave ``path`` incomplete."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}{TEMP_SUFFIX}"
    system.create_dir(parent_dir)
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    system.move(temp_path, path)


def for_each_partition(
    df: DataFrame, action: Callable[[Iterator[RecordBatch]], None]
) -> None:
    """Like ``DataFrame.foreachPartition``, with Arrow batches in place of pickled rows."""

    def process_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        action(batches)
        yield from ()

    df.mapInArrow(process_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
