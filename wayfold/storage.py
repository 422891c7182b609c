"""File system helpers for use on both the driver and executors.

Apart from `qualify_path` and `exists`, every function takes a fully qualified path such as
``hdfs://namenode/maps`` or ``file:/data/maps``.
"""

import re
import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` against the cluster's default file system, as Spark's readers do."""
    file_system, hadoop_path = _resolve_hadoop_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, as resolved by Spark."""
    file_system, hadoop_path = _resolve_hadoop_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for `path` and the path within that file system."""
    uri = _URI.fullmatch(path)
    if uri is None:
        raise ValueError(f"Not a qualified path: {path}")
    root_uri = f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['authority'] or ''}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _connections[root_uri]
    return file_system, base_path.rstrip("/") + (uri["path"] or "").rstrip("/")


def file_size(path: str) -> int | None:
    """Return the size in bytes of the file at `path`, or None if it is a directory."""
    file_system, fs_path = resolve_filesystem(path)
    entry = file_system.get_file_info(fs_path)
    if entry.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"No such file or folder: {path}")
    return entry.size if entry.is_file else None


def file_sizes(directory: str, recursive: bool = True) -> dict[str, int]:
    """Return file sizes in bytes by relative path, or an empty dict if `directory` is missing."""
    file_system, fs_path = resolve_filesystem(directory)
    selector = fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    entries = file_system.get_file_info(selector)
    return {
        entry.path[len(fs_path) + 1 :]: entry.size for entry in entries if entry.is_file
    }


def open_file(path: str) -> NativeFile:
    """Open a file for random-access reading."""
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def write_file(path: str, content: bytes) -> None:
    """Write a small file atomically via a temporary file."""
    file_system, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, fs_path)


def _resolve_hadoop_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
