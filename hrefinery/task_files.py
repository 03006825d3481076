"""Direct file I/O from Spark tasks, for streaming reads, byte-range reads and raw binary writes.

Paths use the format that Spark reports. They are opened through Arrow, which accesses mounted filesystems, HDFS,
S3, Google Cloud Storage and Azure using credentials from the executor's environment.
"""

import io
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCATION_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?)?(?P<path>/.*)",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def open_ranges(location: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at``, which fetches only the requested bytes."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def open_buffered(location: str, buffer_bytes: int = 1 << 20) -> io.BufferedReader:
    """Open a buffered, seekable file for mostly sequential reads."""
    return io.BufferedReader(open_ranges(location), buffer_bytes)


@contextmanager
def publishing(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``location`` on success. A retried task overwrites it."""
    filesystem, path = _resolve_filesystem(location)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    parts = _LOCATION_PATTERN.fullmatch(location)
    if not parts:
        raise ValueError(f"a task needs an absolute path, not {location}")
    if parts["scheme"] in (None, "file"):
        return fs.LocalFileSystem(), parts["path"]
    root_uri = f"{_ARROW_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['authority'] or ''}/"
    if root_uri not in _connections:
        _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _connections[root_uri]
    return filesystem, base_path.rstrip("/") + parts["path"]
