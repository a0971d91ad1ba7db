"""Path handling and small-file I/O for any file system supported by both Spark and Arrow."""

from __future__ import annotations

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Any

from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with Spark's default file system, so that Arrow resolves it to the same location."""
    if _URI.fullmatch(path):
        return path
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"{path!r} must be an absolute path or a URI on {default_fs}")
    return default_fs.rstrip("/") + path


def resolve_path(root: str, path: str) -> str:
    """Resolve `path` relative to `root`. Absolute paths and URIs are returned unchanged."""
    return path if _URI.fullmatch(path) else posixpath.join(root, path)


def encode_folder_name(name: str) -> str:
    """Encode `name` as a collision-free folder name with no separators, dots or glob characters."""
    return re.sub(r"^_|[^A-Za-z0-9_-]", lambda match: f"~{ord(match[0]):x}~", name)


def decode_folder_name(folder: str) -> str:
    """Decode a folder name produced by `encode_folder_name`."""
    return re.sub(r"~([0-9a-f]+)~", lambda match: chr(int(match[1], 16)), folder)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Split a qualified path into an Arrow file system, which is also usable on executors, and a path within it."""
    uri_match = _URI.fullmatch(uri)
    if uri_match is None:
        return LocalFileSystem(), uri
    path = uri_match["path"] or "/"
    if uri_match["scheme"] == "file":
        return LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    filesystem, root = FileSystem.from_uri(
        f"{scheme}://{uri_match['authority'] or ''}/"
    )
    return filesystem, root.rstrip("/") + path


def exists(uri: str) -> bool:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != FileType.NotFound


def list_folder(uri: str) -> list[FileInfo]:
    """List a folder non-recursively. Return an empty list if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    if filesystem.get_file_info(path).type == FileType.NotFound:
        return []
    return filesystem.get_file_info(FileSelector(path))


def list_in_batches(uri: str, batch_size: int) -> Iterator[Sequence[FileInfo]]:
    """List a folder in batches. Local or mounted folders are scanned lazily; Arrow lists remote folders eagerly."""
    filesystem, path = resolve_filesystem(uri)
    if isinstance(filesystem, LocalFileSystem) and exists(uri):
        with os.scandir(path) as entries:
            for batch in batched(entries, batch_size):
                yield filesystem.get_file_info([entry.path for entry in batch])
    else:
        yield from batched(list_folder(uri), batch_size)


def read_bytes(uri: str) -> bytes:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        return file.read()


def read_json(uri: str) -> Any:
    return json.loads(read_bytes(uri))


def write_bytes_atomic(uri: str, content: bytes) -> None:
    """Write a small file to a hidden temporary path and rename it, so that readers never see a partial write."""
    filesystem, path = resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, path)


def write_json_atomic(uri: str, document: Any) -> None:
    write_bytes_atomic(uri, json.dumps(document).encode())
