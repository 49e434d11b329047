"""Read and write binary files from tasks on a file system shared by all executors.

Each task attempt writes to unique file names, and a file becomes visible only once the manifest
committed by Spark references it. Orphan files from failed or retried tasks are never read.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def generate_file_name(suffix: str) -> str:
    return f"{uuid4().hex}{suffix}"


def create(directory: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_seekable(directory: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(directory)
    return filesystem.open_input_file(f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI (unescaped, with ``s3a`` for S3) to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
