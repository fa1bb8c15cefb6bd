"""Binary file I/O on shared storage from within Spark tasks.

Each task attempt writes to unique filenames, and a file is valid only if it is listed in a table
that Spark committed. Files orphaned by failed or speculative attempts are therefore never read.

Tasks access storage through PyArrow, which uses its own credentials rather than Hadoop's.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

SUPPORTED_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")


def validate_storage_uri(uri: str) -> None:
    """Fail fast if ``uri`` has a scheme that tasks cannot open."""
    if uri.partition(":")[0] not in SUPPORTED_SCHEMES:
        raise ValueError(
            f"tasks can write only to {', '.join(SUPPORTED_SCHEMES)} storage, not to {uri}"
        )


def make_unique_filename(index: int, suffix: str) -> str:
    """Return a filename that sorts by ``index`` and is unique across task attempts."""
    return f"{index:06d}-{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing. ``uri`` is a fully qualified path in Spark's format."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
