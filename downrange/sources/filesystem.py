"""Small-file I/O and directory listings on any Hadoop filesystem, including object stores."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_OBJECT_STORE_SCHEMES = ("s3", "s3a", "s3n", "gs", "oss")
_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"
_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same on any machine."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file in a directory, keyed by name."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local filesystem."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, raising an error if it already exists."""
    fs, hadoop_path = _resolve_path_without_checksum(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small UTF-8 file that becomes visible only once fully written."""
    write_text(spark, temp_path := make_temp_path(path), text)
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def replace_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file so that readers never see a partial write."""
    write_text(spark, temp_path := make_temp_path(path), text)
    swap_in(spark, temp_path, path)


def make_temp_path(path: str) -> str:
    """Return a unique sibling path of ``path`` that is hidden, so directory readers skip it."""
    parent, slash, name = path.rpartition("/")
    return f"{parent}{slash}.{name[:32]}.{uuid.uuid4().hex}.draft"


@contextmanager
def draft_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a temporary directory next to ``path`` and delete it on exit."""
    fs, hadoop_path = _resolve_path(spark, temp_dir := make_temp_path(path))
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def swap_in(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically create or replace ``path`` with the contents of the file ``draft``.

    This is a rename on HDFS and on local or mounted storage. On object stores it is an upload,
    which becomes visible only when complete. On other storage the path may be briefly missing.
    """
    (fs, target), (_, source) = _resolve_path_without_checksum(
        spark, path
    ), _resolve_path(spark, draft)
    hadoop = spark._jvm.org.apache.hadoop
    if fs.isDirectory(target):
        raise IsADirectoryError(path)
    scheme = fs.getUri().getScheme()
    if scheme in _OBJECT_STORE_SCHEMES:
        _copy(spark, [draft], path)
    elif scheme == "file":
        # LocalFileSystem also keeps Hadoop's checksum files in sync.
        if not hadoop.fs.LocalFileSystem(fs).rename(source, target):
            raise OSError(f"cannot replace {path}")
    else:
        rename_options = spark.sparkContext._gateway.new_array(
            hadoop.fs.Options.Rename, 1
        )
        rename_options[0] = hadoop.fs.Options.Rename.OVERWRITE
        context = hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(source, target, rename_options)


def concat_files(spark: SparkSession, drafts: Sequence[str]) -> str:
    """Concatenate files in the same directory and return the path of the result.

    The first file must be empty, and the input files may be consumed. HDFS only relinks their
    blocks; other storage requires a streaming copy.
    """
    fs, target = _resolve_path_without_checksum(spark, drafts[0])
    if len(drafts) == 1:
        return drafts[0]
    if not fs.hasPathCapability(target, _CONCAT_CAPABILITY):
        _copy(spark, drafts, merged_path := make_temp_path(drafts[0]))
        return merged_path
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path_class, len(drafts) - 1)
    for i, source in enumerate(drafts[1:]):
        sources[i] = path_class(source)
    fs.concat(target, sources)
    return drafts[0]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def _copy(spark: SparkSession, sources: Sequence[str], path: str) -> None:
    fs, hadoop_path = _resolve_path_without_checksum(spark, path)
    output_stream = fs.create(hadoop_path, True)
    for source in sources:
        with closing(fs.open(_resolve_path(spark, source)[1])) as input_stream:
            input_stream.transferTo(output_stream)
    # Closing the stream commits the upload, so it must not be closed after an error.
    output_stream.close()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_path_without_checksum(spark: SparkSession, path: str):
    """Bypass local checksum files, since a file and its checksum cannot be swapped atomically."""
    fs, hadoop_path = _resolve_path(spark, path)
    is_checksum_fs = is_instance_of(spark.sparkContext._gateway, fs, _CHECKSUM_FS_CLASS)
    return fs.getRawFileSystem() if is_checksum_fs else fs, hadoop_path
