"""Versioned outputs with atomic commits.

Every write goes to a new numbered directory (``v000001``, ``v000002``, ...) and is committed only
once that directory contains a ``_SUCCESS`` marker. A rerun therefore replaces an output without
deleting anything, and a job that fails midway leaves the previous version active. Each output
assumes a single writer. Cleanup of superseded versions is left to the storage retention policy.

``_manifest.json``, stored next to the versions, lists the active directories under ``paths``, so
readers do not depend on this library. It is replaced atomically and is safe to read at any time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downrange.sources import filesystem

log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_MANIFEST_FILE = "_manifest.json"
_DOCUMENT_FILE = "content.json"
_DESCRIPTION_FILE = "_description.json"
_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d+)(?P<added>_add)?(?:-(?P<tag>.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A single write to an output: an append if ``added`` is true, otherwise an overwrite."""

    number: int
    added: bool
    tag: str | None
    folder: str


@contextmanager
def new_version(
    spark: SparkSession, root: str, tag: str | None = None, added: bool = False
) -> Iterator[str]:
    """Yield a new version directory under ``root`` and commit it if the block succeeds."""
    number = (
        max((version.number for version in _list_versions(spark, root)), default=0) + 1
    )
    version_dir = (
        f"{root}/v{number:06d}{'_add' if added else ''}{f'-{tag}' if tag else ''}"
    )
    yield version_dir
    if not filesystem.exists(spark, f"{version_dir}/{_SUCCESS_MARKER}"):
        filesystem.write_text(spark, f"{version_dir}/{_SUCCESS_MARKER}", "")
    active_paths = (
        [v.folder for v in StoredTable(spark, root).live_versions()]
        if added
        else [version_dir]
    )
    publish_manifest(
        spark,
        root,
        {"paths": [filesystem.qualify_path(spark, path) for path in active_paths]},
    )
    log.info("wrote %s", version_dir)


def publish_manifest(spark: SparkSession, root: str, manifest: dict) -> None:
    """Atomically replace an output's manifest via a temporary file."""
    filesystem.replace_text_atomically(
        spark, f"{root}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
    )


def read_manifest(spark: SparkSession, root: str) -> dict:
    """Read an output's manifest, or return an empty dict if none has been published."""
    path = f"{root}/{_MANIFEST_FILE}"
    return (
        json.loads(filesystem.read_text(spark, path))
        if filesystem.exists(spark, path)
        else {}
    )


def iter_committed_versions(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield the committed versions, newest first."""
    for version in sorted(_list_versions(spark, root), reverse=True):
        if filesystem.exists(spark, f"{version.folder}/{_SUCCESS_MARKER}"):
            yield version


def get_latest_version_path(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest committed version."""
    for version in iter_committed_versions(spark, root):
        return version.folder
    raise FileNotFoundError(f"no finished version under {root}")


def write_document(
    spark: SparkSession, root: str, content: dict, tag: str | None = None
) -> None:
    """Write a new version of a small JSON document, such as model weights."""
    with new_version(spark, root, tag) as version_dir:
        filesystem.write_text(
            spark, f"{version_dir}/{_DOCUMENT_FILE}", json.dumps(content, indent=1)
        )


def read_document(spark: SparkSession, root: str) -> dict:
    """Read the current version of a JSON document."""
    return json.loads(
        filesystem.read_text(
            spark, f"{get_latest_version_path(spark, root)}/{_DOCUMENT_FILE}"
        )
    )


def write_table_with_metadata(df: DataFrame, root: str, metadata: dict) -> None:
    """Write a table and its JSON metadata as a single new version."""
    with new_version(df.sparkSession, root) as version_dir:
        df.write.parquet(version_dir)
        filesystem.write_text(
            df.sparkSession, f"{version_dir}/{_DESCRIPTION_FILE}", json.dumps(metadata)
        )


def read_table_with_metadata(spark: SparkSession, root: str) -> tuple[DataFrame, dict]:
    """Read the latest table and metadata written by ``write_table_with_metadata``."""
    version_dir = get_latest_version_path(spark, root)
    metadata = json.loads(
        filesystem.read_text(spark, f"{version_dir}/{_DESCRIPTION_FILE}")
    )
    return spark.read.parquet(version_dir), metadata


def write_report(spark: SparkSession, root: str, metrics: dict) -> None:
    """Log a job's quality metrics and save them alongside its output."""
    log.info("%s: %s", root.rpartition("/")[2], metrics)
    write_document(spark, root, metrics)


def is_up_to_date(spark: SparkSession, root: str, tag: str) -> bool:
    """Return whether the latest committed version has the given ``tag``."""
    latest = next(iter_committed_versions(spark, root), None)
    return latest is not None and latest.tag == tag


def compute_fingerprint(spark: SparkSession, paths: Iterable[str], **settings) -> str:
    """Hash input file metadata and settings into a tag, so stale results are not reused."""
    input_hashes = {path: _hash_file_metadata(spark, path) for path in paths}
    payload = json.dumps([input_hashes, settings], sort_keys=True, default=str)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


class StoredTable:
    """A Parquet table consisting of its latest full version and any subsequent appends."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.root = root
        self.schema = schema

    def live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first."""
        active_versions = []
        for version in iter_committed_versions(self.spark, self.root):
            active_versions.append(version)
            if not version.added:
                break
        return active_versions[::-1]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return next(iter_committed_versions(self.spark, self.root), None) is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        paths = [version.folder for version in self.live_versions()]
        if not paths:
            raise FileNotFoundError(f"no finished version under {self.root}")
        return self._scan(paths)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._write(df, tag, added=False)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Atomically append ``df`` and return the appended rows read back from storage."""
        return self._write(df, tag, added=True)

    def find(self, tag: str) -> DataFrame | None:
        """Read the latest committed version with ``tag``, or return None if there is none."""
        for version in iter_committed_versions(self.spark, self.root):
            if version.tag == tag:
                log.info("reusing %s", version.folder)
                return self._scan([version.folder])
        return None

    def reuse_or_build(self, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the version with ``tag``, building and writing it first if it does not exist."""
        existing_df = self.find(tag)
        return self.replace(build(), tag) if existing_df is None else existing_df

    def _write(self, df: DataFrame, tag: str | None, added: bool) -> DataFrame:
        with new_version(self.spark, self.root, tag, added) as version_dir:
            df.write.parquet(version_dir)
        self.schema = df.schema
        return self._scan([version_dir])

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*paths)


def _hash_file_metadata(spark: SparkSession, path: str) -> int:
    """Hash the path, size and mtime of every file under ``path``, without reading its contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _list_versions(spark: SparkSession, root: str) -> list[Version]:
    matches = (
        _VERSION_NAME_PATTERN.fullmatch(name)
        for name in filesystem.list_names(spark, root)
    )
    return [
        Version(
            int(match["number"]),
            bool(match["added"]),
            match["tag"],
            f"{root}/{match[0]}",
        )
        for match in matches
        if match
    ]
