"""Write pages to WARC archives with payload deduplication, and read the archives back."""

import datetime as dt
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downrange.llm.batches import map_slices
from downrange.llm.tables import finish_step, join_sparse
from downrange.llm.task_files import create, open_file, make_unique_filename
from downrange.llm.warc_records import (
    REVISIT_PROFILE,
    digest,
    pack_record,
    serialize_headers,
    parse_headers,
    unpack_records,
)
from downrange.operators.joins import skew_aware_join
from downrange.runtime import spread
from downrange.sources.filesystem import qualify_path
from downrange.sources.outputs import get_latest_version_path, new_version

CAPTURE_SCHEMA = (
    "url string, captured_at timestamp, record_id string, record_type string, refers_to string,"
    " payload_digest string, payload_bytes bigint, path string, offset bigint, length bigint"
)

_RECORD_ID_TEMPLATE = "<urn:downrange:{crawl}:{page_id}>"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
_MANIFEST_SCHEMA = "file string, n_records bigint, n_bytes bigint"

# Characters besides letters, digits and -._~ that need no percent-encoding in a URI.
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    root: str,
    captured_at: Column,
    *,
    crawl: str = "pages",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Overwrite the archives under ``root`` with one record per (page_id, url, html) row.

    The payload is the UTF-8 encoded html, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as the response and
    the others as revisit records. A null url defaults to about:blank and a null timestamp to the
    Unix epoch. Rows with a null ``page_id`` are dropped, duplicate rows are all written, and rows
    that share a ``page_id`` are each classified by their own payload. A page is never split across
    records. Empty input produces no archives. Other columns are ignored. Nearly all responses are
    written by the tasks that read them, without a shuffle.

    Args:
        captured_at: each page's capture timestamp.
        crawl: the crawl name, combined with ``page_id`` to form a unique record id.

    Returns:
        The written archives, as returned by ``list_archives``.
    """
    spark = pages.sparkSession
    micros = F.zeroifnull(F.unix_micros(captured_at)).alias("micros")
    capture = F.struct(
        "page_id", F.coalesce("url", F.lit("about:blank")).alias("url"), micros
    )
    records = pages.where(F.col("page_id").isNotNull()).select(
        "page_id",
        capture.alias("capture"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    joined = join_sparse(
        spread(records), _find_revisits(records, min_revisit_bytes), "left", ["page_id"]
    )
    original = F.col("originals")[F.hex(_payload_key())]
    output_records = joined.select("capture", "payload", original.alias("original"))

    with new_version(spark, root) as version_dir:
        archive_dir = qualify_path(spark, f"{version_dir}/archives")

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for first_row in rows:
                filename = make_unique_filename(
                    TaskContext.get().partitionId(), ".warc.gz"
                )
                with create(f"{archive_dir}/{filename}") as file:
                    n_records = n_bytes = 0
                    for row in chain([first_row], rows):
                        n_records += 1
                        n_bytes += file.write(
                            pack_record(*_build_record(row, crawl), level)
                        )
                        if n_bytes >= archive_bytes:
                            break
                yield [[filename], [n_records], [n_bytes]]

        map_slices(
            output_records, write_partition, _MANIFEST_SCHEMA, by="payload"
        ).write.parquet(f"{version_dir}/manifest")
    return list_archives(spark, root)


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Return path, n_records and n_bytes for each archive in the latest version under ``root``."""
    version_dir = qualify_path(spark, get_latest_version_path(spark, root))
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{version_dir}/manifest")
    path = F.concat(F.lit(f"{version_dir}/archives/"), "file")
    return manifest.select(path.alias("path"), "n_records", "n_bytes")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the captures, including their ``payload``, from the files in the ``path`` column.

    Revisit records have a null payload; their content is in the record named by ``refers_to``.
    """
    schema = StructType.fromDDL(f"{CAPTURE_SCHEMA}, payload binary")
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = read_captures(batches)
        while chunk := list(islice(captures, 256)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return repartition_by_archive(archives).mapInArrow(read_partition, schema)


def extract_page_id(record_id: str) -> Column:
    """Extract the ``page_id`` from a ``write_archives`` record id; other ids yield null."""
    return F.regexp_extract(record_id, r"^<urn:downrange:.*:(-?\d+)>$", 1).try_cast(
        "bigint"
    )


def repartition_by_archive(archives: DataFrame) -> DataFrame:
    """Repartition the paths into one partition per archive, since each is expensive to read."""
    return archives.select("path").repartitionByRange(max(archives.count(), 1), "path")


def read_captures(archives: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the response and revisit records in the archives, skipping other record types.

    A response's size and digest are computed from its payload, which the gzip checksum has already
    verified. A revisit's size and digest are taken from its headers.
    """
    for path in (path for batch in archives for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            for offset, length, fields, block in unpack_records(file):
                if (record_type := fields.get("warc-type")) not in (
                    "response",
                    "revisit",
                ):
                    continue
                http_headers, payload = parse_headers(block)
                if record_type == "response":
                    payload_digest, n_bytes = digest(payload), len(payload)
                else:
                    payload, content_length = None, http_headers.get(
                        "content-length", ""
                    )
                    payload_digest = fields.get("warc-payload-digest", "").rpartition(
                        ":"
                    )[2]
                    n_bytes = (
                        int(content_length) if content_length.isdecimal() else None
                    )
                yield {
                    "url": fields["warc-target-uri"].strip("<>"),
                    "captured_at": dt.datetime.fromisoformat(fields["warc-date"]),
                    "record_id": fields["warc-record-id"],
                    "record_type": record_type,
                    "refers_to": fields.get("warc-refers-to"),
                    "payload_digest": payload_digest,
                    "payload_bytes": n_bytes,
                    "path": path,
                    "offset": offset,
                    "length": length,
                    "payload": payload,
                }


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``page_id`` with ``originals``, mapping payload key to its original."""
    eligible = records.where(F.length("payload") >= min_bytes)
    keyed = finish_step(eligible.select("capture", _payload_key().alias("key")))
    groups = keyed.groupBy("key").agg(
        F.min("capture").alias("original"), F.count("*").alias("n")
    )
    duplicates = skew_aware_join(
        keyed, finish_step(groups.where(F.col("n") > 1)), "key"
    )
    revisits = duplicates.where(F.col("capture.page_id") != F.col("original.page_id"))
    originals = F.map_from_entries(F.collect_set(F.struct(F.hex("key"), "original")))
    return finish_step(
        revisits.groupBy("capture.page_id").agg(originals.alias("originals"))
    )


def _payload_key() -> Column:
    """Return the payload deduplication key: SHA-256, because SHA-1 collisions can be crafted."""
    return F.unhex(F.sha2("payload", 256))


def _build_record(row: dict, crawl: str) -> tuple[dict[str, str], bytes]:
    def format_identifiers(capture: dict) -> tuple[str, str, str]:
        timestamp = _EPOCH + dt.timedelta(microseconds=capture["micros"])
        return (
            _RECORD_ID_TEMPLATE.format(crawl=quote(crawl), page_id=capture["page_id"]),
            quote(capture["url"], URI_PUNCTUATION),
            timestamp.isoformat().replace("+00:00", "Z"),
        )

    payload = row["payload"]
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                format_identifiers(row["capture"]),
            )
        ),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header_bytes = serialize_headers("HTTP/1.1 200 OK", http_headers)
    if not original:
        return fields, header_bytes + payload
    refers_to_fields = (
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Refers-To-Date",
    )
    return (
        fields
        | dict(zip(refers_to_fields, format_identifiers(original)))
        | {"WARC-Profile": REVISIT_PROFILE},
        header_bytes,
    )
