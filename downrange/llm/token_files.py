"""Store a corpus in compressed shard files as one stream of token ids in ``doc_id`` order.

A shard is split into blocks with a fixed number of ids. Each block is transposed into bit or byte
planes, and each plane is compressed separately with Zstandard: the high-order planes are nearly
constant and compress far better alone than interleaved with the low-order ones. The shard file
layout is little-endian:

    chunks       for each block, its compressed planes from least to most significant
    chunk index  for each block, the byte size of each plane as uint32; 0 for an all-zero plane
    trailer      number of ids (uint64), ids per block (uint32), bits per plane (uint32), MAGIC

Next to the ``shards`` directory, the Parquet table ``documents`` records each document's shard and
offset, and ``shard_starts`` records each shard's start offset in the stream.
"""

import math
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    map_slices,
    mark_run_starts,
)
from downrange.llm.tables import select_texts
from downrange.llm.task_files import (
    validate_storage_uri,
    create,
    open_file,
    make_unique_filename,
)
from downrange.llm.token_ids import ID_TYPE, EncoderFactory
from downrange.operators.ordering import add_running_totals_and_lags
from downrange.sources.filesystem import qualify_path
from downrange.sources.outputs import get_latest_version_path, new_version

MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<QII8s"
_DOCUMENTS_SCHEMA = "doc_id bigint, shard string, offset bigint, n_tokens bigint"
_SHARD_STARTS_SCHEMA = "shard string, shard_start bigint"

# Range partitioning balances row counts, so each text gets one null padding row per this many bytes.
_BYTES_PER_ROW = 4096

# Approximate number of ids in each batch that a read task yields.
_IDS_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    root: str,
    make_encoder: EncoderFactory,
    end_id: int,
    *,
    plane_bits: int = 8,
    block_ids: int = 1 << 16,
    shard_bytes: int = 48 << 20,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and replace the token files under ``root``.

    A null or empty text is written as just ``end_id``, and a long text may span multiple blocks.
    Rows with a null ``doc_id`` are dropped, duplicate rows are kept, and ties in ``doc_id`` are
    ordered by text. Empty input produces no shards. Extra columns are ignored.

    Args:
        plane_bits: 8 for byte planes, 1 for bit planes.
        shard_bytes: approximate maximum text size per shard; shards may be smaller to use all cores.
    """
    if plane_bits not in (1, 8):
        raise ValueError("planes are 1 or 8 bits wide")
    spark = docs.sparkSession
    texts = select_texts(docs)
    cores = spark.sparkContext.defaultParallelism
    validate_storage_uri(qualify_path(spark, root))
    padding = F.array_repeat(
        F.lit(None), (F.octet_length("text") / _BYTES_PER_ROW).cast("int")
    )
    weighted = texts.select(
        "doc_id", F.explode(F.concat(F.array("text"), padding)).alias("text")
    )
    n_task_waves = math.ceil(weighted.count() * _BYTES_PER_ROW / shard_bytes / cores)
    partitioned = weighted.repartitionByRange(cores * max(n_task_waves, 1), "doc_id")

    with new_version(spark, root) as version_dir:
        shard_dir = qualify_path(spark, f"{version_dir}/shards")

        def write_shard(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
            if (first_slice := next(slices, None)) is None:
                return
            encode = make_encoder()
            shard_name = make_unique_filename(TaskContext.get().partitionId(), ".ids")
            with create(f"{shard_dir}/{shard_name}") as file:
                writer = ShardWriter(file, block_ids, plane_bits)
                for rows in filter(
                    len, (batch.drop_null() for batch in chain([first_slice], slices))
                ):
                    data, batch_offsets = flatten_bytes(encode(rows["text"]))
                    batch_offsets = batch_offsets // ID_TYPE.itemsize
                    shard_offsets = (
                        writer.n_ids + batch_offsets + np.arange(len(batch_offsets))
                    )
                    writer.append(
                        np.insert(data.view(ID_TYPE), batch_offsets[1:], end_id)
                    )
                    yield [
                        rows["doc_id"],
                        [shard_name] * len(rows),
                        shard_offsets[:-1],
                        np.diff(shard_offsets),
                    ]
                writer.finish()

        doc_locations = map_slices(
            partitioned.sortWithinPartitions("doc_id", "text"),
            write_shard,
            _DOCUMENTS_SCHEMA,
        )
        doc_locations.write.parquet(f"{version_dir}/documents")
        documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{version_dir}/documents"
        )
        shard_sizes = documents.groupBy("shard").agg(
            F.sum("n_tokens").alias("n"), F.lit(0).alias("all")
        )
        shard_starts = add_running_totals_and_lags(
            shard_sizes, ["all"], ["shard"], totals={"shard_start": F.col("n")}
        )
        shard_starts.select("shard", "shard_start").write.parquet(
            f"{version_dir}/shard_starts"
        )


def read_tokens(
    spark: SparkSession, root: str, where: Column | None = None
) -> DataFrame:
    """Read tokenized documents. With a ``doc_id`` filter, only matching chunks are decompressed.

    Returns:
        doc_id, start (the document's token offset in the stream) and packed token_ids.
    """
    version_dir = qualify_path(spark, get_latest_version_path(spark, root))
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{version_dir}/documents")
    shard_starts = spark.read.schema(_SHARD_STARTS_SCHEMA).parquet(
        f"{version_dir}/shard_starts"
    )

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_names = batch["shard"].to_numpy(zero_copy_only=False)
            shard_offsets = batch["offset"].to_numpy()
            lengths = batch["n_tokens"].to_numpy()
            batch_offsets = lengths_to_offsets(lengths)[:-1]
            # Coalesce documents that are contiguous in a shard into a single read.
            is_run_start = mark_run_starts(shard_names) | mark_run_starts(
                shard_offsets - batch_offsets
            )
            read_starts = np.flatnonzero(
                is_run_start | mark_run_starts(batch_offsets // _IDS_PER_READ)
            ).tolist()
            for start, end in zip(read_starts, [*read_starts[1:], len(batch)]):
                read_offsets = lengths_to_offsets(lengths[start:end])
                with open_file(f"{version_dir}/shards/{shard_names[start]}") as file:
                    ids = ShardReader(file).read(
                        int(shard_offsets[start]), int(read_offsets[-1])
                    )
                packed = unflatten_bytes(
                    ids.view(np.uint8), read_offsets * ID_TYPE.itemsize
                )
                columns = {
                    "doc_id": batch["doc_id"][start:end],
                    "start": shard_offsets[start:end]
                    + batch["shard_start"][start].as_py(),
                    "token_ids": packed.cast(pa.binary()),
                }
                yield pa.record_batch(columns)

    selected = documents if where is None else documents.filter(where)
    doc_locations = selected.join(shard_starts, "shard", "left").sortWithinPartitions(
        "shard", "offset"
    )
    return doc_locations.mapInArrow(
        read_documents, "doc_id bigint, start bigint, token_ids binary"
    )


class ShardWriter:
    """Writes token ids to a shard file, buffering less than one block."""

    def __init__(self, file: pa.NativeFile, block_ids: int, plane_bits: int):
        self.n_ids = 0
        self._file = file
        self._block_ids = block_ids
        self._plane_bits = plane_bits
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._plane_sizes: list[int] = []

    def append(self, ids: np.ndarray) -> None:
        """Append token ids to the shard."""
        self.n_ids += len(ids)
        ids = np.concatenate([self._pending, ids])
        n_to_flush = len(ids) - len(ids) % self._block_ids
        for block in ids[:n_to_flush].reshape(-1, self._block_ids):
            self._write_chunk(block)
        self._pending = ids[n_to_flush:]

    def finish(self) -> None:
        """Flush the final partial block, then write the chunk index and trailer."""
        if len(self._pending):
            self._write_chunk(self._pending)
        self._file.write(np.array(self._plane_sizes, "<u4").tobytes())
        trailer = self.n_ids, self._block_ids, self._plane_bits, MAGIC
        self._file.write(struct.pack(_TRAILER_FORMAT, *trailer))

    def _write_chunk(self, block: np.ndarray) -> None:
        planes = np.ascontiguousarray(block.view(np.uint8).reshape(len(block), -1).T)
        if self._plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        for plane in planes:
            compressed = (
                self._compressor.compress(plane.tobytes()) if plane.max() else b""
            )
            self._file.write(compressed)
            self._plane_sizes.append(len(compressed))


class ShardReader:
    """Reads arbitrary ranges of token ids from a shard file using its chunk index."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete shard of token ids")
        self.n_ids, self._block_ids, self._plane_bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._n_planes = 8 * ID_TYPE.itemsize // self._plane_bits
        index_bytes = 4 * self._n_planes * math.ceil(self.n_ids / self._block_ids)
        plane_sizes = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), "<u4"
        )
        self._file = file
        self._plane_bounds = lengths_to_offsets(plane_sizes)
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, offset: int, n_ids: int) -> np.ndarray:
        """Return ``n_ids`` token ids (at least one) starting at ``offset``."""
        first_chunk, offset_in_chunk = divmod(offset, self._block_ids)
        chunks = range(first_chunk, (offset + n_ids - 1) // self._block_ids + 1)
        return np.concatenate([self._read_chunk(chunk) for chunk in chunks])[
            offset_in_chunk:
        ][:n_ids]

    def _read_chunk(self, chunk: int) -> np.ndarray:
        n_ids = min(self._block_ids, self.n_ids - chunk * self._block_ids)
        offsets = self._plane_bounds[chunk * self._n_planes :][
            : self._n_planes + 1
        ].tolist()
        chunk_data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        planes = np.zeros(
            (self._n_planes, math.ceil(n_ids * self._plane_bits / 8)), np.uint8
        )
        for plane, start, end in zip(planes, offsets, offsets[1:]):
            if compressed := chunk_data[start - offsets[0] : end - offsets[0]]:
                plane[:] = np.frombuffer(
                    self._decompressor.decompress(compressed), np.uint8
                )
        if self._plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=n_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(list(planes), axis=1).view(ID_TYPE).ravel()
