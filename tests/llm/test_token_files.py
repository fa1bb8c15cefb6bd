import numpy as np
import pyarrow as pa
import pytest
from downrange.llm.token_files import ShardReader, ShardWriter
from downrange.llm.token_ids import ID_TYPE

TEXT_FRAGMENTS = [
    *"The J ̌ İ Σ a é , . ' s 1 <|endoftext|> <|Endoftext|>".split(),
    " ",
    " ",
    "\n",
    "\xa0",
]


def build_shard(ids: np.ndarray, block_ids: int, plane_bits: int) -> pa.Buffer:
    writer = ShardWriter(file := pa.BufferOutputStream(), block_ids, plane_bits)
    for chunk in np.array_split(ids, 7):
        writer.append(chunk)
    writer.finish()
    return file.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n_ids", [1, 100, 333])
def test_any_range_of_ids_round_trips(plane_bits, n_ids):
    rng = np.random.default_rng(n_ids)
    ids = rng.integers(2**32, size=n_ids, dtype=ID_TYPE)
    ids >>= rng.integers(32, size=n_ids, dtype="u1")
    reader = ShardReader(pa.BufferReader(build_shard(ids, 50, plane_bits)))
    for offset in range(0, n_ids, 49):
        for end in (offset + 1, n_ids):
            assert (
                reader.read(offset, end - offset).tolist() == ids[offset:end].tolist()
            )


def test_zero_bit_planes_take_no_space_and_truncated_shard_is_rejected():
    shard = build_shard(
        np.random.default_rng(1).integers(2**9, size=80_000, dtype=ID_TYPE), 2**16, 1
    )
    assert shard.size < 80_000 * 9 / 8 + 1000
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(shard[:-1]))
