"""Fill-in-the-middle (FIM): move a text's middle to its end so a causal model learns infilling.

See Bavarian et al., *Efficient Training of Language Models to Fill in the Middle*, 2022.

Split points are sampled in units, such as words, and applied as code point offsets. A Fenwick tree
over fixed-size byte blocks stores both counts: a tree descent finds the block containing a split
point, and only that block is scanned. Spark expressions sample the split points and rearrange the
text, so there is no shuffle and task retries produce the same rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.llm.batches import NOT_SPACE, flatten_bytes, iter_slices
from downrange.llm.fenwick import FenwickTree
from downrange.llm.markers import validate_markers
from downrange.llm.tables import select_texts

BLOCK_BYTES = 128

# Column indices in the Fenwick tree.
_UNITS, _CODE_POINTS = 0, 1


def _is_code_point_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _is_word_end(data: np.ndarray) -> np.ndarray:
    in_word = np.frombuffer(data.tobytes().translate(NOT_SPACE.tobytes()), bool)
    return in_word[:-1] & ~in_word[1:]


# Each function returns a mask over all bytes but the last, true at the final byte of a unit. A word
# includes its leading whitespace, and any remainder at the end of a text counts as one more unit.
UNIT_BOUNDARY_FINDERS = {
    "word": _is_word_end,
    "line": lambda data: data[:-1] == ord("\n"),
    "character": lambda data: _is_code_point_start(data[1:]),
}


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting options for the FIM transform.

    Attributes:
        percent: the percentage of texts to transform.
        suffix_first_percent: the percentage of transformed texts that use 'spm'
            (suffix-prefix-middle) rather than 'psm' (prefix-suffix-middle) order.
        sentinels: the tokens inserted before the prefix, the suffix and the middle.
    """

    unit: str = "word"
    percent: int = 50
    suffix_first_percent: int = 80
    seed: int = 42
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self):
        if self.unit not in UNIT_BOUNDARY_FINDERS:
            raise ValueError(
                f"unit must be one of {sorted(UNIT_BOUNDARY_FINDERS)}, not {self.unit!r}"
            )
        validate_markers(self.sentinels)


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split texts at two unit boundaries, sampled from the seed and ``doc_id``, and reorder the parts.

    Any part may be empty. Null and empty texts keep the form 'plain', as do texts that contain a
    sentinel, since those could not be restored. Each row is transformed independently, even if
    other rows share its ``doc_id``.

    Returns:
        doc_id, n_units, form ('plain', 'psm' or 'spm'), prefix_chars and middle_chars (in code
        points, null if plain), and the resulting text.
    """
    texts, text = select_texts(docs), F.col("text")
    hashed = texts.withColumn(
        "draws", F.sha2(F.concat(F.lit(f"{config.seed}:"), "doc_id"), 256)
    )
    first_split_draw, second_split_draw, selection_draw, order_draw = (
        F.conv(F.substring("draws", 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(4)
    )
    is_plain = (text == "") | (selection_draw % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    form = F.when(is_plain, "plain").when(
        order_draw % 100 < config.suffix_first_percent, "spm"
    )

    @F.arrow_udf("n_units bigint, prefix_chars bigint, middle_chars bigint")
    def locate_splits(
        values: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = np.array([first_draws, second_draws])
        results = [
            _locate_split_points(
                values[row_slice], draws[:, row_slice], config.unit, block_bytes
            )
            for row_slice in iter_slices(values)
        ]
        field_names = ["n_units", "prefix_chars", "middle_chars"]
        return pa.StructArray.from_arrays(list(np.hstack(results)), field_names)

    splits = locate_splits(text, first_split_draw, second_split_draw)
    with_splits = hashed.withColumns({"form": form.otherwise("psm"), "cuts": splits})
    is_split = F.col("form") != "plain"
    length_columns = [
        F.when(is_split, F.col("cuts")[n]).alias(n)
        for n in ("prefix_chars", "middle_chars")
    ]
    annotated = with_splits.select(
        "doc_id", "cuts.n_units", "form", *length_columns, "text"
    )
    return annotated.withColumn("text", _rearrange_text(config))


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` columns of ``fill_in_middle``."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.sentinels
    context = F.substring_index("text", middle_sentinel, 1)
    prefix = F.substring_index(
        F.substring_index(context, prefix_sentinel, -1), suffix_sentinel, 1
    )
    suffix = F.substring_index(
        F.substring_index(context, suffix_sentinel, -1), prefix_sentinel, 1
    )
    restored = F.concat(prefix, F.substring_index("text", middle_sentinel, -1), suffix)
    return F.when(F.col("form") == "plain", F.col("text")).otherwise(restored)


def _rearrange_text(config: InfillingConfig) -> Column:
    prefix_sentinel, suffix_sentinel, middle_sentinel = map(F.lit, config.sentinels)
    prefix_length = F.col("prefix_chars").cast("int")
    middle_length = F.col("middle_chars").cast("int")
    prefix = prefix_sentinel, F.left("text", prefix_length)
    middle = middle_sentinel, F.substr("text", prefix_length + 1, middle_length)
    suffix = suffix_sentinel, F.substr("text", prefix_length + middle_length + 1)
    return (
        F.when(F.col("form") == "psm", F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == "spm", F.concat(*suffix, *prefix, *middle))
        .otherwise(F.col("text"))
    )


def _locate_split_points(
    texts: pa.Array, draws: np.ndarray, unit: str, block_bytes: int
) -> np.ndarray:
    """Return a (3, n_texts) array of unit counts, and prefix and middle lengths in code points."""
    data, bounds = flatten_bytes(texts)
    index = _BlockIndex(data, bounds, unit, block_bytes)
    unit_offsets, code_point_offsets = index.counts_before(bounds).T
    n_units = np.diff(unit_offsets)
    prefix_end, middle_end = (
        np.where(
            split > 0,
            index.points_through(unit_offsets[:-1] + split) - code_point_offsets[:-1],
            0,
        )
        for split in np.sort(draws % (n_units + 1), axis=0)
    )
    return np.array([n_units, prefix_end, middle_end - prefix_end])


class _BlockIndex:
    """An index of unit and code point counts over fixed-size blocks of concatenated texts."""

    def __init__(
        self, data: np.ndarray, bounds: np.ndarray, unit: str, block_bytes: int
    ):
        masks = np.zeros((2, (len(data) // block_bytes + 1) * block_bytes), bool)
        masks[_UNITS, : len(data[:-1])] = UNIT_BOUNDARY_FINDERS[unit](data)
        masks[_UNITS, bounds[bounds > 0] - 1] = True
        masks[_CODE_POINTS, : len(data)] = _is_code_point_start(data)
        self._places = np.arange(block_bytes)
        self._blocks = masks.reshape(2, -1, block_bytes)
        self._tree = FenwickTree(self._blocks.sum(axis=2).T)

    def counts_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points before each byte offset."""
        blocks, local_offsets = np.divmod(offsets, len(self._places))
        local_masks = self._blocks[:, blocks] & (self._places < local_offsets[:, None])
        return self._tree.sums_before(blocks) + local_masks.sum(axis=2).T

    def points_through(self, n_units: np.ndarray) -> np.ndarray:
        """Count the code points in the first ``n_units`` units."""
        blocks, prefix_sums = self._tree.descend(_UNITS, n_units)
        is_unit_end, is_code_point_start = self._blocks[:, blocks]
        in_range = (
            is_unit_end.cumsum(axis=1) - is_unit_end
            < (n_units - prefix_sums[:, _UNITS])[:, None]
        )
        return prefix_sums[:, _CODE_POINTS] + (is_code_point_start & in_range).sum(
            axis=1
        )
