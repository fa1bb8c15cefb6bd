"""Sequential per-key processing for order-dependent logic such as state machines.

Rows are streamed, so a group is never held in memory. A single task still reads all rows of a key,
so run these scans on pre-aggregated summaries of large chunks rather than on the raw data.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downrange.arrays import rows_to_batch

# Takes the rows of one key as dicts and yields output rows as tuples.
ScanFunction = Callable[[Iterator[dict]], Iterator[Sequence]]

_ROWS_PER_BATCH = 4096


def scan_in_order(
    df: DataFrame, key: str, order_by: Sequence[str], scan_fn: ScanFunction, schema: str
) -> DataFrame:
    """Apply ``scan_fn`` to each key's rows sorted by ``order_by``, returning rows of ``schema``."""
    return scan_presorted(
        df.repartition(key).sortWithinPartitions(key, *order_by), key, scan_fn, schema
    )


def scan_presorted(
    df: DataFrame, key: str, scan_fn: ScanFunction, schema: str
) -> DataFrame:
    """Like ``scan_in_order`` without the shuffle, for input already partitioned and sorted."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            row for _, group in groupby(rows, itemgetter(key)) for row in scan_fn(group)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield rows_to_batch(chunk, arrow_schema)

    return df.mapInArrow(scan_partition, schema)
