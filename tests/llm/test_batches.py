import numpy as np
from pyspark.sql import functions as F

from downrange.llm.batches import filter_slices
from tests.support.compare import assert_same_rows


def test_filter_slices_bounds_batch_memory_and_keeps_matching_rows(spark):
    text = F.repeat((F.col("id") % 3).cast("string"), 1 << 20)
    df = spark.range(40, numPartitions=1).withColumn("text", text)

    def compute_masks(slices):
        for texts in slices:
            if texts.get_total_buffer_size() > 8 << 20:
                raise MemoryError("the batch behind this slice is too large")
            yield np.array([text[0] == "1" for text in texts.to_pylist()])

    filtered_df = filter_slices(df, F.col("text"), compute_masks)
    assert_same_rows(filtered_df.select("id"), [(i,) for i in range(1, 40, 3)])
