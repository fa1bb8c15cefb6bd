"""A task's memory usage must not grow with its page count. All markup is synthetic."""

import gc

import pyarrow as pa
from pyspark.sql import functions as F

from downrange.operators import table_repair
from tests.support.handmade import HEADER_ROW

TABLE = f"<table>{HEADER_ROW}<tr><th>1</th>{'<td>x</td>' * 9}</tr></table>"


def test_pages_are_deserialized_one_at_a_time(spark, monkeypatch):
    place_page = table_repair._place_page
    n_pages = 40 * spark.sparkContext.defaultParallelism

    def place_page_with_referrer_check(tables, scored):
        if tables and len(tables) == 2:
            referrers = [
                obj for obj in gc.get_referrers(tables) if isinstance(obj, list)
            ]
            if any(len(referrer) > 1 for referrer in referrers):
                raise MemoryError("other pages were unpacked along with this one")
        return place_page(tables, scored)

    monkeypatch.setattr(table_repair, "_place_page", place_page_with_referrer_check)
    html = F.when(F.col("id") == 0, TABLE * 2).otherwise(TABLE)
    pages_df = spark.range(n_pages).select("id", html).toDF("page_id", "html")
    assert table_repair.recover_launches(pages_df).count() == n_pages + 1


def test_does_not_retain_an_arrow_array_per_page(spark, monkeypatch):
    place_page = table_repair._place_page
    pages_per_task = 2000
    allocated_bytes = []

    def place_page_with_memory_limit(tables, scored):
        allocated_bytes.append(pa.total_allocated_bytes())
        if allocated_bytes[-1] - allocated_bytes[0] > 64 * pages_per_task:
            raise MemoryError(
                f"{len(allocated_bytes)} pages without rows hold {allocated_bytes[-1] - allocated_bytes[0]} bytes"
            )
        return place_page(tables, scored)

    monkeypatch.setattr(table_repair, "_place_page", place_page_with_memory_limit)
    ids_df = spark.range(pages_per_task * spark.sparkContext.defaultParallelism)
    pages_df = ids_df.select("id", F.when(F.col("id") == 0, TABLE).otherwise("")).toDF(
        "page_id", "html"
    )
    assert table_repair.recover_launches(pages_df).count() == 1
