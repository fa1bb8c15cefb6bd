import pytest
from pyspark.sql import functions as F
from downrange.llm.bloom import split_by_bloom_filter
from downrange.llm.tables import finish_step, join_sparse, exclude_documents
from tests.support.compare import assert_same_rows


def test_most_unmatched_docs_skip_shuffle_without_broadcast(spark, no_broadcast):
    docs = spark.range(20_000).selectExpr(
        "'x' AS `a.b`", "int(id) AS doc_id", "id AS word"
    )
    sparse_df = finish_step(
        spark.range(0, 20_000, 20).selectExpr("id AS doc_id", "-id AS fact")
    )
    candidates_df, _ = split_by_bloom_filter(
        docs, sparse_df.select(F.col("doc_id").cast("int")), "doc_id"
    )
    assert 1000 <= candidates_df.count() < 1400
    assert_same_rows(
        join_sparse(docs, sparse_df, "left"), docs.join(sparse_df, "doc_id", "left")
    )
    assert_same_rows(exclude_documents(docs, sparse_df), docs.filter("doc_id % 20 > 0"))
