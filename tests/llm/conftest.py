"""Small corpus fixtures for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture
def docs_of(spark):
    """Return a factory that builds a documents DataFrame from texts (ids from 0) or {id: text}."""

    def make_docs_df(texts, n_partitions=3):
        texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
        columns = [pa.array(texts, pa.int64()), pa.array(texts.values(), pa.string())]
        docs = spark.createDataFrame(pa.table(columns, ["doc_id", "text"]))
        return docs.repartition(n_partitions)

    return make_docs_df


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


def _write(directory, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)
