"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Every stage is a function of (spark, docs, sf_dir) that consumes the previous stage's output.
``sf_dir`` is the directory of the ``documents``, ``labels`` and ``benchmark`` tables. Filters
return the retained documents unchanged; see ``downrange.llm`` for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession

from downrange.llm import bpe
from downrange.llm.decontamination import drop_contaminated
from downrange.llm.exact_dedup import drop_exact_duplicates
from downrange.llm.jaccard_join import drop_near_duplicates
from downrange.llm.jobs import BYTE_TOKENIZER, is_held_out, tokenizer_path
from downrange.llm.tables import finish_step, load_table
from downrange.llm.token_ids import count_token_ids
from downrange.llm.toxicity import drop_toxic, fit_toxicity
from downrange.runtime import spread


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier and drop what it flags. Keep all rows if a class has no labels."""
    labels = load_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, labels))


def filter_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null, empty and blank texts compare equal."""
    return drop_exact_duplicates(docs)


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all texts without words."""
    return drop_near_duplicates(docs)


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Keep all rows if the benchmark is empty."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, packed token_ids, the decoded text, and n_tokens (0 for null text)."""
    vocabulary = bpe.load_vocabulary(tokenizer_path(BYTE_TOKENIZER))
    encoded = bpe.encode(spread(docs), vocabulary, with_decoded=True)
    return encoded.withColumn("n_tokens", count_token_ids("token_ids"))


STAGES = [
    ("toxicity", filter_toxic),
    ("exact_dedup", filter_copies),
    ("near_dedup", filter_near_duplicates),
    ("decontamination", filter_contaminated),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = finish_step(stage(spark, docs, sf_dir))
    return docs
