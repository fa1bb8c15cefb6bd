"""Streaming job that scrapes launch records from page revisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downrange.operators.scraping import scrape_launch_records
from downrange.runtime import resolve_output_dir
from downrange.streaming.feeds import TableStream
from downrange.streaming.sinks import UpsertSink


def open_scraped_launches_table(spark: SparkSession, output_dir: str) -> UpsertSink:
    """Open the table maintained by ``stream_page_scrape``."""
    return UpsertSink(
        spark, f"{output_dir}/scraped_launches", ["url"], of_newest_revisions
    )


def stream_page_scrape(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the launch records from each URL's latest revision into ``scraped_launches``.

    A newer revision atomically replaces all rows for its URL. Revisions without launch rows, such
    as error pages, and late-arriving older revisions are ignored.
    """
    job_dir = resolve_output_dir(spark, output_dir)
    source = TableStream(spark, input_dir, "launch_pages", job_dir)
    sink = open_scraped_launches_table(spark, job_dir)

    def scrape_batch(pages: DataFrame, batch_id: int) -> None:
        sink.write(of_newest_revisions(scrape_launch_records(pages)), batch_id)

    source.catch_up(source.rows, scrape_batch)
    return sink.read()


def of_newest_revisions(
    records: DataFrame, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return the records from each URL's latest revision, partitioning by ``keys``."""
    # Spark also applies the rank limit map-side, so each task shuffles only one revision per URL.
    recency_window = Window.partitionBy(*keys).orderBy(
        F.desc("revised_at"), F.desc("page_id")
    )
    ranked = records.withColumn("_rank", F.rank().over(recency_window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")
