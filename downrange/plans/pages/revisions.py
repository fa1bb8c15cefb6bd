"""Point-in-time snapshots and change tracking for launch records across page revisions."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.grouping import get_latest_per_key
from downrange.operators.ordering import add_running_totals_and_lags
from downrange.operators.scraping import SCRAPED_HEADERS, scrape_launch_records
from downrange.runtime import (
    checkpoint,
    checkpoint_as_table,
    is_broadcastable,
    resolve_output_dir,
)
from downrange.sources.files import write_csv
from downrange.sources.tables import load_table

SNAPSHOT_DATE = dt.date(2021, 6, 9)

_COMPARED_COLUMNS = sorted(set(SCRAPED_HEADERS) - {"flight_no"})


def scraped_snapshot_as_of(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day: dt.date = SNAPSHOT_DATE,
) -> DataFrame:
    """Scrape each URL as of the end of ``day`` (UTC) and write the records to ``snapshot_csv``.

    Only the latest revision of each URL at that time is parsed.
    """
    next_midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.UTC)
    pages = _load_revisions(spark, input_dir).filter(
        F.col("revised_at") < next_midnight
    )
    records = checkpoint(scrape_launch_records(get_latest_revisions(pages)))
    write_csv(
        records,
        f"{resolve_output_dir(spark, output_dir)}/snapshot_csv",
        SCRAPED_HEADERS,
    )
    return records


def get_latest_revisions(pages: DataFrame) -> DataFrame:
    """Return the latest revision of each URL, dropping older revisions map-side.

    If the latest page IDs are small enough to broadcast, no HTML is shuffled. Otherwise each task
    shuffles only the latest revision per URL in its partition.
    """
    order_cols = ["revised_at", "page_id"]
    latest = get_latest_per_key(pages.drop("html"), ["url"], order_cols)
    if is_broadcastable(latest_ids := checkpoint_as_table(latest.select("page_id"))):
        return pages.join(F.broadcast(latest_ids), "page_id", "left_semi")
    return get_latest_per_key(pages, ["url"], order_cols).select(pages.columns)


def scraped_revision_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the flights each revision 'added', 'removed' or 'changed', with the changed columns.

    Revisions without launch rows, such as error pages, are skipped. Duplicate flights within a
    page are deduplicated by keeping the first row.
    """
    records = checkpoint(scrape_launch_records(_load_revisions(spark, input_dir)))
    revision_pairs = add_running_totals_and_lags(
        records.select("url", "revised_at", "page_id").distinct(),
        by=["url"],
        order=["revised_at", "page_id"],
        previous={"previous_page_id": F.col("page_id")},
    ).dropna(subset="previous_page_id")

    # Each revision's rows join to at most two pairs: once as the new side and once as the old side.
    sides = revision_pairs.withColumn(
        "side_id", F.explode(F.array("page_id", "previous_page_id"))
    )
    side_records = records.drop("url", "revised_at").withColumnRenamed(
        "page_id", "side_id"
    )
    flights = (
        sides.join(side_records, "side_id")
        .groupBy("page_id", "flight_no", "url", "previous_page_id")
        .agg(
            _first_row_for_page("page_id").alias("new"),
            _first_row_for_page("previous_page_id").alias("old"),
        )
    )

    old, new = F.col("old"), F.col("new")
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = [
        F.when((change == "changed") & ~old[name].eqNullSafe(new[name]), name)
        for name in _COMPARED_COLUMNS
    ]
    return (
        flights.filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change": change,
                "changed_columns": F.array_compact(F.array(changed_cols)),
            }
        )
        .drop("old", "new")
    )


def _first_row_for_page(page_id_col: str) -> Column:
    sort_key = F.when(
        F.col("side_id") == F.col(page_id_col), F.struct("table_idx", "row_idx")
    )
    return F.min_by(F.struct(*_COMPARED_COLUMNS), sort_key)


def _load_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    pages = load_table(spark, input_dir, "launch_pages")
    return pages.select("page_id", "url", "revised_at", "html")
