"""Profile the pages' titles, tables, cells and headers to detect layout changes."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.operators.scraping import (
    DATA_CELLS,
    HEADER_TABLE_INDEX,
    LAUNCH_TABLE_CLASS,
    LINKED_CELLS,
    ROW_KEY,
    SCRAPED_HEADERS,
    filter_cells_by_tag,
    has_mixed_heading,
    extract_header_names,
    parse_row_header_number,
    parse_html_tables,
    explode_table_rows,
)
from downrange.sources.html_pages import parse_tables, parse_titles
from downrange.sources.tables import load_table

# Header of the combined column that the scraper splits into Date and Time.
DATE_TIME_HEADER = "Date and time ( )"


def page_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's title, to verify that the correct page was fetched."""
    pages = load_table(spark, input_dir, "launch_pages")
    return parse_titles(pages.select("page_id", "url", "html"))


def html_table_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every table with its row and cell counts, and flag those that the scraper reads."""
    return parse_html_tables(_load_html(spark, input_dir), ["tag"]).select(
        "page_id",
        "table_idx",
        "css_class",
        F.size("rows").alias("n_rows"),
        F.size(F.flatten("rows")).alias("n_cells"),
        (F.col("table_idx") == HEADER_TABLE_INDEX).alias("is_header_source"),
        F.col("css_class").eqNullSafe(LAUNCH_TABLE_CLASS).alias("is_launch_table"),
    )


def html_table_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per table cell, so any field can be read without reparsing the HTML."""
    cell_fields = ["tag", "text_nodes", "sole_text", "link_text"]
    rows = explode_table_rows(
        parse_html_tables(_load_html(spark, input_dir), cell_fields)
    )
    cells = rows.select(*ROW_KEY, F.posexplode("cells").alias("cell_idx", "cell"))
    return cells.select(*ROW_KEY, "cell_idx", "cell.*")


def header_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract column names from the header cells of each page's third table."""
    tables = parse_html_tables(
        _load_html(spark, input_dir), ["tag", "header_parts"], HEADER_TABLE_INDEX
    )
    names = tables.select(
        "page_id",
        F.posexplode(extract_header_names(F.col("rows"))).alias("th_idx", "name"),
    )
    return names.filter(F.col("name").isNotNull())


def conformed_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conform each page's columns to the scraped schema, marked 'found', 'extra' or 'added'."""
    pages = parse_tables(
        _load_html(spark, input_dir), ["tag", "header_parts"], HEADER_TABLE_INDEX
    )
    names = F.array_compact(
        extract_header_names(F.get("tables", HEADER_TABLE_INDEX)["rows"])
    )
    discovered = F.array_except(
        F.coalesce(names, F.array()), F.array(F.lit(DATE_TIME_HEADER))
    )
    expected = list(SCRAPED_HEADERS.values())
    columns = pages.select("page_id", discovered.alias("discovered")).select(
        "page_id",
        F.size("discovered").alias("n_discovered"),
        F.posexplode(F.array_union("discovered", F.lit(expected))).alias(
            "index", "name"
        ),
    )
    origin = (
        F.when(F.col("index") >= F.col("n_discovered"), "added")
        .when(F.col("name").isin(expected), "found")
        .otherwise("extra")
    )
    position = F.col("index") + 1
    return columns.select(
        "page_id", position.alias("position"), "name", origin.alias("origin")
    )


def scrape_gap_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the extracted, skipped and incomplete launch rows on each page."""
    cell_fields = ["tag", "sole_text", "link_text"]
    pages = parse_tables(
        _load_html(spark, input_dir), cell_fields, css_class=LAUNCH_TABLE_CLASS
    )
    launch_tables = F.filter(
        "tables", lambda table: table["css_class"] == LAUNCH_TABLE_CLASS
    )
    pages = (
        pages.withColumn("tables", launch_tables)
        .withColumn("rows", F.flatten("tables.rows"))
        .withColumn(
            "numbered",
            F.filter("rows", lambda row: parse_row_header_number(row).isNotNull()),
        )
        .withColumn(
            "launches",
            F.transform("numbered", lambda row: filter_cells_by_tag(row, "td")),
        )
    )
    return pages.select(
        "page_id",
        F.size("tables").alias("n_tables"),
        F.size("rows").alias("n_rows"),
        F.size("launches").alias("n_extracted"),
        F.size(F.filter("rows", has_mixed_heading)).alias("n_mixed_heading"),
        F.size(F.filter("launches", lambda cells: F.size(cells) < DATA_CELLS)).alias(
            "n_short"
        ),
        F.size(F.filter("launches", _has_missing_link)).alias("n_without_link"),
    )


def _has_missing_link(data_cells: Column) -> Column:
    null_checks = (
        F.get(data_cells, index)["link_text"].isNull()
        for index in LINKED_CELLS.values()
    )
    return reduce(operator.or_, null_checks)


def _load_html(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_table(spark, input_dir, "launch_pages").select("page_id", "html")
