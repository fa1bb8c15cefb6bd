"""Extract launch records from the pages, parse their values and reconcile with stored launches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.dates import to_utc_timestamp_from_parts, parse_day_month_year
from downrange.functions.numbers import parse_kilograms
from downrange.functions.text import empty_to_null, map_literal, strip
from downrange.operators.enrichment import deduplicate_launches, lookup_payload
from downrange.operators.grouping import get_latest_per_key
from downrange.operators.scraping import (
    ROW_KEY,
    SCRAPED_HEADERS,
    extract_launch_table_rows,
    numbered_rows,
    scrape_launch_records,
)
from downrange.operators.shaping import filter_array_size, utc_date
from downrange.runtime import checkpoint, resolve_output_dir
from downrange.sources.files import scan_csv, scan_html, write_csv, write_csv_file
from downrange.sources.outputs import StoredTable, write_report
from downrange.sources.tables import load_table, load_tables


def scraped_launch_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Extract launch records from all pages, and export them to ``scraped_launches_csv``.

    Missing cells and links become null, and malformed pages are parsed on a best-effort basis.
    With ``from_files``, ``input_dir`` contains HTML files instead of tables.
    """
    records = _load_and_scrape_pages(spark, input_dir, from_files)
    write_csv(
        records,
        f"{resolve_output_dir(spark, output_dir)}/scraped_launches_csv",
        SCRAPED_HEADERS,
    )
    return records


def csv_file_handoff(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_name: str = "web_scraped.csv",
    from_files: bool = False,
) -> DataFrame:
    """Write the scraped launches in page order to a single CSV file, and read it back.

    The file is replaced atomically, so readers never see a partial write. The result comes solely
    from the file, with a 1-based ``record_no``; empty strings are read back as null.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/{file_name}"
    write_csv_file(
        _load_and_scrape_pages(spark, input_dir, from_files),
        path,
        ROW_KEY,
        SCRAPED_HEADERS,
    )
    string_schema = ", ".join(
        f"`{header}` string" for header in SCRAPED_HEADERS.values()
    )
    csv_df = scan_csv(spark, path, string_schema, numbered=True)
    return csv_df.drop("_path").toDF("record_no", *SCRAPED_HEADERS)


def numbered_rows_with_carry(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the numbered rows, forward-filling the flight number for headers with mixed markup."""
    pages = load_table(spark, input_dir, "launch_pages").select("page_id", "html")
    rows = extract_launch_table_rows(pages, ["tag", "sole_text"])
    return numbered_rows(rows, carry=True).select(*ROW_KEY, "flight_no", "carried")


def scraped_typed_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each scraped date, time and mass into a typed value, or null if it is not exact."""
    pages = load_table(spark, input_dir, "launch_pages").select("page_id", "html")
    records = scrape_launch_records(pages).withColumn(
        "launch_date", parse_day_month_year(F.col("date"))
    )
    return records.select(
        *ROW_KEY,
        "flight_no",
        "launch_date",
        to_utc_timestamp_from_parts(F.col("launch_date"), F.col("time")).alias(
            "launched_at"
        ),
        parse_kilograms(F.col("payload_mass")).alias("mass_kg"),
    )


def scraped_vs_launch_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each flight's date on the latest page that lists it with the stored launch.

    The status is 'unknown' if no launch has that flight number, 'ambiguous' if several do,
    'undated' if either date is unparseable, and otherwise 'agrees' or 'date_differs'. Both sides
    are reduced to one row per flight number before joining, so a hot key cannot skew the join.
    """
    return _match_launches(*load_tables(spark, input_dir, "launch_pages", "launches"))


def launches_completed_from_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return single-core, single-payload launches with missing values backfilled from the pages.

    A launch is backfilled only from an unambiguous match: no other launch has its flight number,
    and the dates do not conflict. ``filled`` lists the backfilled columns. Writes
    ``completed_launches``, and the null counts before and after to ``missing_values``.
    """
    table_names = "launch_pages", "launches", "payloads"
    pages, launches, payloads = load_tables(spark, input_dir, *table_names)
    landed = map_literal({"Success": True, "Failure": False})[
        strip(F.col("booster_landing"))
    ]
    backfill_exprs = {
        "date": F.col("scraped_date"),
        "payload_mass": parse_kilograms(F.col("payload_mass")),
        "orbit": empty_to_null(strip(F.col("orbit"))),
        "customer": empty_to_null(strip(F.col("customer"))),
        "landed": landed,
    }
    matched_df = _match_launches(
        pages, launches, "payload_mass", "orbit", "customer", "booster_landing"
    )
    backfill_df = matched_df.filter(F.col("status").isin("agrees", "undated")).select(
        "launch_id",
        F.struct(*(expr.alias(name) for name, expr in backfill_exprs.items())).alias(
            "offer"
        ),
    )

    eligible_df = utc_date(
        filter_array_size(launches, ["cores", "payloads"]), "date_utc", "date"
    )
    eligible_df = eligible_df.withColumns(
        {
            "payload_id": F.get("payloads", 0),
            "landed": F.get("cores", 0)["landing_success"],
        }
    )
    deduplicated_df = deduplicate_launches(
        eligible_df, "flight_number", "date", "payload_id", "landed"
    )
    enriched_df = lookup_payload(
        deduplicated_df, payloads, fact_keys=eligible_df
    ).withColumns(
        {"orbit": empty_to_null(F.col("orbit")), "customer": F.lit(None).cast("string")}
    )

    def name_if_backfilled(name: str) -> Column:
        return F.when(F.col(name).isNull() & F.col(f"offer.{name}").isNotNull(), name)

    completed_df = enriched_df.join(backfill_df, "launch_id", "left").select(
        "launch_id",
        "flight_number",
        *(F.coalesce(name, f"offer.{name}").alias(name) for name in backfill_exprs),
        F.array_compact(
            F.array(*map(name_if_backfilled, sorted(backfill_exprs)))
        ).alias("filled"),
    )
    output_root = resolve_output_dir(spark, output_dir)
    completed_df = StoredTable(spark, f"{output_root}/completed_launches").replace(
        completed_df
    )
    null_counts = completed_df.agg(
        *map(_null_counts_before_and_after, backfill_exprs)
    ).first()
    write_report(
        spark, f"{output_root}/missing_values", null_counts.asDict(recursive=True)
    )
    return completed_df


def _null_counts_before_and_after(name: str) -> Column:
    is_missing = F.col(name).isNull()
    nulls_before = F.count_if(is_missing | F.array_contains("filled", name))
    return F.struct(
        nulls_before.alias("before"), F.count_if(is_missing).alias("after")
    ).alias(name)


def _load_and_scrape_pages(
    spark: SparkSession, input_dir: str, from_files: bool
) -> DataFrame:
    if from_files:
        pages = scan_html(spark, input_dir)
    else:
        pages = load_table(spark, input_dir, "launch_pages")
    return checkpoint(scrape_launch_records(pages.select("page_id", "html")))


def _match_launches(
    pages: DataFrame, launches: DataFrame, *scraped_columns: str
) -> DataFrame:
    records = scrape_launch_records(
        pages.select("page_id", "revised_at", "html")
    ).select(
        *scraped_columns,
        F.col("flight_no").try_cast("bigint").alias("flight_number"),
        "page_id",
        "date",
        "revised_at",
        F.struct(-F.col("table_idx"), -F.col("row_idx")).alias("earliness"),
    )
    order_by = ["revised_at", "page_id", "earliness"]
    latest_df = get_latest_per_key(
        records.dropna(subset="flight_number"), ["flight_number"], order_by
    )
    scraped_date = parse_day_month_year(F.col("date")).alias("scraped_date")
    scraped_df = latest_df.select(
        "flight_number", "page_id", scraped_date, *scraped_columns
    )

    launches = utc_date(launches, "date_utc", "date")
    is_unique = F.count("*") == 1
    launches_by_flight = (
        deduplicate_launches(launches, "flight_number", "date")
        .groupBy("flight_number")
        .agg(
            F.count("*").alias("n_matches"),
            F.when(is_unique, F.min("launch_id")).alias("launch_id"),
            F.when(is_unique, F.min("date")).alias("record_date"),
        )
    )

    dates_match = F.col("scraped_date") == F.col("record_date")
    status = (
        F.when(F.col("n_matches") == 0, "unknown")
        .when(F.col("n_matches") > 1, "ambiguous")
        .when(dates_match.isNull(), "undated")
        .when(dates_match, "agrees")
        .otherwise("date_differs")
    )
    joined_df = scraped_df.join(launches_by_flight, "flight_number", "left").fillna(
        {"n_matches": 0}
    )
    return joined_df.withColumn("status", status)
