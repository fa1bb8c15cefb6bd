"""DuckDB reference queries that compute the expected results of the launch jobs for tests."""

from downrange.plans.ingest.sql import LATEST_LAUNCH_RECORDS

_LAUNCH_TIMESTAMP = r"""
    CASE WHEN regexp_full_match(
        date_utc, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    ) THEN make_timestamp(epoch_us(try_cast(date_utc AS TIMESTAMPTZ))) END
"""

_OUTCOME = """
    CASE c.landing_success WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END
    || ' ' || coalesce(c.landing_type, 'None')
"""


def dated_launches_sql(source: str = "launches") -> str:
    """Return SQL that deduplicates ``source`` and adds UTC ``instant`` and ``date`` columns."""
    return f"""
    SELECT *, {_LAUNCH_TIMESTAMP} AS instant, instant::DATE AS date FROM (SELECT DISTINCT * FROM {source})
    """


def enriched_launches_sql(source: str = "launches") -> str:
    """Return SQL for the launch table with ``launch_id``, before renumbering and imputation."""
    return f"""
    SELECT launch_id, flight_number, date, r.name AS booster_version,
        CASE WHEN NOT isnan(p.mass_kg) THEN p.mass_kg END AS payload_mass, p.orbit,
        s.name AS launch_site, {_OUTCOME} AS outcome, c.flight AS flights, c.gridfins AS grid_fins,
        c.reused AS reused, c.legs AS legs, c.landpad AS landing_pad, k.block,
        k.reuse_count AS reused_count, k.serial, s.longitude, s.latitude
    FROM (SELECT *, cores[1] AS c FROM ({dated_launches_sql(source)})) l
    LEFT JOIN rockets r ON r.id = l.rocket
    LEFT JOIN launchpads s ON s.id = l.launchpad
    LEFT JOIN payloads p ON p.id = l.payloads[1]
    LEFT JOIN cores k ON k.id = l.c.core
    WHERE len(l.cores) = 1 AND len(l.payloads) = 1 AND date <= DATE '2020-11-13'
        AND r.name IS DISTINCT FROM 'Orvane 1'
    """


def _renumbered_and_imputed_sql(source: str = "launches") -> str:
    """Return SQL for the launch table with ``launch_id`` and ``mass_filled``."""
    return f"""
    SELECT * REPLACE (
        row_number() OVER (ORDER BY flight_number NULLS LAST, launch_id) AS flight_number,
        coalesce(payload_mass, avg(payload_mass) OVER ()) AS payload_mass
    ), e.payload_mass IS NULL AS mass_filled
    FROM ({enriched_launches_sql(source)}) e
    """


_CORE_FLIGHTS = f"""
    SELECT *, unnest(cores) AS c, (generate_subscripts(cores, 1) - 1)::INT AS core_idx
    FROM ({dated_launches_sql()})
"""

LAUNCH_TABLE = (
    f"SELECT * EXCLUDE (launch_id, mass_filled) FROM ({_renumbered_and_imputed_sql()})"
)

LAUNCH_TABLE_FROM_RESPONSES = f"""
    WITH newest AS ({LATEST_LAUNCH_RECORDS})
    SELECT * EXCLUDE (launch_id, mass_filled) FROM ({_renumbered_and_imputed_sql("newest")})
"""

_EARLY_LAUNCHES = (
    "(FROM launches WHERE fetched_at < TIMESTAMPTZ '2019-01-01 00:00:00+00')"
)

LAUNCH_TABLE_REFRESH = f"""
    SELECT launch_id, n.flight_number, n.payload_mass, n.mass_filled,
        o.flight_number AS old_flight_number, o.payload_mass AS old_payload_mass
    FROM ({_renumbered_and_imputed_sql()}) n
    LEFT JOIN ({_renumbered_and_imputed_sql(_EARLY_LAUNCHES)}) o USING (launch_id)
"""

LAUNCH_FILTER_FUNNEL = f"""
    WITH s2 AS ({dated_launches_sql()}),
    s3 AS (FROM s2 WHERE len(cores) = 1),
    s4 AS (FROM s3 WHERE len(payloads) = 1),
    s5 AS (FROM s4 WHERE date IS NOT NULL),
    s6 AS (FROM s5 WHERE date <= DATE '2020-11-13'),
    s7 AS (FROM s6 ANTI JOIN (FROM rockets WHERE name = 'Orvane 1') r ON r.id = s6.rocket),
    stages (stage_no, stage, n_kept) AS (
        SELECT 1, 'raw', count(*) FROM launches
        UNION ALL SELECT 2, 'distinct', count(*) FROM s2
        UNION ALL SELECT 3, 'one_core', count(*) FROM s3
        UNION ALL SELECT 4, 'one_payload', count(*) FROM s4
        UNION ALL SELECT 5, 'dated', count(*) FROM s5
        UNION ALL SELECT 6, 'until_cutoff', count(*) FROM s6
        UNION ALL SELECT 7, 'rocket_kept', count(*) FROM s7
    )
    SELECT *, coalesce(lag(n_kept) OVER (ORDER BY stage_no) - n_kept, 0) AS n_dropped FROM stages
"""


def _null_counts_sql(query: str) -> str:
    is_nan = "typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT = 'nan'"
    return f"""
    UNPIVOT (SELECT count(CASE WHEN COLUMNS(*) IS NULL OR {is_nan} THEN 1 END) FROM ({query}))
    ON COLUMNS(*) INTO NAME column_name VALUE n
    """


LAUNCH_NULL_COUNTS = f"""
    SELECT column_name, (SELECT count(*) FROM ({enriched_launches_sql()})) AS n_rows,
        b.n AS n_missing_before, a.n AS n_missing_after
    FROM ({_null_counts_sql(f"SELECT * EXCLUDE (launch_id) FROM ({enriched_launches_sql()})")}) b
    JOIN ({_null_counts_sql(LAUNCH_TABLE)}) a USING (column_name)
"""

UNRESOLVED_LOOKUPS = """
    WITH l AS (SELECT DISTINCT * FROM launches),
    used (entity, id, launch_id, flight_number) AS (
        SELECT 'rockets', rocket, launch_id, flight_number FROM l
        UNION ALL SELECT 'launchpads', launchpad, launch_id, flight_number FROM l
        UNION ALL SELECT 'payloads', unnest(payloads), launch_id, flight_number FROM l
        UNION ALL SELECT 'cores', unnest(cores).core, launch_id, flight_number FROM l
    ),
    known (entity, id) AS (
        SELECT 'rockets', id FROM rockets UNION ALL SELECT 'launchpads', id FROM launchpads
        UNION ALL SELECT 'payloads', id FROM payloads UNION ALL SELECT 'cores', id FROM cores
    )
    SELECT entity, id, count(*) AS n_references, count(DISTINCT launch_id) AS n_launches,
        min(flight_number) AS first_flight_number
    FROM used ANTI JOIN known USING (entity, id) WHERE id IS NOT NULL GROUP BY ALL
"""

LAUNCH_CORE_OUTCOMES = f"""
    SELECT launch_id, core_idx, c.core AS core_id, c.flight AS flights, c.gridfins AS grid_fins,
        c.reused AS reused, c.legs AS legs, c.landpad AS landing_pad, k.block,
        k.reuse_count AS reused_count, k.serial, {_OUTCOME} AS outcome,
        (c.landing_success IS TRUE)::INT AS class
    FROM ({_CORE_FLIGHTS}) f LEFT JOIN cores k ON k.id = f.c.core
"""

LANDING_OUTCOMES_BY_YEAR = f"""
    SELECT *, n_flights / sum(n_flights) OVER (PARTITION BY booster_version, year) AS share
    FROM (
        SELECT r.name AS booster_version, year(date)::INT AS year, {_OUTCOME} AS outcome,
            count(*) AS n_flights
        FROM ({_CORE_FLIGHTS}) f LEFT JOIN rockets r ON r.id = f.rocket GROUP BY ALL
    )
"""

CORE_REUSE_HISTORY = f"""
    SELECT launch_id, core_idx, c.core AS core_id, k.serial, row_number() OVER w AS flight_seq,
        c.flight AS reported_flight, (date - lag(date) OVER w)::INT AS days_since_previous,
        count(*) FILTER (c.landing_success)
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_landings
    FROM ({_CORE_FLIGHTS}) f LEFT JOIN cores k ON k.id = f.c.core
    WHERE c.core IS NOT NULL AND instant IS NOT NULL
    WINDOW w AS (PARTITION BY c.core ORDER BY instant, launch_id, core_idx)
"""

EXACT_DISTINCT_CORES = f"""
    SELECT launchpad, period, count(*) AS n_flights, count(DISTINCT c.core) AS n_cores
    FROM (SELECT *, unnest([year(date)::TEXT, 'all']) AS period FROM ({_CORE_FLIGHTS}))
    WHERE launchpad IS NOT NULL AND date IS NOT NULL AND c.core IS NOT NULL GROUP BY ALL
"""

_FLOWN_PAYLOADS = """
    SELECT launch_id, CASE WHEN NOT isnan(mass_kg) THEN mass_kg END AS mass, orbit
    FROM (SELECT launch_id, unnest(payloads) AS id FROM (SELECT DISTINCT * FROM launches))
    JOIN payloads USING (id)
"""

LAUNCH_PAYLOAD_TOTALS = f"""
    SELECT launch_id, n_payloads, count(mass)::INT AS n_weighed, sum(mass) AS total_mass_kg,
        list_sort(list_distinct(list(orbit))) AS orbits
    FROM (SELECT DISTINCT launch_id, coalesce(len(payloads), 0)::INT AS n_payloads FROM launches)
    LEFT JOIN ({_FLOWN_PAYLOADS}) USING (launch_id) GROUP BY launch_id, n_payloads
"""

SORTED_MASSES_BY_ORBIT = f"""
    SELECT orbit, list_sort(list(mass)) AS masses FROM ({_FLOWN_PAYLOADS})
    WHERE isfinite(mass) GROUP BY orbit
"""

LANDING_RATE_BY_ORBIT_AND_MASS = f"""
    SELECT orbit, try_cast(floor(payload_mass / 2000) * 2000 AS BIGINT) AS mass_band_kg,
        count(*) AS n_launches, count(*) FILTER (outcome LIKE 'True %') AS n_landed,
        n_landed / n_launches AS landing_rate
    FROM ({enriched_launches_sql()}) GROUP BY 1, 2
"""

FLAT_LAUNCHES = """
    SELECT launch_id, flight_number, date_utc, rocket, launchpad, payloads, cores, success,
        fairings.reused AS fairings_reused, fairings.recovered AS fairings_recovered,
        links.article AS links_article, links.patch.small AS links_patch_small,
        links.patch.large AS links_patch_large, details, fetched_at
    FROM launches
"""

EXPORTED_LAUNCHES = f"""
    SELECT launch_id, flight_number, date, success, nullif(details, '') AS details FROM ({dated_launches_sql()})
"""
