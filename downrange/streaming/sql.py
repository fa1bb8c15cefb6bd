"""DuckDB reference queries that tests use to verify the streaming jobs' final tables."""

from downrange.plans.ingest.sql import LATEST_LAUNCH_RECORDS
from downrange.plans.launches.sql import dated_launches_sql, enriched_launches_sql
from downrange.plans.sites.sql import SITE_SUMMARY

ENRICHED_LAUNCHES = enriched_launches_sql()

LATEST_LAUNCHES = LATEST_LAUNCH_RECORDS

MONTHLY_LANDINGS = f"""
    SELECT launchpad, date_trunc('month', date)::DATE AS month, count(*) AS n_launches,
        coalesce(sum(len(cores)), 0)::BIGINT AS n_cores,
        coalesce(sum(len([c FOR c IN cores IF c.landing_success])), 0)::BIGINT AS n_landed
    FROM ({dated_launches_sql()}) WHERE date IS NOT NULL GROUP BY 1, 2
"""

SITE_STATUS = f"""
    SELECT launch_site, lat, lon, n_success AS n_green, n_launches - n_success AS n_red,
        n_success / n_launches AS success_rate
    FROM ({SITE_SUMMARY})
"""
