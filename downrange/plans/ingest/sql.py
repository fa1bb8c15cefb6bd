"""DuckDB reference queries that compute the expected results of the response jobs for tests."""

_PARSED_RESPONSES = (
    "SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses"
)

_RESPONSE_ITEMS = f"""
    SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS position
    FROM (
        SELECT response_id, endpoint, fetched_at, json_type(doc) AS shape,
            CASE WHEN shape = 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [doc] END AS items
        FROM ({_PARSED_RESPONSES}) WHERE status = 200 AND doc IS NOT NULL
    )
"""

_CORES_SCHEMA = """[{
    "core": "VARCHAR", "flight": "INTEGER", "gridfins": "BOOLEAN", "reused": "BOOLEAN",
    "legs": "BOOLEAN", "landpad": "VARCHAR", "landing_success": "BOOLEAN", "landing_type": "VARCHAR"
}]"""

LAUNCH_RECORDS = f"""
    SELECT response_id, position, item ->> 'id' AS launch_id,
        CASE WHEN json_type(item, '$.flight_number') LIKE '%BIGINT'
            THEN try_cast(item ->> 'flight_number' AS BIGINT) END AS flight_number,
        item ->> 'date_utc' AS date_utc, item ->> 'rocket' AS rocket,
        item ->> 'launchpad' AS launchpad, from_json(item -> 'payloads', '["VARCHAR"]') AS payloads,
        from_json(item -> 'cores', '{_CORES_SCHEMA}') AS cores, fetched_at
    FROM ({_RESPONSE_ITEMS})
    WHERE endpoint = 'launches' AND shape = 'ARRAY' AND json_type(item, '$.id') = 'VARCHAR'
"""

LATEST_LAUNCH_RECORDS = f"""
    SELECT * EXCLUDE (response_id, position), count(*) OVER (PARTITION BY launch_id) AS n_versions
    FROM ({LAUNCH_RECORDS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY launch_id ORDER BY fetched_at DESC, response_id DESC, position DESC
    )
"""

MERGED_LAUNCHES = f"""
    WITH newest AS (SELECT * EXCLUDE (n_versions) FROM ({LATEST_LAUNCH_RECORDS})),
    stored AS (SELECT DISTINCT * EXCLUDE (success, fairings, links, details) FROM launches),
    updated AS (
        SELECT n.* FROM newest n JOIN stored s USING (launch_id) WHERE n.fetched_at > s.fetched_at
    )
    SELECT *, 'updated' AS action FROM updated
    UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN stored USING (launch_id)
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN updated USING (launch_id)
"""

MERGED_LOOKUP_TABLES = f"""
    WITH newest AS (
        SELECT endpoint AS entity, item ->> 'id' AS id, item FROM ({_RESPONSE_ITEMS})
        WHERE shape = 'OBJECT' AND json_type(item, '$.id') = 'VARCHAR'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY entity, id ORDER BY fetched_at DESC, response_id DESC
        )
    ),
    updates AS (
        SELECT entity, id, try_cast(item ->> 'block' AS INT) AS block,
            try_cast(item ->> 'reuse_count' AS INT) AS reuse_count, item ->> 'serial' AS serial
        FROM newest WHERE entity = 'cores'
        UNION ALL BY NAME
        SELECT entity, id, item ->> 'name' AS name,
            try_cast(item ->> 'mass_kg' AS DOUBLE) AS mass_kg, item ->> 'orbit' AS orbit
        FROM newest WHERE entity = 'payloads'
    ),
    stored AS (
        SELECT 'cores' AS entity, * FROM cores
        UNION ALL BY NAME SELECT 'payloads' AS entity, * FROM payloads
    )
    SELECT *, 'updated' AS action FROM updates SEMI JOIN stored USING (entity, id)
    UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN stored USING (entity, id)
    UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN updates USING (entity, id)
"""

RESPONSE_AUDIT = f"""
    WITH judged AS (
        SELECT *, CASE
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) <> if(endpoint = 'launches', 'ARRAY', 'OBJECT') THEN 'bad_shape'
            ELSE 'ok' END AS verdict
        FROM ({_PARSED_RESPONSES})
    ),
    counted AS (
        SELECT response_id, 'ok' AS verdict, count(*) AS n,
            count(*) FILTER (json_type(item, '$.id') IS DISTINCT FROM 'VARCHAR') AS n_anonymous
        FROM ({_RESPONSE_ITEMS}) GROUP BY response_id
    )
    SELECT endpoint, verdict, count(*) AS n_responses, count(DISTINCT url) AS n_urls,
        coalesce(sum(n), 0)::BIGINT AS n_records,
        coalesce(sum(n_anonymous), 0)::BIGINT AS n_without_id
    FROM judged LEFT JOIN counted USING (response_id, verdict) GROUP BY ALL
"""

RESPONSE_FIELD_CENSUS = f"""
    WITH RECURSIVE fields (endpoint, fetched_at, path, value) AS (
        SELECT endpoint, fetched_at, NULL::TEXT, item FROM ({_RESPONSE_ITEMS})
        WHERE json_type(item) = 'OBJECT'
        UNION ALL
        SELECT endpoint, fetched_at, concat_ws('.', path, unnest(json_keys(value))),
            unnest(json_extract(value, '$.*'))
        FROM fields WHERE json_type(value) = 'OBJECT'
    )
    SELECT endpoint, path,
        CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(json_type(value)), 'varchar', 'string') END AS json_type,
        count(*) AS n_values, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM fields WHERE json_type(value) <> 'OBJECT' GROUP BY ALL
"""
