"""DuckDB reference queries for the loading jobs. Staged file jobs are checked against a plain reader instead."""

from devicebook.plans.shared_sql import (
    NOT_IN_LOOKUP,
    ACTIONS,
    DEDUPLICATED_LOOKUP,
    DEDUPLICATED_HITS,
    IS_USABLE_AGENT,
    filled,
    last_seen,
    lookup_rows,
    parsed,
)
from devicebook.schema import AGENT, ATTRIBUTES, FLAGS

LOOKUP_WRITE_MODES = f"""
WITH cases AS (
    SELECT mode, state, mode = 'WRITE_EMPTY' AND state = 'filled' AND EXISTS (FROM agent_lookup) AS refused
    FROM (
        SELECT mode, unnest(['missing', 'empty', 'filled']) AS state
        FROM (SELECT unnest(['WRITE_TRUNCATE', 'WRITE_APPEND', 'WRITE_EMPTY']) AS mode)
    )
),
candidates AS (
    SELECT *, true AS is_load FROM {last_seen()}
    UNION ALL SELECT user_agent, last_seen_timestamp, false FROM agent_lookup
)
SELECT mode, state, CASE WHEN refused THEN 'refused' ELSE 'written' END AS outcome, count(is_load) AS rows_after,
    count(DISTINCT user_agent) AS agents_after, max(last_seen_timestamp) AS newest_seen
FROM cases LEFT JOIN candidates
    ON CASE WHEN is_load THEN NOT refused ELSE state = 'filled' AND mode != 'WRITE_TRUNCATE' END
GROUP BY ALL
"""

_EMPTY_AS_NULL = ", ".join(
    f"nullif({name}, '') AS {name}"
    for name in (AGENT, *ATTRIBUTES)
    if name not in FLAGS
)
LOOKUP_CSV_UPLOAD = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM agent_lookup"

SQL_QUERY_WITH_SETTINGS = """
SELECT partition_date, count(*) AS hit_rows, count(DISTINCT user_agent) AS agents, max(event_ts) AS last_seen_timestamp
FROM page_hits WHERE user_agent IN (SELECT user_agent FROM agent_lookup WHERE device_os = 'Ardroid')
GROUP BY partition_date
"""

HITS_VALIDATE_AND_LOAD = f"""
SELECT partition_date, status, count(*) AS hit_rows, count(DISTINCT user_agent) AS agents
FROM (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY hit_id ORDER BY received_at) > 1 THEN 'repeat'
        WHEN NOT {IS_USABLE_AGENT} THEN 'no_agent'
        WHEN event_ts IS NULL OR partition_date IS NULL THEN 'no_time'
        WHEN event_ts > received_at + INTERVAL 1 HOUR THEN 'clock_ahead'
        WHEN event_ts < received_at - INTERVAL 30 DAY THEN 'clock_behind'
        ELSE 'ok' END AS status
    FROM page_hits
)
GROUP BY ALL
"""

HITS_ENRICH_DEVICES = f"""
SELECT hit_id, received_at, partition_date, is_known IS NOT NULL AS is_known, {filled(*ATTRIBUTES)}
FROM page_hits LEFT JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
"""

_ACTION_AGENTS = f"(SELECT DISTINCT user_agent, NULL AS last_seen_timestamp FROM {ACTIONS} WHERE {IS_USABLE_AGENT})"
ACTIONS_ENRICH_PARSE_MISSING = f"""
WITH devices AS (
    SELECT * FROM (
        SELECT 'lookup' AS origin, * EXCLUDE (is_known) FROM {DEDUPLICATED_LOOKUP} WHERE {IS_USABLE_AGENT}
        UNION ALL SELECT 'parsed', * FROM ({lookup_rows(parsed(_ACTION_AGENTS))})
    )
    QUALIFY row_number() OVER (PARTITION BY user_agent ORDER BY origin) = 1
)
SELECT action_id, received_at, coalesce(origin, 'none') AS origin,
    {filled("device_browser", "device_os", "device_category")}
FROM {ACTIONS} LEFT JOIN devices USING (user_agent)
"""

HITS_REPAIR_DEVICES = f"""
SELECT partition_date, coalesce(gained.device_category, stored.device_category, 'Unknown') AS device_category,
    count(*) AS hit_rows, count(gained.user_agent) AS repaired_rows,
    count(DISTINCT gained.user_agent) AS repaired_agents
FROM page_hits
LEFT JOIN {DEDUPLICATED_LOOKUP} AS stored ON stored.user_agent = page_hits.user_agent
LEFT JOIN ({lookup_rows(parsed(last_seen(NOT_IN_LOOKUP)))}) AS gained ON gained.user_agent = page_hits.user_agent
GROUP BY 1, 2
"""

TRAFFIC_SCHEDULED_LOAD = f"""
WITH stored AS (
    SELECT partition_date, visitor_id, {filled("device_category")},
        (SELECT min(published_at) FROM run_triggers WHERE published_at > received_at) AS stored_at
    FROM {DEDUPLICATED_HITS} LEFT JOIN ({lookup_rows(parsed(last_seen()))}) USING (user_agent)
),
republished AS (SELECT DISTINCT stored_at AS run_at, partition_date AS day FROM stored)
SELECT run_at, partition_date, device_category, count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
    count(*) FILTER (stored_at = run_at) AS new_hits
FROM republished JOIN stored ON partition_date IS NOT DISTINCT FROM day AND stored_at <= run_at
GROUP BY ALL
"""
