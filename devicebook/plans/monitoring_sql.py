"""DuckDB reference queries for the monitoring jobs."""

from devicebook import schema
from devicebook.plans.shared_sql import (
    NOT_IN_LOOKUP,
    ATTRIBUTES,
    IS_USABLE_AGENT,
    WATERMARK,
    has_text_sql,
)

LOOKUP_WATERMARK_SCAN = f"""
SELECT {WATERMARK} AS watermark_date, (SELECT count(*) FROM agent_lookup) AS lookup_rows, count(*) AS source_rows,
    count(*) FILTER (partition_date >= {WATERMARK}) AS rows_in_scope,
    count(DISTINCT partition_date) FILTER (partition_date >= {WATERMARK}) AS partitions_in_scope,
    count(*) FILTER (partition_date IS NULL) AS rows_without_partition,
    (max(partition_date) - {WATERMARK})::INT AS days_behind
FROM page_hits
"""

_COMPLETE = " AND ".join(has_text_sql(f"{name}::VARCHAR") for name in schema.ATTRIBUTES)
LOOKUP_QUALITY_AUDIT = f"""
WITH keys AS (
    SELECT user_agent, count(*) AS copies, count(DISTINCT ({ATTRIBUTES})) AS variants FROM agent_lookup GROUP BY ALL
),
counts AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (NOT {IS_USABLE_AGENT}) AS missing_key,
        count(*) FILTER (copies > 1) AS repeated_key,
        count(*) FILTER (variants > 1) AS conflicting_key,
        count(*) FILTER (NOT ({_COMPLETE})) AS missing_attribute,
        count(*) FILTER (coalesce(device_category, '') NOT IN ('Mobile', 'Tablet', 'Desktop', 'Bot', 'Unknown'))
            AS bad_category,
        count(*) FILTER ((device_category = 'Bot' AND is_bot IS NOT TRUE) OR (device_category = 'Unknown' AND is_bot))
            AS bot_mismatch,
        count(*) FILTER (last_seen_timestamp IS NULL) AS missing_last_seen
    FROM agent_lookup LEFT JOIN keys USING (user_agent)
)
SELECT check_name, failing_rows, checked_rows, failing_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME check_name VALUE failing_rows)
"""

WATERMARK_LOOKBACK_GAIN = f"""
WITH hits AS (SELECT partition_date, CASE WHEN {IS_USABLE_AGENT} AND {NOT_IN_LOOKUP} THEN user_agent END AS absent FROM page_hits),
lookbacks AS (
    SELECT lookback_days, {WATERMARK} - lookback_days AS from_date
    FROM (SELECT unnest([0, 1, 3, 7, 14, 28]) AS lookback_days)
)
SELECT lookback_days, from_date, count(partition_date) AS rows_scanned, count(DISTINCT absent) AS agents_found,
    (SELECT count(DISTINCT absent) FROM hits) - count(DISTINCT absent) AS agents_missed
FROM lookbacks LEFT JOIN hits ON partition_date >= from_date
GROUP BY lookback_days, from_date
"""

WATERMARK_STALLING_AGENTS = f"""
SELECT user_agent, max(event_ts) AS last_seen_timestamp, count(*) FILTER (lead > 0) AS rows_ahead,
    max(lead)::INT AS days_ahead
FROM (SELECT *, event_ts::DATE - (max(received_at) OVER ())::DATE AS lead FROM page_hits)
WHERE {IS_USABLE_AGENT} AND ({WATERMARK} IS NULL OR partition_date >= {WATERMARK}) AND {NOT_IN_LOOKUP}
GROUP BY user_agent HAVING days_ahead > 0
"""

LOOKUP_COVERAGE_DAILY = f"""
SELECT partition_date, count(*) AS hit_rows, count(*) FILTER (NOT named) AS no_agent_rows,
    count(*) FILTER (named AND NOT absent) AS known_rows, count(*) FILTER (named AND absent) AS unknown_rows,
    count(DISTINCT user_agent) FILTER (named AND absent) AS unknown_agents,
    known_rows / nullif(known_rows + unknown_rows, 0) AS coverage
FROM (SELECT *, {IS_USABLE_AGENT} AS named, {NOT_IN_LOOKUP} AS absent FROM page_hits)
GROUP BY partition_date
"""

AGENT_DISCOVERY_DAILY = f"""
WITH days AS (SELECT DISTINCT user_agent, received_at::DATE AS day FROM page_hits WHERE {IS_USABLE_AGENT}),
agents AS (SELECT user_agent, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY ALL)
SELECT day, count(*) AS active_agents, count(*) FILTER (day = first_day) AS new_agents,
    count(*) FILTER (first_day = last_day) AS one_day_agents,
    (SELECT count(*) FROM agents WHERE first_day <= day) AS total_agents
FROM days JOIN agents USING (user_agent) GROUP BY day
"""
