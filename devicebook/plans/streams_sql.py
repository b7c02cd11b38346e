"""DuckDB SQL equivalents of the streaming jobs whose results don't depend on arrival order or batching."""

from devicebook.plans.shared_sql import DEDUPLICATED_LOOKUP, IS_USABLE_AGENT, filled

STREAM_LAST_SEEN_UPSERT = f"""
SELECT user_agent, min(event_ts) AS first_seen_timestamp, max(event_ts) AS last_seen_timestamp,
    max(received_at) AS last_received, count(*) AS hit_rows
FROM page_hits WHERE {IS_USABLE_AGENT} GROUP BY user_agent
"""

STREAM_HITS_ENRICH = f"""
SELECT DISTINCT hit_id, received_at, is_known IS NOT NULL AS is_known,
    {filled("device_browser", "device_os", "device_category", "is_bot")}
FROM page_hits LEFT JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
"""

STREAM_DEVICE_COUNTS_HOURLY = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, {filled("device_category")}, count(*) AS hit_rows,
    count(*) FILTER (is_bot) AS bot_rows
FROM page_hits LEFT JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
WHERE event_ts BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY 1, 2
"""
