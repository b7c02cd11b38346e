"""DuckDB reference queries for the maintenance jobs."""

from devicebook.plans.shared_sql import (
    NOT_IN_LOOKUP,
    ACTIONS,
    DEDUPLICATED_LOOKUP,
    IS_USABLE_AGENT,
    LATEST_REVIEW_LABELS,
    WATERMARK,
    last_seen,
    lookup_rows,
    parsed,
)

LOOKUP_UPSERT_LAST_SEEN = f"""
SELECT stored.* REPLACE (greatest(stored.last_seen_timestamp, seen.last_seen_timestamp) AS last_seen_timestamp)
FROM agent_lookup AS stored LEFT JOIN {last_seen()} AS seen USING (user_agent)
UNION ALL {lookup_rows(parsed(last_seen(NOT_IN_LOOKUP)))}
"""

LOOKUP_COMPACT_DUPLICATES = f"""
SELECT * EXCLUDE (is_known)
FROM {DEDUPLICATED_LOOKUP} JOIN (SELECT user_agent, count(*) AS stored_rows FROM agent_lookup GROUP BY ALL) USING (user_agent)
WHERE {IS_USABLE_AGENT}
"""

_AGENTS_SINCE_WATERMARK = f"(SELECT user_agent FROM page_hits WHERE partition_date >= {WATERMARK} AND user_agent IS NOT NULL)"
LOOKUP_BACKFILL_MISSED_AGENTS = lookup_rows(
    parsed(
        last_seen(f"{NOT_IN_LOOKUP} AND user_agent NOT IN {_AGENTS_SINCE_WATERMARK}")
    )
)

_STORED_AGENTS = f"""(
    SELECT user_agent, max(last_seen_timestamp) AS last_seen_timestamp FROM agent_lookup
    WHERE {IS_USABLE_AGENT} GROUP BY user_agent
)"""
LOOKUP_REPARSE_REPLACE = lookup_rows(parsed(_STORED_AGENTS))

LOOKUP_APPLY_REVIEWS = f"""
SELECT agent_lookup.* REPLACE (
    coalesce(bot_label, is_bot) AS is_bot, coalesce(category_label, device_category) AS device_category
)
FROM agent_lookup LEFT JOIN {LATEST_REVIEW_LABELS} USING (user_agent)
"""

LOOKUP_EXPIRE_UNSEEN = f"""
SELECT * FROM agent_lookup WHERE user_agent IN (
    SELECT user_agent FROM agent_lookup WHERE last_seen_timestamp >= '2025-02-01'
    UNION SELECT user_agent FROM page_hits WHERE received_at >= '2025-02-01'
    UNION SELECT user_agent FROM {ACTIONS} WHERE received_at >= '2025-02-01'
)
"""

LOOKUP_LABEL_HISTORY = f"""
WITH stored AS (SELECT user_agent, is_bot, device_category FROM {DEDUPLICATED_LOOKUP} WHERE {IS_USABLE_AGENT}),
instants AS (SELECT DISTINCT user_agent, reviewed_at AS valid_from FROM agent_reviews),
states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM stored
    UNION ALL
    SELECT user_agent,
        coalesce(last(bot_label ORDER BY reviewed_at, review_id) FILTER (bot_label IS NOT NULL), is_bot),
        coalesce(
            last(category_label ORDER BY reviewed_at, review_id) FILTER (category_label IS NOT NULL), device_category
        ),
        valid_from
    FROM stored JOIN instants USING (user_agent) JOIN agent_reviews USING (user_agent)
    WHERE reviewed_at <= valid_from GROUP BY user_agent, is_bot, device_category, valid_from
),
changes AS (
    SELECT * FROM states
    QUALIFY lag([is_bot::VARCHAR, device_category]) OVER (PARTITION BY user_agent ORDER BY valid_from NULLS FIRST)
        IS DISTINCT FROM [is_bot::VARCHAR, device_category]
)
SELECT user_agent, row_number() OVER versions AS version_no, is_bot, device_category, valid_from,
    lead(valid_from) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY user_agent ORDER BY valid_from NULLS FIRST)
"""
