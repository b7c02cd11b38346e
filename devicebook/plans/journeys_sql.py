"""DuckDB reference queries for the visitor journey jobs."""

from devicebook.plans.shared_sql import (
    ACTIONS,
    DEDUPLICATED_LOOKUP,
    DEDUPLICATED_HITS,
    IS_USABLE_AGENT,
    filled,
    has_text_sql,
)

DEVICE_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(event_ts > lag(event_ts) OVER visit + INTERVAL 30 MINUTE, true) AS opens
    FROM {DEDUPLICATED_HITS} WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY event_ts, hit_id)
),
sessions AS (
    SELECT visitor_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS hits,
        count(DISTINCT user_agent) AS agents, max(user_agent) FILTER (opens) AS first_agent
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY event_ts, hit_id) AS visit FROM marked)
    GROUP BY visitor_id, visit
)
SELECT visitor_id, session_start, session_end, hits, agents, {filled("device_category", "device_browser", "is_bot")}
FROM sessions LEFT JOIN {DEDUPLICATED_LOOKUP} ON user_agent = first_agent
"""


def _funnel_step_sql(
    previous_step: str, previous_ts_col: str, action_name: str, output_col: str
) -> str:
    return f"""(
        SELECT *, (
            SELECT min(occurred_at) FROM tracked_actions AS later
            WHERE later.visitor_id = {previous_step}.visitor_id AND action_name = '{action_name}'
                AND occurred_at BETWEEN {previous_ts_col} AND viewed_at + INTERVAL 7 DAY
        ) AS {output_col} FROM {previous_step}
    )"""


FUNNEL_BY_DEVICE = f"""
WITH entrants AS (
    SELECT visitor_id, user_agent, occurred_at AS viewed_at FROM {ACTIONS}
    WHERE action_name = 'product_viewed' AND visitor_id IS NOT NULL AND occurred_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY occurred_at, action_id, received_at) = 1
),
carts AS {_funnel_step_sql("entrants", "viewed_at", "cart_added", "carted_at")},
checkouts AS {_funnel_step_sql("carts", "carted_at", "checkout_started", "checked_out_at")},
purchases AS {_funnel_step_sql("checkouts", "checked_out_at", "order_completed", "ordered_at")}
SELECT {filled("device_category")}, count(*) AS viewed, count(carted_at) AS carted,
    count(checked_out_at) AS checked_out, count(ordered_at) AS ordered, count(ordered_at) / count(*) AS conversion
FROM purchases LEFT JOIN {DEDUPLICATED_LOOKUP} USING (user_agent) GROUP BY 1
"""

ORDER_DEVICE_ATTRIBUTION = f"""
WITH purchases AS (
    SELECT * FROM (SELECT * FROM {ACTIONS} QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY received_at) = 1)
    WHERE action_name = 'order_completed'
),
traced AS (
    SELECT action_id, revenue, CASE WHEN {IS_USABLE_AGENT} THEN user_agent END AS own_agent, (
        SELECT hit.user_agent FROM page_hits AS hit
        WHERE hit.visitor_id = purchases.visitor_id AND {has_text_sql("hit.user_agent")}
            AND event_ts BETWEEN occurred_at - INTERVAL 24 HOUR AND occurred_at
        ORDER BY event_ts DESC, hit_id DESC, hit.received_at DESC LIMIT 1
    ) AS hit_agent
    FROM purchases
)
SELECT action_id,
    CASE WHEN own_agent IS NOT NULL THEN 'order' WHEN hit_agent IS NOT NULL THEN 'page_hit' ELSE 'none' END AS origin,
    {filled("device_category", "device_os")}, revenue
FROM traced LEFT JOIN {DEDUPLICATED_LOOKUP} ON user_agent = coalesce(own_agent, hit_agent)
"""

VISITOR_BROWSER_CHANGES = f"""
WITH pairs AS (
    SELECT visitor_id, received_at, coalesce(device_browser, 'Unknown') AS to_browser,
        coalesce(device_browser_version, 'Unknown') AS to_version,
        lag(to_browser) OVER visit AS from_browser, lag(to_version) OVER visit AS from_version
    FROM {DEDUPLICATED_HITS} JOIN {DEDUPLICATED_LOOKUP} USING (user_agent) WHERE visitor_id IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY received_at, hit_id)
)
SELECT from_browser, from_version, to_browser, to_version, count(*) AS changes,
    count(DISTINCT visitor_id) AS visitors, min(received_at) AS first_change
FROM pairs WHERE from_browser != to_browser OR from_version != to_version GROUP BY ALL
"""

AGENT_UPGRADE_CHAINS = f"""
WITH RECURSIVE hits AS (
    SELECT *, min(received_at) OVER (PARTITION BY user_agent) AS debut FROM {DEDUPLICATED_HITS} WHERE {IS_USABLE_AGENT}
),
moves AS (
    SELECT user_agent, lead(user_agent) OVER visit AS next_agent FROM hits WHERE visitor_id IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY received_at, hit_id)
    QUALIFY lead(debut) OVER visit > debut
),
links AS MATERIALIZED (
    SELECT user_agent, next_agent FROM moves GROUP BY user_agent, next_agent
    QUALIFY row_number() OVER (PARTITION BY user_agent ORDER BY count(*) DESC, next_agent) = 1
),
paths (user_agent, reached, steps) AS (
    SELECT DISTINCT user_agent, user_agent, 0 FROM hits
    UNION ALL SELECT paths.user_agent, next_agent, steps + 1 FROM paths JOIN links ON links.user_agent = reached
)
SELECT user_agent, next_agent, arg_max(reached, steps) AS final_agent, max(steps) AS steps
FROM paths LEFT JOIN links USING (user_agent) GROUP BY ALL
"""

DEVICE_RETENTION_COHORTS = f"""
WITH human AS (
    SELECT visitor_id, hit_id, received_at, date_trunc('week', received_at)::DATE AS week, {filled("device_category")}
    FROM {DEDUPLICATED_HITS} LEFT JOIN {DEDUPLICATED_LOOKUP} USING (user_agent) WHERE visitor_id IS NOT NULL AND is_bot IS NOT TRUE
),
visitors AS (
    SELECT min(week) AS cohort_week, first(device_category ORDER BY received_at, hit_id) AS device_category,
        list(DISTINCT week) AS weeks
    FROM human GROUP BY visitor_id
),
chances AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week) FROM human) - cohort_week) // 7))::INT AS weeks_later
    FROM visitors
)
SELECT cohort_week, device_category, weeks_later, count(*) AS cohort_visitors,
    count(*) FILTER (list_contains(weeks, cohort_week + 7 * weeks_later)) AS active_visitors,
    active_visitors / cohort_visitors AS retention
FROM chances GROUP BY cohort_week, device_category, weeks_later
"""
