"""DuckDB SQL equivalents of the traffic reports."""

from devicebook.plans.shared_sql import (
    DEDUPLICATED_LOOKUP,
    DEDUPLICATED_HITS,
    IS_USABLE_AGENT,
    filled,
    has_text_sql,
)

DEVICE_SHARE_DAILY = f"""
WITH lines AS (
    SELECT day, device_category, count(*) AS hits, count(DISTINCT visitor_id) AS visitors,
        count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
    FROM (
        SELECT received_at::DATE AS day, visitor_id, {filled("device_category")}
        FROM {DEDUPLICATED_HITS} LEFT JOIN {DEDUPLICATED_LOOKUP} USING (user_agent) WHERE is_bot IS NOT TRUE
    )
    GROUP BY day, device_category
)
SELECT lines.*, CASE WHEN lines.day - 7 IN (SELECT day FROM lines) THEN coalesce(earlier.share, 0) END
    AS share_week_before
FROM lines LEFT JOIN lines AS earlier ON earlier.day = lines.day - 7 AND earlier.device_category = lines.device_category
"""

DEVICE_ROLLUP = f"""
SELECT (3 - bit_count(grouping(device_category, device_os, device_browser)))::INT AS level,
    device_category, device_os, device_browser,
    count(*) AS hit_rows, count(DISTINCT visitor_id) AS visitors, count(DISTINCT user_agent) AS agents
FROM (
    SELECT user_agent, visitor_id, {filled("device_category", "device_os", "device_browser")}
    FROM page_hits LEFT JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
)
GROUP BY ROLLUP (device_category, device_os, device_browser)
"""

BROWSER_VERSION_ADOPTION = f"""
WITH placed AS (
    SELECT date_trunc('week', received_at)::DATE AS week_start, device_browser, visitor_id,
        max(split_part(device_browser_version, '.', 1)::INT) AS major
    FROM page_hits JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
    WHERE visitor_id IS NOT NULL AND device_browser IS NOT NULL
        AND regexp_full_match(split_part(device_browser_version, '.', 1), '[0-9]{{1,9}}')
    GROUP BY ALL
)
SELECT week_start, device_browser, major, count(*) AS visitors, count(*) / sum(count(*)) OVER browser AS share,
    sum(count(*)) OVER (browser ORDER BY major DESC) / sum(count(*)) OVER browser AS share_at_least
FROM placed GROUP BY week_start, device_browser, major
WINDOW browser AS (PARTITION BY week_start, device_browser)
"""

OS_SUPPORT_FLOOR = rf"""
WITH counted AS (
    SELECT device_os, string_split(device_os_version || '.0.0', '.')[1:3]::INT[] AS version
    FROM page_hits JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
    WHERE is_bot IS NOT TRUE AND device_os IS NOT NULL
        AND regexp_full_match(device_os_version, '[0-9]{{1,9}}(\.[0-9]{{1,9}}){{0,2}}')
),
floors AS (
    SELECT device_os, max(version) AS lowest FROM (
        SELECT * FROM counted WINDOW os AS (PARTITION BY device_os)
        QUALIFY 100 * count(*) OVER (os ORDER BY version DESC) >= 95 * count(*) OVER os
    )
    GROUP BY device_os
)
SELECT device_os, array_to_string(lowest, '.') AS floor_version, count(*) AS hit_rows,
    count(*) FILTER (version < lowest) AS rows_below, count(DISTINCT version) AS versions
FROM counted JOIN floors USING (device_os) GROUP BY device_os, lowest
"""

TOP_DEVICE_MODELS = f"""
WITH counted AS (
    SELECT device_brand, device_model, visitor_id FROM page_hits JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
    WHERE visitor_id IS NOT NULL AND is_bot IS NOT TRUE AND 'Unknown' NOT IN (device_brand, device_model)
        AND {has_text_sql("device_brand")} AND {has_text_sql("device_model")}
)
SELECT device_brand, row_number() OVER (PARTITION BY device_brand ORDER BY visitors DESC, device_model)::INT AS rank,
    device_model, visitors, brand_visitors
FROM (SELECT device_brand, device_model, count(DISTINCT visitor_id) AS visitors FROM counted GROUP BY ALL)
JOIN (SELECT device_brand, count(DISTINCT visitor_id) AS brand_visitors FROM counted GROUP BY ALL) USING (device_brand)
QUALIFY rank <= 5
"""

CROSS_DEVICE_ACCOUNTS = f"""
SELECT categories, first_category, count(*) AS accounts, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT string_agg(DISTINCT device_category, '+' ORDER BY device_category) AS categories,
        first(device_category ORDER BY received_at, hit_id) AS first_category
    FROM page_hits JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
    WHERE account_id IS NOT NULL AND device_category IN ('Desktop', 'Mobile', 'Tablet')
    GROUP BY account_id
)
GROUP BY categories, first_category
"""

BOT_TRAFFIC_BY_PAGE = f"""
WITH hits AS (
    SELECT page_path, {filled("is_bot", "device_category", "device_browser")}
    FROM {DEDUPLICATED_HITS} LEFT JOIN {DEDUPLICATED_LOOKUP} USING (user_agent)
),
top_bots AS (
    SELECT page_path AS page, device_browser AS top_bot FROM hits WHERE is_bot GROUP BY page_path, device_browser
    QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY count(*) DESC, device_browser) = 1
)
SELECT page_path, count(*) AS hits, count(*) FILTER (is_bot) AS bot_hits,
    count(*) FILTER (is_bot AND device_category IN ('Mobile', 'Tablet', 'Desktop')) AS disguised_hits,
    bot_hits / count(*) AS bot_share, top_bot
FROM hits LEFT JOIN top_bots ON page IS NOT DISTINCT FROM page_path GROUP BY page_path, top_bot
"""

UNDECLARED_BOT_BURSTS = f"""
SELECT visitor_id, user_agent, max(span_hits) AS peak_hits,
    first(received_at ORDER BY span_hits DESC, received_at) AS peak_start, count(*) AS hits
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY visitor_id, user_agent ORDER BY epoch_us(received_at)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS span_hits
    FROM {DEDUPLICATED_HITS} ANTI JOIN (SELECT user_agent FROM agent_lookup WHERE is_bot) USING (user_agent)
    WHERE visitor_id IS NOT NULL AND user_agent IS NOT NULL
)
GROUP BY visitor_id, user_agent HAVING peak_hits >= 30
"""

AGENT_ROTATION_BY_ADDRESS = f"""
SELECT ip_address, date_trunc('hour', received_at) AS hour_start, count(DISTINCT user_agent) AS agents,
    count(*) AS hit_rows, count(DISTINCT visitor_id) AS visitors,
    count(DISTINCT user_agent) FILTER (addresses = 1) AS own_agents
FROM page_hits
JOIN (SELECT user_agent, count(DISTINCT ip_address) AS addresses FROM page_hits GROUP BY ALL) USING (user_agent)
WHERE ip_address IS NOT NULL AND {IS_USABLE_AGENT}
GROUP BY ALL HAVING agents >= 10
"""
