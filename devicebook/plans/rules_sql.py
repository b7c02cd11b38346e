"""DuckDB SQL equivalents of the parsing rule jobs."""

from string import ascii_lowercase, ascii_uppercase

from devicebook.plans.shared_sql import (
    CATEGORY,
    DEDUPLICATED_LOOKUP,
    IS_USABLE_AGENT,
    LATEST_REVIEW_LABELS,
    blank_to_unknown_sql,
    lookup_rows,
    matches,
    parsed,
)

_TRAFFIC = f"""(
    SELECT user_agent, count(*) AS hit_rows, count(DISTINCT visitor_id) AS visitors,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM page_hits WHERE {IS_USABLE_AGENT} GROUP BY user_agent
)"""

AGENT_RULE_MATCHES = f"""
SELECT user_agent, browser_rule_id, browser_version, os_rule_id, os_version, device_rule_id, model,
    is_mobile, is_tablet, is_pc, is_touch_capable, is_bot
FROM {parsed(_TRAFFIC)}
"""

RULE_USAGE = f"""
SELECT rule_id, agent_rules.kind, count(place) AS agents_matched, count(*) FILTER (place = 1) AS agents_won,
    coalesce(sum(hit_rows) FILTER (place = 1), 0)::BIGINT AS hit_rows_won,
    CASE WHEN agents_matched = 0 THEN 'unused' WHEN agents_won = 0 THEN 'shadowed' ELSE 'live' END AS status
FROM agent_rules LEFT JOIN {matches(_TRAFFIC)} USING (rule_id) LEFT JOIN {_TRAFFIC} USING (user_agent)
GROUP BY rule_id, agent_rules.kind
"""

RULE_OVERLAPS = f"""
SELECT winner_id, rule_id AS loser_id, count(*) AS agents, sum(hit_rows)::BIGINT AS hit_rows
FROM (
    SELECT *, first(rule_id) OVER (PARTITION BY user_agent, kind ORDER BY place) AS winner_id
    FROM {matches(_TRAFFIC)} JOIN {_TRAFFIC} USING (user_agent)
)
WHERE place > 1 AND kind IN ('browser', 'os', 'device') GROUP BY ALL
"""

RULE_ACCURACY_AGAINST_REVIEWS = f"""
WITH judged AS (SELECT * FROM {parsed(LATEST_REVIEW_LABELS)} WHERE {IS_USABLE_AGENT})
SELECT attribute, label, parsed, count(*) AS agents,
    count(*) / sum(count(*)) OVER (PARTITION BY attribute, label) AS label_share
FROM (
    SELECT 'device_category' AS attribute, category_label AS label, {CATEGORY} AS parsed FROM judged
    UNION ALL SELECT 'is_bot', bot_label::VARCHAR, is_bot::VARCHAR FROM judged
)
WHERE label IS NOT NULL GROUP BY attribute, label, parsed
"""

_STORED = f"(SELECT user_agent, last_seen_timestamp FROM {DEDUPLICATED_LOOKUP} WHERE {IS_USABLE_AGENT})"
LOOKUP_REPARSE_IMPACT = f"""
SELECT attribute, coalesce(stored_value, 'Unknown') AS old_value, new_value, count(*) AS agents,
    coalesce(sum(hit_rows), 0)::BIGINT AS hit_rows
FROM (
    SELECT hit_rows,
        unnest(['device_browser', 'device_os', 'device_brand', 'device_category']) AS attribute,
        unnest([was.device_browser, was.device_os, was.device_brand, was.device_category]) AS stored_value,
        unnest([now.device_browser, now.device_os, now.device_brand, now.device_category]) AS new_value
    FROM {DEDUPLICATED_LOOKUP} AS was JOIN ({lookup_rows(parsed(_STORED))}) AS now USING (user_agent)
    LEFT JOIN {_TRAFFIC} USING (user_agent)
)
WHERE old_value != new_value GROUP BY ALL
"""

_RECOGNISED = (
    f"user_agent IN (SELECT user_agent FROM {matches(_TRAFFIC)} WHERE kind = 'browser')"
)

UNPARSED_AGENTS_TOP = f"""
SELECT row_number() OVER (ORDER BY hit_rows DESC, user_agent)::INT AS rank, user_agent, hit_rows, visitors,
    last_received, hit_rows / sum(hit_rows) OVER () AS unparsed_share
FROM {_TRAFFIC} WHERE NOT {_RECOGNISED} QUALIFY rank <= 100
"""

AGENT_PRODUCT_TOKENS = rf"""
WITH pieces AS (
    SELECT *, unnest(regexp_split_to_array(regexp_replace(user_agent, '\([^)]*\)', ' ', 'g'), '[ \t\r\n]')) AS piece
    FROM {_TRAFFIC}
),
tokens AS (
    SELECT *, split_part(piece, '/', 1) AS product FROM pieces
    WHERE regexp_full_match(piece, '(?s)[A-Za-z][A-Za-z0-9._-]*/.+')
)
SELECT product, count(*) AS agents, sum(hit_rows)::BIGINT AS hit_rows,
    (SELECT count(DISTINCT piece) FROM tokens WHERE tokens.product = holders.product) AS versions,
    min(first_received) AS first_received
FROM (SELECT DISTINCT * EXCLUDE (piece) FROM tokens) AS holders GROUP BY product
"""

AGENT_SHAPES = f"""
SELECT regexp_replace(user_agent, '[0-9]+', '#', 'g') AS shape, count(*) AS agents,
    sum(traffic.hit_rows)::BIGINT AS hit_rows,
    first(user_agent ORDER BY traffic.hit_rows DESC, user_agent) AS top_agent,
    min(first_received) AS first_received, max(last_received) AS last_received
FROM {_TRAFFIC} AS traffic GROUP BY shape
"""

_SPACED = r"""regexp_replace(replace(replace(user_agent, '"', ''), '+', ' '), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')"""
AGENT_SPELLING_VARIANTS = f"""
SELECT user_agent, first(user_agent) OVER (PARTITION BY folded ORDER BY hit_rows DESC, user_agent) AS usual_agent,
    hit_rows, count(*) OVER (PARTITION BY folded) AS spellings
FROM (SELECT *, translate(trim({_SPACED}, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS folded FROM {_TRAFFIC})
WHERE folded != '' QUALIFY spellings > 1
"""

_ATTRIBUTE_VALUES = f"""[
    {blank_to_unknown_sql("browser_family")}, {blank_to_unknown_sql("os_family")}, {blank_to_unknown_sql("brand")}, {CATEGORY},
    coalesce(is_touch_capable, false)::VARCHAR, coalesce(is_bot, false)::VARCHAR
]"""

PARSER_NAME_CROSSWALK = f"""
WITH replies AS (
    SELECT * FROM parser_records WHERE {IS_USABLE_AGENT}
    EXCEPT SELECT * FROM parser_records WHERE COLUMNS(* EXCLUDE (user_agent)) IS NULL
),
ours AS (SELECT user_agent, {_ATTRIBUTE_VALUES} AS by_rules FROM {parsed("(SELECT DISTINCT user_agent FROM replies)")}),
pairs AS (
    SELECT unnest(['browser', 'os', 'device', 'category', 'touch', 'bot']) AS attribute,
        unnest(by_rules) AS rule_value, unnest({_ATTRIBUTE_VALUES}) AS own
    FROM replies JOIN ours USING (user_agent)
)
SELECT attribute, rule_value, sum(times)::BIGINT AS replies,
    coalesce(sum(times) FILTER (own = rule_value), 0)::BIGINT AS equal_replies,
    first(own ORDER BY times DESC, own) AS parser_value, max(times) / sum(times) AS parser_share
FROM (SELECT *, count(*) AS times FROM pairs GROUP BY ALL) GROUP BY attribute, rule_value
"""
