"""Shared SQL fragments for the DuckDB queries, which favour readability over performance."""


def has_text_sql(expr: str) -> str:
    return rf"coalesce(regexp_matches({expr}, '[^\t-\r\x{{85}}\p{{Z}}]'), false)"


def blank_to_unknown_sql(expr: str) -> str:
    return f"CASE WHEN {has_text_sql(expr)} THEN {expr} ELSE 'Unknown' END"


def filled(*attributes: str) -> str:
    defaults = {"is_bot": "false", "device_is_touch_capable": "false"}
    return ", ".join(
        f"""coalesce({name}, {defaults.get(name, "'Unknown'")}) AS {name}"""
        for name in attributes
    )


IS_USABLE_AGENT = has_text_sql("user_agent")

ATTRIBUTES = """device_browser, device_browser_version, device_os, device_os_version, device_brand, device_model,
    device_is_touch_capable, is_bot, device_category"""

WATERMARK = "(SELECT max(last_seen_timestamp)::DATE FROM agent_lookup)"

NOT_IN_LOOKUP = (
    "NOT coalesce(user_agent IN (SELECT user_agent FROM agent_lookup), false)"
)

DEDUPLICATED_LOOKUP = f"""(
    SELECT *, true AS is_known FROM agent_lookup WHERE user_agent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_agent ORDER BY last_seen_timestamp DESC NULLS LAST, {ATTRIBUTES}) = 1
)"""

DEDUPLICATED_HITS = "(SELECT * FROM page_hits QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY received_at) = 1)"

ACTIONS = "(SELECT *, context.agent AS user_agent FROM tracked_actions)"

CATEGORY = """CASE WHEN is_mobile THEN 'Mobile' WHEN is_tablet THEN 'Tablet' WHEN is_pc THEN 'Desktop'
    WHEN is_bot THEN 'Bot' ELSE 'Unknown' END"""

LATEST_REVIEW_LABELS = """(
    SELECT user_agent,
        first(bot_label ORDER BY reviewed_at DESC, review_id DESC) FILTER (bot_label IS NOT NULL) AS bot_label,
        first(category_label ORDER BY reviewed_at DESC, review_id DESC) FILTER (category_label IS NOT NULL)
            AS category_label
    FROM agent_reviews GROUP BY user_agent
)"""


def last_seen(condition: str = "true") -> str:
    """Build a subquery for the latest event time per non-blank user agent, over page hits matching `condition`."""
    return f"""(
        SELECT user_agent, max(event_ts) AS last_seen_timestamp FROM page_hits
        WHERE {IS_USABLE_AGENT} AND {condition} GROUP BY user_agent
    )"""


def matches(agents_sql: str) -> str:
    """Build a subquery joining distinct user agents to all matching rules, ranked within each kind as `place`."""
    return f"""(
        SELECT user_agent, rule_id, kind, label, pattern,
            row_number() OVER (PARTITION BY user_agent, kind ORDER BY priority, rule_id) AS place
        FROM {agents_sql} JOIN agent_rules ON regexp_matches(user_agent, pattern)
    )"""


def parsed(agents_sql: str) -> str:
    """Build a subquery that adds the raw parsed fields to distinct user agents."""
    capture_expr = (
        "nullif(regexp_extract(user_agent, '(?:' || pattern || ')()', 1), '')"
    )
    flag_columns = {
        "mobile": "is_mobile",
        "tablet": "is_tablet",
        "pc": "is_pc",
        "touch": "is_touch_capable",
        "bot": "is_bot",
    }
    top_match_exprs = [
        f"max({expr}) FILTER (kind = '{kind}') AS {column}"
        for kind, label_column, detail_column, detail_expr in [
            (
                "browser",
                "browser_family",
                "browser_version",
                f"replace({capture_expr}, '_', '.')",
            ),
            ("os", "os_family", "os_version", f"replace({capture_expr}, '_', '.')"),
            ("device", "brand", "model", capture_expr),
        ]
        for expr, column in [
            ("rule_id", f"{kind}_rule_id"),
            ("label", label_column),
            (detail_expr, detail_column),
        ]
    ]
    flag_exprs = [
        f"count(*) FILTER (kind = '{kind}') > 0 AS {column}"
        for kind, column in flag_columns.items()
    ]
    return f"""(
        SELECT * FROM {agents_sql} JOIN (
            SELECT user_agent, {", ".join(top_match_exprs + flag_exprs)}
            FROM (SELECT user_agent FROM {agents_sql})
            LEFT JOIN (SELECT * FROM {matches(agents_sql)} WHERE place = 1) USING (user_agent)
            GROUP BY user_agent
        ) USING (user_agent)
    )"""


def lookup_rows(records_sql: str, extra_columns: str = "") -> str:
    """Build a query that normalises parser output to the lookup schema, followed by `extra_columns`."""
    return f"""
        SELECT user_agent,
            {blank_to_unknown_sql("browser_family")} AS device_browser, {blank_to_unknown_sql("browser_version")} AS device_browser_version,
            {blank_to_unknown_sql("os_family")} AS device_os, {blank_to_unknown_sql("os_version")} AS device_os_version,
            {blank_to_unknown_sql("brand")} AS device_brand, {blank_to_unknown_sql("model")} AS device_model,
            coalesce(is_touch_capable, false) AS device_is_touch_capable, coalesce(is_bot, false) AS is_bot,
            {CATEGORY} AS device_category, last_seen_timestamp{extra_columns}
        FROM {records_sql}
    """
