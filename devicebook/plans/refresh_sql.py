"""DuckDB reference queries for the refresh jobs."""

from devicebook.plans.shared_sql import (
    NOT_IN_LOOKUP,
    ACTIONS,
    IS_USABLE_AGENT,
    WATERMARK,
    last_seen,
    lookup_rows,
    parsed,
)

_OLDEST_FIRST = "ORDER BY last_seen_timestamp NULLS FIRST, user_agent NULLS FIRST"
_NEW_AGENTS = last_seen(
    f"({WATERMARK} IS NULL OR partition_date >= {WATERMARK}) AND {NOT_IN_LOOKUP}"
)

AGENTS_LAST_SEEN = f"""
SELECT row_number() OVER ({_OLDEST_FIRST}) AS position, *, (position + 9999) // 10000 AS batch_no
FROM (SELECT user_agent, max(event_ts) AS last_seen_timestamp FROM page_hits GROUP BY user_agent)
"""

AGENTS_NEW_SINCE_WATERMARK = f"""
SELECT user_agent, max(event_ts) AS last_seen_timestamp
FROM page_hits WHERE partition_date >= {WATERMARK} AND {NOT_IN_LOOKUP}
GROUP BY user_agent
"""

LOOKUP_FULL_REFRESH = lookup_rows(parsed(last_seen()))

LOOKUP_INCREMENTAL_REFRESH = (
    f"SELECT * FROM agent_lookup UNION ALL {lookup_rows(parsed(_NEW_AGENTS))}"
)

_NEW_IN_ACTIONS = f"""(
    SELECT user_agent, max(occurred_at) AS last_seen_timestamp FROM {ACTIONS}
    WHERE {IS_USABLE_AGENT} AND ({WATERMARK} IS NULL OR occurred_at >= {WATERMARK}) AND {NOT_IN_LOOKUP}
    GROUP BY user_agent
)"""
LOOKUP_CONFIGURED_SOURCE = lookup_rows(parsed(_NEW_IN_ACTIONS))

_GUARDED_START = """(
    SELECT max(last_seen_timestamp)::DATE - 7 FROM agent_lookup
    WHERE last_seen_timestamp <= (SELECT max(received_at) FROM page_hits)
)"""
_NEW_IN_LAST_WEEK = last_seen(
    f"({_GUARDED_START} IS NULL OR partition_date >= {_GUARDED_START}) AND {NOT_IN_LOOKUP}"
)
LOOKUP_GUARDED_REFRESH = lookup_rows(parsed(_NEW_IN_LAST_WEEK))

_IN_EITHER_SOURCE = f"""(
    SELECT user_agent, max(event_ts) AS last_seen_timestamp,
        bool_or(is_hit) AS in_page_hits, bool_or(NOT is_hit) AS in_tracked_actions
    FROM (
        SELECT user_agent, event_ts, true AS is_hit FROM page_hits
        UNION ALL SELECT user_agent, occurred_at, false FROM {ACTIONS}
    )
    WHERE {IS_USABLE_AGENT} GROUP BY user_agent
)"""
LOOKUP_MULTI_SOURCE_REFRESH = lookup_rows(
    parsed(_IN_EITHER_SOURCE), ", in_page_hits, in_tracked_actions"
)

LOOKUP_SCHEDULED_RUN = f"""
WITH calls (call_no, namespace_existed, table_existed, watermark_date, rows_loaded, rows_before) AS (
    SELECT 1, false, false, NULL::DATE, count(*), 0 FROM {last_seen()}
    UNION ALL SELECT 2, true, true, max(last_seen_timestamp)::DATE, 0, count(*) FROM {last_seen()}
    UNION ALL SELECT 3, true, true, {WATERMARK}, count(*), (SELECT count(*) FROM agent_lookup) FROM {_NEW_AGENTS}
    UNION ALL SELECT 4, true, true, NULL, count(*), 0 FROM {last_seen()}
)
SELECT call_no, namespace_existed, table_existed, watermark_date,
    CASE WHEN watermark_date IS NULL THEN 'full' ELSE 'incremental' END AS mode,
    rows_loaded, (rows_loaded + 9999) // 10000 AS batches, rows_before + rows_loaded AS rows_after
FROM calls
"""

_NUMBERED_LOOKUP = f"(SELECT *, row_number() OVER ({_OLDEST_FIRST}) AS place FROM ({LOOKUP_FULL_REFRESH}))"

LOOKUP_BATCHED_LOAD = f"""
SELECT (place + 9999) // 10000 AS batch_no, count(*) OVER () AS batch_count, count(*) AS rows_loaded,
    max(place) AS rows_total, arg_min(user_agent, place) AS first_agent, arg_max(user_agent, place) AS last_agent,
    max(last_seen_timestamp) AS newest_seen, count(*) FILTER (is_bot) AS bot_rows
FROM {_NUMBERED_LOOKUP} GROUP BY batch_no
"""

LOOKUP_FORCED_REBUILD = f"""
SELECT unnest(['drop', 'setting']) AS route, unnest([false, true]) AS table_existed, 'full' AS mode, *
FROM (
    SELECT count(*) AS rows_after, count(*) FILTER ({NOT_IN_LOOKUP}) AS agents_added,
        (SELECT count(*) FROM (
            SELECT user_agent FROM agent_lookup WHERE {IS_USABLE_AGENT} EXCEPT SELECT user_agent FROM page_hits
        )) AS agents_removed,
        count(*) FILTER (is_bot) AS bot_rows, max(last_seen_timestamp) AS newest_seen
    FROM ({LOOKUP_FULL_REFRESH})
)
"""

LOOKUP_LOAD_JOURNAL = f"""
WITH batches AS (SELECT *, lag(newest_seen) OVER (ORDER BY batch_no) AS newest_before FROM ({LOOKUP_BATCHED_LOAD})),
ending AS (SELECT count(*) AS batches, coalesce(max(rows_total), 0) AS size, max(newest_seen) AS newest FROM batches)
SELECT 1 AS run_no, batch_no, batch_count, 'stored' AS status, rows_loaded, rows_total, newest_seen
FROM batches WHERE batch_no < batch_count
UNION ALL SELECT 1, batch_no, batch_count, 'failed', 0, rows_total - rows_loaded, newest_before
FROM batches WHERE batch_no = batch_count
UNION ALL SELECT 2, 1, 1, 'stored', rows_loaded, rows_total, newest_seen FROM batches WHERE batch_no = batch_count
UNION ALL SELECT unnest(if(batches = 0, [1, 2, 3], [3])), 0, 0, 'nothing_new', 0, size, newest FROM ending
"""

LOOKUP_RESUME_AFTER_STOP = f"""
SELECT * EXCLUDE (place), CASE WHEN place <= 10000 THEN 1 ELSE 2 END AS loaded_by_run FROM {_NUMBERED_LOOKUP}
"""


def _refresh_history_sql(start_partition_expr: str) -> str:
    return f"""
WITH RECURSIVE runs AS (
    SELECT published_at, row_number() OVER (ORDER BY published_at) AS run
    FROM (SELECT DISTINCT published_at FROM run_triggers)
),
-- The whole lookup after each run, with one row without an agent that keeps the recursion going.
states (run, user_agent, run_at, last_seen_timestamp) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::TIMESTAMP, NULL::TIMESTAMP
    UNION ALL (
        WITH this_run AS (
            SELECT runs.run, published_at, {start_partition_expr} AS watermark
            FROM runs JOIN states ON runs.run = states.run + 1 GROUP BY runs.run, published_at
        )
        SELECT this_run.run, user_agent, run_at, last_seen_timestamp
        FROM states JOIN this_run ON this_run.run = states.run + 1
        UNION ALL
        SELECT run, user_agent, published_at, max(event_ts)
        FROM page_hits JOIN this_run ON received_at < published_at
        WHERE {IS_USABLE_AGENT} AND (watermark IS NULL OR partition_date >= watermark)
            AND user_agent NOT IN (SELECT user_agent FROM states WHERE user_agent IS NOT NULL)
        GROUP BY ALL
    )
)
SELECT user_agent, run_at, states.last_seen_timestamp, device_category
FROM states JOIN ({LOOKUP_FULL_REFRESH}) USING (user_agent)
WHERE run = (SELECT max(run) FROM runs)
"""


LOOKUP_SCHEDULED_HISTORY = _refresh_history_sql("max(last_seen_timestamp)::DATE")

LOOKUP_GUARDED_HISTORY = _refresh_history_sql(
    "(max(last_seen_timestamp) FILTER (last_seen_timestamp <= published_at))::DATE - 7"
)

LOOKUP_FROM_PARSER_RECORDS = lookup_rows(
    f"parser_records JOIN {last_seen()} USING (user_agent)"
)
