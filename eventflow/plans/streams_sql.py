"""Reference SQL (DuckDB dialect) for the streaming jobs, used to test them.

Once all input is consumed, most streaming jobs end with exactly the rows of
their table form, so they share its SQL.  The event-time word count differs:
each line meets a watermark of the greatest earlier event time minus 1 s.
"""

from eventflow.plans import events_sql, pairs_sql, text_sql, tuples_sql

RUNNING_SUMS_STREAM = tuples_sql.RUNNING_SUMS
COUNT_WINDOW_SUMS_STREAM = tuples_sql.COUNT_WINDOW_SUMS
UNIQUE_VISITORS_STREAM = tuples_sql.UNIQUE_VALUES_RUNNING
ALLOWLIST_FILTER_STREAM = tuples_sql.ALLOWLIST_FILTER
TRENDING_WORDS_STREAM = text_sql.TRENDING_WORDS
PATTERN_PAIRS_STREAM = pairs_sql.PATTERN_PAIRS
LATE_DATA_STREAM = tuples_sql.LATE_DATA_WINDOW_SUMS
HOURLY_REVENUE_STREAM = events_sql.HOURLY_CHANNEL_REVENUE
PURCHASE_PATH_TRACKER_STREAM = events_sql.PURCHASE_PATH_TRACKER
LAND_USER_EVENTS = events_sql._EVENTS + """
SELECT kafka_partition, kafka_offset, ingest_ts, user_id, channel, event_type, event_time,
       product_id, price, amount, event_time::DATE AS event_date FROM ev
"""

WINDOWED_WORD_COUNT_STREAM = """
WITH l AS (SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
           FROM text_lines WHERE event_ms IS NOT NULL),
toks AS (SELECT line_id, event_ms, wm, regexp_extract_all(line, '[A-Za-z0-9_]+') AS t FROM l),
tok AS (SELECT event_ms, wm, unnest(t) AS token FROM toks WHERE len(t) > 0),
w AS (SELECT lower(token) AS word, wm, ((event_ms // 5000) - k) * 5000 AS ws FROM tok, range(0, 2) AS r(k))
SELECT word, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*)::BIGINT AS count
FROM w WHERE wm IS NULL OR wm < ws + 10000 - 1
GROUP BY word, ws
"""
