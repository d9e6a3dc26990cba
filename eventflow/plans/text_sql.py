"""Reference SQL (DuckDB dialect) for the text jobs, used to test them.

Tokens are the matches of ``[A-Za-z0-9_]+`` in order; positions count from 0.
"""

_TOKENS = """
WITH toks AS (SELECT line_id, source, event_ms, arrival_ts,
                     regexp_extract_all(line, '[A-Za-z0-9_]+') AS t FROM text_lines),
tok AS (SELECT line_id, source, event_ms, arrival_ts,
               unnest(range(0, len(t)))::INTEGER AS position, unnest(t) AS token
        FROM toks WHERE len(t) > 0)
"""

TOKENIZE_LINES = _TOKENS + """
SELECT line_id, position, token, source, event_ms FROM tok
"""

WORD_TOTALS = _TOKENS + """
SELECT lower(token) AS word, count(*)::BIGINT AS occurrences, count(DISTINCT line_id)::BIGINT AS lines
FROM tok GROUP BY lower(token)
"""

WINDOWED_WORD_COUNT = _TOKENS + """,
w AS (SELECT lower(token) AS word, ((event_ms // 5000) - k) * 5000 AS ws
      FROM tok, range(0, 2) AS r(k) WHERE event_ms IS NOT NULL)
SELECT word, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*)::BIGINT AS count
FROM w GROUP BY word, ws
"""

TOKEN_LENGTH_ROUTING = _TOKENS + """
SELECT line_id, position, lower(token) AS token,
       CASE WHEN length(token) IN (3, 4) THEN 'rejected-3'
            WHEN length(token) IN (5, 6) THEN 'rejected-5'
            WHEN length(token) >= 8 THEN 'rejected-7'
            ELSE 'main' END AS route
FROM tok
"""

TRENDING_WORDS = _TOKENS + """,
w AS (SELECT token AS word, ((epoch_us(arrival_ts) // 10000000) - k) * 10000000 AS ws
      FROM tok, range(0, 3) AS r(k)),
c AS (SELECT ws, word, count(*)::BIGINT AS count FROM w GROUP BY ws, word),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY count DESC, word ASC) AS rank FROM c)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       rank::INTEGER AS rank, word, count
FROM r WHERE rank <= 10
"""

APPROX_HEAVY_HITTER_WORDS = _TOKENS + """,
c AS (SELECT lower(token) AS word, count(*)::BIGINT AS estimated_count FROM tok GROUP BY lower(token))
SELECT word, estimated_count FROM c WHERE estimated_count >= 0.001 * (SELECT count(*) FROM tok)
"""
