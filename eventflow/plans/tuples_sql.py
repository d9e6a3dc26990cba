"""Reference SQL (DuckDB dialect) for the tuple jobs, used to test them.

Each constant computes, row by row with plain window functions, what the
job of the same name computes with skew-safe plans.  Tables are registered
as views under their own names; timestamps are compared in UTC.
"""

_RUN = "PARTITION BY key ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_SUMS = f"""
SELECT seq, key, value, coalesce(sum(value) OVER ({_RUN}), 0)::BIGINT AS running_sum FROM tuples
"""

RUNNING_REDUCE_SUMS = f"""
SELECT seq, key, (sum(value) OVER ({_RUN}))::BIGINT AS reduced FROM tuples
"""

RUNNING_AGGREGATE_SUMS = f"""
SELECT seq, key, (count(*) OVER ({_RUN}))::BIGINT AS rows_so_far,
       coalesce(sum(value) OVER ({_RUN}), 0)::BIGINT AS aggregate FROM tuples
"""

RUNNING_VALUE_LISTS = f"""
SELECT seq, key, list_filter(list(value) OVER ({_RUN}), lambda x: x IS NOT NULL) AS values_so_far FROM tuples
"""

RUNNING_FREQUENCIES = f"""
WITH l AS (SELECT seq, key, list_filter(list(value) OVER ({_RUN}), lambda x: x IS NOT NULL) AS v FROM tuples)
SELECT seq, key,
       map_from_entries(list_transform(list_distinct(v),
           lambda x: struct_pack(k := x, c := len(list_filter(v, lambda y: y = x))::BIGINT))) AS frequencies
FROM l
"""

TTL_RUNNING_SUMS = f"""
WITH t AS (SELECT *, lag(arrival_ts) OVER (PARTITION BY key ORDER BY arrival_ts, seq) AS prev FROM tuples),
f AS (SELECT *, CASE WHEN prev IS NULL OR arrival_ts - prev >= INTERVAL 1 SECOND THEN 1 ELSE 0 END AS fresh
      FROM t),
g AS (SELECT *, sum(fresh) OVER ({_RUN}) AS seg FROM f)
SELECT seq, key, coalesce(sum(value) OVER (PARTITION BY key, seg ORDER BY arrival_ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS ttl_sum FROM g
"""

COUNT_WINDOW_SUMS = """
SELECT seq, key,
  (count(*) OVER (PARTITION BY key ORDER BY arrival_ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))::INT
    AS window_rows,
  (sum(value) OVER (PARTITION BY key ORDER BY arrival_ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))::BIGINT
    AS window_sum
FROM tuples
"""

UNIQUE_VALUES_RUNNING = f"""
WITH f AS (SELECT *, CASE WHEN value IS NOT NULL AND row_number() OVER (PARTITION BY key, value
           ORDER BY arrival_ts, seq) = 1 THEN 1 ELSE 0 END AS first_seen FROM tuples)
SELECT seq, key, (sum(first_seen) OVER ({_RUN}))::BIGINT AS distinct_so_far FROM f
"""

UNIQUE_VISITORS_TO_KV = """
SELECT key AS kv_key, count(DISTINCT value)::VARCHAR AS kv_value FROM tuples GROUP BY key
"""

_LATEST = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival_ts DESC, seq DESC) AS rn
           FROM tuples WHERE value IS NOT NULL)
"""

LATEST_VALUE_KV = _LATEST + "SELECT key AS kv_key, value::VARCHAR AS kv_value FROM r WHERE rn = 1"

HASH_FIELD_UPSERT = _LATEST + """
SELECT 'tuples_latest' AS hash_name, key AS field, value::VARCHAR AS value FROM r WHERE rn = 1
"""

SLIDING_WINDOW_SUMS = """
WITH w AS (
  SELECT key, value, make_timestamp(((epoch_us(event_ts) // 3000000) - k) * 3000000) AS window_start
  FROM tuples, range(0, 3) AS r(k) WHERE event_ts IS NOT NULL)
SELECT key, window_start, window_start + INTERVAL 9 SECOND AS window_end,
       count(*)::BIGINT AS rows, sum(value)::BIGINT AS total
FROM w GROUP BY key, window_start
"""

TUMBLING_WINDOW_TOTALS = """
WITH w AS (SELECT *, make_timestamp((epoch_us(event_ts) // 10000000) * 10000000) AS window_start
           FROM tuples WHERE event_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*)::BIGINT AS rows,
       count(DISTINCT key)::BIGINT AS keys, sum(value)::BIGINT AS total, max(value)::BIGINT AS max_value
FROM w GROUP BY window_start
"""

SESSION_SUMS = """
WITH t AS (SELECT *, lag(event_ts) OVER (PARTITION BY key ORDER BY event_ts, seq) AS prev
           FROM tuples WHERE event_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 4 SECOND THEN 1 ELSE 0 END AS fresh
      FROM t),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY key ORDER BY event_ts, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT key, min(event_ts) AS session_start, max(event_ts) + INTERVAL 4 SECOND AS session_end,
       count(*)::BIGINT AS rows, sum(value)::BIGINT AS total
FROM g GROUP BY key, sid
"""

_WATERMARK = """
WITH a AS (SELECT * FROM tuples WHERE event_ts IS NOT NULL),
m AS (SELECT *, max(event_ts) OVER (ORDER BY arrival_ts, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL {delay} SECOND AS wm FROM a)
"""

TUPLE_WATERMARKS = _WATERMARK.format(delay=10) + """
SELECT seq, key, event_ts, wm AS watermark, coalesce(event_ts <= wm, false) AS behind FROM m
"""

_LATE_PAIRS = _WATERMARK.format(delay=10) + """,
p AS (
  SELECT m.*, make_timestamp(((epoch_us(event_ts) // 20000000) - k) * 20000000) AS window_start
  FROM m, range(0, 3) AS r(k)),
c AS (
  SELECT *, window_start + INTERVAL 60 SECOND AS window_end,
    CASE WHEN wm IS NULL OR wm < window_start + INTERVAL 60 SECOND - INTERVAL 1 MILLISECOND THEN 'on_time'
         WHEN wm < window_start + INTERVAL 60 SECOND - INTERVAL 1 MILLISECOND + INTERVAL 5 SECOND
           THEN 'late_update'
         ELSE 'dropped' END AS class
  FROM p)
"""

LATE_DATA_WINDOW_SUMS = _LATE_PAIRS + """
SELECT key, window_start, window_end, count(*) FILTER (WHERE class = 'on_time')::BIGINT AS on_time_rows,
       count(*) FILTER (WHERE class = 'late_update')::BIGINT AS late_rows, sum(value)::BIGINT AS total
FROM c WHERE class <> 'dropped' GROUP BY key, window_start, window_end
"""

WINDOW_LATENESS_COUNTS = _LATE_PAIRS + """
SELECT class, count(*)::BIGINT AS pairs, count(DISTINCT seq)::BIGINT AS rows FROM c GROUP BY class
"""

LATE_ROWS_SIDE_OUTPUT = _LATE_PAIRS + """
SELECT seq, key, value, event_ts, arrival_ts, wm FROM c
GROUP BY seq, key, value, event_ts, arrival_ts, wm HAVING bool_and(class = 'dropped')
"""

ALLOWLIST_FILTER = """
SELECT t.seq, t.key, t.value, t.event_ts, t.arrival_ts FROM tuples t
WHERE EXISTS (SELECT 1 FROM allow_keys a WHERE a.key = t.key AND a.ts <= t.arrival_ts)
"""
