"""Reference SQL (DuckDB dialect) for the report jobs, stated over decoded events and paths."""

SESSION_CONVERSION = """
WITH a AS (SELECT *, row_number() OVER w AS n, lag(event_time) OVER w AS before FROM ev
           WINDOW w AS (PARTITION BY user_id, channel ORDER BY event_time, ingest_ts, kafka_partition, kafka_offset)),
b AS (SELECT *, sum(CASE WHEN before IS NULL OR event_time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id, channel ORDER BY n) AS session FROM a),
s AS (SELECT channel, min(event_time) AS start, arg_max(event_type, n) = 'PURCHASE' AS bought
      FROM b GROUP BY user_id, channel, session)
SELECT channel, CAST(start AS DATE) AS day, count(*) AS sessions, count(*) FILTER (bought) AS converted,
       count(*) FILTER (bought) / count(*) AS conversion
FROM s GROUP BY ALL
"""

LATE_EVENT_SHARE_BY_PARTITION = """
SELECT kafka_partition, date_trunc('hour', event_time) AS hour, count(*) AS events,
       count(*) FILTER (ingest_ts - event_time > INTERVAL 1 HOUR) AS late_events,
       count(*) FILTER (ingest_ts - event_time > INTERVAL 1 HOUR) / count(*) AS late_share
FROM ev GROUP BY ALL
"""

ABANDONED_CARTS = """
WITH a AS (SELECT *, row_number() OVER (PARTITION BY user_id, product_id
                     ORDER BY event_time, ingest_ts, kafka_partition, kafka_offset) AS n
           FROM ev WHERE event_type <> 'VIEW_PRODUCT' AND product_id IS NOT NULL),
b AS (SELECT *, coalesce(max(n) FILTER (event_type <> 'ADD_TO_CART') OVER (PARTITION BY user_id, product_id), 0) AS emptied FROM a)
SELECT user_id, product_id, arg_max(channel, n) AS channel, count(*) AS adds,
       min(event_time) AS first_added, max(event_time) AS last_added
FROM b WHERE n > emptied GROUP BY user_id, product_id
"""

PATH_LIMIT_WHAT_IF = """
WITH c AS (SELECT channel, max(path_length) AS longest, count(*) AS paths FROM paths GROUP BY channel),
l AS (SELECT channel, paths, CAST(unnest(range(0, longest + 1)) AS INTEGER) AS path_limit FROM c)
SELECT l.channel, path_limit, l.paths, count(p.user_id) AS reported, count(DISTINCT p.user_id) AS users,
       count(p.user_id) / l.paths AS reported_share
FROM l LEFT JOIN paths p ON p.channel = l.channel AND p.path_length > path_limit
GROUP BY l.channel, path_limit, l.paths
"""

HOST_SILENCES = """
WITH now AS (SELECT max(ingest_ts) AS now FROM metric_msgs),
a AS (SELECT host_ip, ingest_ts AS silent_from, lead(ingest_ts) OVER (PARTITION BY host_ip ORDER BY ingest_ts) AS silent_until
      FROM metrics WHERE host_ip IS NOT NULL)
SELECT *, epoch_us(coalesce(silent_until, now) - silent_from) / 1e6 AS seconds
FROM a, now WHERE coalesce(silent_until, now) - silent_from > INTERVAL 10 MINUTE
"""

TOPIC_QUALITY_REPORT = """
WITH r AS (SELECT 'event_msgs' AS topic, kafka_partition, kafka_offset, payload, ingest_ts FROM event_msgs
           UNION ALL SELECT 'config_msgs', kafka_partition, kafka_offset, payload, ingest_ts FROM config_msgs
           UNION ALL SELECT 'metric_msgs', kafka_partition, kafka_offset, payload, ingest_ts FROM metric_msgs),
d AS (SELECT topic, kafka_partition, kafka_offset, any_value(payload) AS payload, min(ingest_ts) AS landed, count(*) AS n
      FROM r GROUP BY topic, kafka_partition, kafka_offset)
SELECT topic, kafka_partition, CAST(landed AS DATE) AS day, count(*) AS records, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (payload IS NULL) AS null_payloads, count(*) FILTER (v.topic_name IS NULL) AS invalid,
       count(*) FILTER (v.topic_name IS NULL) / count(*) AS invalid_share
FROM d LEFT JOIN valid v ON v.topic_name = topic AND v.part = kafka_partition AND v.pos = kafka_offset GROUP BY ALL
"""

RELATED_PRODUCTS = """
WITH t AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before FROM ev),
s AS (SELECT *, count(*) FILTER (event_time - before > INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS n FROM t),
p AS (SELECT DISTINCT user_id, n, product_id FROM s WHERE product_id IS NOT NULL),
c AS (SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_sessions
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.n = b.n AND a.product_id <> b.product_id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY shared_sessions DESC, related_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

METRIC_HOST_ANOMALIES = """
WITH h AS (SELECT *, count(*) OVER w AS samples, avg(value) OVER w AS mean, coalesce(stddev_samp(value) OVER w, 0) AS stddev
           FROM fields WINDOW w AS (PARTITION BY name, host_ip, field ORDER BY ts
                                    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP))
SELECT * FROM h WHERE samples >= 2 AND abs(value - mean) * (1 - 1e-9) > 3 * stddev
"""

USER_RETENTION = """
WITH c AS (SELECT user_id, CAST(min(event_time) AS DATE) AS cohort_day FROM ev GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(CAST(event_time AS DATE) - cohort_day AS INTEGER) AS days_later, max(cohort_users) AS cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / max(cohort_users) AS retention
FROM ev JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY ALL
"""

HOURLY_PEAK_SESSIONS = """
WITH h AS (SELECT unnest(range(date_trunc('hour', min(session_start)), max(session_end), INTERVAL 1 HOUR)) AS hour FROM sessions),
m AS (SELECT hour, hour AS moment FROM h UNION SELECT date_trunc('hour', session_start), session_start FROM sessions),
o AS (SELECT hour, moment, count(*) AS open FROM m JOIN sessions ON session_start <= moment AND session_end > moment GROUP BY ALL)
SELECT hour, (SELECT count(*) FROM sessions WHERE date_trunc('hour', session_start) = hour) AS started,
       max(open) AS peak, min(moment) FILTER (open = top) AS peak_at
FROM (SELECT *, max(open) OVER (PARTITION BY hour) AS top FROM o) GROUP BY hour
"""

CROSS_CHANNEL_PURCHASES = """
WITH a AS (SELECT *, row_number() OVER (ORDER BY event_time, ingest_ts, kafka_partition, kafka_offset) AS n FROM ev),
b AS (SELECT p.n, p.channel, p.user_id, p.price * p.amount AS paid, arg_max(v.channel, v.n) AS view_channel
      FROM a p LEFT JOIN a v ON v.user_id = p.user_id AND v.product_id = p.product_id AND v.n < p.n AND v.event_type = 'VIEW_PRODUCT'
      WHERE p.event_type = 'PURCHASE' GROUP BY ALL)
SELECT channel, view_channel, count(*) AS purchases, count(DISTINCT user_id) AS buyers, coalesce(sum(paid), 0.0) AS revenue
FROM b GROUP BY channel, view_channel
"""

COMMON_PURCHASE_ROUTES = """
WITH r AS (SELECT channel, array_to_string(event_types, ' > ') AS route, count(*) AS paths, count(DISTINCT user_id) AS users
           FROM ordered GROUP BY ALL)
SELECT *, paths / sum(paths) OVER (PARTITION BY channel) AS share,
       CAST(row_number() OVER (PARTITION BY channel ORDER BY paths DESC, route) AS INTEGER) AS rank
FROM r QUALIFY rank <= 10
"""

CLUSTER_MEMORY_USAGE = """
WITH h AS (SELECT DISTINCT date_trunc('hour', ingest_ts) AS hour FROM memory),
l AS (SELECT hour, memory.* FROM h JOIN memory ON ingest_ts < hour + INTERVAL 1 HOUR
      QUALIFY row_number() OVER (PARTITION BY hour, host_ip ORDER BY ingest_ts DESC, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT cluster, hour, count(*) AS hosts, sum(used) AS used, sum(max) AS max,
       CASE WHEN sum(max) <> 0 THEN sum(used) / sum(max) END AS used_share
FROM l GROUP BY cluster, hour
"""
