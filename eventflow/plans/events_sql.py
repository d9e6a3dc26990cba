"""Reference SQL (DuckDB dialect) for the user-event jobs, used to test them.

``_EVENTS`` decodes the topic with DuckDB's own JSON functions: one row per
distinct topic position, the first failed check as ``reason``, and the typed
fields.  The jobs are then stated row by row over it with plain window
functions and grouping.
"""

_EVENTS = """
WITH rec AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM event_msgs),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM rec),
f AS (SELECT *,
        json_type(j) = 'OBJECT' AS is_obj,
        json_type(j, '$.userId') AS t_user, json_type(j, '$.channel') AS t_channel,
        json_type(j, '$.eventType') AS t_type, json_type(j, '$.eventTime') AS t_time,
        j ->> '$.eventTime' AS s_time, j ->> '$.eventType' AS s_type
      FROM j),
t AS (SELECT *,
        CASE WHEN t_time IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_time AS BIGINT)
             WHEN t_time = 'VARCHAR' AND regexp_full_match(s_time, '[0-9]+') THEN TRY_CAST(s_time AS BIGINT)
        END AS ms
      FROM f),
d AS (SELECT *,
        CASE WHEN payload IS NULL THEN 'null_payload'
             WHEN NOT coalesce(is_obj, false) THEN 'bad_json'
             WHEN coalesce(t_user, '') <> 'VARCHAR' THEN 'bad_user'
             WHEN coalesce(t_channel, '') <> 'VARCHAR' THEN 'bad_channel'
             WHEN coalesce(t_type, '') <> 'VARCHAR'
               OR s_type NOT IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE') THEN 'bad_type'
             WHEN ms IS NULL OR abs(ms) > 9223372036854775 THEN 'bad_time'
        END AS reason
      FROM t),
ev AS (SELECT kafka_partition, kafka_offset, ingest_ts,
         j ->> '$.userId' AS user_id, j ->> '$.channel' AS channel, s_type AS event_type,
         make_timestamp(ms * 1000) AS event_time,
         CASE WHEN json_type(j, '$.data.productId') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(j ->> '$.data.productId' AS INTEGER) END AS product_id,
         CASE WHEN json_type(j, '$.data.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(j ->> '$.data.price' AS DOUBLE) END AS price,
         CASE WHEN json_type(j, '$.data.amount') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(j ->> '$.data.amount' AS INTEGER) END AS amount
       FROM d WHERE reason IS NULL)
"""

DECODE_USER_EVENTS = _EVENTS + """
SELECT kafka_partition, kafka_offset, ingest_ts, user_id, channel, event_type, event_time,
       product_id, price, amount FROM ev
"""

REJECTED_USER_EVENTS = _EVENTS + """
SELECT kafka_partition, kafka_offset, ingest_ts, reason, payload FROM d WHERE reason IS NOT NULL
"""

DEDUPE_EVENT_RECORDS = """
SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, msg_key, payload, ingest_ts
FROM event_msgs
"""

DUPLICATE_PAYLOADS = """
WITH rec AS (SELECT DISTINCT kafka_partition, kafka_offset, payload, ingest_ts FROM event_msgs
             WHERE payload IS NOT NULL)
SELECT payload, count(*)::BIGINT AS copies, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM rec GROUP BY payload HAVING count(*) >= 2
"""

PARTITION_OFFSET_GAPS = """
SELECT kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(DISTINCT kafka_offset)::BIGINT AS records,
       (max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset))::BIGINT AS missing,
       (count(*) - count(DISTINCT kafka_offset))::BIGINT AS replayed_rows,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM event_msgs GROUP BY kafka_partition
"""

HOURLY_CHANNEL_REVENUE = _EVENTS + """
SELECT channel, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE price IS NOT NULL AND amount IS NOT NULL)::BIGINT AS priced,
       coalesce(sum(price * amount) FILTER (WHERE price IS NOT NULL AND amount IS NOT NULL), 0.0) AS revenue
FROM ev WHERE event_type = 'PURCHASE' GROUP BY channel, date_trunc('hour', event_time)
"""

PRODUCT_FUNNEL = _EVENTS + """
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT')::BIGINT AS views,
       count(*) FILTER (WHERE event_type = 'ADD_TO_CART')::BIGINT AS adds,
       count(*) FILTER (WHERE event_type = 'REMOVE_FROM_CART')::BIGINT AS removes,
       count(*) FILTER (WHERE event_type = 'PURCHASE')::BIGINT AS purchases,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'VIEW_PRODUCT')::BIGINT AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'PURCHASE')::BIGINT AS buyers
FROM ev WHERE product_id IS NOT NULL GROUP BY product_id
"""

DAILY_UNIQUE_USERS = _EVENTS + """
SELECT channel, event_time::DATE AS day, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events
FROM ev GROUP BY channel, event_time::DATE
"""

SKEW_SAFE_USER_COUNTS = _EVENTS + """
SELECT user_id, count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 'PURCHASE')::BIGINT AS purchases
FROM ev GROUP BY user_id
"""

EVENT_TYPE_SLIDING_COUNTS = _EVENTS + """,
w AS (SELECT event_type, user_id, ((epoch_us(event_time) // 10800000000) - k) * 10800000000 AS ws
      FROM ev, range(0, 3) AS r(k))
SELECT event_type, make_timestamp(ws) AS window_start, make_timestamp(ws + 32400000000) AS window_end,
       count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM w GROUP BY event_type, ws
"""

USER_PURCHASE_TOTALS = _EVENTS + """
SELECT user_id, channel, count(*)::BIGINT AS purchases, coalesce(sum(amount), 0)::BIGINT AS items,
       coalesce(sum(price * amount) FILTER (WHERE price IS NOT NULL AND amount IS NOT NULL), 0.0) AS spent,
       min(event_time) AS first_purchase, max(event_time) AS last_purchase
FROM ev WHERE event_type = 'PURCHASE' GROUP BY user_id, channel
"""

EVENT_INGEST_LAG = _EVENTS + """,
l AS (SELECT *, (epoch_us(ingest_ts) - epoch_us(event_time)) / 1000000.0 AS lag FROM ev)
SELECT channel, date_trunc('hour', event_time) AS hour, count(*)::BIGINT AS events,
       avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_1h, count(*) FILTER (WHERE lag > 86400)::BIGINT AS late_24h
FROM l GROUP BY channel, date_trunc('hour', event_time)
"""

_PATHS = _EVENTS + """,
n AS (SELECT *, coalesce(sum(CASE WHEN event_type = 'PURCHASE' THEN 1 ELSE 0 END) OVER (
        PARTITION BY user_id, channel ORDER BY ingest_ts, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path_no FROM ev),
p AS (SELECT user_id, channel, path_no,
        max(CASE WHEN event_type = 'PURCHASE' THEN kafka_partition END) AS purchase_partition,
        max(CASE WHEN event_type = 'PURCHASE' THEN kafka_offset END) AS purchase_offset,
        max(CASE WHEN event_type = 'PURCHASE' THEN ingest_ts END) AS purchase_arrival,
        count(*)::INTEGER AS path_length,
        count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT')::INTEGER AS view_count,
        count(*) FILTER (WHERE event_type = 'ADD_TO_CART')::INTEGER AS add_count,
        count(*) FILTER (WHERE event_type = 'REMOVE_FROM_CART')::INTEGER AS remove_count,
        count(*) FILTER (WHERE event_type = 'PURCHASE')::INTEGER AS purchase_count,
        min(ingest_ts) AS first_arrival
      FROM n GROUP BY user_id, channel, path_no
      HAVING count(*) FILTER (WHERE event_type = 'PURCHASE') = 1)
"""

PURCHASE_PATHS = _PATHS + """
SELECT purchase_partition, purchase_offset, user_id, channel, path_length, view_count, add_count,
       remove_count, first_arrival, purchase_arrival FROM p
"""

_CONFIGS = """
cr AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM config_msgs),
cj AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM cr),
cf AS (SELECT *,
         CASE WHEN json_type(j, '$.historyPurchaseTimes') IN ('UBIGINT', 'BIGINT')
                OR (json_type(j, '$.historyPurchaseTimes') = 'VARCHAR'
                    AND regexp_full_match(j ->> '$.historyPurchaseTimes', '-?[0-9]+'))
              THEN TRY_CAST(j ->> '$.historyPurchaseTimes' AS INTEGER) END AS h,
         CASE WHEN json_type(j, '$.maxPurchasePathLength') IN ('UBIGINT', 'BIGINT')
                OR (json_type(j, '$.maxPurchasePathLength') = 'VARCHAR'
                    AND regexp_full_match(j ->> '$.maxPurchasePathLength', '-?[0-9]+'))
              THEN TRY_CAST(j ->> '$.maxPurchasePathLength' AS INTEGER) END AS m
       FROM cj),
cfg AS (SELECT kafka_partition, kafka_offset, ingest_ts,
          coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.channel') = 'VARCHAR'
                   AND h IS NOT NULL AND m IS NOT NULL, false) AS valid,
          j ->> '$.channel' AS ch, j ->> '$.registerDate' AS rd, json_type(j, '$.registerDate') AS t_rd, h, m
        FROM cf)
"""

DECODE_CONFIG_MSGS = "WITH " + _CONFIGS + """
SELECT kafka_partition, kafka_offset, ingest_ts, valid,
       CASE WHEN valid THEN ch END AS channel,
       CASE WHEN valid AND t_rd = 'VARCHAR' AND regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(rd AS DATE) END AS register_date,
       CASE WHEN valid THEN h END AS history_purchase_times,
       CASE WHEN valid THEN m END AS max_purchase_path_length
FROM cfg
"""

PURCHASE_PATH_TRACKER = _PATHS + ", " + _CONFIGS + """,
vc AS (SELECT * FROM cfg WHERE valid),
pc AS (SELECT p.*, (SELECT struct_pack(ch := vc.ch, h := vc.h, m := vc.m) FROM vc
                    WHERE vc.ch = p.channel AND vc.ingest_ts <= p.purchase_arrival
                    ORDER BY vc.ingest_ts DESC, vc.kafka_offset DESC LIMIT 1) AS c FROM p),
r AS (SELECT *, coalesce(c.ch, 'APP') AS config_channel, coalesce(c.h, 0) AS hist, coalesce(c.m, 3) AS lim
      FROM pc)
SELECT purchase_partition, purchase_offset, user_id, channel, config_channel,
       path_length AS purchase_path_length,
       map_from_entries(list_filter([
         struct_pack(k := 'VIEW_PRODUCT', v := view_count), struct_pack(k := 'ADD_TO_CART', v := add_count),
         struct_pack(k := 'REMOVE_FROM_CART', v := remove_count), struct_pack(k := 'PURCHASE', v := purchase_count)],
         lambda e: e.v > 0)) AS event_type_counts
FROM r WHERE path_length > lim AND hist < 10
"""

UNIQUE_VISITORS_PER_PRODUCT = _EVENTS + """,
fv AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY product_id, user_id
        ORDER BY ingest_ts, kafka_partition, kafka_offset) = 1 THEN 1 ELSE 0 END AS first_visit
      FROM ev WHERE product_id IS NOT NULL)
SELECT kafka_partition, kafka_offset, product_id, user_id,
       sum(first_visit) OVER (PARTITION BY product_id ORDER BY ingest_ts, kafka_partition, kafka_offset
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS visitors_so_far
FROM fv
"""

USER_SESSIONS = _EVENTS + """,
l AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, kafka_partition, kafka_offset)
        AS prev FROM ev),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY event_time, kafka_partition, kafka_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE event_type = 'PURCHASE')::BIGINT AS purchases
FROM s GROUP BY user_id, sid
"""

TOP_VIEWED_PRODUCTS = _EVENTS + """,
w AS (SELECT product_id, ((epoch_us(event_time) // 900000000) - k) * 900000000 AS ws
      FROM ev, range(0, 4) AS r(k) WHERE event_type = 'VIEW_PRODUCT' AND product_id IS NOT NULL),
c AS (SELECT ws, product_id, count(*)::BIGINT AS views FROM w GROUP BY ws, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY views DESC, product_id ASC) AS rank FROM c)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3600000000) AS window_end,
       rank::INTEGER AS rank, product_id, views
FROM r WHERE rank <= 10
"""

USER_EVENT_WATERMARKS = _EVENTS + """,
m AS (SELECT *, max(event_time) OVER (ORDER BY ingest_ts, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR AS watermark FROM ev)
SELECT kafka_partition, kafka_offset, user_id, event_time, watermark,
       coalesce(event_time <= watermark, false) AS is_late
FROM m
"""

OPEN_PURCHASE_PATHS = _EVENTS + """,
n AS (SELECT *, count(*) FILTER (WHERE event_type = 'PURCHASE') OVER (
        PARTITION BY user_id, channel ORDER BY ingest_ts, kafka_partition, kafka_offset
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS purchases_from_here FROM ev)
SELECT user_id, channel, count(*)::BIGINT AS pending_events, min(ingest_ts) AS first_arrival,
       max(ingest_ts) AS last_arrival
FROM n WHERE purchases_from_here = 0 GROUP BY user_id, channel
"""

EVENTS_WITH_CONFIG = _EVENTS + ", " + _CONFIGS + """,
vc AS (SELECT * FROM cfg WHERE valid),
ec AS (SELECT ev.*, (SELECT struct_pack(ch := vc.ch, rd := vc.rd, t_rd := vc.t_rd, h := vc.h, m := vc.m)
                     FROM vc WHERE vc.ch = ev.channel AND vc.ingest_ts <= ev.ingest_ts
                     ORDER BY vc.ingest_ts DESC, vc.kafka_offset DESC LIMIT 1) AS c FROM ev)
SELECT kafka_partition, kafka_offset, user_id, channel, event_type,
       CASE WHEN c IS NULL THEN 'APP' ELSE c.ch END AS config_channel,
       CASE WHEN c IS NULL THEN DATE '2018-01-01'
            WHEN c.t_rd = 'VARCHAR' AND regexp_full_match(c.rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(c.rd AS DATE) END AS register_date,
       CASE WHEN c IS NULL THEN 0 ELSE c.h END AS history_purchase_times,
       CASE WHEN c IS NULL THEN 3 ELSE c.m END AS max_purchase_path_length,
       c IS NULL AS is_default
FROM ec
"""

CHANNEL_CONFIG_HISTORY = "WITH " + _CONFIGS + """,
d AS (SELECT kafka_partition, kafka_offset, ingest_ts, ch AS channel, h AS history_purchase_times,
        m AS max_purchase_path_length,
        CASE WHEN t_rd = 'VARCHAR' AND regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(rd AS DATE) END AS register_date
      FROM cfg WHERE valid)
SELECT kafka_partition, kafka_offset, channel, history_purchase_times, max_purchase_path_length,
       register_date, ingest_ts AS valid_from,
       lead(ingest_ts) OVER (PARTITION BY channel ORDER BY ingest_ts, kafka_offset) AS valid_to
FROM d
"""

UPSERT_CHANNEL_CONFIGS = "WITH " + _CONFIGS + """,
d AS (SELECT *, row_number() OVER (PARTITION BY ch ORDER BY ingest_ts DESC, kafka_offset DESC) AS rn
      FROM cfg WHERE valid)
SELECT ch AS channel,
       CASE WHEN t_rd = 'VARCHAR' AND regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(rd AS DATE) END AS register_date,
       h AS history_purchase_times, m AS max_purchase_path_length, ingest_ts AS updated_at
FROM d WHERE rn = 1
"""

ORDERED_PATH_EVENTS = _EVENTS + """,
n AS (SELECT *, coalesce(sum(CASE WHEN event_type = 'PURCHASE' THEN 1 ELSE 0 END) OVER (
        PARTITION BY user_id, channel ORDER BY ingest_ts, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path_no FROM ev)
SELECT max(CASE WHEN event_type = 'PURCHASE' THEN kafka_partition END) AS purchase_partition,
       max(CASE WHEN event_type = 'PURCHASE' THEN kafka_offset END) AS purchase_offset,
       user_id, channel,
       list(event_type ORDER BY event_time, ingest_ts, kafka_partition, kafka_offset) AS event_types,
       list(event_time ORDER BY event_time, ingest_ts, kafka_partition, kafka_offset) AS event_times
FROM n GROUP BY user_id, channel, path_no
HAVING count(*) FILTER (WHERE event_type = 'PURCHASE') = 1
"""

PURCHASE_PATH_LENGTH_STATS = _PATHS + """,
pd AS (SELECT p.*, e.event_time::DATE AS day FROM p JOIN ev e
         ON e.kafka_partition = p.purchase_partition AND e.kafka_offset = p.purchase_offset)
SELECT channel, day, count(*)::BIGINT AS paths, avg(path_length) AS avg_length,
       max(path_length)::INTEGER AS max_length, count(*) FILTER (WHERE path_length > 3)::BIGINT AS longer_than_3
FROM pd GROUP BY channel, day
"""
