"""Reference SQL (DuckDB dialect) for the metric jobs, used to test them.

``_METRICS`` decodes each distinct record with DuckDB's JSON functions;
``_VALUES`` flattens the numeric fields into one row per field.
"""

_METRICS = """
WITH rec AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM metric_msgs),
j AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM rec),
f AS (SELECT *,
        coalesce(json_type(j, '$.timeStamp') IN ('UBIGINT', 'BIGINT', 'HUGEINT'), false) AS is_time,
        CASE WHEN json_type(j, '$.timeStamp') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(j ->> '$.timeStamp' AS BIGINT) END AS ms
      FROM j),
v AS (SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.name') = 'VARCHAR'
                         AND is_time, false) AS valid FROM f),
m AS (SELECT kafka_partition, kafka_offset, ingest_ts, valid,
        CASE WHEN valid THEN j ->> '$.name' END AS name,
        CASE WHEN valid AND abs(ms) <= 9223372036854775 THEN make_timestamp(ms * 1000) END AS ts,
        CASE WHEN valid THEN coalesce(map_from_entries(list_transform(list_filter(json_keys(j, '$.fields'),
               lambda x: json_type(j, '$.fields."' || x || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
               lambda x: struct_pack(k := x, v := (j ->> ('$.fields."' || x || '"'))::DOUBLE))),
             MAP {}::MAP(VARCHAR, DOUBLE)) END AS fields,
        CASE WHEN valid THEN coalesce(map_from_entries(list_transform(list_filter(json_keys(j, '$.tags'),
               lambda x: json_type(j, '$.tags."' || x || '"') = 'VARCHAR'),
               lambda x: struct_pack(k := x, v := j ->> ('$.tags."' || x || '"')))),
             MAP {}::MAP(VARCHAR, VARCHAR)) END AS tags
      FROM v),
dm AS (SELECT *, tags['host_ip'] AS host_ip, tags['cluster'] AS cluster FROM m)
"""

DECODE_METRIC_MSGS = _METRICS + """
SELECT kafka_partition, kafka_offset, ingest_ts, valid, name, ts, fields, tags, host_ip, cluster FROM dm
"""

_VALUES = _METRICS + """,
fv AS (SELECT kafka_partition, kafka_offset, unnest(map_keys(fields)) AS field, name, host_ip,
              unnest(map_values(fields)) AS value, ts, ingest_ts
       FROM dm WHERE valid AND cardinality(fields) > 0)
"""

METRIC_FIELD_VALUES = _VALUES + """
SELECT kafka_partition, kafka_offset, field, name, host_ip, value, ts, ingest_ts FROM fv
"""

HOST_METRIC_GAUGE = _VALUES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY name, host_ip, field
        ORDER BY ingest_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn FROM fv)
SELECT name, host_ip, field, value, ts AS as_of FROM r WHERE rn = 1
"""

HOST_RECENT_DISTRIBUTION = _VALUES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY name, host_ip, field
        ORDER BY ingest_ts DESC, kafka_partition DESC, kafka_offset DESC) AS rn FROM fv)
SELECT name, host_ip, field, count(*)::INTEGER AS samples, min(value) AS min, max(value) AS max,
       avg(value) AS mean, stddev_samp(value) AS stddev,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
FROM r WHERE rn <= 10 GROUP BY name, host_ip, field
"""

METRIC_SAMPLE_COUNTS = _METRICS + """
SELECT name, host_ip, count(*)::BIGINT AS samples, max(ingest_ts) AS last_ingest_ts
FROM dm WHERE valid GROUP BY name, host_ip
"""

METRIC_EVENT_RATE = _METRICS + """,
s AS (SELECT name, epoch_us(ingest_ts) // 20000000 AS sp FROM dm WHERE valid)
SELECT name, make_timestamp(sp * 20000000) AS span_start, make_timestamp((sp + 1) * 20000000) AS span_end,
       count(*)::BIGINT AS messages, count(*) / 20.0 AS per_second
FROM s GROUP BY name, sp
"""

METRIC_MINUTE_ROLLUP = _VALUES + """
SELECT name, host_ip, field, date_trunc('minute', ts) AS window_start, count(*)::BIGINT AS samples,
       avg(value) AS avg, min(value) AS min, max(value) AS max
FROM fv GROUP BY name, host_ip, field, date_trunc('minute', ts)
"""

METRIC_BUCKET_LABELS = _METRICS + """,
b AS (SELECT kafka_partition, kafka_offset, ts, epoch_ms(ts) AS ms FROM dm WHERE valid)
SELECT kafka_partition, kafka_offset, ts,
       strftime(make_timestamp((ms // 3600000) * 3600000 * 1000), '%Y-%m-%d--%H') AS bucket_hour,
       strftime(make_timestamp((ms // 900000) * 900000 * 1000), '%Y-%m-%d--%H%M') AS bucket_quarter,
       strftime(make_timestamp(((ms // 86400000) * 86400000 + 28800000) * 1000), '%Y-%m-%d--%H') AS bucket_day_cn
FROM b
"""

METRIC_TIME_BUCKETS = _METRICS + """
SELECT strftime(make_timestamp((epoch_ms(ts) // 3600000) * 3600000 * 1000), '%Y-%m-%d--%H') AS bucket,
       count(*)::BIGINT AS rows
FROM dm WHERE valid GROUP BY 1
"""
