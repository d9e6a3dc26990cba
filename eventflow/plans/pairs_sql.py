"""Reference SQL (DuckDB dialect) for the window joins and the sequence pattern, used to test them.

Each constant states the pairs directly: every window a row lies in, then an
equi-join on name and window; the pattern is a self-join with its range and
arrival-order conditions.
"""

TUMBLING_WINDOW_JOIN = """
WITH g AS (SELECT seq, name, grade, epoch_us(ts) // 2000000 AS w FROM grades),
s AS (SELECT seq, name, salary, epoch_us(ts) // 2000000 AS w FROM salaries)
SELECT g.seq AS grade_seq, s.seq AS salary_seq, g.name, make_timestamp(g.w * 2000000) AS window_start,
       g.grade, s.salary
FROM g JOIN s ON g.name = s.name AND g.w = s.w
"""

_SLIDING = """
SELECT seq, name, {v}, ((epoch_us(ts) // 3000000) - k) * 3000000 AS w
FROM {t}, range(0, 4) AS r(k)
WHERE ((epoch_us(ts) // 3000000) - k) * 3000000 + 10000000 > epoch_us(ts)
"""

SLIDING_WINDOW_JOIN = f"""
WITH g AS ({_SLIDING.format(v="grade", t="grades")}),
s AS ({_SLIDING.format(v="salary", t="salaries")})
SELECT g.seq AS grade_seq, s.seq AS salary_seq, make_timestamp(g.w) AS window_start, g.name,
       g.grade, s.salary
FROM g JOIN s ON g.name = s.name AND g.w = s.w
"""

PATTERN_PAIRS = """
SELECT x.seq AS first_seq, y.seq AS then_seq, x.name, x.ts AS first_ts, y.ts AS then_ts, y.id AS then_id
FROM pattern_events x JOIN pattern_events y
  ON x.name = y.name AND x.id = 42 AND y.id > 15
 AND (y.arrival_ts > x.arrival_ts OR (y.arrival_ts = x.arrival_ts AND y.seq > x.seq))
 AND y.ts >= x.ts AND y.ts < x.ts + INTERVAL 3 SECOND
"""
