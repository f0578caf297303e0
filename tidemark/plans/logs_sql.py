"""Reference SQL (DuckDB) for the log checks, over views named after the five logs."""

_ALL = """
WITH all_logs AS (
  SELECT 'text_lines' AS log, * FROM text_lines
  UNION ALL SELECT 'colour_votes', * FROM colour_votes
  UNION ALL SELECT 'bank_transactions', * FROM bank_transactions
  UNION ALL SELECT 'user_profiles', * FROM user_profiles
  UNION ALL SELECT 'user_purchases', * FROM user_purchases
)
"""

DISTINCT_TEXT_RECORDS_SQL = """
SELECT DISTINCT partition, "offset", ts, key, value FROM text_lines
"""

PARTITION_AUDIT_SQL = _ALL + """
SELECT log, partition, count(*)::BIGINT AS rows, count(DISTINCT "offset")::BIGINT AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing_offsets,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM all_logs GROUP BY log, partition
"""

HOT_KEYS_SQL = _ALL + """
, recs AS (SELECT DISTINCT log, partition, "offset", key FROM all_logs),
n AS (SELECT log, count(*) AS n FROM recs GROUP BY log),
k AS (SELECT log, key, count(*) AS records FROM recs WHERE key IS NOT NULL GROUP BY log, key)
SELECT k.log, k.key, k.records::BIGINT AS records, k.records / n.n AS share
FROM k JOIN n USING (log) WHERE k.records >= 0.01 * n.n
"""

LOG_VALIDATION_SQL = _ALL + """
, totals AS (
  SELECT log, count(*)::BIGINT AS rows,
         sum(CASE WHEN partition IS NULL OR "offset" IS NULL OR ts IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_envelope
  FROM all_logs GROUP BY log
),
repeats AS (
  SELECT log, count(*)::BIGINT AS conflicting_repeats FROM (
    SELECT log, partition, "offset" FROM all_logs WHERE partition IS NOT NULL AND "offset" IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1 AND count(DISTINCT (key, value, ts)) > 1
  ) GROUP BY log
),
recs AS (
  SELECT DISTINCT ON (log, partition, "offset") log, partition, "offset", ts FROM all_logs
  WHERE partition IS NOT NULL AND "offset" IS NOT NULL AND ts IS NOT NULL
),
prev AS (
  SELECT *, lag(ts) OVER (PARTITION BY log, partition ORDER BY "offset") AS prev_ts FROM recs
),
per_record AS (
  SELECT log,
         sum(CASE WHEN ts < prev_ts THEN 1 ELSE 0 END)::BIGINT AS ts_regressions,
         sum(CASE WHEN ts < TIMESTAMPTZ '2026-02-01 00:00:00+00' OR ts >= TIMESTAMPTZ '2026-03-03 00:00:00+00'
                  THEN 1 ELSE 0 END)::BIGINT AS out_of_span
  FROM prev GROUP BY log
)
SELECT t.log, t.rows, t.null_envelope, coalesce(r.conflicting_repeats, 0)::BIGINT AS conflicting_repeats,
       coalesce(p.ts_regressions, 0)::BIGINT AS ts_regressions, coalesce(p.out_of_span, 0)::BIGINT AS out_of_span
FROM totals t LEFT JOIN repeats r USING (log) LEFT JOIN per_record p USING (log)
"""
