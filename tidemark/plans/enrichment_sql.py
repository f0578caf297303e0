"""Reference SQL (DuckDB) for the user-table and enrichment queries.

Views: ``user_profiles`` and ``user_purchases``.
"""

_PROFILES = """
WITH prof AS (
  SELECT DISTINCT partition, "offset", ts, key, value FROM user_profiles WHERE key IS NOT NULL
)
"""

_LATEST = """
, latest AS (
  SELECT key, arg_max({'partition': partition, 'offset': "offset", 'ts': ts, 'value': value},
                      (ts, partition, "offset")) AS r
  FROM prof GROUP BY key
)
"""

CURRENT_USERS_SQL = _PROFILES + _LATEST + """
SELECT r.partition AS partition, r.offset AS "offset", r.ts AS ts, key, r.value AS value
FROM latest WHERE r.value IS NOT NULL
"""

CURRENT_USERS_AS_OF_SQL = _PROFILES.replace(
    "WHERE key IS NOT NULL", "WHERE key IS NOT NULL AND ts < TIMESTAMPTZ '2026-02-15 00:00:00+00'"
) + _LATEST + """
SELECT r.partition AS partition, r.offset AS "offset", r.ts AS ts, key, r.value AS value
FROM latest WHERE r.value IS NOT NULL
"""

LATEST_PROFILE_RECORDS_SQL = _PROFILES + _LATEST + """
SELECT r.partition AS partition, r.offset AS "offset", r.ts AS ts, key, r.value AS value FROM latest
"""

_NEIGHBOURS = """
, nb AS (
  SELECT *,
         lag(value IS NOT NULL) OVER w AS was_live,
         lead(ts) OVER w AS next_ts
  FROM prof
  WINDOW w AS (PARTITION BY key ORDER BY ts, partition, "offset")
),
kinds AS (
  SELECT *,
         CASE WHEN value IS NOT NULL AND NOT coalesce(was_live, false) THEN 'create'
              WHEN value IS NOT NULL THEN 'update'
              WHEN coalesce(was_live, false) THEN 'delete'
              ELSE 'noop_delete' END AS kind
  FROM nb
)
"""

PROFILE_VERSIONS_SQL = _PROFILES + _NEIGHBOURS + """
SELECT partition, "offset", key, value, value IS NULL AS is_delete, ts AS valid_from, next_ts AS valid_to FROM nb
"""

DAILY_PROFILE_CHANGES_SQL = _PROFILES + _NEIGHBOURS + """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, kind, count(*)::BIGINT AS changes FROM kinds GROUP BY ALL
"""

LIVE_USERS_AFTER_EACH_RECORD_SQL = _PROFILES + _NEIGHBOURS + """
SELECT partition, "offset", ts,
       sum(CASE kind WHEN 'create' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END)
         OVER (ORDER BY ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS live_users
FROM kinds
"""

_COMBINED = _PROFILES + """
, pur AS (
  SELECT DISTINCT partition, "offset", ts, key, value FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL
),
at_arrival AS (
  SELECT p.partition, p."offset", p.ts, p.key, p.value AS purchase,
         (SELECT arg_max({'value': q.value}, (q.ts, q.partition, q."offset")) FROM prof q
          WHERE q.key = p.key AND q.ts <= p.ts) AS before,
         EXISTS (SELECT 1 FROM prof q WHERE q.key = p.key AND q.ts > p.ts) AS later_profile
  FROM pur p
),
fin AS (
  SELECT key, r.value AS final_profile FROM (
    SELECT key, arg_max({'value': value}, (ts, partition, "offset")) AS r FROM prof GROUP BY key
  ) WHERE r.value IS NOT NULL
),
both_ AS (
  SELECT a.*, a.before.value AS profile, f.final_profile
  FROM at_arrival a LEFT JOIN fin f ON f.key = a.key
)
"""


def _enriched(profile: str) -> str:
    return (
        f"CASE WHEN {profile} IS NOT NULL THEN 'Purchase=' || purchase || ',UserInfo=[' || {profile} || ']' "
        "ELSE 'Purchase=' || purchase || ',UserInfo=null' END"
    )


PURCHASES_WITH_PROFILE_AT_ARRIVAL_SQL = _COMBINED + f"""
SELECT partition, "offset", ts, key, {_enriched('profile')} AS value FROM both_
"""

PURCHASES_MATCHED_AT_ARRIVAL_SQL = _COMBINED + f"""
SELECT partition, "offset", ts, key, {_enriched('profile')} AS value FROM both_ WHERE profile IS NOT NULL
"""

PURCHASES_WITH_FINAL_PROFILE_SQL = _COMBINED + f"""
SELECT partition, "offset", ts, key, {_enriched('final_profile')} AS value FROM both_
"""

PURCHASES_MATCHED_FINAL_SQL = _COMBINED + f"""
SELECT partition, "offset", ts, key, {_enriched('final_profile')} AS value FROM both_ WHERE final_profile IS NOT NULL
"""

PURCHASE_MISS_REASONS_SQL = _COMBINED + """
, reasons AS (SELECT unnest(['match', 'deleted', 'not_yet', 'never']) AS reason),
classified AS (
  SELECT CASE WHEN profile IS NOT NULL THEN 'match'
              WHEN before IS NOT NULL THEN 'deleted'
              WHEN later_profile THEN 'not_yet'
              ELSE 'never' END AS reason
  FROM both_
)
SELECT r.reason, count(c.reason)::BIGINT AS purchases
FROM reasons r LEFT JOIN classified c ON c.reason = r.reason GROUP BY r.reason
"""

ASOF_FINAL_DIFFERENCES_SQL = _COMBINED + f"""
SELECT partition, "offset", key, {_enriched('profile')} AS asof_value, {_enriched('final_profile')} AS final_value
FROM both_ WHERE profile IS DISTINCT FROM final_profile
"""

PURCHASES_PER_USER_SQL = """
SELECT key, count(*)::BIGINT AS purchases FROM (
  SELECT DISTINCT partition, "offset", ts, key, value FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL
) GROUP BY key
"""

PURCHASES_WITHOUT_ERASED_PROFILES_SQL = _COMBINED + f"""
, marked AS (
  SELECT *, profile IS NOT NULL AND EXISTS (
    SELECT 1 FROM prof q WHERE q.key = both_.key AND q.ts > both_.ts AND q.value IS NULL
  ) AS erased FROM both_
)
SELECT partition, "offset", ts, key, erased, {_enriched('CASE WHEN NOT erased THEN profile END')} AS value FROM marked
"""
