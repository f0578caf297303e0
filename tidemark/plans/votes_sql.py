"""Reference SQL (DuckDB) for the vote queries, over a view named ``colour_votes``."""

# Distinct records split into fields; trailing empty fields are discarded.
_PARSED = r"""
WITH recs AS (
  SELECT DISTINCT partition, "offset", ts, key, value FROM colour_votes
),
p AS (
  SELECT *, contains(value, ',') AS has_comma,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM recs
),
q AS (
  SELECT partition, "offset", ts, key, value, has_comma,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN has_comma AND len(f) < 2 THEN 'too_few_fields' END AS reason,
         CASE WHEN has_comma AND len(f) >= 2
              THEN regexp_replace(lower(replace(f[1], 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') END AS "user",
         CASE WHEN has_comma AND len(f) >= 2 THEN lower(f[2]) END AS colour
  FROM p
),
valid AS (
  SELECT partition, "offset", ts, "user", colour FROM q
  WHERE reason IS NULL AND colour IN ('red', 'green', 'blue')
)
"""

_DELTAS = """
, prev AS (
  SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY ts, partition, "offset") AS previous FROM valid
),
deltas AS (
  SELECT partition, "offset", ts, 0 AS step, previous AS colour, -1 AS delta FROM prev WHERE previous IS NOT NULL
  UNION ALL
  SELECT partition, "offset", ts, 1 AS step, colour, 1 AS delta FROM prev
)
"""

_LATEST_COUNT = """
, latest AS (
  SELECT "user", arg_max(colour, (ts, partition, "offset")) AS colour FROM valid GROUP BY "user"
),
colours AS (SELECT DISTINCT colour FROM valid)
SELECT c.colour, count(l."user")::BIGINT AS count
FROM colours c LEFT JOIN latest l ON l.colour = c.colour GROUP BY c.colour
"""

LATEST_VOTE_COUNTS_SQL = _PARSED + _LATEST_COUNT

LATEST_VOTE_COUNTS_AS_OF_SQL = _PARSED.replace(
    "FROM colour_votes", "FROM colour_votes WHERE ts < TIMESTAMPTZ '2026-02-15 00:00:00+00'"
) + _LATEST_COUNT

VOTE_COUNT_CHANGES_SQL = _PARSED + _DELTAS + """
SELECT partition, "offset", ts, step::INTEGER AS step, colour,
       sum(delta) OVER (PARTITION BY colour ORDER BY ts, partition, "offset", step
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM deltas
"""

VOTE_DELTAS_SQL = _PARSED + _DELTAS + """
SELECT partition, "offset", ts, step::INTEGER AS step, colour, delta::INTEGER AS delta FROM deltas
"""

COLOUR_TRANSITION_COUNTS_SQL = _PARSED + _DELTAS + """
SELECT previous AS from_colour, colour AS to_colour, count(*)::BIGINT AS votes FROM prev GROUP BY ALL
"""

HOURLY_COLOUR_COUNTS_SQL = _PARSED + _DELTAS + """
, per_hour AS (
  SELECT colour, date_trunc('hour', ts AT TIME ZONE 'UTC') AS h, sum(delta) AS net FROM deltas GROUP BY ALL
)
SELECT (h AT TIME ZONE 'UTC') AS hour, colour,
       sum(net) OVER (PARTITION BY colour ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM per_hour
"""

VOTE_REJECTS_SQL = _PARSED + """
SELECT partition, "offset", ts, value, reason FROM q WHERE reason IS NOT NULL
"""

VOTES_WITH_COMMA_SQL = _PARSED + """
SELECT partition, "offset", ts, key, value FROM recs WHERE contains(value, ',')
"""

PARSED_VOTES_SQL = _PARSED + """
SELECT partition, "offset", ts, "user", colour FROM q WHERE "user" IS NOT NULL
"""

VALID_VOTES_SQL = _PARSED + """
SELECT partition, "offset", ts, "user", colour FROM valid
"""

LATEST_VOTE_PER_USER_SQL = _PARSED + """
, latest AS (
  SELECT "user", arg_max({'colour': colour, 'partition': partition, 'offset': "offset", 'ts': ts},
                         (ts, partition, "offset")) AS r
  FROM valid GROUP BY "user"
)
SELECT "user", r.colour AS colour, r.partition AS partition, r.offset AS "offset", r.ts AS ts FROM latest
"""
