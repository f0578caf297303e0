"""Reference SQL (DuckDB) for the word queries, over a view named ``text_lines``.

DuckDB's ``lower`` maps ``İ`` to ``i`` and never produces a final sigma, so
these statements spell out those two Unicode rules to match Spark's
locale-free lower-casing.
"""

# Distinct lines, lower-cased, with their words as a list.
_LINE_WORDS = r"""
WITH lines AS (
  SELECT DISTINCT partition, "offset", ts, key, value FROM text_lines
),
low AS (
  SELECT partition, "offset", ts, key,
         regexp_replace(lower(replace(value, 'İ', 'i̇')), '(\p{L})σ(\P{L}|$)', '\1ς\2', 'g') AS v
  FROM lines WHERE value IS NOT NULL
),
toks AS (
  SELECT partition, "offset", ts, key, v,
         CASE WHEN length(v) > 0 AND length(rtrim(v, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(v, ' '), ' ') END AS ws
  FROM low
),
occ AS (
  SELECT partition, "offset", ts, unnest(ws) AS word, generate_subscripts(ws, 1) - 1 AS pos
  FROM toks WHERE len(ws) > 0
)
"""

WORD_TOTALS_SQL = _LINE_WORDS + """
SELECT word, count(*)::BIGINT AS count FROM occ GROUP BY word
"""

LINE_WORDS_SQL = _LINE_WORDS + """
SELECT partition, "offset", ts, pos::INTEGER AS pos, word FROM occ
"""

LOWERCASE_LINES_SQL = _LINE_WORDS + """
SELECT partition, "offset", ts, key, v AS value FROM low
"""

TOP_WORDS_SQL = _LINE_WORDS + """
, totals AS (SELECT word, count(*)::BIGINT AS count FROM occ GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count
FROM totals ORDER BY count DESC, word ASC LIMIT 100
"""

WORD_RUNNING_TOTALS_SQL = _LINE_WORDS + """
SELECT partition, "offset", ts, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY ts, partition, "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM occ
"""

WORD_HOURLY_TOTALS_SQL = _LINE_WORDS + """
, per_hour AS (
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS h, word, count(*) AS n FROM occ GROUP BY ALL
)
SELECT (h AT TIME ZONE 'UTC') AS hour, word,
       sum(n) OVER (PARTITION BY word ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM per_hour
"""

WORD_TOTALS_BINARY_SQL = _LINE_WORDS + """
, totals AS (SELECT word, count(*)::BIGINT AS count FROM occ GROUP BY word)
SELECT encode(word) AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM totals
"""

HEAVY_WORDS_SQL = _LINE_WORDS + """
, totals AS (SELECT word, count(*)::BIGINT AS count FROM occ GROUP BY word)
SELECT word, count::DOUBLE AS count FROM totals
WHERE count >= 0.005 * (SELECT sum(count) FROM totals)
"""
