"""Reference SQL (DuckDB) for the balance queries, over a view named ``bank_transactions``."""

# Distinct records typed: status, reason, account, client, amount, time.
_TYPED = r"""
WITH recs AS (
  SELECT DISTINCT partition, "offset", ts, key, value FROM bank_transactions
),
j AS (
  SELECT *,
         coalesce(json_valid(value) AND try(json_type(value)) = 'OBJECT', false) AS is_object
  FROM recs WHERE key IS NOT NULL AND value IS NOT NULL
),
f AS (
  SELECT *,
         CASE WHEN is_object THEN try(json_exists(value, '$.amount')) END AS has_amount,
         CASE WHEN is_object THEN try(json_exists(value, '$.time')) END AS has_time,
         CASE WHEN is_object THEN try(json_type(value, '$.amount')) END AS amount_type,
         CASE WHEN is_object AND try(json_type(value, '$.time')) = 'VARCHAR'
              THEN try(json_extract_string(value, '$.time')) END AS time_text,
         CASE WHEN is_object AND try(json_type(value, '$.client')) = 'VARCHAR'
              THEN try(json_extract_string(value, '$.client')) END AS client,
         CASE WHEN is_object
              THEN regexp_replace(json_extract_string(value, '$.amount'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
              END AS amount_text
  FROM j
),
t AS (
  SELECT *,
         CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
              THEN try_cast(substr(time_text, 1, 19) || '.'
                            || substr(rpad(coalesce(regexp_extract(time_text, '\.(\d+)Z$', 1), ''), 3, '0'), 1, 3)
                            || '+00' AS TIMESTAMPTZ) END AS parsed_time,
         CASE WHEN amount_type IN ('BIGINT', 'UBIGINT') THEN coalesce(try_cast(amount_text AS BIGINT), 0)
              WHEN amount_type = 'DOUBLE' THEN coalesce(try_cast(trunc(amount_text::DOUBLE) AS BIGINT), 0)
              WHEN amount_type = 'BOOLEAN' THEN CASE WHEN amount_text = 'true' THEN 1 ELSE 0 END
              WHEN amount_type = 'VARCHAR'
                   AND regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   THEN coalesce(try_cast(trunc(try_cast(amount_text AS DOUBLE)) AS BIGINT), 0)
              ELSE 0 END AS coerced
  FROM f
),
typed AS (
  SELECT partition, "offset", ts, key, value,
         CASE WHEN NOT is_object THEN 'invalid_json'
              WHEN NOT has_amount THEN 'missing_amount'
              WHEN NOT has_time THEN 'missing_time'
              WHEN parsed_time IS NULL THEN 'bad_time' END AS reason,
         key AS account, client, coerced AS amount, parsed_time AS time
  FROM t
),
acc AS (
  SELECT partition, "offset", ts, account, client, amount, time, value FROM typed WHERE reason IS NULL
)
"""

_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

ACCOUNT_TOTALS_SQL = _TYPED + f"""
SELECT account, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, greatest(max(time), {_EPOCH}) AS time
FROM acc GROUP BY account
"""

ACCOUNT_TOTALS_AS_OF_SQL = _TYPED.replace(
    "FROM bank_transactions", "FROM bank_transactions WHERE ts < TIMESTAMPTZ '2026-02-15 00:00:00+00'"
) + f"""
SELECT account, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, greatest(max(time), {_EPOCH}) AS time
FROM acc GROUP BY account
"""

_RUNNING = f"""
, run AS (
  SELECT *,
         count(*) OVER w AS r_count,
         sum(amount) OVER w AS r_balance,
         greatest(max(time) OVER w, {_EPOCH}) AS r_time
  FROM acc
  WINDOW w AS (PARTITION BY account ORDER BY ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

ACCOUNT_RUNNING_TOTALS_SQL = _TYPED + _RUNNING + """
SELECT partition, "offset", ts, account, r_count::BIGINT AS count, r_balance::BIGINT AS balance, r_time AS time FROM run
"""

ACCOUNT_RUNNING_TOTALS_JSON_SQL = _TYPED + _RUNNING + """
SELECT partition, "offset", ts, account AS key,
       '{"count":' || r_count || ',"balance":' || r_balance::BIGINT || ',"time":"'
       || replace(strftime(r_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g'), '.000', '') || 'Z"}' AS value
FROM run
"""

ACCEPTED_TRANSACTIONS_SQL = _TYPED + """
SELECT partition, "offset", ts, account, client, amount, time FROM acc
"""

REJECTED_TRANSACTIONS_SQL = _TYPED + """
SELECT partition, "offset", ts, key, value, reason FROM typed WHERE reason IS NOT NULL
"""

TRANSACTIONS_AS_JSON_SQL = _TYPED + """
SELECT partition, "offset", account AS key,
       '{"client":' || to_json(account) || ',"amount":' || amount || ',"time":"'
       || replace(strftime(time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g'), '.000', '') || 'Z"}' AS value
FROM acc
"""

LOWEST_RUNNING_BALANCE_SQL = _TYPED + _RUNNING + """
SELECT account, min(r_balance)::BIGINT AS min_balance,
       arg_min(partition, (r_balance, ts, partition, "offset")) AS at_partition,
       arg_min("offset", (r_balance, ts, partition, "offset")) AS at_offset
FROM run GROUP BY account
"""

LATE_TRANSACTIONS_SQL = _TYPED + f"""
, seen AS (
  SELECT *, count(*) OVER w AS earlier, greatest(max(time) OVER w, {_EPOCH}) AS seen_time
  FROM acc
  WINDOW w AS (PARTITION BY account ORDER BY ts, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT partition, "offset", account, time, (epoch_ms(seen_time) - epoch_ms(time))::BIGINT AS behind_ms
FROM seen WHERE earlier > 0 AND time < seen_time
"""

DAILY_ACCOUNT_TOTALS_SQL = _TYPED + """
, d AS (
  SELECT account, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, sum(amount) AS amt FROM acc GROUP BY ALL
),
firsts AS (SELECT account, min(day) AS first_day FROM d GROUP BY account),
grid AS (
  SELECT account, unnest(generate_series(first_day, (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day FROM firsts
)
SELECT g.account, g.day,
       (SELECT sum(n) FROM d WHERE d.account = g.account AND d.day <= g.day)::BIGINT AS count,
       (SELECT sum(amt) FROM d WHERE d.account = g.account AND d.day <= g.day)::BIGINT AS balance
FROM grid g
"""

CLIENT_KEY_MISMATCH_SQL = _TYPED + """
SELECT partition, "offset", account, client FROM acc WHERE client IS NULL OR client <> account
"""

PAYLOAD_REPEATS_SQL = _TYPED + """
SELECT account, count(*)::BIGINT AS transactions, count(DISTINCT value)::BIGINT AS distinct_payloads
FROM acc GROUP BY account
"""

TOP_BALANCES_SQL = _TYPED + """
, b AS (SELECT account, sum(amount)::BIGINT AS balance FROM acc GROUP BY account)
SELECT row_number() OVER (ORDER BY balance DESC, account ASC)::INTEGER AS rank, account, balance
FROM b ORDER BY balance DESC, account ASC LIMIT 10
"""

ACCOUNT_HOURLY_TOTALS_SQL = _TYPED + f"""
, h AS (
  SELECT account, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hh, count(*) AS n, sum(amount) AS amt, max(time) AS latest
  FROM acc GROUP BY ALL
)
SELECT (hh AT TIME ZONE 'UTC') AS hour, account,
       sum(n) OVER w::BIGINT AS count, sum(amt) OVER w::BIGINT AS balance,
       greatest(max(latest) OVER w, {_EPOCH}) AS time
FROM h
WINDOW w AS (PARTITION BY account ORDER BY hh ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
