"""Transaction parsing, amount coercion, rejects and the balance fold."""

from __future__ import annotations

import datetime as dt

from tests.conftest import records, write_logs
from tidemark.plans import balances

UTC = dt.timezone.utc


def _tx(client, amount, time):
    return '{"client":"%s","amount":%s,"time":"%s"}' % (client, amount, time)


# Transactions made up for the test: repeats, a late one, a pre-epoch time, a 32-bit overflow.
FOLD = [
    ("a", _tx("a", 10, "2024-01-01T10:00:00Z")),
    ("a", _tx("a", 10, "2024-01-01T10:00:00Z")),
    ("a", _tx("a", -25, "2024-01-01T09:00:00Z")),
    ("b", _tx("a", 0, "1969-01-01T00:00:00Z")),
    ("b", _tx("b", 2147483647, "2024-01-01T10:00:00.120999999Z")),
    ("b", _tx("b", 1, "2024-01-01T10:00:01Z")),
    (None, _tx("c", 5, "2024-01-01T10:00:00Z")),
]


def test_balance_changelog_and_json(spark, scratch):
    src = write_logs(spark, scratch, {"bank_transactions": records(FOLD, key="pairs")})
    log = balances.account_balance_changelog(spark, src).orderBy("offset").collect()
    assert [(r.account, r["count"], r.balance) for r in log] == [
        ("a", 1, 10), ("a", 2, 20), ("a", 3, -5), ("b", 1, 0), ("b", 2, 2147483647), ("b", 3, 2147483648)
    ]
    times = [r.time.astimezone(UTC) for r in log]
    assert times[2] == dt.datetime(2024, 1, 1, 10, tzinfo=UTC)
    assert times[3] == dt.datetime(1970, 1, 1, tzinfo=UTC)
    assert times[4] == dt.datetime(2024, 1, 1, 10, 0, 0, 120000, tzinfo=UTC)
    values = [r.value for r in balances.account_balance_json_changelog(spark, src).orderBy("offset").collect()]
    assert values[0] == '{"count":1,"balance":10,"time":"2024-01-01T10:00:00Z"}'
    assert values[3] == '{"count":1,"balance":0,"time":"1970-01-01T00:00:00Z"}'
    assert values[4] == '{"count":2,"balance":2147483647,"time":"2024-01-01T10:00:00.120Z"}'
    final = {r.account: (r["count"], r.balance) for r in balances.account_balance(spark, src).collect()}
    assert final == {"a": (3, -5), "b": (3, 2147483648)}
    late = [(r.offset, r.behind_ms) for r in balances.late_transactions(spark, src).collect()]
    assert late == [(2, 3_600_000)]


# Amount texts, some deliberately malformed, made up for the test.
AMOUNTS = ["7.9", '"7"', '"7.9"', "-7.9", "true", "false", "null", '"x"', "[1]", '{"v":1}', '" 12 "', "1e3", '"5\\n"',
           '"0.99999999999"', '"-0.99999999999"', '".5"', '"12345678901234567.99999"', '"1.5e1"', '"99999999999999999999"']


def test_amount_coercion(spark, scratch):
    rows = records([("k", _tx("k", a, "2024-01-01T00:00:00Z")) for a in AMOUNTS], key="pairs")
    src = write_logs(spark, scratch, {"bank_transactions": rows})
    got = [r.amount for r in balances.transaction_ingest(spark, src).orderBy("offset").collect()]
    assert got == [7, 7, 7, -7, 1, 0, 0, 0, 0, 0, 12, 1000, 5, 0, 0, 0, 12345678901234567, 15, 0]


# Unreadable payloads, deliberately corrupted and made up for the test.
REJECTS = [
    ("k", "not json"),
    ("k", "[1, 2]"),
    ("k", "null"),
    ("k", '{"client":"k","time":"2024-01-01T00:00:00Z"}'),
    ("k", '{"client":"k","amount":1}'),
    ("k", _tx("k", 1, "bad")),
    ("k", _tx("k", 1, "2024-01-01")),
    ("k", _tx("k", 1, "2024-01-01T00:00:00+01:00")),
    ("k", '{"amount":1,"time":12}'),
    ("k", _tx("k", 1, "2024-01-01T00:00:00Z\\n")),
    ("k", None),
    (None, "not json"),
    ("k", _tx("k", 1, "2024-01-01T00:00:00Z") + " trailing"),
    ("k", _tx("k", 1, "2024-01-01T00:00:00Z") + "}"),
    ("k", _tx("k", 1, "2024-01-01T00:00:00Z") + "] ["),
    ("k", _tx("k", 1, "2024-01-01T00:00:00Z") + ',"w":1'),
    ("k", '{"amount":1,"amount":2,"time":"2024-01-01T00:00:00Z"}'),
]


def test_rejects_first_reason(spark, scratch):
    src = write_logs(spark, scratch, {"bank_transactions": records(REJECTS, key="pairs")})
    got = [(r.offset, r.reason) for r in balances.transaction_rejects(spark, src).orderBy("offset").collect()]
    assert got == [
        (0, "invalid_json"), (1, "invalid_json"), (2, "invalid_json"), (3, "missing_amount"),
        (4, "missing_time"), (5, "bad_time"), (6, "bad_time"), (7, "bad_time"), (8, "bad_time"), (9, "bad_time"),
        *[(i, "invalid_json") for i in range(12, 17)],
    ]


def test_daily_balance_carries_quiet_days(spark, scratch):
    rows = [
        (0, 0, dt.datetime(2026, 2, 1, 5, tzinfo=UTC), "a", _tx("a", 5, "2026-02-01T05:00:00Z")),
        (0, 1, dt.datetime(2026, 2, 3, 5, tzinfo=UTC), "a", _tx("a", 7, "2026-02-03T05:00:00Z")),
        (0, 2, dt.datetime(2026, 2, 4, 5, tzinfo=UTC), "b", _tx("b", 1, "2026-02-04T05:00:00Z")),
    ]
    src = write_logs(spark, scratch, {"bank_transactions": rows})
    got = [(r.account, r.day.isoformat(), r["count"], r.balance)
           for r in balances.daily_account_balance(spark, src).orderBy("account", "day").collect()]
    assert got == [
        ("a", "2026-02-01", 1, 5), ("a", "2026-02-02", 1, 5), ("a", "2026-02-03", 2, 12),
        ("a", "2026-02-04", 2, 12), ("b", "2026-02-04", 1, 1),
    ]


def test_strict_parsing_fails_on_a_reject(spark, scratch):
    import pytest

    from tidemark.functions.transactions import parse_transactions
    from tidemark.sources.logs import read_log

    src = write_logs(spark, scratch, {"bank_transactions": records(REJECTS[:1], key="pairs")})
    with pytest.raises(Exception, match="invalid_json"):
        parse_transactions(read_log(spark, src, "bank_transactions"), strict=True).collect()


def test_times_print_in_utc_whatever_the_session_zone(spark):
    from pyspark.sql import functions as F

    from tidemark.functions.time import iso_millis

    # Both clock changes in New York, a fraction, and a time before the epoch.
    wanted = {
        "2026-11-01T05:30:00Z", "2026-11-01T06:30:00Z", "2026-03-08T02:30:00.007Z", "1969-12-31T23:59:59.999Z", "2024-02-29T00:00:00Z"
    }
    df = spark.createDataFrame([(t,) for t in wanted], "text string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(iso_millis(F.col("text").cast("timestamp"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r[0] for r in rows} == wanted


def test_withdrawals_that_overdraw_are_declined(spark, scratch):
    time = "2024-01-01T00:00:00Z"
    amounts = [("a", -1), ("a", 10), ("b", -3), ("a", -7), ("a", -4), ("a", -3), ("b", 0)]
    src = write_logs(spark, scratch, {"bank_transactions": records([(k, _tx(k, n, time)) for k, n in amounts], key="pairs")})
    rows = balances.overdraft_check(spark, src).orderBy("offset").collect()
    assert [r.applied for r in rows] == [False, True, False, True, False, True, True]
    assert [r.balance for r in rows] == [0, 10, 0, 3, 3, 0, 0]
    free = balances.overdraft_check(spark, src, rule=lambda balance, amount: True, start=5)
    assert free.where("NOT applied").count() == 0 and free.agg({"balance": "max"}).first()[0] == 14
