"""Property tests: Spark expressions against small pure-Python models of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.text import line_words
from tidemark.operators.running import Measure, running, time_slice


def split_model(text: str, sep: str) -> list[str]:
    """Single-character split that keeps leading and inner empties and drops trailing ones."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINE_ALPHABET = st.sampled_from([" ", " ", "a", "B", "\t", "\n", "é", ",", "!", "Tide"])
lines = st.lists(st.lists(LINE_ALPHABET, max_size=12).map("".join), min_size=1, max_size=60)
VOTE_ALPHABET = st.sampled_from([",", ",", "Red", "blue", "GREEN", "u", " ", "x", "\t"])
votes = st.lists(st.one_of(st.none(), st.lists(VOTE_ALPHABET, max_size=8).map("".join)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(lines)
def test_words_match_model(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.w for r in df.select("i", line_words(F.col("v")).alias("w")).collect()}
    for i, text in enumerate(texts):
        want = [] if text and not text.strip(" ") else split_model(text.lower(), " ")
        assert got[i] == want, (text, got[i], want)


rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.integers(min_value=0, max_value=50),
        st.integers(min_value=0, max_value=2),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    min_size=1,
    max_size=80,
)


@settings(max_examples=6, deadline=None)
@given(rows, st.sampled_from([1, 3, 1000]))
def test_running_matches_window(spark, data, rows_per_slice):
    base = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    records = [(k, base + dt.timedelta(seconds=s), p, i, v) for i, (k, s, p, v) in enumerate(data)]
    df = spark.createDataFrame(records, "key string, ts timestamp, partition int, offset long, v int")
    order = ["ts", "partition", "offset"]
    measures = [Measure("n", "count"), Measure("s", "sum", "v"), Measure("prev", "last", "v", "before")]
    got = running(df, ["key"], order, measures, time_slice(df, rows_per_slice=rows_per_slice))
    w = Window.partitionBy("key").orderBy(*order)
    want = df.select(
        "offset",
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev"),
    )
    assert sorted(tuple(r) for r in got.select("offset", "n", "s", "prev").collect()) == sorted(
        tuple(r) for r in want.collect()
    )


# Interleaved profile records and purchases for a few users, made up for the test.
events = st.lists(
    st.tuples(
        st.sampled_from(["profile", "profile", "purchase", "purchase", "purchase"]),
        st.sampled_from(["u1", "u2", "guest"]),
        st.one_of(st.none(), st.sampled_from(["A", "B", "C"])),
        st.integers(min_value=0, max_value=20),
    ),
    min_size=1,
    max_size=40,
)


def asof_model(rows):
    """Per purchase, the latest profile record at or before it (profiles first at equal times)."""
    ordered = sorted(rows, key=lambda r: (r[3], 0 if r[0] == "profile" else 1, r[4]))
    current, out = {}, {}
    for kind, user, value, _, offset in ordered:
        if kind == "profile":
            current[user] = value
        elif value is not None:
            profile = current.get(user)
            out[offset] = f"Purchase={value},UserInfo=[{profile}]" if profile is not None else f"Purchase={value},UserInfo=null"
    return out


@settings(max_examples=6, deadline=None)
@given(events)
def test_asof_enrichment_matches_model(spark, tmp_path_factory, data):
    import os

    from tests.conftest import BASE, write_logs
    from tidemark.plans.enrichment import enrich_purchases_asof_left

    rows = [(kind, user, value, second, i) for i, (kind, user, value, second) in enumerate(data)]
    logs = {"user_profiles": [], "user_purchases": []}
    for kind, user, value, second, offset in rows:
        name = "user_profiles" if kind == "profile" else "user_purchases"
        logs[name].append((0, offset, BASE + dt.timedelta(seconds=second), user, value))
    folder = str(tmp_path_factory.mktemp("asof"))
    for name in logs:
        if not logs[name]:
            logs[name].append((9, 10_000, BASE, None, None))  # a keyless record, ignored by the join
    src = write_logs(spark, folder, logs)
    got = {r.offset: r.value for r in enrich_purchases_asof_left(spark, src).collect()}
    assert got == asof_model(rows)
    assert os.path.isdir(src)
