"""User table from a changelog, and purchase enrichment as of arrival and from the final table."""

from __future__ import annotations

import datetime as dt

from tests.conftest import BASE, records, write_logs
from tidemark.plans import enrichment

# Two made-up logs by second: profile records, None for a delete, and purchases.
PROFILES = {"ann": {5: "A", 20: "B", 21: "C"}, "bo": {10: "D", 12: None, 30: "E"}, "cy": {8: None}, "di": {50: "F"}}
PURCHASES = {"ann": {4: "tea", 5: "jam", 25: "oil"}, "bo": {11: "rye", 15: "fig"}, "cy": {9: "nut"}, "di": {40: "ale"}, "ed": {3: "pie"}}


def _scenario(spark, folder):
    rows = lambda log: [(0, t, BASE + dt.timedelta(seconds=t), key, v) for key, at in log.items() for t, v in at.items()]
    return write_logs(spark, folder, {"user_profiles": rows(PROFILES), "user_purchases": rows(PURCHASES)})


def _values(df):
    return {r.offset: r.value for r in df.collect()}


def test_purchases_take_the_profile_at_their_time(spark, scratch):
    src = _scenario(spark, scratch)
    asof = _values(enrichment.enrich_purchases_asof_left(spark, src))
    with_profile = {
        5: "Purchase=jam,UserInfo=[A]",  # a profile of the same instant comes first
        25: "Purchase=oil,UserInfo=[C]",
        11: "Purchase=rye,UserInfo=[D]",
    }
    without = {4: "tea", 15: "fig", 9: "nut", 40: "ale", 3: "pie"}
    assert asof == with_profile | {t: f"Purchase={p},UserInfo=null" for t, p in without.items()}
    assert _values(enrichment.enrich_purchases_asof_inner(spark, src)) == with_profile
    reasons = {r.reason: r.purchases for r in enrichment.enrich_miss_reasons(spark, src).collect()}
    assert reasons == {"match": 3, "deleted": 2, "not_yet": 2, "never": 1}


def test_purchases_take_the_final_profile(spark, scratch):
    src = _scenario(spark, scratch)
    final = _values(enrichment.enrich_purchases_final_inner(spark, src))
    assert final == {
        4: "Purchase=tea,UserInfo=[C]", 5: "Purchase=jam,UserInfo=[C]", 25: "Purchase=oil,UserInfo=[C]",
        11: "Purchase=rye,UserInfo=[E]", 15: "Purchase=fig,UserInfo=[E]", 40: "Purchase=ale,UserInfo=[F]",
    }
    left = _values(enrichment.enrich_purchases_final_left(spark, src))
    assert left == final | {9: "Purchase=nut,UserInfo=null", 3: "Purchase=pie,UserInfo=null"}
    changed = {r.offset for r in enrichment.enrich_asof_vs_final_diff(spark, src).collect()}
    assert changed == {4, 5, 11, 15, 40}


def test_user_table_history_and_live_count(spark, scratch):
    src = _scenario(spark, scratch)
    table = {r.key: r.value for r in enrichment.user_profile_table(spark, src).collect()}
    assert table == {"ann": "C", "bo": "E", "di": "F"}
    upserts = {r.key: r.value for r in enrichment.user_profile_upserts(spark, src).collect()}
    assert upserts == table | {"cy": None}
    live = [(r.offset, r.live_users) for r in enrichment.live_user_count_changelog(spark, src).orderBy("ts").collect()]
    assert live == [(5, 1), (8, 1), (10, 2), (12, 1), (20, 1), (21, 1), (30, 2), (50, 3)]
    history = {r.offset: (r.is_delete, r.valid_to) for r in enrichment.user_profile_history(spark, src).collect()}
    assert history[12][0] and history[12][1] is not None and history[21] == (False, None)
    kinds = {r.kind: r.changes for r in enrichment.profile_change_counts(spark, src).collect()}
    assert (kinds["create"], kinds["update"], kinds["delete"]) == (4, 2, 1) and sum(kinds.values()) == 8


def test_late_profiles_complete_purchases(spark, scratch):
    rows = enrichment.enrich_purchases_late_profiles(spark, _scenario(spark, scratch)).collect()
    found = {r.offset: (r.value, round(r.completed_at.timestamp() - BASE.timestamp())) for r in rows}
    assert found == {
        4: ("Purchase=tea,UserInfo=[A]", 5), 15: ("Purchase=fig,UserInfo=[E]", 30), 40: ("Purchase=ale,UserInfo=[F]", 50)
    }


def test_erasure_rewrites_only_days_with_erased_profiles(spark, tmp_path):
    """Invented users over two days: the first day's profile text is gone from all files, the second day's files stay."""
    profiles = [*records(["Secret", None, "Again"], key="u"), *records(["Kept"], key="v", start=10)]
    purchases = [*records([("u", "p"), ("v", "q")], key="pairs", partition=1), *records(["late"], key="u", start=90_000, partition=1)]
    source = write_logs(spark, str(tmp_path / "logs"), {"user_profiles": profiles, "user_purchases": purchases})
    folder = tmp_path / "enriched"
    found = enrichment.enriched_purchases_erasure(spark, source, str(folder))
    assert {(r["value"], r["erased"]) for r in found.collect()} == {
        ("Purchase=p,UserInfo=null", True), ("Purchase=q,UserInfo=null", False), ("Purchase=late,UserInfo=[Again]", False)
    }
    files = [f for f in folder.rglob("*") if f.is_file()]
    assert files and not any(b"Secret" in f.read_bytes() for f in files)
    jobs = {f.parent.name: f.name.split("-")[2:7] for f in files if f.name.startswith("part-")}
    assert len(jobs) == 2 and len({tuple(j) for j in jobs.values()}) == 2  # written by two jobs, a day each
