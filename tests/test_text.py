"""Word splitting and counting."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import records, write_logs
from tidemark.functions.text import line_words, split_words
from tidemark.plans import words


def _split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(split_words(F.col("v"))).collect()]


def test_split_follows_single_space_rules(spark):
    got = _split(spark, ["a  b ", " a", "", "  ", "a\tb\n", None, "  \n"])
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb\n"], None, ["", "", "\n"]]


def test_lower_is_locale_free_unicode(spark):
    df = spark.createDataFrame([("ΚΟΡΑΣ İ STRASSE",)], "v string")
    assert df.select(line_words(F.col("v"))).first()[0] == ["κορας", "i̇", "strasse"]


def test_counts_and_changelog_over_several_lines(spark, scratch):
    lines = ["rain  on Slate", "slate", "RAIN, rain", " on"]
    src = write_logs(spark, scratch, {"text_lines": records(lines)})
    got = {r.word: r["count"] for r in words.word_count(spark, src).collect()}
    assert got == {"rain": 2, "": 2, "on": 2, "slate": 2, "rain,": 1}
    log = words.word_count_changelog(spark, src).orderBy("offset", "pos").collect()
    assert [(r.offset, r.pos, r.word, r["count"]) for r in log] == [
        (0, 0, "rain", 1), (0, 1, "", 1), (0, 2, "on", 1), (0, 3, "slate", 1), (1, 0, "slate", 2),
        (2, 0, "rain,", 1), (2, 1, "rain", 2), (3, 0, "", 2), (3, 1, "on", 2),
    ]


def test_repeated_word_in_one_line_counts_up(spark, scratch):
    src = write_logs(spark, scratch, {"text_lines": records(["Dune DUNE x dune"])})
    log = words.word_count_changelog(spark, src).orderBy("pos").collect()
    assert [(r.word, r["count"]) for r in log] == [("dune", 1), ("dune", 2), ("x", 1), ("dune", 3)]


def test_repeats_nulls_and_empty_lines(spark, scratch):
    rows = records(["a b", None, "", "   ", "b"])
    rows.append(rows[0])  # a stored repeat of the first record counts once
    src = write_logs(spark, scratch, {"text_lines": rows})
    got = {r.word: r["count"] for r in words.word_count(spark, src).collect()}
    assert got == {"a": 1, "b": 2, "": 1}
    rejects = words.line_rejects(spark, src).collect()
    assert [(r.offset, r.reason) for r in rejects] == [(1, "null_value")]
    assert words.lowercase_lines(spark, src).count() == 4


def test_binary_sink_encodes_big_endian(spark, scratch):
    src = write_logs(spark, scratch, {"text_lines": records(["x " * 300])})
    row = words.word_count_binary(spark, src).first()
    assert bytes(row.key) == b"x" and int.from_bytes(bytes(row.value), "big", signed=True) == 300


def test_top_words_ties_by_code_point(spark, scratch):
    src = write_logs(spark, scratch, {"text_lines": records(["b a c", "B A é"])})
    got = [(r["rank"], r.word, r["count"]) for r in words.top_words(spark, src, k=3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_trending_words_compare_with_the_day_before(spark, scratch):
    day = 24 * 3600
    rows = records(["a a b", "a b b b c"], step_s=day) + records(["z"], start=3, step_s=day)
    src = write_logs(spark, scratch, {"text_lines": rows})
    rows = words.trending_words(spark, src, k=2).orderBy("day", "rank").collect()
    got = [(str(r.day), r["rank"], r.word, r["count"], r.previous) for r in rows]
    assert got == [
        ("2026-02-01", 1, "a", 2, 0), ("2026-02-01", 2, "b", 1, 0),
        ("2026-02-02", 1, "b", 3, 1), ("2026-02-02", 2, "c", 1, 0), ("2026-02-04", 1, "z", 1, 0),
    ]
