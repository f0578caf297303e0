"""Keep or reject documents by a table of thresholds on simple measures of their text.

The table is compiled into column expressions, so a document is measured and
judged where it is read: there is no shuffle and no user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import WORD, read_table

# Very common words of English, German, French and Spanish; running text has several of them.
STOP_WORDS = (
    "the be to of and that have with is in for as "
    "der die und das ist nicht mit für den von "
    "le la les et des est dans pour que un "
    "el los las del que por con una para se"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``measure`` lies between ``least`` and ``most``; None sets no limit."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=50),
    Rule("repeat_share", most=0.5),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_words", least=2),
    Rule("letter_share", least=0.8),
    Rule("duplicate_line_share", most=0.5),
)
BASE_RULES = RULES[:2]


def passes(rules: tuple[Rule, ...], measures: dict[str, Column]) -> Column:
    """One condition that holds if every rule does."""
    passed = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            passed = passed & (measures[rule.measure] >= F.lit(rule.least))
        if rule.most is not None:
            passed = passed & (measures[rule.measure] <= F.lit(rule.most))
    return passed


def _repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more; ``windows`` hashes each three words in a row."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Binding the sorted array to a variable keeps it from being sorted again for each element.
    same = lambda s, i, x: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
    repeated = F.transform(
        F.array(by_hash), lambda s: F.filter(s, lambda x, i: same(s, i - 1, x) | same(s, i + 1, x))
    )
    places = F.flatten(F.transform(F.get(repeated, F.lit(0)), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.size(F.array_distinct(places))).otherwise(0)


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """row struct, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.

    ``row`` has the columns ``keep`` of ``docs``.  Words are runs of characters other
    than spaces and tab to carriage return.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, and ``n_repeat_words`` words in a run of three
    that occurs again in the text.  ``base_failed`` marks texts that are too short or
    mostly repeat themselves; ``kept`` applies the whole table of rules.  A null or
    empty text has no words and fails.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    three = F.transform(
        F.array("words"),
        lambda w: F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
        ),
    )
    counts = words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).alias("stop_words"),
        F.regexp_count("text", F.lit(r"\p{L}[^\x20\x09-\x0D]*")).alias("letter_words"),
        F.get(three, F.lit(0)).alias("windows"),
    ).withColumn("n_repeat_words", _repeated_words(F.col("windows")).cast("long"))
    n = F.greatest("n_words", F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "repeat_share": F.col("n_repeat_words") / n,
        "mean_word_length": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "stop_words": F.col("stop_words"),
        "letter_share": F.col("letter_words") / n,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }
    return counts.select(
        "row",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        (~passes(BASE_RULES, measures)).alias("base_failed"),
        passes(RULES, measures).alias("kept"),
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """doc_id, measures, base_failed and kept for every document; see :func:`measured`."""
    return measured(read_table(spark, source, "documents"), ["doc_id"]).select("row.doc_id", "*").drop("row")
