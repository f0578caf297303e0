"""Text expressions: case folding and word splitting of log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_text(col: Column) -> Column:
    """Lower-case with the full Unicode mapping, independent of any locale.

    Spark's ``lower`` maps final sigma to ``ς`` and ``İ`` to ``i`` plus a
    combining dot, and may lengthen a string.
    """
    return F.lower(col)


def split_words(col: Column) -> Column:
    """Split a line into words at every single space (U+0020).

    Leading and inner empty words are kept, trailing ones are dropped, an empty
    line is one empty word and a line of only spaces has no words.  Tabs,
    newlines and punctuation stay inside words.  Only U+0020 counts as a space.
    """
    trimmed = F.rtrim(col)
    return F.when(
        (F.length(col) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, " ", -1))


def line_words(col: Column) -> Column:
    """The lower-cased words of a line, as an array (null for a null line)."""
    return split_words(lower_text(col))
