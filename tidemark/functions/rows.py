"""Row-level helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row, whatever filters follow.

    The optimizer pushes a filter below the projection that defines its
    columns by substituting their definitions, so a filter on ``status`` would
    parse the JSON payload again for each field it refers to.  A one-element
    ``inline`` evaluates the row once and keeps later filters above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def fail_on_reason(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Fail the job at the first row whose ``reason`` is set, naming the reason and record."""
    message = F.concat(
        F.lit("unreadable record ("),
        F.col(reason),
        F.lit(") at partition "),
        F.coalesce(F.col("partition").cast("string"), F.lit("null")),
        F.lit(" offset "),
        F.coalesce(F.col("offset").cast("string"), F.lit("null")),
    )
    return df.withColumn(reason, F.when(F.col(reason).isNotNull(), F.raise_error(message)).cast("string"))
