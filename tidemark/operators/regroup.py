"""Count the current rows of a changing table by group, as its records stream in.

A table's changelog replaces and deletes rows.  For each key the state holds the order and group
of its latest record, so a record takes the key out of one group and puts it into another.  These
changes are summed by Spark's streaming aggregate, which combines them before the shuffle.
Records may arrive in any order and more than once: an older one changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class LatestGroup(StatefulProcessor):
    """Turns the records of a key into changes of its group."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "at bigint, partition int, offset bigint, grp string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = tuple(self.latest.get()) if self.latest.exists() else None
        latest, named = before, set()
        for batch in rows:
            for at, partition, offset, group in batch[["at", "partition", "offset", "grp"]].itertuples(index=False):
                group = None if pd.isna(group) else group
                named.add(group)
                if latest is None or (at, partition, offset) > latest[:3]:
                    latest = int(at), int(partition), int(offset), group
        self.latest.update(latest)
        old = before[3] if before else None
        changes = {group: 0 for group in named}  # a group that was only passed through is known from now on
        if latest[3] != old:
            changes |= {old: -1, latest[3]: 1}
        changes.pop(None, None)
        if changes:
            yield pd.DataFrame({"grp": list(changes), "change": list(changes.values())})

    def close(self) -> None:
        pass


def current_counts(records: DataFrame, count: str = "count") -> DataFrame:
    """grp, and how many keys have their latest record in it: a streaming aggregate, possibly 0.

    ``records`` has key, ts, partition, offset and grp, which is null when the record deletes the key.
    """
    rows = records.select(F.col("key").alias("_key"), F.unix_micros("ts").alias("at"), "partition", "offset", "grp")
    changes = rows.groupBy("_key").transformWithStateInPandas(
        LatestGroup(), outputStructType="grp string, change bigint", outputMode="Append", timeMode="None"
    )
    return changes.groupBy("grp").agg(F.sum("change").alias(count))
