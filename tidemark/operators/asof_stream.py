"""As-of join of two streams: events with the table record in force at their time.

Both streams carry Spark's watermark, and Spark takes the one that is behind.  Records are held in
state until it has passed their time; then all that precede them have arrived, whichever stream
runs ahead.  Keys are dealt into groups, and the records of a group are held in packed batches, as
reading and writing state takes longer by the call than by the byte.  An event-time timer for each
group tells when there is something to release.
A repeated record that arrives later is too old for the watermark and is dropped by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

TABLE, EVENT = 0, 1
FOUND = "at bigint, partition int, offset bigint, id string, value string, profile string"
HELD = pa.schema(
    {"id": pa.string(), "at": pa.int64(), "source": pa.int32(), "partition": pa.int32(), "offset": pa.int64(), "value": pa.string()}
)
# Groups that keys are dealt into.
GROUPS = 1 << 14


def _packed(records: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, HELD) as writer:
        writer.write_table(pa.Table.from_pandas(records[HELD.names], HELD, preserve_index=False))
    return sink.getvalue().to_pybytes()


class RecordInForce(StatefulProcessor):
    """Releases the records of a group of keys in order, events with the value of their key's latest table record."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", "records binary")
        self.current = handle.getMapState("current", "id string", "value string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for batch in rows:
            self.held.appendValue((_packed(batch),))
            at = batch["at"].min()
            first = at if first is None else min(first, at)
        self._wake(first)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        if not self.held.exists():
            return
        held = pa.concat_tables([pa.ipc.open_stream(bytes(packed)).read_all() for (packed,) in self.held.get()]).to_pandas()
        ready = held["at"] <= passed
        if not ready.any():
            return
        if ready.all():
            self.held.clear()
        else:
            self.held.put([(_packed(held[~ready]),)])
            self._wake(held["at"][~ready].min())
        found = self._released(held[ready])
        if len(found):
            yield found

    def _released(self, records: pd.DataFrame) -> pd.DataFrame:
        """The events among ``records``; table records are kept as the current ones."""
        records = records.drop_duplicates(["source", "partition", "offset"])
        records = records.sort_values(["id", "at", "source", "partition", "offset"], ignore_index=True)
        ids, values, is_table = records["id"], records["value"].to_numpy(object), (records["source"] == TABLE).to_numpy()
        place = np.arange(len(records))
        latest = np.maximum.accumulate(np.where(is_table, place, -1))
        first = np.maximum.accumulate(np.where(ids != ids.shift(), place, 0))
        among = latest >= first  # else the key's latest table record was released before
        before = {i: self._value(i) for i in ids[~among].unique()}
        records["profile"] = np.where(among, values[latest], ids.map(before).to_numpy(object))
        for i, value in records[is_table].drop_duplicates("id", keep="last")[["id", "value"]].itertuples(index=False):
            self.current.updateValue((i,), (value,))
        return records[~is_table][["at", "partition", "offset", "id", "value", "profile"]]

    def _value(self, i: str) -> str | None:
        return self.current.getValue((i,))[0] if self.current.containsKey((i,)) else None

    def _wake(self, at: int) -> None:
        self.handle.registerTimer(-(-int(at) // 1000))

    def close(self) -> None:
        pass


def with_record_in_force(table: DataFrame, events: DataFrame) -> DataFrame:
    """partition, offset, ts, key, value, profile: ``events`` with the value of their key's latest ``table`` record.

    Both have ts, partition, offset, key and value, and a watermark on ts.  At equal times, table
    records come first.  A null value deletes the key; ``profile`` is then null, as without a record.
    """
    columns = ["ts", F.unix_micros("ts").alias("at"), "partition", "offset", F.col("key").alias("id"), "value"]
    both = table.select(*columns, F.lit(TABLE).alias("source")).unionByName(events.select(*columns, F.lit(EVENT).alias("source")))
    found = both.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(GROUPS))).groupBy("_group").transformWithStateInPandas(
        RecordInForce(), outputStructType=FOUND, outputMode="Append", timeMode="EventTime"
    )
    return found.select("partition", "offset", F.timestamp_micros("at").alias("ts"), F.col("id").alias("key"), "value", "profile")
