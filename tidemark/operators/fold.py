"""Caller-defined folds per key, in order, for batch and streaming inputs.

A fold is ``step(state, rows) -> (state, output)``: it receives the state left
by the key's earlier rows (``init()`` for a new key) and the next rows of the
key, in order, as a pandas DataFrame, and returns the new state and the output
rows.  The fold needs no merge step, so it may depend on order in any way.

For aggregates that do combine (counts, sums, maxima, latest values) prefer
:func:`tidemark.operators.running.running`, which splits a hot key across
tasks.  A general fold cannot be split: all rows of one key pass through one
task, in order.  They are streamed through ``step`` batch by batch, so a key
is never held in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

Step = Callable[[Any, pd.DataFrame], "tuple[Any, pd.DataFrame]"]


def _runs(pdf: pd.DataFrame, keys: Sequence[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Consecutive rows of ``pdf`` with equal keys, as (key tuple, rows)."""
    if pdf.empty:
        return
    key_frame = pdf[list(keys)].astype(object).where(pdf[list(keys)].notna(), None)
    changed = (key_frame != key_frame.shift()).any(axis=1)
    changed.iloc[0] = True
    run_id = changed.cumsum()
    for _, rows in pdf.groupby(run_id, sort=False):
        # A null number reads as NaN, which equals nothing.
        yield tuple(None if pd.isna(rows.iloc[0][k]) else rows.iloc[0][k] for k in keys), rows


def custom_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Step,
    init: Callable[[], Any],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``step`` to each key's rows in ``order``; return the rows it emits.

    The input is hash-partitioned by ``keys`` and sorted by ``keys`` then
    ``order`` within each partition; ``mapInPandas`` then walks each
    partition's Arrow batches, carrying the state across batch boundaries
    while the key stays the same.
    """
    keys, order = list(keys), list(order)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            outputs = []
            for key, rows in _runs(pdf.reset_index(drop=True), keys):
                if key != current:
                    current, state = key, init()
                state, out = step(state, rows.reset_index(drop=True))
                if out is not None and len(out):
                    outputs.append(out)
            if outputs:
                yield pd.concat(outputs, ignore_index=True)

    return ordered.mapInPandas(fold_partition, schema)


class FoldProcessor(StatefulProcessor):
    """The streaming form of :func:`custom_fold`: the state is kept per key.

    ``state_schema`` describes the state as a struct; ``step`` receives and
    returns it as a tuple.  Within a micro-batch, a key's rows are sorted by
    ``order`` before folding.
    """

    def __init__(self, step: Step, init: Callable[[], tuple], order: Sequence[str], state_schema: T.StructType):
        self.step = step
        self.init_state = init
        self.order = list(order)
        self.state_schema = state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("fold", self.state_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="mergesort", ignore_index=True)
        state = tuple(self.state.get()) if self.state.exists() else self.init_state()
        state, out = self.step(state, pdf)
        self.state.update(tuple(state))
        if out is not None and len(out):
            yield out

    def close(self) -> None:
        pass


def custom_fold_stream(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Step,
    init: Callable[[], tuple],
    state_schema: T.StructType,
    schema: T.StructType,
) -> DataFrame:
    """Apply a fold to a stream, keeping each key's state in the state store (RocksDB)."""
    return df.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=FoldProcessor(step, init, order, state_schema),
        outputStructType=schema,
        outputMode="Append",
        timeMode="None",
    )
