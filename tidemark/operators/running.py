"""Running aggregates per key in log order that stay balanced under skew.

A changelog needs, for every record, an aggregate over the earlier records of
its key: a running count, balance, latest time, previous value, and so on.  The
plain way is one window partitioned by key, which sends every record of a key
to one task; a key that holds a third of a log would then hold a third of the
job.

Here each key is cut into slices of log time.  A record's running value is the
sum of two parts, both computed in parallel:

1. a window over its ``(key, slice)`` group, which is bounded in size, and
2. the combined totals of the key's earlier (or later) slices, computed from a
   small table with one row per ``(key, slice)``.

Slices follow how records arrive: their limits are quantiles of log time, so busy
hours get more slices than quiet ones.  An instant that alone holds more than a
slice, such as a default time, is split further by the records' places in the log
(see :func:`time_slice`).  The quantiles are a scalar subquery, evaluated once
when the query runs.  Both parts read one hash partitioning of the input by
``(key, slice)``, which also removes repeated records; the per-slice totals
are joined back to their rows.  The number of partitions follows the number of
rows, so a task needs no more memory in a larger log.

Supported measures, each over rows strictly before (``before``), up to and
including (``through``) or strictly after (``after``) the current row:

* ``count`` (non-null values, or rows when no column is given), ``sum``,
  ``max``, ``min``: combinable totals;
* ``last``: the latest non-null value (wrap a value in a struct to keep a null
  payload, such as a delete, as a value);
* ``first``: the earliest non-null value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLICE = "_slice"
SKETCH = "_sketch"
# Rows that a task sorts, about.
ROWS_PER_TASK = 250_000
# Quantiles of log time that slices are built from, and the sketch's accuracy in finding them.
QUANTILES = 1_024
ACCURACY = 10_000


@dataclass(frozen=True)
class TimeSlices:
    """Adds the slice of each row as a column of the given name; ``rows`` is about how many rows there are in all."""

    add: Callable[[DataFrame, str], DataFrame]
    rows: int

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        return self.add(df, name)


# What assigns rows to slices.
Slices = Column | TimeSlices


@dataclass(frozen=True)
class Measure:
    """One running aggregate: output name, kind, input (a column name or expression) and frame."""

    name: str
    kind: str
    column: str | Column | None = None
    frame: str = "through"

    def input(self) -> Column | None:
        if self.column is None:
            return None
        return F.col(self.column) if isinstance(self.column, str) else self.column

    def __post_init__(self):
        if self.kind not in ("count", "sum", "max", "min", "last", "first"):
            raise ValueError(f"unknown measure kind {self.kind!r}")
        if self.frame not in ("before", "through", "after"):
            raise ValueError(f"unknown frame {self.frame!r}")
        if self.kind in ("last",) and self.frame == "after":
            raise ValueError("'last' looks backwards; use 'first' with frame 'after'")
        if self.kind in ("first",) and self.frame != "after":
            raise ValueError("'first' looks forwards; use frame 'after'")
        if self.kind != "count" and self.column is None:
            raise ValueError(f"measure {self.name!r} needs a column")


def time_slice(
    df: DataFrame,
    ts: str = "ts",
    rows_per_slice: int = 1_000_000,
    rows_per_record: float = 1.0,
    places: Sequence[str] = ("partition", "offset"),
) -> TimeSlices:
    """Slices whose id grows along (``ts``, ``places``) and that hold about ``rows_per_slice`` rows.

    Pass the raw log as ``df`` (its rows are counted at once, and only its ``ts`` column
    is read later) and the number of rows the sliced input holds per log record.  ``places`` are the columns that
    order records of one instant; the last one numbers them.

    Quantiles of ``ts`` are joined to slices if they hold few rows each, and cut
    into even spans of time if they hold many.  An instant that fills a slice by
    itself is cut into blocks of its last place.  A slice then holds at most about
    three times ``rows_per_slice`` rows, as long as that is at least a
    thousandth of the log; in larger logs this also takes roughly even arrival
    within each thousandth.
    """
    per_quantile = F.greatest(F.count(F.lit(1)), F.lit(1)) * F.lit(rows_per_record / QUANTILES)
    sketch = df.agg(
        F.struct(
            F.percentile_approx(F.unix_micros(ts), [i / QUANTILES for i in range(QUANTILES + 1)], ACCURACY).alias("limits"),
            F.greatest(F.floor(F.lit(rows_per_slice) / per_quantile), F.lit(1)).cast("int").alias("joined"),
            F.greatest(F.ceil(per_quantile / F.lit(rows_per_slice)), F.lit(1)).alias("parts"),
        )
    ).scalar()
    time = F.unix_micros(F.col(ts))
    *others, number = map(F.col, places)
    block = F.floor(number / F.lit(max(1, int(rows_per_slice / rows_per_record))))
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(QUANTILES.bit_length() - 1))])

    def place(s: Column) -> Column:
        # Binary search for the last limit at or before the record.
        further = lambda i, half: F.when(F.get(s["limits"], i + half) <= time, i + half).otherwise(i)
        return F.struct(F.aggregate(halves, F.lit(0), further).alias("at"), s.alias("sketch"))

    def slice_id(found: Column) -> Column:
        at, s = found["at"], found["sketch"]
        begin, end = F.get(s["limits"], at), F.get(s["limits"], at + 1)
        crowded = F.coalesce(F.get(s["limits"], at - s["joined"]) == time, F.lit(False))
        return F.struct(
            F.floor(at / s["joined"]).alias("slice"),
            # Later records of the same slice come after a crowded instant.
            F.when(~crowded, F.floor((time - begin) / (end - begin + 1) * s["parts"])).alias("part"),
            F.when(crowded, F.struct(*others, block.alias("block"))).alias("block"),
        )

    def add(rows: DataFrame, name: str) -> DataFrame:
        found = F.get(F.transform(F.transform(F.array(SKETCH), place), slice_id), F.lit(0))
        # A log that fits in one slice needs no search.
        return rows.withColumn(SKETCH, sketch).withColumn(name, F.when(sketch["joined"] < QUANTILES, found)).drop(SKETCH)

    return TimeSlices(add, round(df.count() * rows_per_record))


def _ordered(window: WindowSpec | type[Window], order: Sequence[str], frame: str) -> WindowSpec:
    """``window`` in ``order``, or in reverse for the frame ``after``.

    Spark would compute a frame that ends with the last row anew for every row.
    """
    return window.orderBy(*[F.desc(c) if frame == "after" else F.asc(c) for c in order])


def _local(m: Measure, window: WindowSpec, order: Sequence[str]) -> Column:
    last = Window.currentRow if m.frame == "through" else -1
    w = _ordered(window, order, m.frame).rowsBetween(Window.unboundedPreceding, last)
    c = m.input()
    if m.kind == "count":
        return (F.count(c) if c is not None else F.count(F.lit(1))).over(w)
    if m.kind == "sum":
        return F.sum(c).over(w)
    if m.kind == "max":
        return F.max(c).over(w)
    if m.kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)  # the nearest one, in either direction


def _total(m: Measure, order: Column) -> Column:
    c = m.input()
    if m.kind == "count":
        return F.count(c) if c is not None else F.count(F.lit(1))
    if m.kind == "sum":
        return F.sum(c)
    if m.kind == "max":
        return F.max(c)
    if m.kind == "min":
        return F.min(c)
    if m.kind == "last":
        return F.max_by(c, F.when(c.isNotNull(), order))
    return F.min_by(c, F.when(c.isNotNull(), order))


def _across(m: Measure, total: str, window: WindowSpec | type[Window], order: Sequence[str]) -> Column:
    w = _ordered(window, order, m.frame).rowsBetween(Window.unboundedPreceding, -1)
    t = F.col(total)
    if m.kind in ("count", "sum"):
        return F.sum(t).over(w)
    if m.kind == "max":
        return F.max(t).over(w)
    if m.kind == "min":
        return F.min(t).over(w)
    return F.last(t, ignorenulls=True).over(w)


def _combine(m: Measure, local: Column, other: Column) -> Column:
    if m.kind == "count":
        return (local + F.coalesce(other, F.lit(0))).cast("bigint")
    if m.kind == "sum":
        return F.when(local.isNull() & other.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(other, F.lit(0))
        )
    if m.kind == "max":
        return F.greatest(local, other)
    if m.kind == "min":
        return F.least(local, other)
    return F.coalesce(local, other)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Sequence[Measure],
    slices: Slices,
    distinct_on: Sequence[str] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add running measures per ``keys`` in ``order`` to every row of ``df``.

    ``order`` must be unique within a key, and ``slices`` must not decrease
    along ``order`` (derive it from the first order columns, see
    :func:`time_slice`).  With ``distinct_on``, rows equal in ``keys``, slice
    and those columns are collapsed to one first; exact copies always share a
    slice, so this costs no extra shuffle.  Pass ``keys=[]`` for one running
    aggregate over the whole input.

    Key columns must not be null.  Select only the columns needed before
    calling, since every input column travels through the shuffle, and give
    derived measure inputs as expressions (a ``Measure`` column may be any
    ``Column``) rather than as precomputed columns: the detail rows and the
    slice totals then read the same shuffled data, and Spark runs that
    shuffle once.  ``rows`` is about how many rows ``df`` has, unless ``slices``
    knows it.
    """
    keys = list(keys)
    part = [*keys, SLICE]
    # A struct is never null, which keeps the optimizer from adding a not-null
    # filter to one join side only; that would stop the shuffle being shared.
    sliced = df.withColumn(SLICE, slices) if isinstance(slices, Column) else slices(df, SLICE)
    rows = rows or (slices.rows if isinstance(slices, TimeSlices) else 0)
    # Spark merges partitions by their compressed size, which says little about what sorting them takes.
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = [max(least, -(-rows // ROWS_PER_TASK))] if rows > ROWS_PER_TASK else []
    base = sliced.withColumn(SLICE, F.struct(SLICE)).repartition(*number, *[F.col(c) for c in part])
    if distinct_on:
        base = base.dropDuplicates([*part, *distinct_on])
    within = Window.partitionBy(*part)
    locals_ = {f"_loc_{m.name}": _local(m, within, order) for m in measures}
    detail = base.withColumns(locals_)

    # The totals also keep each slice's greatest row, used only to break ties
    # when ordering slices.  It makes the totals read every column the detail
    # rows read, so both branches share one shuffle of ``base`` instead of two.
    order_struct = F.struct(*[F.col(c) for c in order])
    totals = base.groupBy(*part).agg(
        F.max(F.struct(*[F.col(c) for c in base.columns if c not in part])).alias("_slice_greatest_row"),
        *[_total(m, order_struct).alias(f"_tot_{m.name}") for m in measures],
    )
    of_key, in_order = Window.partitionBy(*keys) if keys else Window, [SLICE, "_slice_greatest_row"]
    across = totals.select(
        *part, *[_across(m, f"_tot_{m.name}", of_key, in_order).alias(f"_acr_{m.name}") for m in measures]
    )
    # Every row's (key, slice) has a totals row, so an inner join keeps every
    # row; it also gives both sides the same inferred not-null filters, which
    # lets them share the shuffle of ``base``.
    joined = detail.join(across, on=part, how="inner")
    result = joined.withColumns(
        {m.name: _combine(m, F.col(f"_loc_{m.name}"), F.col(f"_acr_{m.name}")) for m in measures}
    )
    return result.drop(SLICE, *locals_.keys(), *[f"_acr_{m.name}" for m in measures])
