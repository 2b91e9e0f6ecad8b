"""Window primitives over ordered series, all as native Spark expressions.

``w`` below is ``Window.partitionBy(*by).orderBy(ts)``.  Windows count rows,
not calendar time, so weekends and gaps are skipped.  A rolling value over
``n`` rows is defined only when all ``n`` rows exist and are non-NULL.
Division is always ``try_divide``: ANSI mode raises on ``x / 0``, and a zero
denominator must give NULL.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(by: Sequence[str], ts: str = "ts") -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*by).orderBy(ts)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    """All rows up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, 0)


def div(a: str | Column, b: str | Column) -> Column:
    """``a / b``, NULL when either side is NULL or ``b`` is 0."""
    return F.try_divide(col(a), col(b))


def shift(x: str | Column, n: int, w: WindowSpec) -> Column:
    """Value ``n`` rows earlier (``n > 0``) or later (``n < 0``)."""
    return F.lag(col(x), n).over(w) if n >= 0 else F.lead(col(x), -n).over(w)


def diff(x: str | Column, w: WindowSpec) -> Column:
    """``x[t] - x[t-1]``; NULL on the first row or a NULL side."""
    return col(x) - F.lag(col(x)).over(w)


def pct_change(x: str | Column, w: WindowSpec, n: int = 1) -> Column:
    """``x[t] / x[t-n] - 1`` with no forward fill; NULL on a NULL or zero base."""
    return div(col(x), F.lag(col(x), n).over(w)) - F.lit(1.0)


def rolling(agg: Callable[[Column], Column], x: str | Column, n: int, w: WindowSpec) -> Column:
    """``agg`` over the trailing ``n`` rows, NULL unless all are present and non-NULL."""
    frame = trailing(w, n)
    return F.when(F.count(col(x)).over(frame) == n, agg(col(x)).over(frame))


def rolling_sum(x: str | Column, n: int, w: WindowSpec) -> Column:
    return rolling(F.sum, x, n, w)


def rolling_mean(x: str | Column, n: int, w: WindowSpec) -> Column:
    return rolling(F.avg, x, n, w)


def rolling_std(x: str | Column, n: int, w: WindowSpec) -> Column:
    """Sample standard deviation (divisor ``n - 1``) of the trailing ``n`` rows."""
    return rolling(F.stddev_samp, x, n, w)


class BlockSums:
    """Trailing sums, means and deviations of one column, put together from blocks of rows.

    Spark goes through a sliding frame again for every row.  Here a row adds up
    only the ``block`` rows that end with it, and windows of several blocks add
    up such sums, so 50 rows take 4 + 9 additions.  Nothing is ever subtracted
    from a running sum, so no digits are lost.  As with ``rolling``, a value is
    defined only when all rows exist and are non-NULL.

    Give a DataFrame the columns of ``rows(w)``, ``blocks()`` and
    ``earlier_blocks(w)``, each in a step of its own; then ``sum``, ``mean`` and
    ``std`` are plain expressions.  ``windows`` are multiples of ``block``, and
    those in ``spreads`` can also tell their deviation.
    """

    def __init__(self, x: str, block: int, windows: Sequence[int], spreads: Sequence[int] = ()) -> None:
        if any(n % block for n in (*windows, *spreads)):
            raise ValueError(f"windows must be multiples of {block} rows")
        self.x, self.block = x, block
        self.counts = {"sum": max(*windows, *spreads, block) // block, "squares": max(spreads, default=0) // block}

    def _at(self, part: str, back: int) -> Column:
        return F.col(f"_{self.x}_{part}_{back}")

    def rows(self, w: WindowSpec) -> dict[str, Column]:
        """The values of a block's rows, the current one first."""
        x = F.col(self.x).cast("double")
        return {f"_{self.x}_row_{i}": F.lag(x, i).over(w) if i else x for i in range(self.block)}

    def blocks(self) -> dict[str, Column]:
        """The sum of each block and, if asked for, its squared deviations."""
        rows = [self._at("row", i) for i in range(self.block)]
        out = {f"_{self.x}_sum_0": _total(rows)}
        if self.counts["squares"]:
            out[f"_{self.x}_squares_0"] = _squares(rows)
        return out

    def earlier_blocks(self, w: WindowSpec) -> dict[str, Column]:
        """The figures of the blocks before the current one."""
        return {f"_{self.x}_{part}_{i}": F.lag(self._at(part, 0), i * self.block).over(w)
                for part, count in self.counts.items() for i in range(1, count)}

    def sum(self, n: int) -> Column:
        return _total([self._at("sum", i) for i in range(n // self.block)])

    def mean(self, n: int) -> Column:
        return self.sum(n) / F.lit(float(n))

    def std(self, n: int) -> Column:
        """Sample standard deviation (divisor ``n - 1``)."""
        count = range(n // self.block)
        between = _squares([self._at("sum", i) for i in count]) / F.lit(float(self.block))
        return F.sqrt(div(_total([self._at("squares", i) for i in count]) + between, F.lit(n - 1.0)))


def _total(values: Sequence[Column]) -> Column:
    """The sum, oldest value first."""
    return functools.reduce(operator.add, reversed(values))


def _squares(values: Sequence[Column]) -> Column:
    """Squared deviations from the mean, measured from the first value.

    That value is one of them, so the squares are never much larger than the
    result, which is exactly 0 for equal values.
    """
    if len(values) == 1:
        return values[0] - values[0]
    apart = [v - values[0] for v in values[1:]]
    total = _total(apart)
    return _total([d * d for d in apart]) - total * total / F.lit(float(len(values)))


def cumulative_product(x: str | Column, w: WindowSpec) -> Column:
    """Running product of the non-NULL values so far; NULL where ``x`` is NULL.

    ``product`` multiplies in row order, so signs and zeros are kept exactly
    (``exp(sum(log))`` would lose both).
    """
    return F.when(col(x).isNotNull(), F.product(col(x)).over(running(w)))


def above(a: str | Column, b: str | Column, rel: float = 1e-12) -> Column:
    """1 when ``a`` exceeds ``b`` by more than ``rel * |b|``, else 0 (also for NULL).

    The relative margin absorbs the last-bit differences between means of equal
    values computed in different orders.
    """
    return F.when(col(a) - col(b) > F.lit(rel) * F.abs(col(b)), 1).otherwise(0)


# --- exponentially weighted mean -------------------------------------------

_DECAY_FLOOR = 1e-17      # weights below this share of the newest one are dropped
_SCALE_CEILING = 1e300    # largest inverse weight a block may build up


def ewm_decay(span: float) -> float:
    """Weight ratio between neighbouring rows for a span: ``1 - 2 / (span + 1)``."""
    if span < 1:
        raise ValueError("span must be at least 1")
    return 1.0 - 2.0 / (span + 1.0)


def ewm_block_rows(decays: Sequence[float]) -> int:
    """Rows per block so that one block back carries all history that matters.

    A block of ``B`` rows ages the oldest carried weight by ``b**B``, which must
    fall below ``1e-17`` for the slowest decay while ``b**-B`` stays finite for
    the fastest one.
    """
    slow = max(decays)
    fast = min(decays)
    rows = max(1, math.ceil(math.log(_DECAY_FLOOR) / math.log(slow)))
    if -rows * math.log(fast) > math.log(_SCALE_CEILING):
        raise ValueError("spans too far apart for one block size")
    return rows


def add_positions(df: DataFrame, by: Sequence[str], ts: str = "ts", out: str = "_pos") -> DataFrame:
    """0-based row number of each row within its series."""
    return df.withColumn(out, F.row_number().over(series_window(by, ts)) - 1)


def add_ewm_blocks(df: DataFrame, rows: int, pos: str = "_pos",
                   blk: str = "_ewm_blk", j: str = "_ewm_j") -> DataFrame:
    """Block number and position in block for blocks of ``rows`` rows.

    Computing these once and passing them to several ``add_ewm`` calls lets
    the calls share one sort by (series, block, time).
    """
    return df.withColumns({blk: F.floor(F.col(pos) / rows), j: F.col(pos) % rows})


def add_ewm(df: DataFrame, specs: Sequence[tuple[str, float, str]], by: Sequence[str],
            ts: str = "ts", pos: str = "_pos",
            blocks: tuple[str, str, int] | None = None) -> DataFrame:
    """Add adjusted exponentially weighted means over each series' whole history.

    ``specs`` holds ``(input column, span, output column)``.  On row ``t`` the
    value is ``sum(b**i * x[t-i]) / sum(b**i)`` over earlier rows with a value;
    a NULL row still ages the weights and repeats the previous value; rows
    before the first value are NULL.  ``pos`` must hold 0-based row numbers.

    Spark has no recursive window, and ``b**t * sum(x * b**-t)`` overflows on
    long series, so rows are cut into blocks of ``B`` rows (positions ``j``):

    - ``local = b**j * running_sum(x * b**-j)`` inside (series, block);
    - ``total = local + b**(j+1) * carry`` with ``carry`` the previous block's
      last ``local``, since older blocks weigh less than ``1e-17``;
    - the same for the 0/1 presence of ``x``; the mean is their ratio.

    Everything is linear and runs on the series partitioning: the block
    windows are clustered by a superset of the series key, so no new shuffle.
    ``blocks`` names existing (block, position-in-block) columns and their
    block size, as made by ``add_ewm_blocks``; they are kept.
    """
    specs = [(x, float(s), o) for x, s, o in specs]
    trivial = [(x, o) for x, s, o in specs if ewm_decay(s) == 0.0]
    real = [(x, s, o) for x, s, o in specs if ewm_decay(s) > 0.0]
    for x, o in trivial:
        df = df.withColumn(o, F.last(col(x), ignorenulls=True).over(running(series_window(by, ts))))
    if not real:
        return df
    if blocks is not None:
        blk, j, rows = blocks
        own_blocks = []
    else:
        try:
            rows = ewm_block_rows([ewm_decay(s) for _, s, _ in real])
        except ValueError:
            for spec in real:
                df = add_ewm(df, [spec], by, ts, pos)
            return df
        blk, j = "_ewm_blk", "_ewm_j"
        df = add_ewm_blocks(df, rows, pos, blk, j)
        own_blocks = [blk, j]
    in_block = Window.partitionBy(*by, blk).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    ordered = Window.partitionBy(*by).orderBy(blk, ts)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    last_of_block = F.col(j) == rows - 1

    local: dict[str, Column] = {}
    for i, (x, s, _) in enumerate(real):
        b = ewm_decay(s)
        up = F.pow(F.lit(b), -F.col(j))
        down = F.pow(F.lit(b), F.col(j))
        present = F.when(col(x).isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
        local[f"_ewm_n{i}"] = down * F.sum(F.coalesce(col(x), F.lit(0.0)) * up).over(in_block)
        local[f"_ewm_d{i}"] = down * F.sum(present * up).over(in_block)
    df = df.withColumns(local)

    carried: dict[str, Column] = {}
    for i, (x, s, _) in enumerate(real):
        b = ewm_decay(s)
        age = F.pow(F.lit(b), F.col(j) + 1)
        for part in ("n", "d"):
            name = f"_ewm_{part}{i}"
            carry = F.last(F.when(last_of_block, F.col(name)), ignorenulls=True).over(before)
            carried[name] = F.col(name) + age * F.coalesce(carry, F.lit(0.0))
    df = df.withColumns(carried)

    means: dict[str, Column] = {}
    for i, (x, _, out) in enumerate(real):
        ratio = F.when(col(x).isNotNull(), div(f"_ewm_n{i}", f"_ewm_d{i}"))
        means[out] = F.last(ratio, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumns(means)
    helpers = own_blocks + [f"_ewm_{p}{i}" for i in range(len(real)) for p in ("n", "d")]
    return df.drop(*helpers)
