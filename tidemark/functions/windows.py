"""Row-based window helpers over per-series order.

Every lag, window and horizon counts rows, so frames are ``rowsBetween``.
A rolling value is defined only when all ``n`` rows of its frame exist and
are non-null. Spark aggregates partial frames at the start of a series, so
each rolling value carries a guard. Spark recomputes a sliding frame for
every row, so the guards avoid a second sliding count where the null
pattern is known, and long extremes use a block decomposition that costs
O(1) per row instead of O(n).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.columns import col


def series_window(key: str | list[str] = "ticker", order: str = "date") -> WindowSpec:
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys).orderBy(order)


def row_index(w: WindowSpec) -> Column:
    """1-based position of the row in its series."""
    return F.row_number().over(w)


def rolling(agg: Callable[[Column], Column], x: str | Column, n: int,
            w: WindowSpec, first_valid_row: int | None = None) -> Column:
    """``agg`` over the current row and the n-1 rows before it, null unless
    all n of them hold a value.

    When ``x`` is known to be non-null from row ``first_valid_row`` (1-based)
    on, the guard is the row position; otherwise it is a sliding count.
    """
    frame = w.rowsBetween(1 - n, 0)
    c = col(x)
    if first_valid_row is not None:
        guard = row_index(w) >= n + first_valid_row - 1
    else:
        guard = F.count(c).over(frame) == n
    return F.when(guard, agg(c).over(frame))


def rolling_count_guard(x: str | Column, n: int, w: WindowSpec) -> Column:
    """True when the n-row frame ending here holds n non-null values,
    from a running count and a lag: O(1) per row."""
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    cnt = F.sum(F.when(col(x).isNotNull(), 1).otherwise(0)).over(running)
    before = F.lag(cnt, n).over(w)
    return (row_index(w) >= n) & ((cnt - F.coalesce(before, F.lit(0))) == n)


def with_rolling_extreme(df: DataFrame, x: str, n: int, out: str, kind: str = "max",
                         key: str = "ticker", order: str = "date") -> DataFrame:
    """Add ``out``: the max (or min) of non-null ``x`` over the current row
    and the n-1 before it, null for the first n-1 rows of a series.

    Rows are cut into aligned blocks of n. A frame ending at row i covers
    the tail of the previous block from i-n+1 and the head of the current
    block up to i, so it is the extreme of a running prefix extreme and a
    running suffix extreme (taken n-1 rows back); both are O(1) per row.
    """
    fn = F.greatest if kind == "max" else F.least
    agg = F.max if kind == "max" else F.min
    w = series_window(key, order)
    i, b, pre, suf = (f"__{out}_{s}" for s in ("i", "b", "pre", "suf"))
    df = df.withColumn(i, row_index(w) - 1).withColumn(b, F.floor(F.col(i) / n))
    head = Window.partitionBy(key, b).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    tail = Window.partitionBy(key, b).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    df = df.withColumn(pre, agg(col(x)).over(head)).withColumn(suf, agg(col(x)).over(tail))
    value = F.when((F.col(i) + 1) % n == 0, F.col(pre)).otherwise(
        fn(F.lag(suf, n - 1).over(w), F.col(pre)))
    return df.withColumn(out, F.when(F.col(i) >= n - 1, value)).drop(i, b, pre, suf)


def ema_block_size(*spans: float) -> int:
    """Rows per rescaling block, shared by all ``spans``: for the slowest
    span, blocks older than the previous one weigh below e^-40; for the
    fastest, ``beta^-block`` stays far from overflow."""
    betas = [1.0 - 2.0 / (s + 1.0) for s in spans]
    block = max(16, max(math.ceil(40.0 / -math.log(b)) for b in betas))
    if max(block * -math.log(b) for b in betas) > 600:
        raise ValueError("spans too far apart to share one block size")
    return block


def with_emas(df: DataFrame, specs: list[tuple[str, float, str]],
              key: str = "ticker", order: str = "date") -> DataFrame:
    """Add, for each (x, span, out), the adjusted exponential moving
    average of ``x``,

        ema[t] = sum_i beta^i x[t-i] / sum_i beta^i,  beta = 1 - 2/(span+1),

    over the whole series from its first row. Inputs must be non-null.

    The closed form ``beta^t * sum x[k] beta^-k`` overflows on long series,
    so the exponent restarts every block of B rows. Within a block a
    running sum gives the local part L; the previous block's last L carries
    the history, and anything older weighs below e^-40. All EMAs of one
    call share the blocks, so they need one block-ordered and one
    series-ordered window pass. The blocks partition by (key, block),
    which a shuffle by key already satisfies: no extra exchange.
    """
    block = ema_block_size(*[s for _, s, _ in specs])
    w = series_window(key, order)
    n, j, g = "__ema_n", "__ema_j", "__ema_g"
    df = (df.withColumn(n, row_index(w))
            .withColumn(j, (F.col(n) - 1) % block)
            .withColumn(g, F.floor((F.col(n) - 1) / block)))
    wb = Window.partitionBy(key, g).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    locals_ = {}
    for x, span, out in specs:
        beta = 1.0 - 2.0 / (span + 1.0)
        locals_[f"__{out}_l"] = (F.pow(F.lit(beta), F.col(j))
                                 * F.sum(col(x) * F.pow(F.lit(beta), -F.col(j))).over(wb))
    df = df.withColumns(locals_)
    carries = {f"__{out}_c": F.coalesce(
        F.last(F.when(F.col(j) == block - 1, F.col(f"__{out}_l")), ignorenulls=True).over(before),
        F.lit(0.0)) for _, _, out in specs}
    df = df.withColumns(carries)
    values = {}
    for _, span, out in specs:
        beta = 1.0 - 2.0 / (span + 1.0)
        values[out] = ((F.col(f"__{out}_l") + F.pow(F.lit(beta), F.col(j) + 1) * F.col(f"__{out}_c"))
                       * (1.0 - beta) / (1.0 - F.pow(F.lit(beta), F.col(n))))
    df = df.withColumns(values)
    return df.drop(n, j, g, *locals_, *carries)


def with_ema(df: DataFrame, x: str, span: float, out: str,
             key: str = "ticker", order: str = "date") -> DataFrame:
    """Single-series form of :func:`with_emas`."""
    return with_emas(df, [(x, span, out)], key, order)
