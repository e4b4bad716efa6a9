"""Window features of a daily panel: lags, rolling, expanding and moving averages.

Windows count rows of a series in ``ds`` order, not calendar days, so a
skipped day does not shift a lag. Every feature here is defined on the same
window specification, which Spark plans as one exchange on the series keys,
one sort and adjacent window operators, all inside the JVM.

Rolling statistics are null unless the frame holds ``n`` rows with values,
the way a pandas rolling window with a full ``min_periods`` behaves.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import SERIES_KEYS
from panelcast.functions.dates import CALENDAR_COLUMNS, calendar_columns

ROLLING_STATS = ("mean", "std", "min", "max")


def series_window(keys=SERIES_KEYS, order=("ds",)):
    return Window.partitionBy(*keys).orderBy(*order)


def _frame(keys, order, n):
    return series_window(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def _running(keys, order):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_columns(col="y", lags=(1, 7, 30), prefix="sales_lag_", keys=SERIES_KEYS, order=("ds",)):
    """``{prefix}{k}``: the value ``k`` rows earlier in the series."""
    w = series_window(keys, order)
    return {f"{prefix}{k}": F.lag(col, k).over(w) for k in lags}


def full_window(col: str, n: int, agg: Column, keys=SERIES_KEYS, order=("ds",)) -> Column:
    """``agg`` over this row and the ``n - 1`` before it, null unless all ``n`` values exist."""
    w = _frame(keys, order, n)
    return F.when(F.count(col).over(w) == n, agg.over(w))


def with_rolling(df: DataFrame, col="y", windows=(7, 14, 30), stats=ROLLING_STATS, name="{col}_rolling_{stat}_{n}",
                 keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """Add the rolling mean, sample deviation, min and max over full windows, current row included.

    Every row gets the values of the rows before it once, as lags, and each window goes on from the next shorter one. A
    frame of its own for each window would read all its rows again for every row.
    """
    halves = [[stat for stat in stats if stat in half] for half in (("mean", "std"), ("min", "max"))]
    if all(halves):
        # Spark compiles a step of this size well, and one for all four statistics badly.
        out = df
        for half in halves:
            out = with_rolling(out, col, windows, half, name, keys, order)
        return out.select(*df.columns, *[name.format(col=col, stat=stat, n=n) for n in windows for stat in stats])
    w, newest, longest = series_window(keys, order), F.col(col), max(windows)
    out = df.withColumns({f"_back_{k}": F.lag(col, k).over(w) for k in range(1, longest)})
    before, found, done = {}, {}, 0
    for n in sorted(set(windows)):
        rows = [F.col(f"_back_{k}") if k else newest for k in range(done, n)]
        # Differences from the newest value keep the deviation exact, and 0 where all values are equal.
        sums = {"total": rows, "apart": [v - newest for v in rows], "squares": [(v - newest) * (v - newest) for v in rows]}
        parts = {part: reduce(Column.__add__, [*before.get(part, []), *terms]) for part, terms in sums.items()}
        for part, pick in (("low", F.least), ("high", F.greatest)):
            parts[part] = pick(*before.get(part, []), *rows) if n > 1 else newest
        if "mean" in stats:
            # The oldest value comes first, as in a frame, so that means round alike.
            parts["total"] = reduce(Column.__add__, [F.col(f"_back_{k}") if k else newest for k in range(n - 1, -1, -1)])
        out = out.withColumns({f"_{part}_{n}": value for part, value in parts.items()})
        before, done = {part: [F.col(f"_{part}_{n}")] for part in parts}, n
        total, apart, squares, low, high = (before[part][0] for part in parts)
        deviation = F.sqrt((squares - apart * apart / n) / (n - 1)) if n > 1 else F.lit(None).cast("double")
        values = {"mean": total / n, "std": deviation, "min": low, "max": high}
        found |= {(n, stat): F.when(total.isNotNull(), values[stat]) for stat in stats}
    return out.select(*df.columns, *[found[n, stat].alias(name.format(col=col, stat=stat, n=n)) for n in windows for stat in stats])


def expanding_columns(col="y", keys=SERIES_KEYS, order=("ds",)):
    """Running mean and sample deviation of the non-null values from the series start."""
    w = _running(keys, order)
    return {f"{col}_expanding_mean": F.avg(col).over(w), f"{col}_expanding_std": F.stddev_samp(col).over(w)}


def sma_column(col="y", n=7, keys=SERIES_KEYS, order=("ds",)) -> Column:
    """Trailing simple moving average over a full window of ``n`` rows."""
    return full_window(col, n, F.avg(col), keys, order)


def wma_column(col="y", weights=(0.2, 0.3, 0.5), keys=SERIES_KEYS, order=("ds",)) -> Column:
    """Weighted moving average; the first weight goes to the oldest row; weights are not normalized.

    A null anywhere in the frame, or a short frame, gives null.
    """
    w = series_window(keys, order)
    n = len(weights)
    terms = [F.lit(float(wt)) * (F.col(col) if i == n - 1 else F.lag(col, n - 1 - i).over(w))
             for i, wt in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


EMA_CARRY_BLOCKS = 3


def ema_block_rows(b: float, precision: float = 1e-18) -> int:
    """Block length so that weights beyond the carried blocks fall below ``precision``.

    Rows outside the carry are at least ``3 * L + 1`` rows back. Inside a
    block the scale factor ``b^-offset`` stays below ``1/precision^(1/3)``.
    """
    rows = math.log(precision) / math.log(b)
    return max(16, int(math.ceil(rows / EMA_CARRY_BLOCKS)))


def with_ema(df: DataFrame, col="y", span: float = 7.0, out="ema", keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """Add the adjusted exponential moving average ``sum(b^a * y) / sum(b^a)`` of ``col`` as ``out``.

    ``b = 1 - 2/(span+1)`` and ``a`` counts rows back over earlier non-null
    rows, so null rows still age older values and a null row carries the
    average of the last row with a value. Null before the first value.

    The weighted sums are computed in blocks of ``L`` rows
    (:func:`ema_block_rows`): a running sum of ``b^-offset * y`` inside each
    block, plus the totals of the previous ``EMA_CARRY_BLOCKS`` blocks. On a row with a value its own weight is 1
    and everything older than the carry weighs below double precision, so
    the result is exact while every step stays a JVM window or aggregate on
    the series partitioning, linear in the series length. A span of 1 or
    less weights only the newest value, which is a forward fill.
    """
    b = 1.0 - 2.0 / (span + 1.0)
    if b <= 0.0:
        return df.withColumn(out, F.last(col, ignorenulls=True).over(_running(keys, order)))
    L = ema_block_rows(b)
    keys = list(keys)
    has = F.col(col).isNotNull()
    staged = (
        df.withColumn("_pos", F.row_number().over(series_window(keys, order)) - 1)
        .withColumn("_blk", F.floor(F.col("_pos") / L).cast("long"))
        .withColumn("_off", (F.col("_pos") % L).cast("int"))
    )
    inv = F.pow(F.lit(b), -F.col("_off"))
    staged = staged.withColumn("_a", F.when(has, inv * F.col(col)).otherwise(0.0)).withColumn(
        "_c", F.when(has, inv).otherwise(0.0))
    in_block = Window.partitionBy(*keys, "_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_p", F.sum("_a").over(in_block)).withColumn("_q", F.sum("_c").over(in_block))
    # The totals of the latest finished blocks, newest first: each is found at a block's last row.
    earlier = Window.partitionBy(*keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    ends, tail = F.col("_off") == L - 1, b ** (L - 1)
    num, den = F.col("_p"), F.col("_q")
    last_p, last_q, helpers = "_p", "_q", []
    for j in range(EMA_CARRY_BLOCKS):
        for total in (last_p, last_q):
            staged = staged.withColumn(f"{total}_", F.last(F.when(ends, F.col(total)), ignorenulls=True).over(earlier))
        last_p, last_q = f"{last_p}_", f"{last_q}_"
        helpers += [last_p, last_q]
        weight = F.lit(b * tail * b ** (j * L))
        num = num + weight * F.coalesce(last_p, F.lit(0.0))
        den = den + weight * F.coalesce(last_q, F.lit(0.0))
    staged = staged.withColumn("_ema_at", F.when(has, num / den))
    filled = F.last("_ema_at", ignorenulls=True).over(_running(keys, ["_pos"]))
    return staged.withColumn(out, filled).drop("_pos", "_blk", "_off", "_a", "_c", "_p", "_q", "_ema_at", *helpers)


def with_calendar(df: DataFrame, ds="ds", names=CALENDAR_COLUMNS) -> DataFrame:
    """Add calendar features of ``ds`` (Monday = 0, ISO weeks)."""
    return df.withColumns(calendar_columns(ds, names))


def ml_feature_set(df: DataFrame, col="y", lags=(1, 7, 30), window=7, drop_incomplete=True,
                   keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """Calendar columns, ``sales_lag_k`` and the ``window``-row rolling mean and deviation.

    With ``drop_incomplete`` rows with any null, the target included, go, as
    a model needs complete rows. Features see the whole series before rows
    are dropped.
    """
    cols = dict(calendar_columns("ds"))
    cols.update(lag_columns(col, lags, "sales_lag_", keys, order))
    cols[f"rolling_mean_{window}"] = full_window(col, window, F.avg(col), keys, order)
    cols[f"rolling_std_{window}"] = full_window(col, window, F.stddev_samp(col), keys, order)
    out = df.withColumns(cols)
    return out.na.drop("any") if drop_incomplete else out


def ml_feature_names(lags=(1, 7, 30), window=7):
    return [*CALENDAR_COLUMNS, *[f"sales_lag_{k}" for k in lags], f"rolling_mean_{window}",
            f"rolling_std_{window}"]


def full_feature_set(df: DataFrame, col="y", lags=(1, 7, 14, 30), windows=(7, 14, 30),
                     keys=SERIES_KEYS, order=("ds",)) -> DataFrame:
    """Calendar, four lags, rolling mean/std/min/max for three windows and expanding mean/std; no row dropped."""
    cols = dict(calendar_columns("ds"))
    cols.update(lag_columns(col, lags, f"{col}_lag_", keys, order))
    running = expanding_columns(col, keys, order)
    out = with_rolling(df.withColumns(cols | running), col, windows, keys=keys, order=order)
    return out.select(*[c for c in out.columns if c not in running], *running)
