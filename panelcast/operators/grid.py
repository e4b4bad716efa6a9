"""Future date grids: the days a forecast is made for, per series.

Dates start the day after a series' last observation. Daily steps add days,
weekly steps land on Sundays and monthly steps on month ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQUENCIES = ("D", "W", "M")


def step_date(start, step, freq: str) -> Column:
    """The ``step``-th date (from 1) of frequency ``freq`` on or after ``start``."""
    start = F.col(start) if isinstance(start, str) else start
    step = F.col(step) if isinstance(step, str) else step
    if freq == "D":
        return F.date_add(start, step - 1)
    if freq == "W":
        first_sunday = F.next_day(F.date_sub(start, 1), "SUN")
        return F.date_add(first_sunday, (step - 1) * 7)
    if freq == "M":
        return F.last_day(F.add_months(start, step - 1))
    raise ValueError(f"unknown frequency {freq!r}; expected one of {FREQUENCIES}")


def future_grid(last_days: DataFrame, horizon: int, freqs=("D",), keys=(), last_col="last_ds") -> DataFrame:
    """``(*keys, [freq,] step, ds)`` for ``horizon`` steps after each row's ``last_col``."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    steps = last_days.select(*keys, F.date_add(last_col, 1).alias("_start"),
                             F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    parts = []
    for freq in freqs:
        parts.append(steps.select(*keys, F.lit(freq).alias("freq"), "step",
                                  step_date("_start", "step", freq).alias("ds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if len(freqs) > 1 else out.drop("freq")
