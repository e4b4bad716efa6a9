"""Tables with any columns: checking the ones that a job names, choosing features, and reading a table as series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.dates import strict_date
from panelcast.functions.numeric import nan_to_null
from panelcast.operators.fill import fill_target


def require_columns(table: DataFrame, *names: str) -> None:
    """Raise a ``KeyError`` that names every column the table lacks."""
    missing = [name for name in names if name not in table.columns]
    if missing:
        raise KeyError(f"the table has no column {', '.join(map(repr, missing))}; it has {', '.join(table.columns)}")


def choose_features(table: DataFrame, target: str, date: str, exclude=()) -> list[str]:
    """The numeric and boolean columns in table order, without the target, the date and ``exclude``, such as keys."""
    require_columns(table, target, date, *exclude)
    return [field.name for field in table.schema if isinstance(field.dataType, (T.NumericType, T.BooleanType))
            and field.name not in (target, date, *exclude)]


def as_series(table: DataFrame, date: str = "Date", value: str = "Sales", keys=(), fill: str | None = "ffill") -> DataFrame:
    """The table as a panel: ``ds`` from the date column, ``y`` from the value column, other columns kept.

    Dates may be text (``yyyy-M-d``); rows without a real date go. NaN is missing. ``fill`` names a method of
    :func:`~panelcast.operators.fill.fill_target`, or None to leave gaps. A column that is not there raises a ``KeyError``.
    """
    require_columns(table, date, value, *keys)
    text = isinstance(table.schema[date].dataType, T.StringType)
    others = [F.col(f"`{name}`") for name in table.columns if name not in (date, value)]
    panel = table.select((strict_date(date) if text else F.col(date).cast("date")).alias("ds"),
                         nan_to_null(F.col(value).cast("double")).alias("y"), *others).where("ds IS NOT NULL")
    return fill_target(panel, fill, keys=keys) if fill else panel
