"""Date scalars: strict ISO parsing, calendar parts and English names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date typed as year-month-day: four ASCII digits, then one or two for the
# month and for the day, nothing before or after.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Column names and meaning of the ten calendar features, in table order.
CALENDAR_COLUMNS = (
    "year", "month", "day", "day_of_week", "day_of_year",
    "week_of_year", "quarter", "is_weekend", "is_month_start", "is_month_end",
)
BASIC_CALENDAR_COLUMNS = ("year", "month", "day_of_week")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text) -> Column:
    """Parse ``yyyy-M-d`` text to a DATE; anything else, or an impossible day, gives null."""
    text = _col(text)
    return F.when(
        text.rlike(ISO_DATE_TEXT) & (F.substring(text, 1, 4) != "0000"),
        text.try_cast("date"),
    )


def calendar_columns(ds, names=CALENDAR_COLUMNS) -> dict[str, Column]:
    """Calendar features of a date column; Monday is weekday 0 and weeks are ISO 8601."""
    d = F.to_date(_col(ds))
    exprs = {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.weekday(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "quarter": F.quarter(d),
        "is_weekend": (F.weekday(d) >= 5).cast("int"),
        "is_month_start": (F.dayofmonth(d) == 1).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
    }
    return {name: exprs[name].cast("int") for name in names}


def weekday_name(ds) -> Column:
    """English weekday name, such as 'Monday'."""
    return F.date_format(_col(ds), "EEEE")


def month_short_name(ds) -> Column:
    """English short month name, such as 'Jan'."""
    return F.date_format(_col(ds), "MMM")


def iso_text(ds) -> Column:
    """A date printed as ``yyyy-MM-dd``."""
    return F.date_format(_col(ds), "yyyy-MM-dd")
