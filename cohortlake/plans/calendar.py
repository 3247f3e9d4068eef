"""The daily calendar dimension and the monthly and ISO-week reporting periods."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayname,
    dayofyear,
    last_day,
    lit,
    monthname,
    quarter,
    trunc,
    weekday,
    weekofyear,
    when,
)

from cohortlake.functions.dates import iso_year, month_label, month_start, week_label
from cohortlake.operators.shaping import conform_to_schema
from cohortlake.plans.tables import CALENDAR, ITEMS, SALES

CALENDAR_START = date(2023, 1, 1)
MONTHS_AHEAD = 3

# Each unit gets an ``is_current_<unit>`` flag marking the days in the same period as the as-of date.
FLAGGED_UNITS = ("month", "quarter", "year", "week")

MONTHLY = "monthly"
WEEKLY = "weekly"

# Number of periods shown in a chart or tracker.
DISPLAY_WINDOW_LENGTHS = {MONTHLY: 6, WEEKLY: 13}

_UNITS = {MONTHLY: "month", WEEKLY: "week"}
_PARTITION_COLUMNS = {fact.day: fact.month for fact in (SALES, ITEMS)}


def period_start(day: date, grain: str, offset: int = 0) -> date:
    """Return the first day of the month or ISO week ``offset`` periods after the one containing ``day``."""
    if grain == WEEKLY:
        return day + timedelta(days=-day.weekday(), weeks=offset)
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def period_end(day: date, grain: str, offset: int = 0) -> date:
    """Return the last day of the month or ISO week ``offset`` periods after the one containing ``day``."""
    return period_start(day, grain, offset + 1) - timedelta(days=1)


def parse_label(label: str) -> tuple[str, date]:
    """Parse a period label such as ``2026-01`` or ``2026-W07`` into its grain and first day."""
    return (
        (WEEKLY, date.fromisoformat(f"{label}-1"))
        if "W" in label
        else (MONTHLY, date.fromisoformat(f"{label}-01"))
    )


def format_label(day: date, grain: str) -> str:
    """Return the label of the month or week containing ``day``."""
    return day.strftime("%G-W%V" if grain == WEEKLY else "%Y-%m")


def shift_label(label: str, offset: int) -> str:
    """Return the label ``offset`` periods after ``label``."""
    grain, first_day = parse_label(label)
    return format_label(period_start(first_day, grain, offset), grain)


def last_closed_label(as_of: date, grain: str) -> str:
    """Return the label of the last month or week that ended before ``as_of``."""
    return shift_label(format_label(as_of, grain), -1)


def period_label(grain: Column, day: Column) -> Column:
    """Return the period label as a column expression, equivalent to ``format_label``."""
    return when(grain == MONTHLY, month_label(day)).otherwise(week_label(day))


def day_range_predicate(date_col: str, start: date, end: date) -> str:
    """Build the SQL predicate ``start <= date_col < end``, with monthly partition pruning for fact tables."""
    predicate = f"{date_col} >= date'{start}' and {date_col} < date'{end}'"
    if partition_col := _PARTITION_COLUMNS.get(date_col):
        predicate += f" and {partition_col} >= date'{period_start(start, MONTHLY)}' and {partition_col} < date'{end}'"
    return f"({predicate})"


@dataclass(frozen=True)
class Periods:
    """The months and weeks that a report covers: from ``start`` to the last one that ended before ``as_of``."""

    as_of: date
    grains: tuple[str, ...] = (MONTHLY, WEEKLY)
    start: date = CALENDAR_START

    def only(self, grain: str) -> Periods:
        """Return a copy restricted to one grain."""
        if grain not in self.grains:
            raise ValueError(
                f"this report is {grain}, and the selected periods are not"
            )
        return replace(self, grains=(grain,))

    def since(self, day: date) -> Periods:
        """Return a copy that excludes dates before ``day``."""
        return replace(self, start=max(self.start, day))

    def through(self, label: str) -> Periods:
        """Return a copy restricted to the label's grain, up to and including that period."""
        grain, first_day = parse_label(label)
        return replace(
            self.only(grain), as_of=min(self.as_of, period_start(first_day, grain, 1))
        )

    def just(self, label: str) -> Periods:
        """Return a copy restricted to the period with this label, or an empty range if it is not covered."""
        return self.through(label).since(parse_label(label)[1])

    def restrict(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter to rows whose ``date_col`` falls within these periods."""
        return df.filter(
            day_range_predicate(
                date_col,
                self.start,
                max(period_start(self.as_of, grain) for grain in self.grains),
            )
        )

    def assign(self, df: DataFrame, date_col: str) -> DataFrame:
        """Return each row once per period containing its ``date_col``, with that period's ``grain`` and ``first_day``.

        The period is derived from the date, so fact tables need no calendar join and the date filter is pushed down
        to the scan.
        """
        df = self.restrict(df, date_col)
        if len(self.grains) == 1:
            (grain,) = self.grains
            return df.withColumns(
                {"grain": lit(grain), "first_day": trunc(date_col, _UNITS[grain])}
            )
        open_period_starts = {
            grain: period_start(self.as_of, grain) for grain in self.grains
        }
        grain_structs = ", ".join(
            f"struct('{grain}' as grain, trunc({date_col}, '{_UNITS[grain]}') as first_day, {date_col} < date'{end}' as _closed)"
            for grain, end in open_period_starts.items()
        )
        return (
            df.selectExpr("*", f"inline(array({grain_structs}))")
            .filter("_closed")
            .drop("_closed")
        )


def calendar_end(as_of: date, months_ahead: int = MONTHS_AHEAD) -> date:
    """Return the last date the calendar must include."""
    return period_end(as_of, MONTHLY, months_ahead)


def build_calendar_days(
    spark: SparkSession,
    as_of: date,
    start: date = CALENDAR_START,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Build one row per day from ``start`` to ``calendar_end``, with labels and flags relative to ``as_of``."""
    num_days = (calendar_end(as_of, months_ahead) - start).days + 1
    days = spark.range(0, num_days, numPartitions=1).selectExpr(
        f"date_add(date'{start}', int(id)) as calendar_date"
    )
    day = col("calendar_date")
    as_of_date = lit(as_of)
    day_of_week = weekday(day) + 1
    current_flags = {
        f"is_current_{unit}": trunc(day, unit) == trunc(as_of_date, unit)
        for unit in FLAGGED_UNITS
    }
    attributes = {
        "year_no": F.year(day),
        "quarter_no": quarter(day),
        "month_no": F.month(day),
        "day_no": F.day(day),
        "day_of_year": dayofyear(day),
        "month_start": month_start(day),
        "quarter_start": trunc(day, "quarter"),
        "iso_year": iso_year(day),
        "iso_week": weekofyear(day),
        "year_month": month_label(day),
        "year_quarter": date_format(day, "yyyy-'Q'Q"),
        "iso_week_label": week_label(day),
        "month_name": date_format(day, "MMMM"),
        "day_name": date_format(day, "EEEE"),
        "month_short": monthname(day),
        "day_short": dayname(day),
        "day_of_week": day_of_week,
        "is_weekend": day_of_week >= 6,
        "is_weekday": day_of_week < 6,
        "is_month_start": F.day(day) == 1,
        "is_month_end": day == last_day(day),
        "is_week_start": day_of_week == 1,
        "is_week_end": day_of_week == 7,
    }
    return conform_to_schema(
        days.withColumns(attributes | current_flags), CALENDAR.schema
    )
