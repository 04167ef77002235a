"""Date keys (a day written as the integer YYYYMMDD), month numbers and their Spanish labels."""

from __future__ import annotations

from calendar import isleap
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.numbers import parse_integer

# Spanish month names from January, and day names from Monday.
MONTH_NAMES = (
    "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
).split()
DAY_NAMES = "Lunes Martes Miércoles Jueves Viernes Sábado Domingo".split()


@dataclass(frozen=True)
class Years:
    """A span of whole years, both ends included."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not 1 <= self.first <= self.last <= 9999:
            raise ValueError(f"Not a span of years: {self.first} to {self.last}")

    @property
    def first_day(self) -> date:
        return date(self.first, 1, 1)

    @property
    def n_days(self) -> int:
        return (date(self.last, 12, 31) - self.first_day).days + 1


CALENDAR_YEARS = Years(2020, 2026)


def date_key_from_text(text: str) -> Column:
    """A date text without its hyphens, read as an integer; null if that is no number.

    No date is parsed: '2024-1-5' gives 202415, which `is_calendar_day` then refuses.
    """
    return parse_integer(f"replace({text}, '-', '')")


def date_key_from_date(day: str) -> Column:
    return F.expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")


def calendar_day_condition(key: str, years: Years = CALENDAR_YEARS) -> str:
    """SQL that tells whether a key is a real day of these years.

    It is integer arithmetic alone, so it replaces a join to the calendar and its range reaches
    the Parquet scan.
    """
    leap_days = [
        year * 10000 + 229
        for year in range(years.first, years.last + 1)
        if isleap(year)
    ]
    is_leap_day = (
        f"{key} IN ({', '.join(map(str, leap_days))})" if leap_days else "false"
    )
    return f"""({key} >= {years.first}0101 AND {key} <= {years.last}1231
        AND {key} % 10000 >= 101 AND {key} % 10000 <= 1231
        AND {key} % 100 >= 1 AND {key} % 100 <= 31
        AND ({key} % 10000 NOT IN (229, 230, 231, 431, 631, 931, 1131) OR {is_leap_day}))"""


def is_calendar_day(key: str, years: Years = CALENDAR_YEARS) -> Column:
    return F.expr(calendar_day_condition(key, years))


def date_from_key(key: str, years: Years = CALENDAR_YEARS) -> Column:
    """The day that a key names; null unless it is a real day of these years."""
    day = f"make_date(int({key} div 10000), int({key} div 100 % 100), int({key} % 100))"
    return F.expr(f"CASE WHEN {calendar_day_condition(key, years)} THEN {day} END")


def month_number(key: str) -> Column:
    """A key's month counted from January of year 0, so that months can be subtracted."""
    return F.expr(f"int({key} div 10000 * 12 + {key} div 100 % 100 - 1)")


def period_label(month: str) -> Column:
    """A `month_number` as '2023-01'."""
    return F.expr(f"format_string('%d-%02d', {month} div 12, {month} % 12 + 1)")


def month_label(month: str) -> Column:
    """A `month_number` as 'Enero 2023'."""
    return F.expr(
        f"concat({_array_lookup_sql(MONTH_NAMES, f'{month} % 12')}, ' ', {month} div 12)"
    )


def month_name(day: str) -> Column:
    return F.expr(_array_lookup_sql(MONTH_NAMES, f"month({day}) - 1"))


def day_name(day: str) -> Column:
    return F.expr(_array_lookup_sql(DAY_NAMES, f"weekday({day})"))


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def utc_literal(moment: datetime) -> Column:
    """A moment as a UTC timestamp without zone. A naive moment is taken to be UTC already."""
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def _array_lookup_sql(names: Sequence[str], index: str) -> str:
    return f"array({', '.join(map(repr, names))})[{index}]"
