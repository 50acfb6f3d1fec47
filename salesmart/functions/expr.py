"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole, one decimal, half to even; 0.0 when whole is 0."""
    p, w = col(part), col(whole)
    return F.when(w != 0, F.bround(F.try_divide(p, w) * F.lit(100.0), 1)).otherwise(F.lit(0.0))


def delta_pct(cur: str | Column, base: str | Column) -> Column:
    """100 * (cur - base) / base, one decimal, half to even; NULL when base is 0."""
    c, b = col(cur), col(base)
    return F.when(b != 0, F.bround(F.try_divide(c - b, b) * F.lit(100.0), 1)).cast("double")


def strip_ws(c: str | Column) -> Column:
    """Remove outer white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def like(c: str | Column, pattern: str) -> Column:
    """Case-sensitive SQL LIKE with ``%`` and ``_`` and no escape character.

    Spark's LIKE treats backslash as an escape; patterns holding one are
    matched through an equivalent anchored regular expression instead.
    """
    if "\\" not in pattern:
        return col(c).like(pattern)
    return col(c).rlike(like_to_regex(pattern))


def like_to_regex(pattern: str) -> str:
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch.isalnum():
            out.append(ch)
        else:
            out.append(re.escape(ch) if ch.isascii() else ch)
    return "(?s)\\A" + "".join(out) + "\\z"


def any_of(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def all_of(preds: Iterable[Column]) -> Column:
    preds = list(preds)
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def canonical_rank(c: str | Column, order: Sequence[str]) -> Column:
    """Position in ``order`` (1-based); values outside it rank after all known ones."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), col(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)).cast("int")


def label(c: str | Column, labels: dict[str, str]) -> Column:
    """Display label of a code; codes without a label show as themselves."""
    if not labels:
        return col(c)
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(mapping[col(c)], col(c))


# --- dates kept as 'YYYYMMDD' text ---------------------------------------------------------

def to_date(c: str | Column) -> Column:
    """'YYYYMMDD' text to a date; NULL when it is not a valid calendar date."""
    return F.try_to_date(col(c), "yyyyMMdd")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def before_day_start_utc(ts: str | Column, day: Column, plus_days: int = 0) -> Column:
    """Whether ``ts`` lies before 00:00 UTC of ``day + plus_days`` (``day`` a date)."""
    start = (F.datediff(day, F.lit("1970-01-01").cast("date")) + F.lit(plus_days)).cast("bigint") \
        * F.lit(MICROS_PER_DAY)
    return F.unix_micros(col(ts)) < start


def date_text(c: Column) -> Column:
    return F.date_format(c, "yyyyMMdd")


def date_parts(exec_dt: str | Column) -> dict[str, Column]:
    """Year, month, day, English weekday name and ISO weekday (1 Monday .. 7 Sunday)."""
    d = to_date(exec_dt)
    s = col(exec_dt)
    return {
        "exec_year": F.substring(s, 1, 4).try_cast("int"),
        "exec_month": F.substring(s, 5, 2).try_cast("int"),
        "exec_day": F.substring(s, 7, 2).try_cast("int"),
        "exec_dow": F.date_format(d, "EEEE"),
        "exec_dow_idx": (F.weekday(d) + 1).cast("bigint"),
    }


def parse_day(s: str) -> dt.date:
    return dt.datetime.strptime(s, "%Y%m%d").date()


def fmt_day(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def shift_days(s: str, n: int) -> str:
    return fmt_day(parse_day(s) + dt.timedelta(days=n))


def shift_months(s: str, n: int) -> str:
    """Move by ``n`` calendar months, clamping the day to the target month's last day."""
    d = parse_day(s)
    m = d.year * 12 + (d.month - 1) + n
    y, mo = divmod(m, 12)
    mo += 1
    day = min(d.day, calendar.monthrange(y, mo)[1])
    return fmt_day(dt.date(y, mo, day))


def days_between(start: str, end: str) -> int:
    return (parse_day(end) - parse_day(start)).days


def shift_ym(ym: str, n: int) -> str:
    m = int(ym[:4]) * 12 + int(ym[4:6]) - 1 + n
    y, mo = divmod(m, 12)
    return f"{y:04d}{mo + 1:02d}"
