"""Business-day calendar, comparison windows and the load month spine.

Operating days are a property of the date: company-wide net sales on the
normalised mart, before any report selector.  All tables here have one
row per calendar day or month, so ordering windows over them run on a
single small partition by design (their size is bounded by the calendar,
not by the data volume).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import LOAD_FLOOR_YM, LOAD_MONTHS, OPERATING_DAY_THRESHOLD
from ..functions.expr import date_text, days_between, shift_days, shift_months, shift_ym, to_date


def operating_days(norm: DataFrame, threshold: int = OPERATING_DAY_THRESHOLD) -> DataFrame:
    """One row per day present: company total and whether it reaches the threshold."""
    return (norm.groupBy("exec_dt")
                .agg(F.sum("sales_cnt").cast("bigint").alias("total"))
                .withColumn("operating", F.col("total") >= F.lit(threshold)))


def kept_days(op_days: DataFrame) -> DataFrame:
    """Days reports keep: operating days, or every day when no day at all is operating."""
    any_op = F.max(F.col("operating").cast("int")).over(Window.partitionBy())
    return (op_days.withColumn("any_op", any_op)
                   .where(F.col("operating") | (F.col("any_op") == 0))
                   .select("exec_dt"))


def prev_operating_day(op_days: DataFrame) -> DataFrame:
    """Nearest earlier operating day of every day, and the change of company sales against it."""
    before = Window.orderBy("exec_dt").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.when(F.col("operating"), F.struct("exec_dt", "total"))).over(before)
    return (op_days.withColumn("p", prev)
                   .select("exec_dt", "total", "operating",
                           F.col("p.exec_dt").alias("prev_op_dt"),
                           F.col("p.total").alias("prev_total"),
                           (F.col("total") - F.col("p.total")).cast("bigint").alias("change")))


def chart_window(start: str, end: str) -> tuple[str, str]:
    """The period, widened to the 30 days ending at ``end`` when it spans fewer than two days."""
    if days_between(start, end) < 2:
        return shift_days(end, -29), end
    return start, end


def _shifted(mode: str, start: str, end: str) -> tuple[str, str] | None:
    if mode == "prev_weekday":
        return shift_days(start, -7), shift_days(end, -7)
    if mode == "prev_month":
        return shift_months(start, -1), shift_months(end, -1)
    if mode == "prev_year":
        return shift_months(start, -12), shift_months(end, -12)
    return None


def _prev_day_end(op_days: DataFrame, end: str) -> Column:
    """Latest operating day strictly before ``end`` (as an aggregate expression)."""
    return F.max(F.when(F.col("operating") & (F.col("exec_dt") < F.lit(end)), F.col("exec_dt")))


def resolve_compare(op_days: DataFrame, start: str, end: str,
                    custom_start: str | None = None, custom_end: str | None = None) -> DataFrame:
    """Comparison window of the period under every mode (one row per mode)."""
    span = days_between(start, end)
    base = op_days.agg(_prev_day_end(op_days, end).alias("prev_op"))
    cmp_end = F.coalesce(F.col("prev_op"), F.lit(shift_days(end, -1)))
    cmp_start = date_text(F.date_sub(to_date(cmp_end), span))
    null = F.lit(None).cast("string")

    def row(mode: str, s: Column, e: Column) -> Column:
        return F.struct(F.lit(mode).alias("mode"), s.alias("cmp_start"), e.alias("cmp_end"))

    rows = [row("none", null, null), row("prev_day", cmp_start, cmp_end)]
    for mode in ("prev_weekday", "prev_month", "prev_year"):
        s, e = _shifted(mode, start, end)
        rows.append(row(mode, F.lit(s), F.lit(e)))
    if custom_start and custom_end:
        rows.append(row("custom", F.lit(custom_start), F.lit(custom_end)))
    else:
        rows.append(row("custom", null, null))
    return base.select(F.inline(F.array(*rows)))


def compare_window(op_days: DataFrame, mode: str, start: str, end: str,
                   custom_start: str | None = None, custom_end: str | None = None) -> tuple[str, str] | None:
    """The comparison window as literals (so later scans can prune on it); None for no comparison."""
    if mode == "none":
        return None
    if mode == "custom":
        return (custom_start, custom_end) if custom_start and custom_end else None
    if mode == "prev_day":
        prev = op_days.agg(_prev_day_end(op_days, end).alias("p")).first()["p"]
        cmp_end = prev if prev is not None else shift_days(end, -1)
        return shift_days(cmp_end, -days_between(start, end)), cmp_end
    shifted = _shifted(mode, start, end)
    if shifted is None:
        raise ValueError(f"unknown comparison mode {mode!r}")
    return shifted


def load_window_start(ref_ym: str, n: int = LOAD_MONTHS, floor: str = LOAD_FLOOR_YM) -> str:
    """First month a rolling load covers: the earlier of (ref - n + 1) and the fixed floor."""
    return min(shift_ym(ref_ym, -(n - 1)), floor)


def within_load_window(mart: DataFrame, ref_ym: str, n: int = LOAD_MONTHS,
                       floor: str = LOAD_FLOOR_YM) -> DataFrame:
    """Mart rows of the months a rolling load covers (month filter, prunes month partitions)."""
    return mart.where(F.col("exec_ym").between(F.lit(load_window_start(ref_ym, n, floor)), F.lit(ref_ym)))


def month_spine(mart: DataFrame, ref_ym: str | None = None, n: int = LOAD_MONTHS,
                floor: str = LOAD_FLOOR_YM) -> DataFrame:
    """Every month a load covers, from the earlier of (ref - n + 1) and the floor, up to ref."""
    base = mart.agg(F.max("exec_ym").alias("ref"))
    if ref_ym is not None:
        base = base.select(F.lit(ref_ym).alias("ref"))
    ref = F.to_date(F.concat(F.col("ref"), F.lit("01")), "yyyyMMdd")
    start = F.least(F.add_months(ref, -(n - 1)), F.to_date(F.lit(floor + "01"), "yyyyMMdd"))
    months = F.sequence(start, ref, F.expr("interval 1 month"))
    return (base.where(F.col("ref").isNotNull())
                .select(F.explode(months).alias("m"), ref.alias("r"))
                .select(F.date_format("m", "yyyyMM").alias("ym"),
                        (F.col("m") >= F.add_months(F.col("r"), -1)).alias("recent")))
